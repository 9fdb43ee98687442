"""Training-data operators on small tables made for the tests, compared with plain Python."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyfold.llm import (class_ngrams, components, contamination, language, licenses, near_duplicates, packing,
                           site_quality, token_ids, toxicity, vector_search)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented odd texts: null, empty, blank, one word, no letters, special tokens, other white space, a very long word.
ODD = [None, "", " \n\t ", "word", "12 34 --", "<|endoftext|> it's   fine\r\n\n", "Été 　 你好 \U0001f600!", "x" * 5000,
       "a b", "a b"]


def invented(n: int, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    return ODD + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) + rng.choice(["", ".\n"]) for _ in range(n)]


def table(spark, texts, **more):
    """Documents with an extra column whose name clashes with ones that operators use."""
    rows = [(i, t, f"s{i % 3}", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, score double").repartition(3)


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    return invented(60)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts).cache()


def expected_ids(name, text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_token_files_round_trip(spark, docs, texts, scratch):
    token_ids.write_token_files(docs, scratch + "/ids", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sorted(token_ids.read_token_files(spark, scratch + "/ids").collect())
    before = 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (before, expected_ids("byte_bpe_50k.json", text, 0))
        before += len(ids)


def test_rank_coding_covers_all_byte_counts():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    assert token_ids.decode_ranks(*token_ids.encode_ranks(numbers), len(numbers)).tolist() == numbers.tolist()


def test_packing_places_each_id_once(docs, texts):
    rows = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=256).collect()
    found, filled = {}, Counter()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        found.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += len(row.ids) // 4
    assert max(filled.values()) <= 256
    assert found == {i: expected_ids("word_bpe_49k.json", t, 2) for i, t in enumerate(texts)}


def test_window_count_rises_when_capacity_is_exceeded():
    placed = packing.fill_windows([6, 6, 6], 10)
    assert sorted(np.bincount(placed, [6, 6, 6])) == [6, 6, 6]
    assert np.bincount(packing.spread_evenly([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4]).tolist() in ([16, 14], [14, 16])


def test_class_model_counts_and_probabilities(docs, texts):
    model = class_ngrams.fit(docs.where("doc_id % 4 <> 0"))
    tokens = [WORD.findall(lower(t)) + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total = sum(counts.values())
    floor = total + 0.1 * (len(counts) + 1)
    rows = {r.doc_id: r for r in class_ngrams.score(docs, model).collect()}
    for i, found in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known) == (len(found), sum(counts[w] > 0 for w in found))
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / floor) for w in found))
        assert rows[i].score <= 0
    assert np.allclose((10**model.transitions).sum(1), 1)


def test_class_model_learns_which_words_go_together(spark):
    rng = random.Random(5)
    kinds = [["".join(rng.choice(letters) for _ in range(4)) for _ in range(80)] for letters in ("abcde", "vwxyz")]
    docs = table(spark, [" ".join(rng.choice(kinds[i % 2]) for _ in range(60)) for i in range(400)])
    model = class_ngrams.fit(docs.where("doc_id >= 100"))
    held = class_ngrams.score(docs.where("doc_id < 100"), model).collect()
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * 60 * 100


@pytest.mark.parametrize("held", [class_ngrams.HELD_WORDS, 600])
def test_rare_words_get_the_class_of_their_neighbours(spark, monkeypatch, held):
    monkeypatch.setattr(class_ngrams, "HELD_WORDS", held)
    rng = random.Random(6)
    # Two kinds of words that take turns; their last three letters say nothing about the kind.
    kinds = [[f"{kind}{i}end" for i in range(1000)] for kind in "ab"]
    pick = lambda kind: kinds[kind][min(int(rng.paretovariate(0.4)) - 1, 10**6) % 1000]
    model = class_ngrams.fit(table(spark, [" ".join(pick(i % 2) for i in range(100)) for _ in range(400)]))
    rare = Counter()
    for r in model.counts.orderBy(F.desc("n"), "word").collect()[class_ngrams.OWN_UNITS:]:
        rare[r.kind, r.word[0]] += r.n
    assert sum(max(rare[kind, "a"], rare[kind, "b"]) for kind in range(class_ngrams.CLASSES)) > 0.95 * rare.total()


def test_class_model_scores_do_not_depend_on_held_words(docs, monkeypatch):
    scores = []
    for held in (class_ngrams.HELD_WORDS, 20):
        monkeypatch.setattr(class_ngrams, "HELD_WORDS", held)
        found = class_ngrams.score(docs, class_ngrams.fit(docs.where("doc_id % 4 <> 0"))).collect()
        scores.append([r.score for r in sorted(found, key=lambda r: r.doc_id)])
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize("block,hot", [(128, 0.001), (3, 0.2), (2, 2.0)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block, hot):
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", block)
    monkeypatch.setattr(components, "HOT", hot)
    rng = random.Random(3)
    texts = invented(25, 5)
    for source in texts[12:20]:
        for _ in range(12):
            words = source.split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "new" + str(rng.randint(0, 9))
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    left, right = zip(*[(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                        if a and 100 * len(a & b) >= 85 * len(a | b)], strict=True)
    groups = components.joined(len(texts), np.array(left), np.array(right))
    rows = near_duplicates.near_duplicates(table(spark, texts), 3, (85, 100)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(sets[i]), g, g == i) for i, g in enumerate(groups.tolist())]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in components.connect(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_languages_by_their_letters(spark):
    rng = random.Random(2)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(i, text("abcde" if i % 2 else "uvwxyz"), "one" if i % 2 else "two") for i in range(60)]
    rows += [(60 + i, t, None) for i, t in enumerate([None, "", "12 --"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.fit(docs.where("doc_id < 40"))).collect()}
    assert all(found[i].lang_pred == rows[i][2] and 0.5 <= found[i].score <= 1 for i in range(60))
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (60, 61, 62))


def test_languages_without_spaces(spark):
    rng = random.Random(12)
    # Made-up clauses of letters from two scripts, never with white space, and words with it.
    clause = lambda first: "".join(chr(first + min(int(rng.expovariate(0.05)), 400)) for _ in range(rng.randint(40, 400)))
    text = {"one": lambda: clause(0x4E00), "two": lambda: clause(0xAC00), "three": lambda: " ".join(rng.choice(["alpha", "beta", "gamma"]) for _ in range(60))}
    rows = [(i, text[lang](), lang) for i in range(40) for lang in text]
    docs = spark.createDataFrame([(n, *row[1:]) for n, row in enumerate(rows)], "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs.where("doc_id < 60"))).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found)


def test_suffix_automaton_accepts_exactly_the_substrings():
    table, text = language.suffix_automaton(b"abcbc"), b"abcbc"
    for word in (b"bcb", b"cbc", b"abcbc", b"cc", b"ba", b"abcc"):
        state = 1
        for byte in word:
            state = table[state, byte] if state else 0
        assert bool(state) == (word in text)


def test_toxicity_reaches_unseen_misspellings(spark):
    rng = random.Random(4)
    texts = [" ".join(t.split()[:40]) for t in invented(400, 6)[len(ODD):]]
    bad = ["horribleword", "nastything", "wretchedone"]  # stand-ins for insults
    texts = [" ".join([t, *rng.sample(bad, 2)]) if i % 4 == 0 else t for i, t in enumerate(texts)]
    docs = table(spark, [*texts, texts[1] + " horriblewurd", None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    held = np.array([scores[i] >= toxicity.THRESHOLD for i in range(301, 400)]) == (np.arange(301, 400) % 4 == 0)
    assert held.mean() > 0.9 and scores[400] > scores[1] and len(scores) == 403


def plain_similarity(item, words):
    """Score of the best local alignment of two lists of words, as a share of a full match."""
    above, best = [0] * (len(words) + 1), 0
    for word in item:
        now = [0]
        for n, other in enumerate(words):
            now.append(max(0, above[n] + (2 if word == other else -1), above[n + 1] - 1, now[n] - 1))
        above, best = now, max(best, *now)
    return best / (2 * len(item))


def test_benchmark_copies_equal_plain_alignment(spark):
    rng = random.Random(21)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "w" + str(rng.randrange(400))
    items = [[word() for _ in range(n)] for n in [6, 7, 8, 10, 12, 15, 20, 30, 30, 45, 60, 80]]
    texts = [[word() for _ in range(rng.randint(0, 200))] for _ in range(40)]
    for item in items:
        for edits in (0, 0.1, 0.2, 0.25, 0.3, 0.4):
            copy = []
            for at, x in enumerate(item):
                kind = rng.choice("cdi") if rng.random() < edits else "k"
                copy += {"k": [x], "c": [word()], "d": [], "i": [x, word()]}[kind]
            texts.append([word() for _ in range(30)] + copy + [word() for _ in range(30)])
        texts.append([word() if at % 5 == 4 else x for at, x in enumerate(item)])
        texts.append([*item[:len(item) // 2], *[word() for _ in range(len(item) // 3)], *item[len(item) // 2:]])
    docs = table(spark, [" ".join(x) for x in texts])
    rows = contamination.find_items(docs, spark.createDataFrame([(n, " ".join(x)) for n, x in enumerate(items)], "item_id long, text string"))
    found = {}
    for r in rows.collect():
        found[r.doc_id, r.item_id] = max(r.similarity, found.get((r.doc_id, r.item_id), 0))
    plain = {(d, n): plain_similarity(item, text) for d, text in enumerate(texts) for n, item in enumerate(items)}
    assert found == pytest.approx({pair: score for pair, score in plain.items() if score >= 0.6})


def test_short_benchmark_items_are_found_word_for_word(spark):
    docs = table(spark, ["so the Red fox jumps high", "the red fox hops", "red", None, "red fox"])
    items = spark.createDataFrame([(0, "red fox jumps"), (1, "red"), (2, ""), (3, "red fox")], "item_id long, text string")
    found = contamination.find_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(0, 0, 2), (0, 3, 2), (1, 3, 1), (4, 3, 0)]


def test_benchmark_copies_survive_edits(spark, texts):
    items = [t for t in texts if t and len(t.split()) > 30][:3]
    edited = items[0].split()
    edited[12:13] = ["changed", "words"]
    docs = table(spark, [*invented(20, 9), "before " + " ".join(edited) + " after", items[1].upper()])
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id long, text string")
    rows = contamination.find_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(30, 0), (31, 1)}


@pytest.mark.parametrize("verbatim", [0, 1])
def test_benchmark_copies_are_found_however_many_there_are(spark, verbatim):
    item = [f"word{i}" for i in range(30)]
    edited = " ".join([*item[:14], "changed", *item[15:]])
    docs = table(spark, [f"before {edited} after"] * 150 + [" ".join(item)] * verbatim + [" ".join(item[:6])] * 300)
    rows = contamination.find_items(docs, spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(150 + verbatim))


def test_benchmark_copy_after_many_repeats_of_its_phrase(spark):
    item = [f"word{i}" for i in range(30)]
    docs = table(spark, [" ".join([*item[:6] * 20, *item])])
    rows = contamination.find_items(docs, spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")).collect()
    assert [r.similarity for r in rows] == [1]


@pytest.mark.parametrize("shard", [7, 16_384])
def test_vector_search_is_exact_when_all_cells_are_visited(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    points = np.random.default_rng(1).normal(size=(300, 6)).round(1)
    points[50:90] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(300, None), (400, [0.0] * 6), (500, [math.nan] * 6), (600, [None] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    points = points.astype(np.float32).astype(float)
    found = {}
    for r in vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), visited=1.0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == {0, 50, 100, 150, 200, 250}
    for query, near in found.items():
        far = np.sqrt(((points - points[query]) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((np.arange(300), far))[:10]
        assert [near[i + 1] for i in range(10)] == [(int(i), float(far[i])) for i in best]


def test_vector_search_ranks_a_part_and_finds_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 500)
    points = np.random.default_rng(3).normal(size=(6000, 24))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 6000, 100):
        far = ((points - points[query]) ** 2).sum(1)
        far[query] = np.inf
        hits += len(set(np.argsort(far)[:10].tolist()) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 600 and hits >= 540


def test_vector_shards_hold_all_vectors_of_visited_cells():
    sizes = np.array([3, 0, 25, 1, 9, 0, 0, 4, 12])
    shards = vector_search.Shards(sizes, 5)
    cells = np.repeat(np.arange(9), sizes)
    placed = shards.of(cells, np.arange(len(cells)))
    assert np.bincount(placed).max() <= 15
    for number in range(1, 512):
        chosen = np.array([number >> i & 1 for i in range(9)], bool) & (sizes > 0)
        sent = dict(shards.visited(chosen))
        for shard in range(placed.max() + 1):
            here = placed == shard
            assert shard in sent or not chosen[cells[here]].any()
            if shard in sent:
                bits = np.unpackbits(np.frombuffer(sent[shard], np.uint8))
                assert (bits[cells[here] - shards.start[shard]] == chosen[cells[here]]).all()


@pytest.mark.parametrize("size", [3, 12])
def test_vector_search_in_small_tables_finds_all_neighbours(spark, size):
    points = np.random.default_rng(2).normal(size=(size, 6))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = Counter(r.query_id for r in vector_search.nearest(vectors, vectors).collect())
    assert found == {i: min(10, size - 1) for i in range(size)}


def test_quality_shrinks_small_sites(spark):
    texts = invented(200, 8)[len(ODD):]
    texts = [t if i % 3 else "$ | # 1 | " * 20 for i, t in enumerate(texts)]
    docs = table(spark, [*texts, None]).selectExpr("doc_id", "text", "if(doc_id = 5, 'rare', word) site", "cast(null as string) section")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in site_quality.score_quality(docs, labels).collect()}
    assert len(rows) == 201 and all((rows[i].score > 0.5) == (i % 3 > 0) for i in range(150, 200))
    assert rows[3].site_score < rows[5].site_score < 1


def test_license_places_and_overlaps(spark):
    rows = {r.doc_id: r for r in licenses.scan(table(spark, [
        "Licensed under CC BY-NC-SA 4.0; under\nthe MIT license!", "under the mit licenses", None, "GNU LGPL v3"])).collect()}
    assert [(p.label, p.start, p.end) for p in rows[0].phrases] == [("mit", 8, 12), ("cc-by-nc", 2, 5)]
    assert {(n.label, n.start, n.end) for n in rows[0].notices} == {("cc-by-nc-sa", 0, 8), ("mit", 8, 12)}
    assert (rows[1].n_words, rows[1].phrases, rows[1].notices) == (4, [], [])
    assert (rows[2].n_words, rows[2].notices) == (0, [])
    assert [n.label for n in rows[3].notices] == ["lgpl-3"]


def test_license_texts_headers_and_names_without_version(spark):
    texts = {"mit": "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software and associated files",
             "bsd": "Redistribution and use in source and binary forms, with or\nwithout modification, are permitted provided that",
             "gpl": "see the GNU General Public License for details",
             "gpl-3": "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the",
             "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
             "apache-2": "Apache License, Version 2.0", "": "Permission was granted to use the general public's library in both forms"}
    rows = {r.doc_id: {n.label for n in r.notices} for r in licenses.scan(table(spark, list(texts.values()))).collect()}
    assert rows == {i: {label} - {""} for i, label in enumerate(texts)}


def test_license_phrases_equal_a_plain_scan(spark):
    rng = random.Random(31)
    parts = ["Under", "the", "MIT", "license", "Apache", "version", "2", "CC", "BY", "NC", "é"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "-", ", ", "."]) for _ in range(rng.randint(0, 400))) for _ in range(40)]
    texts += ["under the MIT license " * 3, "x" * 3_000_000 + " CC-BY-NC"]
    for r in licenses.scan(table(spark, texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[r.doc_id]))
        expected = {(label, at, at + len(phrase)) for label, text in licenses.PHRASES for phrase in [text.split()]
                    for at in range(len(words)) if words[at:at + len(phrase)] == phrase}
        assert r.n_words == len(words) and {tuple(p) for p in r.phrases} == expected


def test_empty_tables(spark, scratch):
    docs = table(spark, []).selectExpr("doc_id", "text", "word lang", "word site", "word section")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_ids.write_token_files(docs, scratch + "/none", tokenizer)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (token_ids.read_token_files(spark, scratch + "/none"), packing.pack(docs, tokenizer), licenses.scan(docs),
                   class_ngrams.score(docs, class_ngrams.fit(docs)), near_duplicates.near_duplicates(docs),
                   language.identify(docs, language.fit(docs)), toxicity.score(docs, toxicity.fit(docs, labels)),
                   site_quality.score_quality(docs, labels), vector_search.nearest(vectors, vectors),
                   contamination.find_items(docs, docs.selectExpr("doc_id item_id", "text"))):
        assert result.count() == 0

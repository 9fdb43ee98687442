"""Stages of the corpus pipeline on a small table made up for the test, with null and repeated ids."""

import random

import corpus_pipeline
import pytest

from tallyfold.llm import toxicity


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(41)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(5))
    text = lambda letters="abcdefgh": " ".join(word(letters) for _ in range(60))
    rows = [(i, text(), "en", "web") for i in range(400)]
    rows = [(i, t + " nastyword" * (8 * (i % 5 == 0)), *more) for i, t, *more in rows]  # a stand-in for an insult
    item = text()
    rows += [(900, text() + " " + item, "en", "web"), (None, text(), "en", "web"), (None, text(), None, None), (901, rows[1][1], "en", "web"),
             (902, text(), "en", "web"), (902, text(), "en", "web"), (903, None, "en", "web"), (904, "", "en", "web"), (905, "\U0001f600 12", None, "web")]
    rows += [rows[2]]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, folder, number, docs):
    found = corpus_pipeline.STAGES[number][1](spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(map(str, (r.asDict() for r in found.collect())))


def test_filters_judge_each_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [r.asDict() for r in docs.collect()]
    expected = lambda keep: sorted(str(r) for r in rows if keep(r["doc_id"], r["text"] or ""))
    assert kept(spark, folder, 0, docs) == expected(lambda i, t: any(map(str.isalpha, t)))
    texts = spark.createDataFrame([(n, r["text"]) for n, r in enumerate(rows)], "doc_id long, text string")
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    toxic = {rows[r.doc_id]["text"] or "" for r in toxicity.score(texts, model).collect() if r.score >= toxicity.THRESHOLD}
    assert kept(spark, folder, 1, docs) == expected(lambda i, t: t not in toxic)
    assert toxic and sum("nastyword" not in t for t in toxic) < 5
    assert kept(spark, folder, 3, docs) == expected(lambda i, t: i != 900)


def test_one_document_of_each_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text <> ''")
    found = corpus_pipeline.STAGES[2][1](spark, docs, folder).collect()
    ids = [r.doc_id for r in found]
    assert 901 not in ids and ids.count(1) == ids.count(2) == 1 and ids.count(902) == 2
    assert len({r.text for r in found}) == len(found)


def test_pipeline_packs_what_is_left(spark, folder):
    ids = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert {1, 2, 3, 902} <= ids and not ids & {900, 901, 903, 904, 905}

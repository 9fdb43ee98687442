"""Document quality with site and section priors, by hierarchical empirical Bayes.

A classifier over surface measures of the text gives each document's evidence. Sites
and their sections have beta posteriors over the share of good documents: a section
is shrunk towards its site and a site towards the whole corpus, the more so the
fewer documents they have. How strongly is learned from how much the groups differ.
A document's posterior moves its own evidence by its section's odds against the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.text_blocks import text_bytes, blocks, split_words
from tallyfold.session import cut_lineage

#: Labelled texts per class that the classifier is fitted on, on average.
SAMPLE_TEXTS = 2000
#: Weight of a section's odds against a document's own evidence.
PRIOR_WEIGHT = 0.5
#: Fewest and most documents that a prior counts as.
LEAST_PRIOR, MOST_PRIOR = 1.0, 1000.0


def measures(column: pa.Array) -> np.ndarray:
    """Surface measures of each text: length, word sizes, repetition, and shares of kinds of characters."""
    data, bounds = text_bytes(column)
    found = split_words(column)
    n, words = len(column), np.diff(found.bounds)
    texts = np.repeat(np.arange(n), words)
    kinds = np.zeros((256, 5))
    kinds[48:58, 0] = kinds[65:91, 1] = kinds[10, 2] = 1
    kinds[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], 3] = 1
    kinds[[44, 46], 4] = 1
    size = np.maximum(np.diff(bounds), 1)
    shares = [np.diff(np.append(0, np.cumsum(kinds[data, k]))[bounds]) / size for k in range(kinds.shape[1])]
    length = np.asarray(pa.compute.binary_length(found.words)).astype(float)[found.codes] if len(texts) else np.zeros(0)
    pairs, times = np.unique(texts * max(len(found.words), 1) + found.codes, return_counts=True)
    owner = pairs // max(len(found.words), 1)
    most = np.zeros(n)
    np.maximum.at(most, owner, times)
    some = np.maximum(words, 1)
    mean = np.bincount(texts, length, n) / some
    spread = np.sqrt(np.maximum(np.bincount(texts, length**2, n) / some - mean**2, 0))
    return np.stack([np.log1p(words), mean, spread, np.bincount(owner, minlength=n) / some / np.log1p(some),
                     most / some, *shares], 1)


def _fit(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, deviation and weights (the last is the bias) of a logistic regression by Newton's method."""
    mean, deviation = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([(x - mean) / deviation, np.ones(len(x))])
    z = np.column_stack([z[:, :-1], z[:, :-1] ** 2, z[:, -1]])
    weights = np.zeros(z.shape[1])
    ridge = np.eye(len(weights)) * 1.0
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        weights -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (p - good) + ridge @ weights)
    return mean, deviation, weights


def evidence(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Classifier probability ``evidence`` that each row of ``docs`` (doc_id, text, site, section) is good.

    ``labels`` (doc_id, quality) hold 0 or 1; others are left out. Without both
    classes the evidence is their share, or one half without labels.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int"))
    sizes = {row[0]: row[1] for row in labels.groupBy("quality").count().collect()}
    model = None
    if len(sizes) == 2:
        share = F.when(F.col("quality") == 1, sample_texts / sizes[1]).otherwise(sample_texts / sizes[0])
        drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
        rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id").toArrow()
        if len(rows):
            model = _fit(measures(rows.column("text").combine_chunks()), rows.column("quality").to_numpy())
    flat = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            if model is None:
                p = np.full(len(block), flat)
            else:
                mean, deviation, weights = model
                z = np.clip((measures(block.column("text")) - mean) / deviation, -10, 10)
                odds = np.column_stack([z, z**2]) @ weights[:-1] + weights[-1]
                p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in ("doc_id", "site", "section")), pa.array(p)],
                                             ["doc_id", "site", "section", "evidence"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text", "cast(site as string) site",
                           "cast(section as string) section").mapInArrow(
        run, "doc_id long, site string, section string, evidence double")


def _strength(groups: DataFrame, mean: str) -> float:
    """Documents that a group's prior counts as, from how much the groups' means differ (method of moments)."""
    n, within, between = groups.agg(
        F.avg("n"), F.avg(F.col(mean) * (1 - F.col(mean))), F.avg((F.col("good") / F.col("n") - F.col(mean)) ** 2)).first()
    if not n or between is None:
        return LEAST_PRIOR
    return float(np.clip((within - between) / max(between - within / n, 1e-6), LEAST_PRIOR, MOST_PRIOR))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Posterior probability that each row of ``docs`` (doc_id, text, site, section) is good.

    Returns doc_id, evidence (the text's own), site_score and section_score (shrunk
    shares of good documents) and score. Null texts are empty; null sites and
    sections are groups of their own; every row is kept.
    """
    rows = cut_lineage(evidence(docs, labels).fillna("", ["site", "section"]))
    sections = rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = sites.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 0.5 if overall is None else min(max(overall, 1e-6), 1 - 1e-6)
    sites = sites.withColumn("prior", F.lit(overall))
    k = _strength(sites, "prior")
    sites = sites.select("site", ((F.col("good") + k * overall) / (F.col("n") + k)).alias("site_score"))
    sections = sections.join(sites, "site")
    k = _strength(sections, "site_score")
    sections = sections.select("site", "section", "site_score",
                               ((F.col("good") + k * F.col("site_score")) / (F.col("n") + k)).alias("section_score"))

    def odds(share: F.Column) -> F.Column:
        share = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(share / (1 - share))

    moved = odds(F.col("evidence")) + PRIOR_WEIGHT * (odds(F.col("section_score")) - odds(F.lit(overall)))
    return rows.join(sections, ["site", "section"]).select(
        "doc_id", "evidence", "site_score", "section_score", (1 / (1 + F.exp(-moved))).alias("score"))

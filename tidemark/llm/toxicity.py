"""Toxicity of whole texts by a linear classifier on character n-grams.

A text is the set of its hashed character n-grams.  Each feature is scaled by
its naive Bayes log-count ratio (how much likelier it is in toxic texts), and
a regularised logistic regression on the scaled features gives the score.
N-grams let stems count whatever their endings are.

The classifier is fitted on at most ``SAMPLE_PER_CLASS`` labelled rows of each
class, the ones with the least hash of their ids, so a rerun draws the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.characters import Characters, blocks
from tidemark.sources.tables import load_table

SIZES = (4, 5, 6)
BITS = 20
SAMPLE_PER_CLASS = 8192
#: A feature counts if it is in this many sample texts and its log-count ratio is this far from 0.
LEAST_TEXTS, LEAST_RATIO = 4, 1.0


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text; each n-gram of a text counts once."""
        block, total = Characters(texts), np.full(len(texts), self.bias)
        for size in SIZES:
            rows, ids = block.ngrams(size, BITS)
            used = self.weights[ids] != 0
            pairs = np.unique((rows[used] << BITS) | ids[used])
            total += np.bincount(pairs >> BITS, self.weights[pairs & ((1 << BITS) - 1)], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _features(texts: list[str]) -> list[np.ndarray]:
    block = Characters(texts)
    pairs = np.unique(np.concatenate([(rows << BITS) | ids for rows, ids in (block.ngrams(size, BITS) for size in SIZES)]))
    return np.split(pairs & ((1 << BITS) - 1), np.searchsorted(pairs >> BITS, np.arange(1, len(texts))))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per feature and class, summed over a task's rows."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for first, texts in blocks(batch.column("text")):
            for row, own in enumerate(_features(texts)):
                counts[toxic[first + row], own] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["feature", "clean", "toxic"])


def _chosen_features(chosen: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BITS, -1, np.int32)
        place[chosen] = np.arange(len(chosen), dtype=np.int32)
        for batch in batches:
            own = [place[f][place[f] >= 0] for _, texts in blocks(batch.column("text")) for f in _features(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.list_(pa.int32()))], ["toxic", "features"])

    return task


def _logistic_regression(rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, labels: np.ndarray, rounds: int = 200, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights on scaled 0/1 features, by accelerated gradient descent on the mean loss."""
    values, weights, bias = scale[columns], np.zeros(len(scale)), 0.0
    norm = np.bincount(rows, values * values, minlength=len(labels)).max(initial=0) + 1
    step, last, last_bias = 4 / (norm + 4 * penalty), weights, bias
    for turn in range(1, rounds + 1):
        ahead, ahead_bias = weights + (turn - 1) / (turn + 2) * (weights - last), bias + (turn - 1) / (turn + 2) * (bias - last_bias)
        margin = np.bincount(rows, values * ahead[columns], minlength=len(labels)) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        gradient = np.bincount(columns, values * error[rows], minlength=len(scale)) / len(labels) + penalty * ahead
        last, last_bias = weights, bias
        # the loss is averaged over texts, so the largest text bounds the step
        weights, bias = ahead - step * gradient, ahead_bias - step * error.mean()
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic; other labels than 0 and 1 are left out) and the ``text`` of ``docs``.

    Without rows of both classes the model gives every text the share of
    toxic rows, or 0 without any row.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    draws = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class) for label in (0, 1)]
    # at most twice ``sample_per_class`` ids, so this side is always small enough to broadcast
    sample = docs.select("doc_id", "text").join(F.broadcast(draws[0].union(draws[1])), "doc_id").select("toxic", "text")
    counts = sample.mapInArrow(_class_counts, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    table = counts.where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS).orderBy("feature").toPandas()
    clean, toxic = table["clean"].to_numpy(float) + 1, table["toxic"].to_numpy(float) + 1
    ratio = np.log(toxic / toxic.sum()) - np.log(clean / clean.sum()) if len(table) else np.empty(0)
    far = np.abs(ratio) >= LEAST_RATIO
    chosen, ratio = table["feature"].to_numpy(np.int64)[far], ratio[far]
    rows = sample.mapInArrow(_chosen_features(chosen), "toxic int, features array<int>").toPandas()
    truth, weights = rows["toxic"].to_numpy(float), np.zeros(1 << BITS)
    if len(set(truth)) < 2:
        share = truth.mean() if len(truth) else 0.0
        return ToxicityModel(weights, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    lengths = [len(f) for f in rows["features"]]
    columns = np.concatenate([np.asarray(f, np.int64) for f in rows["features"]])
    found, bias = _logistic_regression(np.repeat(np.arange(len(rows)), lengths), columns, ratio, truth)
    weights[chosen] = found * ratio
    return ToxicityModel(weights, float(bias))


def _score_rows(model):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.scores(texts) for _, texts in blocks(batch.column("text"))]
            yield batch.append_column("toxicity", pa.array(np.concatenate(scores) if scores else np.empty(0), pa.float64()))

    return task


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``toxicity`` (0 to 1) of its ``text``; NULL and empty texts are scored as texts without features."""
    docs = docs.drop("toxicity")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])
    return docs.mapInArrow(_score_rows(sent), schema)


def held_out(doc_id: str = "doc_id"):
    """One row in five, by a checksum of its id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that aren't held out."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, load_table(spark, tables_dir, "labels").where(~held_out()))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))

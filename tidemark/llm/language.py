"""Language of whole texts by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  Document
frequencies are counted over all training texts.  The weights are fitted with
the follow-the-regularised-leader rule, whose L1 part keeps them sparse and
whose L2 part keeps them small, on at most ``SAMPLE_PER_LANGUAGE`` different texts of each
language.  A part of that sample is left out of the fit and sets the
temperature that turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.characters import Characters, blocks
from tidemark.sources.tables import load_table

SIZES = (1, 2, 3)
BITS = 13
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
L1, L2, RATE, EPOCHS = 0.02, 0.1, 0.5, 4


def _term_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of every feature in each text, and whether the text has a letter."""
    block = Characters(texts)
    counts = np.zeros(len(texts) << BITS)
    for size in SIZES:
        rows, ids = block.ngrams(size, BITS)
        counts += np.bincount((rows << BITS) | ids, minlength=len(counts))
    return counts.reshape(len(texts), -1), block.has_letter


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per feature summed over a task's rows; the last feature number stands for the number of texts."""
    found = np.zeros((1 << BITS) + 1, np.int64)
    for batch in batches:
        for _, texts in blocks(batch.column("text")):
            counts, _ = _term_counts(texts)
            found[:-1] += np.count_nonzero(counts, axis=0)
            found[-1] += len(texts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["feature", "texts"])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts, has_letter = _term_counts(texts)
        values = np.log1p(counts) * self.idf
        return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-12), has_letter

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language and its probability; ``und`` and 0 for a text without letters."""
        values, has_letter = self.vectors(texts)
        known = has_letter & bool(self.languages)
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        likely = _softmax(values @ self.weights / self.temperature)
        best = likely.argmax(axis=1)
        return np.where(known, np.array(self.languages, object)[best], UNKNOWN), np.where(known, likely.max(axis=1), 0.0)


def _softmax(margins: np.ndarray) -> np.ndarray:
    powers = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _follow_the_leader(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> np.ndarray:
    """Weights per feature and class after ``EPOCHS`` passes over sparse vectors."""
    drift, squares = np.zeros((1 << BITS, classes)), np.zeros((1 << BITS, classes))

    def weights(own) -> np.ndarray:
        shrunk = np.sign(drift[own]) * np.maximum(np.abs(drift[own]) - L1, 0)
        return -shrunk / (L2 + (1 + np.sqrt(squares[own])) / RATE)

    order = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for row in order.permutation(len(labels)):
            own, values = vectors[row]
            now = weights(own)
            error = _softmax(values @ now)
            error[labels[row]] -= 1
            gradient = values[:, None] * error
            grown = squares[own] + gradient * gradient
            drift[own] += gradient - (np.sqrt(grown) - np.sqrt(squares[own])) / RATE * now
            squares[own] = grown
    return weights(slice(None))


def _temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The temperature of least log loss, searched on a logarithmic grid."""
    grid = np.geomspace(0.05, 5, 60)
    losses = [-np.log(_softmax(margins / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def _sample_vectors(idf: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel([], idf, np.empty(0))
        for batch in batches:
            own, values = [], []
            for _, texts in blocks(batch.column("text")):
                for vector in model.vectors(texts)[0]:
                    own.append(np.flatnonzero(vector).astype(np.int32))
                    values.append(vector[own[-1]].astype(np.float32))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(own, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], ["lang", "features", "shares"])

    return task


def fit_language(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on the ``text`` and ``lang`` of ``docs``; rows without either, and languages of no row, are not learnt."""
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    counted = known.select("text").mapInArrow(_document_frequencies, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))
    frequencies = np.zeros((1 << BITS) + 1)
    for feature, texts in counted.collect():
        frequencies[feature] = texts
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    draw = F.xxhash64("text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    # ids and draws first, so that only the chosen texts are turned into vectors
    drawn = known.select("lang", draw.alias("draw")).distinct().withColumn("place", place).where(F.col("place") <= sample_per_language)
    sample = known.withColumn("draw", draw).join(F.broadcast(drawn.select("lang", "draw")), ["lang", "draw"]).dropDuplicates(["lang", "draw"]).select("lang", "text")
    rows = sample.mapInArrow(_sample_vectors(idf), "lang string, features array<int>, shares array<float>").toPandas()
    languages = sorted(set(rows["lang"]))
    if not languages:
        return LanguageModel([], idf, np.zeros((1 << BITS, 0)))
    rows = rows.iloc[np.lexsort(([np.sum(f) for f in rows["shares"]], rows["lang"]))]
    labels = np.searchsorted(np.array(languages, object), rows["lang"].to_numpy(object))
    vectors = [(np.asarray(f, np.int64), np.asarray(s, float)) for f, s in zip(rows["features"], rows["shares"])]
    aside = np.arange(len(labels)) % 5 == 4
    weights = _follow_the_leader([v for v, out in zip(vectors, aside) if not out], labels[~aside], len(languages))
    model = LanguageModel(languages, idf, weights)
    if aside.any():
        margins = np.array([values @ weights[own] for (own, values), out in zip(vectors, aside) if out])
        model.temperature = _temperature(margins, labels[aside])
    return model


def _language_rows(model):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, texts in blocks(batch.column("text")):
                best, likely = model.value.predict(texts)
                names.extend(best)
                scores.extend(likely)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "lang_score"])

    return task


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` of its ``text``."""
    docs = docs.drop("lang_pred", "lang_score")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return docs.mapInArrow(_language_rows(sent), schema)


def held_out(doc_id: str = "doc_id"):
    """One row in four, by a checksum of its id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def run_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those that aren't held out."""
    docs = load_table(spark, tables_dir, "documents")
    model = fit_language(docs.where(~held_out()))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))

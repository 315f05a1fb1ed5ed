"""Pseudo-log-likelihood of whole texts under a masked window network.

Each word in turn is hidden and predicted from two words on either side.  The
network predicts the word's class: the most frequent words have a class of
their own, all others share classes by hash, and within a class a word counts
by its frequency in the corpus.  The sum of these conditional log-probabilities
scores a text.

Word counts cover all texts.  So does training: every task takes the same
starting weights through its own rows, and Spark averages the results by the
number of words seen.  After ``ROUNDS`` such rounds the weights are final.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import Words, slices
from tidemark.sources.tables import load_table

WORD_BITS = 18
CLASSES, FREQUENT, WIDTH = 128, 64, 16
OFFSETS = (-2, -1, 1, 2)
#: Each round predicts every ``ROUNDS``-th word, starting one word later each time, so all words are training examples.
ROUNDS = 2
BATCH, RATE = 1024, 0.1


@dataclass
class WindowModel:
    """Class and frequency within it of each hashed word, and the network's weights."""

    classes: np.ndarray
    within: np.ndarray
    around: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @staticmethod
    def fresh(counts: np.ndarray) -> WindowModel:
        counts = counts + 0.5
        classes = FREQUENT + np.arange(len(counts)) % (CLASSES - FREQUENT)
        classes[np.argsort(-counts, kind="stable")[:FREQUENT]] = np.arange(FREQUENT)
        of_class = np.bincount(classes, counts, minlength=CLASSES)
        random = np.random.default_rng(3)
        around = random.normal(0, 0.1, (len(OFFSETS), CLASSES + 1, WIDTH)).astype(np.float32)
        out = random.normal(0, 0.1, (WIDTH, CLASSES)).astype(np.float32)
        return WindowModel(classes, np.log(counts / of_class[classes]), around, out, np.log(of_class / of_class.sum()).astype(np.float32))

    def weights(self) -> np.ndarray:
        return np.concatenate([self.around.ravel(), self.out.ravel(), self.bias])

    def with_weights(self, flat: np.ndarray) -> WindowModel:
        parts = np.split(flat.astype(np.float32), np.cumsum([self.around.size, self.out.size]))
        return WindowModel(self.classes, self.within, parts[0].reshape(self.around.shape), parts[1].reshape(self.out.shape), parts[2])

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashed word, class, and classes around it (``CLASSES`` beyond a text's ends) for every word."""
        ids = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        own, near = self.classes[ids], np.full((len(OFFSETS), len(ids)), CLASSES)
        text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
        for place, offset in enumerate(OFFSETS):
            here, there = (slice(-offset, None), slice(None, offset)) if offset < 0 else (slice(None, -offset), slice(offset, None))
            near[place, here] = np.where(text[here] == text[there], own[there], CLASSES)
        return ids, own, near

    def hidden(self, near: np.ndarray) -> np.ndarray:
        return np.tanh(sum(table[row] for table, row in zip(self.around, near)))

    def likely(self, hidden: np.ndarray) -> np.ndarray:
        """Probability of each class."""
        margins = hidden @ self.out + self.bias
        np.exp(margins - margins.max(axis=1, keepdims=True), out=margins)
        margins /= margins.sum(axis=1, keepdims=True)
        return margins

    def log_probabilities(self, words: Words) -> np.ndarray:
        """Conditional log-probability of every word given both sides."""
        ids, own, near = self.windows(words)
        found = np.empty(len(ids))
        for start in range(0, len(ids), 8192):
            part = slice(start, start + 8192)
            likely = self.likely(self.hidden(near[:, part]))
            found[part] = np.log(likely[np.arange(len(likely)), own[part]] + 1e-12)
        return found + self.within[ids]

    def learn(self, own: np.ndarray, near: np.ndarray, squares: list[np.ndarray]) -> None:
        """One step of adaptive gradient descent on a batch."""
        hidden = self.hidden(near)
        error = self.likely(hidden)
        error[np.arange(len(own)), own] -= 1
        error /= len(own)
        back = (error @ self.out.T) * (1 - hidden * hidden)
        around = np.zeros_like(self.around)
        for table, row in zip(around, near):
            np.add.at(table, row, back)
        for value, gradient, square in zip((self.around, self.out, self.bias), (around, hidden.T @ error, error.sum(axis=0)), squares):
            square += gradient * gradient
            value -= RATE * gradient / (np.sqrt(square) + 1e-6)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << WORD_BITS, np.int64)
    for batch in batches:
        for words in slices(batch.column("text"), fold_case=True):
            counts += np.bincount((words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["word", "times"])


def _trained_weights(sent, turn: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = sent.value.with_weights(sent.value.weights().copy()), 0
        squares = [np.full_like(value, 1e-4) for value in (model.around, model.out, model.bias)]
        for batch in batches:
            for words in slices(batch.column("text"), fold_case=True):
                _, own, near = model.windows(words)
                chosen = np.arange(turn, len(own), ROUNDS)
                for start in range(0, len(chosen), BATCH):
                    part = chosen[start : start + BATCH]
                    model.learn(own[part], near[:, part], squares)
                seen += len(chosen)
        flat = model.weights().astype(np.float64) * seen
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat) + 1)), pa.array(np.append(flat, float(seen)))], ["place", "value"])

    return task


def fit_window_model(docs: DataFrame, text_col: str = "text") -> WindowModel:
    """Count the words of all texts and train the network on them."""
    spark, texts = docs.sparkSession, docs.select(F.col(f"`{text_col}`").alias("text")).where("text is not null")
    counts = np.zeros(1 << WORD_BITS)
    for word, times in texts.mapInArrow(_word_counts, "word long, times long").groupBy("word").agg(F.sum("times")).collect():
        counts[word] = times
    model = WindowModel.fresh(counts)
    for turn in range(ROUNDS):
        trained = texts.mapInArrow(_trained_weights(spark.sparkContext.broadcast(model), turn), "place long, value double")
        total = trained.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()["value"].to_numpy()
        if len(total) and total[-1]:
            model = model.with_weights(total[:-1] / total[-1])
    return model


def _score_rows(sent):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch.column("text"), fold_case=True):
                sums = np.concatenate([[0], np.cumsum(sent.value.log_probabilities(words))])
                totals = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(words.rows.start, len(words)), pa.array(np.diff(words.bounds).astype(np.int64)), pa.array(totals)], ["doc", "n_words", "log_likelihood"]
                )

    return task


def score_likelihood(docs: DataFrame, model: WindowModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` per word.

    A text without words has the likelihood 0 and no mean.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    scored = texts.mapInArrow(_score_rows(sent), "doc long, n_words long, log_likelihood double")
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.withColumn("mean_log_likelihood", mean).withColumnRenamed("doc", id_col)


def run_text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a network trained on all of them."""
    docs = load_table(spark, tables_dir, "documents")
    return score_likelihood(docs, fit_window_model(docs))

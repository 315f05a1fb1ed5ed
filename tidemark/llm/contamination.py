"""Training texts that hold passages of a benchmark, also edited ones.

Words are compared without case and punctuation.  Every run of ``SEED_WORDS``
words of a test item is a seed, so an edited copy is found if any such run of it is
unchanged.  One pass joins texts and items on the seeds and aligns each item
with the text around them (Smith and Waterman), which tolerates changed, added
and missing words.  Ordinary phrases are seeds too; where the text around one has
too few of the item's words for the least score, no alignment is needed.

The items are read in blocks of about ``BLOCK_WORDS`` words.  Only such a block
is sent to the tasks; a larger benchmark takes more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import slices
from tidemark.sources.tables import load_table

SEED_WORDS = 4
BLOCK_WORDS = 1_000_000
LEAST_SCORE = 0.5
#: Alignment scores of an equal word, a changed word and an added or missing word.
EQUAL, CHANGED, GAP = 2.0, -1.0, 1.0


def plain_text(text: Column) -> Column:
    """Lower-case text without punctuation and signs."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\s]++", ""))


@dataclass
class ItemBlock:
    """Test items as word hashes, with their seeds in order of the seeds' hashes."""

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    filter: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, words: list[np.ndarray], seeds: np.ndarray, items: np.ndarray, places: np.ndarray) -> ItemBlock:
        order = np.argsort(seeds, kind="stable")
        seen = np.zeros(1 << 22, bool)
        seen[seeds >> np.uint64(42)] = True
        return ItemBlock(ids, words, seeds[order], items[order], places[order], seen)

    def hits(self, runs: np.ndarray) -> np.ndarray:
        """Positions of the runs that are seeds."""
        maybe = np.flatnonzero(self.filter[runs >> np.uint64(42)])
        if not len(maybe):
            return maybe
        at = np.minimum(np.searchsorted(self.seeds, runs[maybe]), len(self.seeds) - 1)
        return maybe[self.seeds[at] == runs[maybe]]


def _read_block(rows: list) -> ItemBlock | None:
    ids, words, seeds, items, places = [], [], [], [], []
    for part in slices(pa.array([row["text"] for row in rows], pa.string())):
        runs, bounds = part.windows(SEED_WORDS)
        for row in range(len(part)):
            own = runs[bounds[row] : bounds[row + 1]]
            if len(own):
                seeds.append(own)
                items.append(np.full(len(own), len(ids)))
                places.append(np.arange(len(own)))
                ids.append(rows[part.rows.start + row]["item_id"])
                words.append(part.hashes[part.bounds[row] : part.bounds[row + 1]].copy())
    return ItemBlock.of(np.array(ids), words, *map(np.concatenate, (seeds, items, places))) if ids else None


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment: its share of a full match of ``item``, and the word of ``text`` after it."""
    steps = GAP * np.arange(len(text) + 1)
    above, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        row = np.zeros(len(text) + 1)
        row[1:] = np.maximum(np.maximum(above[:-1] + np.where(text == word, EQUAL, CHANGED), above[1:] - GAP), 0)
        # a gap in the item runs along the row
        above = np.maximum.accumulate(row + steps) - steps
        if above.max() > best:
            best, end = float(above.max()), int(above.argmax())
    return best / (EQUAL * len(item)), end


def _best_alignments(block: ItemBlock, text: np.ndarray, at: np.ndarray, seeds: np.ndarray, least_score: float) -> Iterator[tuple[int, float, int]]:
    """Item number, score and end of the best place of each item that has a seed in one text and can reach ``least_score``."""
    low, high = np.searchsorted(block.seeds, seeds), np.searchsorted(block.seeds, seeds, side="right")
    spread = np.repeat(np.arange(len(at)), high - low)
    entry = np.arange(len(spread)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[spread]
    items, begins = block.items[entry], at[spread] - block.places[entry]
    for item in np.unique(items):
        words, starts = block.words[item], np.unique(begins[items == item])
        # more added words than this cost too much for the least score
        margin, best = int(EQUAL * len(words) * (1 - least_score) / GAP) + 1, (0.0, 0)
        for near in np.split(starts, np.flatnonzero(np.diff(starts) > margin) + 1):
            first = max(0, int(near[0]) - margin)
            around = text[first : int(near[-1]) + len(words) + margin]
            if np.isin(words, around).sum() >= least_score * len(words):
                score, end = align(words, around)
                best = max(best, (score, first + end))
        yield int(item), *best


def _matches(block, least_score: float):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in slices(batch.column("text")):
                runs, bounds = words.windows(SEED_WORDS)
                at = block.value.hits(runs)
                rows = np.searchsorted(bounds, at, side="right") - 1
                for row in np.unique(rows):
                    own = at[rows == row]
                    text = words.hashes[words.bounds[row] : words.bounds[row + 1]]
                    for item, score, end in _best_alignments(block.value, text, own - bounds[row], runs[own], least_score):
                        if score >= least_score:
                            found.append((words.rows.start + int(row), block.value.ids[item], score, end))
            rows, items, scores, ends = zip(*found) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(scores, pa.float64()), pa.array(ends, pa.int64())],
                ["doc", "item_id", "score", "end_word"],
            )

    return task


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """Pairs of a row of ``docs`` and a test item (``item_id``, ``text``) that it holds.

    ``score`` is the alignment's share of a word-for-word copy of the item, and
    ``end_word`` the number of the text's words up to its end.  Items of fewer
    than ``SEED_WORDS`` words say too little to be looked for; NULL and empty
    texts hold nothing.  A repeated item counts once, repeated rows of ``docs``
    are all reported.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), plain_text(F.col(f"`{text_col}`")).alias("text")).where("text is not null")
    wanted = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), plain_text(F.col("text")).alias("text")).distinct()
    words = wanted.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = -(-words // BLOCK_WORDS)
    found = []
    for number in range(blocks):
        block = _read_block(wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect())
        if block is None:
            continue
        sent = spark.sparkContext.broadcast(block)
        found.append(texts.mapInArrow(_matches(sent, least_score), "doc long, item_id long, score double, end_word long"))
    schema = "doc long, item_id long, score double, end_word long"
    return (reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)).withColumnRenamed("doc", id_col)


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the alignment's score."""
    return find_contamination(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))

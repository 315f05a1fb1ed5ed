"""Removal of passages that repeat across a corpus.

Every document is parsed, left to right, into factors copied from earlier
text and literals in between (a relative Lempel-Ziv parse whose reference is
all text that comes earlier).  A factor counts from ``size`` words on; a
phrase that starts in one factor and ends in the next is looked up by itself,
so no repeat is lost at a factor boundary.

The reference is indexed in two steps, neither of which moves all phrases:

1. Each phrase of ``size`` words is represented by the least hash among its
   short runs of ``ANCHOR_WORDS`` words.  Neighbouring phrases mostly share that anchor,
   so about one word in eight is indexed.  A phrase can only recur if its
   anchor does.
2. Only phrases with a recurring anchor are indexed whole, each under the
   smallest document id that holds it.

Both indexes are aggregated by hash with map-side combining and handed back
per document, so a passage found in a third of all documents is never
gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import Words, slices, window_hashes
from tidemark.sources.tables import load_table

PHRASE_WORDS = 20
ANCHOR_WORDS = 6


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    span, block = 1, values
    while span * 2 <= size:
        block = np.minimum(block[:-span], block[span:])
        span *= 2
    return np.minimum(block[: len(values) - size + 1], block[size - span : size - span + len(values) - size + 1])


def _phrases(words: Words, row: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Hash and anchor of each phrase of one text, and its short runs; None for a text without phrases."""
    own = words.hashes[words.bounds[row] : words.bounds[row + 1]]
    if len(own) < size:
        return None
    runs = window_hashes(own, min(ANCHOR_WORDS, size))
    return window_hashes(own, size), _sliding_min(runs, size - min(ANCHOR_WORDS, size) + 1), runs


def _anchor_rows(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for words in slices(batch.column("text")):
                of, anchors, often = [], [], []
                for row in range(len(words)):
                    if (found := _phrases(words, row, size)) is None:
                        continue
                    _, least, runs = found
                    own = np.unique(least)
                    # an anchor at two places of one text recurs by itself
                    chosen, times = np.unique(runs[np.isin(runs, own)], return_counts=True)
                    of.append(np.full(len(chosen), ids[words.rows.start + row]))
                    anchors.append(chosen)
                    often.append(times > 1)
                if of:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(anchors).view(np.int64)), pa.array(np.concatenate(of)), pa.array(np.concatenate(often).astype(np.int64))],
                        ["anchor", "id", "again"],
                    )

    return task


def _candidates(words: Words, row: int, size: int, single: np.ndarray | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Hashes of one text's phrases, and which of them have a recurring anchor."""
    if (found := _phrases(words, row, size)) is None:
        return None
    phrases, least, _ = found
    if single is None or not len(single):
        return phrases, np.ones(len(phrases), bool)
    return phrases, ~np.isin(least, single.view(np.uint64))


def _values(column: pa.Array, row: int) -> np.ndarray | None:
    value = column[row]
    return value.values.to_numpy(zero_copy_only=False) if value.is_valid else None


def _phrase_rows(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, single = batch.column("id").to_numpy(zero_copy_only=False), batch.column("single")
            for words in slices(batch.column("text")):
                of, phrases = [], []
                for row in range(len(words)):
                    at = words.rows.start + row
                    found = _candidates(words, row, size, _values(single, at)) if batch.column("id")[at].is_valid else None
                    if found is None or not found[1].any():
                        continue
                    own = np.unique(found[0][found[1]])
                    of.append(np.full(len(own), ids[at]))
                    phrases.append(own)
                if of:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(phrases).view(np.int64)), pa.array(np.concatenate(of))], ["phrase", "id"])

    return task


def _factors(phrases: np.ndarray, recurring: np.ndarray, first_here: np.ndarray | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy parse of one text: starts and ends (in words) of the stretches copied from earlier text."""
    copied = recurring.copy()
    if first_here is not None and len(first_here):
        copied &= ~np.isin(phrases, first_here.view(np.uint64))
    # a phrase that came before in this very text is a copy too
    places = np.flatnonzero(recurring)
    _, firsts = np.unique(phrases[places], return_index=True)
    later = np.ones(len(places), bool)
    later[firsts] = False
    copied[places[later]] = True
    at = np.flatnonzero(copied)
    if not len(at):
        return at, at
    breaks = np.flatnonzero(np.diff(at) > size)
    return at[np.concatenate([[0], breaks + 1])], at[np.concatenate([breaks, [len(at) - 1]])] + size


def _cut_rows(size: int, with_text: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            single, first = batch.column("single"), batch.column("first")
            for words in slices(batch.column("text")):
                totals, removed, digests, kept_texts, spans = [], [], [], [], []
                for row in range(len(words)):
                    at = words.rows.start + row
                    low, high = words.bounds[row], words.bounds[row + 1]
                    keep = np.ones(high - low, bool)
                    found = _candidates(words, row, size, _values(single, at)) if batch.column("id")[at].is_valid else None
                    starts = ends = np.empty(0, np.int64)
                    if found is not None and found[1].any():
                        starts, ends = _factors(*found, _values(first, at), size)
                        for start, end in zip(starts, ends):
                            keep[start:end] = False
                    totals.append(len(keep))
                    removed.append(len(keep) - int(keep.sum()))
                    spans.append([{"start": int(s), "end": int(e)} for s, e in zip(starts, ends)])
                    text = words.data[words.offsets[row] : words.offsets[row + 1]].tobytes()
                    word_starts = words.starts[low:high] - words.offsets[row]
                    if removed[-1]:
                        pieces, kept = [], []
                        edges = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
                        for begin, end in edges.reshape(-1, 2):
                            stop = word_starts[end] if end < len(keep) else len(text)
                            pieces.append(text[word_starts[begin] : stop])
                            kept.append(b" ".join(pieces[-1].split()))
                        kept_text, joined = b"".join(pieces), b" ".join(kept)
                    else:
                        kept_text, joined = text, b" ".join(text.split())
                    digests.append(hashlib.sha256(joined).hexdigest())
                    kept_texts.append(kept_text.decode() if batch.column("text")[at].is_valid else None)
                rows = batch.slice(words.rows.start, len(words))
                columns = [rows.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
                columns.append(pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))
                names = ["id", "n_words", "n_removed", "kept_sha256", "spans"]
                if with_text:
                    columns, names = [*columns, pa.array(kept_texts, pa.string()), rows.column("rest")], [*names, "kept_text", "rest"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return task


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = PHRASE_WORDS, with_text: bool = True) -> DataFrame:
    """Every row of ``docs`` with its repeated passages cut out.

    A word goes if a phrase of ``size`` words that covers it also starts
    earlier: in a row with a smaller id, or further up in the same text.
    Returns ``n_words``, ``n_removed``, the removed ``spans`` (word positions),
    ``kept_sha256`` (of the kept words joined by single spaces) and, with
    ``with_text``, all columns of ``docs``, the text being what is left.

    A NULL text stays NULL and has no words.  Rows without an id take no part
    and stay whole.  Rows that share an id count as one document: what only
    they have in common at any place is not a repeat.
    """
    rest = [c for c in docs.columns if c not in (id_col, text_col)]
    packed = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)]) if rest and with_text else F.lit(None).cast("int")
    # the shuffle of the texts by id is the same in both joins below, so Spark runs it once
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"), packed.alias("rest"))
    anchors = texts.select("id", "text").where("id is not null").mapInArrow(_anchor_rows(size), "anchor long, id long, again long")
    single = (
        anchors.groupBy("anchor").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.max("again").alias("again"))
        .where("n = 1 and again = 0").groupBy("id").agg(F.collect_list("anchor").alias("single"))
    )
    indexed = texts.join(single, "id", "left")
    phrases = indexed.mapInArrow(_phrase_rows(size), "phrase long, id long")
    first = phrases.groupBy("phrase").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("phrase").alias("first"))
    schema = "id long, n_words long, n_removed long, kept_sha256 string, spans array<struct<start: long, end: long>>"
    if with_text:
        schema += f", kept_text string, rest {texts.schema['rest'].dataType.simpleString()}"
    cut = indexed.join(first, "id", "left").mapInArrow(_cut_rows(size, with_text), schema)
    if not with_text:
        return cut.withColumnRenamed("id", id_col)
    given_columns = {c: F.col(f"rest.c{i}") for i, c in enumerate(rest)}
    given_columns |= {id_col: F.col("id").cast(docs.schema[id_col].dataType), text_col: F.col("kept_text")}
    added = [c for c in ("n_words", "n_removed", "kept_sha256", "spans") if c not in docs.columns]
    return cut.select(*[given_columns[c].alias(c) for c in docs.columns], *added)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of words, how many of them repeat earlier text, and a digest of what is left."""
    docs = load_table(spark, tables_dir, "documents")
    return cut_repeats(docs, with_text=False).select("doc_id", "n_words", "n_removed", "kept_sha256")

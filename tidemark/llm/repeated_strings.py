"""Removal of every byte that lies in a long string occurring more than once in a corpus.

A suffix array of the corpus would put equal strings side by side, but holds a
suffix for every byte.  Here only some positions get one.  A string of
``size`` bytes is represented by an anchor, the place in it with the least
hash of a few bytes; equal strings have equal anchors at equal places.
Neighbouring strings mostly share an anchor and together make up one part of
the text.

1. Parts are counted by the hash of their bytes, with map-side combining.  A
   part that is alone at its anchor is settled: it occurs more than once or not.
2. One copy of each other part goes where the parts with the same anchor are.
   Their suffixes from the anchor on, and those backwards from it, are sorted.
   What neighbours have in common tells which strings around the anchor are
   equal, for any number of parts at once.
3. The places found are handed back to the documents, which are cut.

An anchor in the midst of very many different parts is not gathered in one
task: its strings are dealt by their own hashes and counted where they meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.suffixes import Suffixes, prefix_hashes
from tidemark.llm.words import mix
from tidemark.session import run_folder
from tidemark.sources.tables import load_table

STRING_BYTES = 200
#: Different parts around one anchor that one task compares.
GATHERED_PARTS = 50_000
#: Parts that a task sorts at a time.
SORTED_PARTS = 20_000
#: Bytes of one text that are looked at together.
STRETCH_BYTES = 1 << 20

_HIGH = np.uint64(0xFFFFFFFF << 32)
_PART = "anchor long, part long, row long, n_bytes long, at long, back int, near int"
_FOUND = "anchor long, part long, back int, ahead int"


def _anchor_bytes(size: int) -> int:
    return max(1, size // 6)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbouring values."""
    reach = 1
    count = len(values) - size + 1
    while reach * 2 <= size:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[:count], values[size - reach : size - reach + count])


def _parts(text: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, part hash, and place of the anchor, with how far before it the part's first and last string start."""
    short = _anchor_bytes(size)
    for first in range(0, len(text) - size + 1, STRETCH_BYTES):
        data = text[first : first + STRETCH_BYTES + size - 1]
        sums, scales = prefix_hashes(data)
        hashes = mix((sums[short:] - sums[:-short]) * scales[: len(data) - short + 1])
        # the place in the low half lets the first of equal hashes win
        anchors = (_least(hashes & _HIGH | np.arange(len(hashes), dtype=np.uint64), size - short + 1) & ~_HIGH).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        lasts, at = np.append(starts[1:], len(anchors)) - 1, anchors[starts]
        parts = mix((sums[lasts + size] - sums[starts]) * scales[starts]) + (at - starts).astype(np.uint64)
        yield hashes[at].view(np.int64), parts.view(np.int64), at + first, (at - starts).astype(np.int32), (at - lasts).astype(np.int32)


def _bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint8) if value.is_valid and value.as_buffer().size else np.empty(0, np.uint8)


def _part_rows(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held, rows = [c.split()[0] for c in _PART.split(", ")], [], 0
        for batch in batches:
            for row, text in zip(batch.column("row").to_numpy(), batch.column("text")):
                for anchor, part, at, back, near in _parts(_bytes(text), size):
                    held.append((anchor, part, np.full(len(at), row), np.full(len(at), len(text.as_buffer())), at, back, near))
                    rows += len(at)
                if rows >= SORTED_PARTS:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*held)], names)
                    held, rows = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*held)], names)

    return task


def _copy_parts(size: int):
    """The bytes of the wanted parts of each text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wanted, text in zip(batch.column("wanted"), batch.column("text")):
                rows, data = pa.RecordBatch.from_struct_array(wanted.values), text.as_buffer()
                begins = rows.column("at").to_numpy() - rows.column("back").to_numpy()
                ends = rows.column("at").to_numpy() - rows.column("near").to_numpy() + size
                copies = pa.array([data[b:e].to_pybytes() for b, e in zip(begins.tolist(), ends.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in ("anchor", "part", "back", "near")], copies], ["anchor", "part", "back", "near", "bytes"])

    return task


def _classes(order: np.ndarray, shared: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix the number of its class: those that have the first ``depth`` bytes in common."""
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(shared < depth)
    return numbers


def _recurring(rows: pa.RecordBatch, size: int) -> np.ndarray:
    """Whether another part has the string that starts ``a`` bytes before the anchor too, for every part and ``a``."""
    anchors, back, near = (rows.column(c).to_numpy() for c in ("anchor", "back", "near"))
    held = rows.column("bytes").cast(pa.large_binary())
    offsets = np.frombuffer(held.buffers()[1], np.int64)[held.offset : held.offset + len(held) + 1]
    data = np.frombuffer(held.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    at = offsets[:-1] + back
    onward = Suffixes(data, at, offsets[1:], anchors).sort()
    backward = Suffixes(data[::-1], len(data) - at, len(data) - offsets[:-1], anchors).sort()
    found = np.zeros((len(rows), int(back.max()) + 1), bool)
    for before in range(int(near.min()), found.shape[1]):
        own = np.flatnonzero((near <= before) & (before <= back))
        strings = _classes(*backward, before)[own] * (len(rows) + 1) + _classes(*onward, size - before)[own]
        _, same, parts = np.unique(strings, return_inverse=True, return_counts=True)
        found[own, before] = parts[same] > 1
    return found


def _compare_parts(size: int):
    """Recurring stretches around each anchor; rows come sorted by anchor and part."""

    def compared(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = np.pad(_recurring(rows, size), ((0, 0), (1, 1))).astype(np.int8)
        part, opens = np.nonzero(np.diff(found, axis=1) > 0)
        closes = np.nonzero(np.diff(found, axis=1) < 0)[1] - 1
        columns = [rows.column("anchor").take(pa.array(part)), rows.column("part").take(pa.array(part)), pa.array(closes.astype(np.int32)), pa.array((size - opens).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "part", "back", "ahead"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = None, None
        for batch in filter(len, batches):
            # equal rows of the input hand in the same part more than once
            keys = np.stack([batch.column("anchor").to_numpy(), batch.column("part").to_numpy()])
            new = np.any(np.diff(keys, axis=1, prepend=keys[:, :1] if last is None else last) != 0, axis=0)
            new[0] |= last is None
            last = keys[:, -1:]
            batch = batch.filter(pa.array(new))
            held = batch if held is None else pa.concat_batches([held, batch])
            if len(held) >= SORTED_PARTS:
                anchors = held.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield compared(held.slice(0, whole))
                    held = held.slice(whole)
        if held is not None and len(held):
            yield compared(held)

    return task


def _string_rows(size: int):
    """Every string of a part with its own hash."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            back, near = batch.column("back").to_numpy(), batch.column("near").to_numpy()
            strings = []
            for value in batch.column("bytes"):
                sums, scales = prefix_hashes(_bytes(value))
                strings.append(mix((sums[size:] - sums[:-size]) * scales[: len(sums) - size]))
            part = pa.array(np.repeat(np.arange(len(batch)), back - near + 1))
            before = np.concatenate([np.arange(b, n - 1, -1) for b, n in zip(back, near)]).astype(np.int32)
            columns = [batch.column(c).take(part) for c in ("anchor", "part")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before), pa.array(np.concatenate(strings).view(np.int64))], ["anchor", "part", "back", "string"])

    return task


def _cut_rows(with_text: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, removed, digests, texts = [], [], [], []
            for places, text in zip(batch.column("places"), batch.column("text")):
                data, cut = text.as_buffer().to_pybytes() if text.is_valid else b"", []
                for place in sorted(places.as_py() or [], key=lambda place: place["start"]):
                    if cut and place["start"] <= cut[-1]["end"]:
                        cut[-1]["end"] = max(cut[-1]["end"], place["end"])
                    else:
                        cut.append(place)
                edges = [0, *[edge for span in cut for edge in (span["start"], span["end"])], len(data)]
                kept = b"".join(data[begin:end] for begin, end in zip(edges[::2], edges[1::2]))
                spans.append(cut)
                removed.append(len(data) - len(kept))
                digests.append(hashlib.sha256(kept).hexdigest())
                texts.append(kept.decode(errors="ignore") if text.is_valid else None)
            columns = [batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            columns.append(pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))
            if with_text:
                columns.append(pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("rest"), *columns], ["rest", "n_bytes", "n_removed", "kept_sha256", "spans", "text"][: len(columns) + 1])

    return task


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def cut_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = STRING_BYTES, with_text: bool = True, gathered_parts: int = GATHERED_PARTS
) -> DataFrame:
    """Every row of ``docs`` with ``n_bytes``, ``n_removed``, ``kept_sha256`` and ``spans`` of its text.

    A byte of the UTF-8 text goes if a string of ``size`` bytes that covers it
    also starts anywhere else, in any text or at another place of the same
    one; every copy goes, the first one too.  ``spans`` are the removed
    stretches (byte positions), ``kept_sha256`` is the digest of the bytes
    left, and ``text_col`` holds what is left, without characters that were
    cut in two.  ``with_text=False`` leaves that column out.

    A NULL text has no bytes and stays NULL.  Equal rows are texts of their
    own, so each repeats the others; ids may be NULL.  The new columns take
    the place of any of the same name.  An empty table gives an empty result.
    """
    folder, added = run_folder(docs.sparkSession, "strings"), ["n_bytes", "n_removed", "kept_sha256", "spans"]
    rest = {c: f"rest.c{i}" for i, c in enumerate(docs.columns) if c not in (text_col, *added)}
    packed = F.struct(*[F.col(f"`{c}`").alias(at[5:]) for c, at in rest.items()], F.lit(0).alias("none"))
    texts = docs.select(F.col(f"`{text_col}`").cast("binary").alias("text"), packed.alias("rest"), F.xxhash64(f"`{id_col}`", f"`{text_col}`").alias("row"))
    # hash and length tell texts apart; rows that are equal in both id and text share what is found
    texts = texts.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    parts = texts.where(F.col("n_bytes") >= size).select("row", "text").mapInArrow(_part_rows(size), _PART)

    counted = parts.groupBy("anchor", "part").agg(F.count("*").alias("often"), *[F.first(c).alias(c) for c in ("row", "n_bytes", "at", "back", "near")])
    # both are read back with a known size, on which Spark bases its choice of joins
    counted = _stored(counted, f"{folder}/parts")
    around = _stored(counted.groupBy("anchor").agg(F.count("*").alias("around")).where("around > 1"), f"{folder}/anchors")
    repeated = counted.where("often > 1").select("anchor", "part", "back", (F.lit(size) - F.col("near")).alias("ahead"))
    shared = counted.join(around, "anchor")

    def copies(wanted: DataFrame) -> DataFrame:
        of_row = wanted.groupBy("row", "n_bytes").agg(F.collect_list(F.struct("anchor", "part", "at", "back", "near")).alias("wanted"))
        # all columns stay, so that the texts are shuffled once for this join and the last one
        return texts.join(of_row, ["row", "n_bytes"]).mapInArrow(_copy_parts(size), "anchor long, part long, back int, near int, bytes binary")

    gathered = copies(shared.where(F.col("around") <= gathered_parts)).repartition("anchor").sortWithinPartitions("anchor", "part")
    compared = gathered.mapInArrow(_compare_parts(size), _FOUND)
    dealt = copies(shared.where(F.col("around") > gathered_parts)).mapInArrow(_string_rows(size), "anchor long, part long, back int, string long")
    again = dealt.groupBy("anchor", "string").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    met = dealt.join(again.select("anchor", "string"), ["anchor", "string"]).select("anchor", "part", "back", (F.lit(size) - F.col("back")).alias("ahead"))

    found = repeated.unionByName(compared).unionByName(met)
    places = parts.select("anchor", "part", "row", "n_bytes", "at").join(found, ["anchor", "part"])
    place = F.struct((F.col("at") - F.col("back")).alias("start"), (F.col("at") + F.col("ahead")).alias("end"))
    places = places.groupBy("row", "n_bytes").agg(F.collect_set(place).alias("places"))
    schema = f"rest {texts.schema['rest'].dataType.simpleString()}, n_bytes long, n_removed long, kept_sha256 string, spans array<struct<start: long, end: long>>"
    cut = texts.join(places, ["row", "n_bytes"], "left").mapInArrow(_cut_rows(with_text), schema + (", text string" if with_text else ""))
    given = [F.col("text" if c == text_col else rest[c]).alias(c) for c in docs.columns if c in rest or (with_text and c == text_col)]
    return cut.select(*given, *added)


def run_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its bytes, how many lie in strings that occur more than once, and a digest of the others."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = cut_repeated_strings(docs, with_text=False)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")

"""Groups of near-duplicate texts by a multi-index join of MinHash signatures.

A text is the set of its word shingles.  Its signature has one symbol of eight
bits for each of ``CHUNKS * CHUNK_SYMBOLS`` hash functions; two sets agree in
a symbol about as often as their Jaccard similarity says.

The signature is split into ``CHUNKS`` chunks.  If two signatures differ in
fewer than ``2 * CHUNKS`` symbols, some chunk differs in at most one of them
(pigeonhole), so a text is indexed under every chunk with each one of its
symbols left out: all pairs below that distance share a key.  At a similarity of 0.8 a
pair shares no key at all about once in a million.

Keys only propose pairs.  Those whose signatures differ in more than half of
their symbols are left out; links are confirmed on the full shingle sets.
Texts with the same set are joined beforehand, by a digest of the set.

A key may hold thousands of near copies of one text.  Each of them is compared
with the key's hub, its smallest id, which joins most of them.  Where a key's
texts are still in several components, all are compared with the smallest id
of these components.  Two texts that are then apart can only be linked if they share shingles that this text lacks,
or if one of them is so much smaller that what both have in common with it is
enough.  Only such pairs are compared, never all pairs under a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import components
from tidemark.llm.words import Words, mix, slices, window_hashes
from tidemark.session import cut_lineage
from tidemark.sources.tables import load_table

#: Shingles that more texts under one key have in common are not joined on.
USUAL_TEXTS = 128
CHUNKS = 13
CHUNK_SYMBOLS = 6
_SYMBOLS = CHUNKS * CHUNK_SYMBOLS
_FACTORS = mix(np.arange(1, _SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

SKETCH = "doc long, n_shingles long, digest_a long, digest_b long, signature binary"


def _shingles(words: Words, row: int, size: int) -> np.ndarray:
    """Distinct shingles of one text; a text of fewer than ``size`` words is one shingle."""
    own = words.hashes[words.bounds[row] : words.bounds[row + 1]]
    return np.unique(window_hashes(own, max(1, min(size, len(own)))))


def _sketch_rows(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch.column("text"), fold_case=True):
                sets = [_shingles(words, row, size) for row in range(len(words))]
                lengths = np.array([len(s) for s in sets])
                full = np.flatnonzero(lengths)
                digests = np.zeros((2, len(sets)), np.uint64)
                signatures = np.zeros((len(sets), _SYMBOLS), np.uint8)
                if len(full):
                    every = np.concatenate(sets)
                    starts = (np.cumsum(lengths) - lengths)[full]
                    digests[0, full] = np.add.reduceat(every, starts)
                    digests[1, full] = np.add.reduceat(mix(every + np.uint64(7)), starts)
                    for symbol, factor in enumerate(_FACTORS):
                        signatures[full, symbol] = mix(np.minimum.reduceat(every * factor, starts)) >> np.uint64(56)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc").slice(words.rows.start, len(words)), pa.array(lengths.astype(np.int64)),
                        *(pa.array(d.view(np.int64)) for d in digests), pa.array([s.tobytes() for s in signatures], pa.binary()),
                    ],
                    ["doc", "n_shingles", "digest_a", "digest_b", "signature"],
                )

    return task


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature's chunks with one symbol left out, as hashes."""
    for batch in batches:
        docs = batch.column("doc").to_numpy()
        if not len(docs):
            continue
        symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
        for left_out in range(CHUNK_SYMBOLS):
            packed = np.zeros(symbols.shape[:2], np.uint64)
            for place in range(CHUNK_SYMBOLS):
                packed = packed * np.uint64(256) + (symbols[:, :, place] if place != left_out else np.uint64(0))
            packed += (np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(left_out)) << np.uint64(48)
            yield pa.RecordBatch.from_arrays([pa.array(packed.ravel().view(np.int64)), pa.array(np.repeat(docs, CHUNKS))], ["key", "doc"])


def _set_rows(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch.column("text"), fold_case=True):
                sets = [_shingles(words, row, size).view(np.int64) for row in range(len(words))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(words.rows.start, len(words)), pa.array(sets, pa.list_(pa.int64()))], ["doc", "shingles"]
                )

    return task


def _linked(percent: int, common: str = "common") -> Column:
    return (100 + percent) * F.col(common) >= percent * (F.col("size_a") + F.col("size_b"))


def _near_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures agree in at least half of their symbols."""
    for batch in batches:
        if len(batch):
            of_a, of_b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, _SYMBOLS) for c in ("of_a", "of_b"))
            yield batch.select(["a", "b"]).filter(pa.array(2 * (of_a == of_b).sum(axis=1) >= _SYMBOLS))


def _near(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    left = signatures.select(F.col("doc").alias("a"), F.col("signature").alias("of_a"))
    right = signatures.select(F.col("doc").alias("b"), F.col("signature").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(_near_rows, "a long, b long")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the sizes of both full sets and of what they have in common."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b"))
    sizes = [F.size("of_a").alias("size_a"), F.size("of_b").alias("size_b"), F.size(F.array_intersect("of_a", "of_b")).alias("common")]
    return pairs.join(left, "a").join(right, "b").select("a", "b", *sizes)


def _further_links(entries: DataFrame, found: DataFrame, sets: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Links between texts under one key that its hub has left in different components."""
    labels = found.withColumnRenamed("node", "doc")
    labelled = entries.join(labels, "doc", "left").select("key", "doc", F.coalesce("component", "doc").alias("component"))
    split = labelled.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("first"), F.max("component").alias("last")).where("n > 2 and first <> last")
    members = labelled.join(split.select("key", "first"), "key").where("doc <> first").select("doc", "first", "component").distinct()

    of_first = sets.select(F.col("doc").alias("first"), F.col("shingles").alias("of_first"))
    members = members.join(sets, "doc").join(of_first, "first")
    common = F.size(F.array_intersect("shingles", "of_first"))
    joined = (100 + percent) * common >= percent * (F.size("shingles") + F.size("of_first"))
    members = members.select(
        "first", "doc", "component", F.size("shingles").alias("size"), common.alias("common"), (~joined).alias("open"), F.array_except("shingles", "of_first").alias("besides")
    )
    members = cut_lineage(members.repartition("first", "doc"))

    # a shingle that very many have besides the first text counts as if the first text had it too
    shingles = members.select("first", "doc", F.explode("besides").alias("shingle"))
    usual = shingles.groupBy("first", "shingle").count().where(F.col("count") > USUAL_TEXTS).select("first", "shingle")
    usual_of = shingles.join(usual, ["first", "shingle"]).groupBy("first", "doc").agg(F.collect_list("shingle").alias("usual"))
    rows = members.join(usual_of, ["first", "doc"], "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<long>")))
    rows = rows.withColumn("common", F.col("common") + F.size("usual")).withColumn("besides", F.sort_array(F.array_except("besides", "usual")))

    # linked texts share at least this many of the rest; in sorted order one of these is early enough in both
    shared = F.greatest(F.lit(1), F.ceil(F.col("size") * percent / 100).cast("int") - F.col("common"))
    early = F.slice("besides", F.lit(1), F.greatest(F.lit(0), F.size("besides") - shared + 1))
    rows = cut_lineage(rows.select("first", "doc", "component", "size", "common", "open", early.alias("early")))

    def pairs_on(of_open: DataFrame, of_any: DataFrame, on: str) -> DataFrame:
        """Of two texts apart at least one is not linked with the first; if neither is, the pair is looked at once."""
        columns = ["doc", "component", "size", "common", "open"]
        left = of_open.where("open").select("first", on, *[F.col(c).alias(f"{c}_a") for c in columns])
        right = of_any.select("first", on, *[F.col(c).alias(f"{c}_b") for c in columns])
        return left.join(right, ["first", on]).where("component_a <> component_b and (not open_b or doc_a > doc_b)")

    early_rows = rows.withColumn("shingle", F.explode("early"))
    sharing = pairs_on(early_rows, early_rows, "shingle").where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))

    # what both have in common with the first text can be enough if one is much smaller
    least, most = F.ceil(F.col("size") * percent / 100).cast("int"), F.floor(F.col("common") * (100 + percent) / percent - F.col("size")).cast("int")
    sized = rows.withColumn("other_size", F.col("size"))
    smaller = rows.withColumn("least", least).withColumn("most", most).where("least <= most").withColumn("other_size", F.explode(F.sequence("least", "most")))
    smaller = pairs_on(smaller, sized, "other_size").withColumn("common", F.least("common_a", "common_b")).where(_linked(percent))

    pairs = sharing.select("doc_a", "doc_b").union(smaller.select("doc_a", "doc_b")).toDF("a", "b").distinct()
    confirmed = _compared(_near(pairs, signatures), sets).where(_linked(percent)).select("a", "b")
    return members.where("not open").select(F.col("doc").alias("a"), F.col("first").alias("b")).union(confirmed)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Per row of ``docs`` its ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Case of A-Z is ignored.  Two texts are linked if at least ``percent`` in a
    hundred of their joint distinct shingles are common to both.  A text
    without words has no shingles and is linked with nothing.  A row without
    an id has no component and lends its id to none; rows that share an id
    are grouped by their own texts.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    sketches = cut_lineage(texts.mapInArrow(_sketch_rows(shingle_words), SKETCH))
    same = ["digest_a", "digest_b", "n_shingles"]
    classes = cut_lineage(sketches.where("n_shingles > 0 and doc is not null").groupBy(*same).agg(F.min("doc").alias("first")))
    heads = sketches.join(classes.withColumnRenamed("first", "doc"), [*same, "doc"], "left_semi").select("doc", "signature")
    keys = heads.mapInArrow(_key_rows, "key long, doc long")
    shared = keys.groupBy("key").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).where("hub <> last").select("key", "hub")
    entries = cut_lineage(keys.join(shared, "key"))
    sets = cut_lineage(texts.join(entries.select("doc").distinct(), "doc", "left_semi").mapInArrow(_set_rows(shingle_words), "doc long, shingles array<long>"))

    with_hub = entries.where("doc <> hub").select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct()
    links = cut_lineage(_compared(_near(with_hub, heads), sets).where(_linked(percent)).select("a", "b"))
    found = components(links)
    further = cut_lineage(_further_links(entries, found, sets, heads, percent))
    if not further.isEmpty():
        found = components(links.union(further))
    heads_found = classes.join(found.withColumnRenamed("node", "first"), "first", "left")
    grouped = heads_found.select(*same, F.coalesce("component", "first").alias("component"))
    return sketches.join(grouped, same, "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id")
    )


def run_near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the size of its set of two-word shingles, its group of near copies, and whether it stays."""
    groups = near_duplicate_groups(load_table(spark, tables_dir, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))

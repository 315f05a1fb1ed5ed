"""Which sources of a language use words differently, and which words set a source apart.

Every language keeps the terms found in enough of its documents.  A source's
use of a term is its smoothed share of the source's kept words, in billionths;
the distance of two sources is the sum of ``(p - q) ** 2 / q`` over all terms.

Most terms are rare, so the columns of counts hold long stretches of equal
values once the vocabulary is put in a suitable order.  Terms with the same
counts in all sources become one row with a weight.  Blocks of these rows are
sorted, each source's column is run-length encoded, and a pair of sources is
compared once per stretch in which neither changes, times the stretch's
length.  The work follows the number of runs, not of terms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import LOWER
from tidemark.session import run_folder
from tidemark.sources.tables import load_table

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
BILLION = 1_000_000_000
#: Distinct terms that a task counts before it hands its counts on.
HELD_TERMS = 300_000
#: Counts (terms times sources) of one block.
BLOCK_CELLS = 2_000_000
#: Parts in which a source's terms are ranked before the best of all parts are.
RANK_PARTS = 64

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_LOWER = LOWER.tobytes()


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in held.items():
            columns = [pa.array([value] * len(counts), pa.string()) for value in (lang, source)]
            columns.append(pa.array(counts.keys(), pa.binary()).cast(pa.string()))
            columns += [pa.array(counts.values(), pa.int64()), pa.array([documents[term] for term in counts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])
        held.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch.column("lang"), batch.column("source"), batch.column("text").cast(pa.large_binary())):
            counts, documents = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            terms = _TERM.findall(text.as_buffer().to_pybytes().translate(_LOWER))
            size -= len(counts)
            counts.update(terms)
            documents.update(set(terms))
            size += len(counts)
            if size > HELD_TERMS:
                yield from rows()
                size = 0
    yield from rows()


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(billion * (count + 1) / total), by long division so that no product overflows."""
    rest, share = counts + 1, np.zeros(len(counts), np.int64)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest %= total
    return share + 1


def _compare_block(key: tuple, rows: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over one block of the vocabulary."""
    names = sources.column("source").to_pylist()
    totals = [n + v for n, v in zip(sources.column("n").to_pylist(), sources.column("v").to_pylist())]
    distances = np.zeros((len(names), len(names)), np.int64)
    if len(rows) and len(names) > 1:
        held = rows.column("sources").combine_chunks()
        at = pc.index_in(held.flatten(), value_set=pa.array(names, pa.string())).to_numpy()
        table = np.zeros((len(names), len(rows)), np.int64)
        table[at, np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy())] = rows.column("counts").combine_chunks().flatten().to_numpy()
        order = np.lexsort(table)
        table = table[:, order]
        ends = np.concatenate([[0], np.cumsum(rows.column("terms").to_numpy()[order])])
        runs, shares = [], []
        for column, total in zip(table, totals):
            runs.append(np.concatenate([[True], column[1:] != column[:-1]]))
            shares.append(_shares(column[runs[-1]], total))
        places = [np.cumsum(starts) - 1 for starts in runs]
        for a in range(len(names)):
            for b in range(a):
                both = np.flatnonzero(runs[a] | runs[b])
                lengths = np.diff(ends[np.append(both, len(order))])
                p, q = shares[a][places[a][both]], shares[b][places[b][both]]
                gap = (p - q) ** 2
                distances[a, b], distances[b, a] = (gap // q * lengths).sum(), (gap // p * lengths).sum()
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    named = pa.array(names, pa.string())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": named.take(pa.array(a)), "item": named.take(pa.array(b)), "value": distances[a, b]})


def _share(count: str, n: str) -> F.Column:
    return F.expr(f"1 + (cast({count} + 1 as decimal(19, 0)) * {BILLION}) div cast({n} + v as decimal(19, 0))")


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Per language and source its distance to the language's other sources, and the terms it favours.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the
    item is another source and all are listed, the most distant first; in part
    ``term`` it is a term with a larger share in the source than in the whole
    language, and the first ``top_terms`` are listed.  Ties go by item.

    Terms are runs of letters and of characters outside ASCII; only A-Z is
    folded.  NULL text, language and source count as empty.  A language
    without frequent terms has distances of 0, one with a single source has no
    pairs, and an empty table gives an empty result.  Repeated rows count as
    documents of their own; other columns are not looked at.
    """
    given = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    folder, spark = run_folder(docs.sparkSession, "divergence"), docs.sparkSession
    counted = given.mapInArrow(_term_counts, "lang string, source string, term string, count long, documents long")
    counted = counted.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    per_term = counted.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count"), F.sort_array(F.collect_list(F.struct("source", "count"))).alias("uses")
    )
    per_term.where(F.col("documents") >= least_documents).drop("documents").write.parquet(f"{folder}/terms")
    terms = spark.read.schema("lang string, term string, count long, uses array<struct<source: string, count: long>>").parquet(f"{folder}/terms")

    uses = terms.select("lang", "term", F.col("count").alias("in_lang"), F.inline("uses"))
    totals = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("count").alias("lang_n"))
    named = given.select("lang", "source").distinct()
    langs = named.groupBy("lang").agg(F.count("*").alias("in_all")).join(totals, "lang", "left").na.fill(0)
    langs = langs.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("v") * F.col("in_all") / BLOCK_CELLS)).cast("int")).drop("in_all")
    # both are read back with a known size, on which Spark bases its choice of join; terms are never dealt by language
    langs.write.parquet(f"{folder}/langs")
    langs = spark.read.schema(langs.schema).parquet(f"{folder}/langs")
    sources = named.join(uses.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left").join(langs, "lang").na.fill(0)
    sources.write.parquet(f"{folder}/sources")
    sources = spark.read.schema(sources.schema).parquet(f"{folder}/sources")

    favoured = (
        uses.join(sources, ["lang", "source"]).withColumn("p", _share("count", "n")).withColumn("q", _share("in_lang", "lang_n")).where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div q").alias("value"))
    )
    best = [F.col("value").desc(), F.col("item")]
    of_source = Window.partitionBy("lang", "source").orderBy(*best)
    of_part = Window.partitionBy("lang", "source", F.pmod(F.xxhash64("item"), F.lit(RANK_PARTS))).orderBy(*best)
    favoured = favoured.withColumn("rank", F.row_number().over(of_part)).where(F.col("rank") <= top_terms)
    favoured = favoured.withColumn("rank", F.row_number().over(of_source)).where(F.col("rank") <= top_terms)

    # terms used alike in every source are one row, and the rows of a language are spread over blocks
    alike = terms.groupBy("lang", "uses").agg(F.count("*").alias("terms")).join(langs.select("lang", "blocks"), "lang")
    alike = alike.select("lang", F.expr("cast(pmod(xxhash64(uses), blocks) as int)").alias("block"), F.col("uses.source").alias("sources"), F.col("uses.count").alias("counts"), "terms")
    everywhere = sources.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "n", "v")
    pairs = alike.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(_compare_block, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(of_source))
    return pairs.select("lang", "source", "part", "item", "value", "rank").unionByName(favoured)


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(load_table(spark, tables_dir, "documents"))

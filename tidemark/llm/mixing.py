"""Mixing sources of text to target shares of a word budget.

Every source gets a target in words.  The mix first takes whole passes over a
source while they fit in its target, and fills the rest by weighted sampling
without replacement (Efraimidis and Spirakis): each document draws the key
``-ln(u) / weight``, and documents are taken in order of their keys until the
budget is used up; the last one gives only the words still missing.

No source is ever sorted as a whole.  Keys are summed in ``KEY_RANGES``
ranges, and only the range in which a source's budget ends is put in order.
The result is then a comparison of each document's key with one row per
source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage, run_folder
from tidemark.sources.tables import load_table

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
KEY_RANGES = 4096

_WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    marks = F.length(F.regexp_replace(text, _WORD, "x"))
    return F.coalesce(F.when(text.rlike(r"[^\x20\x09-\x0D]"), marks), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Sampling weight from 0.05 to 1: the squared share of letters and spaces among the characters."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]++", ""))
    share = 1 - other / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share * share, F.lit(0.0)), F.lit(0.05))


def _targets(sizes: DataFrame, weights: tuple[int, ...], most_passes: int) -> DataFrame:
    """One row per source with its target.

    A source gets the smaller of its cap and a common level times its weight;
    going through the sources by cap per weight finds the level at which the
    targets add up to all words.  The input has one row per source, so the
    ordered windows over all of it stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    choices = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(choices, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    ranked = ranked.withColumn("cap", (most_passes * F.col("source_size")).cast("double")).withColumn("full_at", F.col("cap") / F.col("weight"))
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(onward)).withColumn("place", F.row_number().over(by_cap))
    first_open = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("place", "level"))).over(everything)
    return levels.withColumn("level", first_open["level"]).select(
        "source", "source_key", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES, quality: Column | None = None, seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` (words; repeats counted).

    Sources in order of their names (NULL last) weigh ``weights``, over and
    over; their targets share out the number of all words and stop at
    ``most_passes`` times a source's size.  ``quality`` is the sampling weight
    of a document (default: ``prose_weight`` of its text).

    Documents without words are in the result and give nothing.  Keys depend
    on id, text and seed alone, so reruns agree; rows that repeat both have
    one key and share what the budget leaves for it.  Columns of ``docs`` with
    the names of the new ones are replaced.
    """
    text, added = F.col(f"`{text_col}`"), ("size", "source_size", "target", "taken")
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), word_count(text).alias("size"),
                        F.col(f"`{source_col}`").cast("string").alias("source"), F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), text).alias("draw"),
                        F.greatest(quality if quality is not None else prose_weight(text), F.lit(1e-6)).alias("quality"))
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    given = given.withColumn("key", -F.log(uniform) / F.col("quality")).withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    in_range = F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).cast("int")
    drawn = cut_lineage(given.select("source", "source_key", "size", "key", in_range.alias("range")))

    ranges = drawn.groupBy("source", "source_key", "range").agg(F.sum("size").alias("size"))
    sizes = ranges.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    targets = _targets(sizes, weights, most_passes).withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    targets = targets.withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")).drop("source")
    so_far = F.sum("size").over(Window.partitionBy("source_key").orderBy("range"))
    edges = (
        ranges.select("source_key", "range", "size", so_far.alias("so_far")).join(targets.select("source_key", "rest"), "source_key")
        .where("so_far >= rest and so_far - size < rest").select("source_key", "range", (F.col("rest") - F.col("so_far") + F.col("size")).alias("room"))
    )
    # the range in which a budget ends, key by key
    last_keys = drawn.join(edges, ["source_key", "range"]).groupBy("source_key", "key").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.first("room").alias("room"))
    so_far = F.sum("size").over(Window.partitionBy("source_key").orderBy("key"))
    last = (
        last_keys.withColumn("so_far", so_far).where("so_far >= room and so_far - size < room")
        .select("source_key", F.col("key").alias("last_key"), ((F.col("room") - F.col("so_far") + F.col("size")) / F.col("n")).cast("long").alias("last_words"))
    )
    folder = run_folder(docs.sparkSession, "mix")
    targets.join(last, "source_key", "left").write.parquet(folder)
    # read back with a known size, on which Spark bases its choice of join
    plan = docs.sparkSession.read.parquet(folder)
    sampled = F.when(F.col("key") < F.col("last_key"), F.col("size")).when(F.col("key") == F.col("last_key"), F.least("size", "last_words")).otherwise(F.lit(0))
    taken = F.coalesce(F.col("passes") * F.col("size") + sampled, F.lit(0)).cast("long")
    return given.join(plan, "source_key", "left").select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c not in added],
        "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"), taken.alias("taken"),
    )


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")

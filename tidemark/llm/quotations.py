"""Conversations rebuilt from messages that quote each other.

A quoted line begins with one ``>`` for each level of quoting.  A passage is a
run of lines of one level; compared are hashes of its letters and digits.  A
message answers the message whose own words it quotes at the lowest level at
which an original is known, so a reply still finds its conversation if the
message it answers is missing but quotes an earlier one.

Short messages such as thanks occur in many conversations.  What a message
quotes tells them apart: words are also compared together with the level below
them and with all levels below them.

A reply may quote only a part of a message or answer between its paragraphs, so
paragraphs and long lines are compared as well as whole messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

_MARKS = r"^((?:[ \t]?>)*+)[ \t]?"
#: A line of so many characters is compared by itself too.
LONG_LINE = 40


def _passages(text: Column) -> Column:
    """The runs of lines of one quoting level, as an array of ``level`` and ``text``."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), r"\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[^>]", "")).alias("level"), F.regexp_replace(line, _MARKS, "").alias("text")
        ),
    )

    def add(runs: Column, line: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        longer = F.struct(line["level"].alias("level"), F.concat(last["text"], F.lit("\n"), line["text"]).alias("text"))
        return F.when(last["level"] == line["level"], F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(line)))

    return F.aggregate(lines, F.array().cast("array<struct<level: int, text: string>>"), add)


def _digest(text: Column) -> Column:
    """128 bits of the passage's letters and digits; NULL if it has none."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]++", " "))
    return F.when(plain != "", F.md5(plain.cast("binary")))


def _levels(passages: Column) -> Column:
    """Each level with words, rising, and the digests of all its words (first), its paragraphs and its long lines."""

    def digests(level: Column) -> Column:
        own = F.transform(F.filter(passages, lambda p: p["level"] == level), lambda p: p["text"])
        whole = F.array_join(own, "\n")
        paragraphs = F.flatten(F.transform(own, lambda text: F.split(text, r"\n\s*\n")))
        lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.trim(line)) >= LONG_LINE)
        texts = F.array_distinct(F.concat(F.array(whole), own, paragraphs, lines))
        return F.struct(level.alias("level"), F.array_distinct(F.transform(texts, _digest)).alias("digests"))

    levels = F.array_sort(F.array_distinct(F.transform(passages, lambda p: p["level"])))
    return F.filter(F.transform(levels, digests), lambda found: found["digests"][0].isNotNull())


def _keys(parsed: DataFrame) -> DataFrame:
    """A row per message, level, digest and context: nothing (0), the level below (1) and all levels below (2)."""
    levels = parsed.where("message_id is not null").select("message_id", "levels", F.explode("levels").alias("own"))
    below = F.transform(F.filter("levels", lambda other: other["level"] > F.col("own.level")), lambda other: other["digests"][0])
    digests = levels.select("message_id", F.col("own.level").alias("level"), below.alias("below"), F.posexplode("own.digests").alias("place", "digest")).where("digest is not null")
    contexts = F.array(F.lit(""), F.get("below", F.lit(0)), F.when(F.size("below") > 1, F.array_join("below", "")))
    return digests.select("message_id", "level", "digest", (F.col("place") + F.size("below") == 0).alias("whole"), F.posexplode(contexts).alias("context", "quoted")).where("quoted is not null").select(
        "message_id", "level", "whole", "context", F.unhex(F.md5(F.concat("digest", F.col("context").cast("string"), "quoted").cast("binary"))).alias("key")
    )


def _ancestry(parents: DataFrame) -> DataFrame:
    """First ancestor and number of ancestors of each message with a parent.
    The reach doubles every round, and only messages that have not reached their first ancestor go on."""
    above = cut_lineage(parents.select("message_id", F.col("parent_id").alias("conversation_id"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("done")))
    while not above.where("not done").isEmpty():
        further = above.select(F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("next"), F.col("depth").alias("more"), F.col("done").alias("end"))
        moved = above.where("not done").join(further, "conversation_id", "left").select(
            "message_id", F.coalesce("next", "conversation_id").alias("conversation_id"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("end", F.lit(True)).alias("done")
        )
        above = cut_lineage(above.where("done").union(moved))
    return above.drop("done")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Every row of ``messages`` (``message_id`` rising with time, ``text``) in its conversation.

    Returns ``conversation_id`` (the conversation's first message), ``depth`` (its
    place in the order of replies, from 0), ``message_id``, ``parent_id`` (NULL for a
    first message) and ``text`` without quotations.  Of several messages with the
    same words the one with the same quotations is the original; if a reply quotes
    nothing else, it is the first.  Only earlier messages can be
    answered.  A message without words, quotations or an id starts its own
    conversation; rows that share an id share their parent.
    """
    passages = messages.select(F.col("message_id").cast("long").alias("message_id"), _passages(F.col("text")).alias("passages"))
    parsed = cut_lineage(passages.withColumn("levels", _levels(F.col("passages"))))
    keys = _keys(parsed)
    originals = keys.where("level = 0").groupBy("key").agg(F.min("message_id").alias("parent_id"), (F.min("message_id") < F.max("message_id")).alias("shared"))
    # words of several messages name none of them, unless the context agrees or there is nothing else to go by
    met = keys.where("level > 0").join(originals, "key").where("parent_id < message_id and (not shared or context > 0 or whole)")
    votes = met.groupBy("message_id", "level", "parent_id").agg(F.min("shared").alias("shared"), F.max("context").alias("context"), F.count("*").alias("passages"))
    best = votes.groupBy("message_id").agg(F.min(F.struct("level", "shared", -F.col("context"), -F.col("passages"), "parent_id")).alias("best"))
    parents = cut_lineage(best.select("message_id", F.col("best.parent_id").alias("parent_id")))
    placed = parents.join(_ancestry(parents), "message_id")
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: F.trim(p["text"])), "\n")
    return parsed.select("message_id", F.trim(own).alias("text")).join(placed, "message_id", "left").select(
        F.coalesce("conversation_id", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "message_id", "parent_id", "text"
    )

"""Find passages of test sets inside training documents.

The test items' word windows form a small hash table that every task gets
by broadcast; the documents' windows are looked up in it where they are read,
so only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Anything but ASCII digits, ASCII letters and characters beyond ASCII separates words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The hash table is broadcast up to this many windows, about 200 MB; beyond, it is joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def normalised_words(text: Column) -> Column:
    """Words with A-Z lowered; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    # lower() is several times faster than translate(), but also changes letters beyond ASCII.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BREAKS), "")


def item_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows of the items' ``text``: length, hash, words and the ids of the items that hold them.

    An item of fewer than ``size`` words is one window; an item without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), normalised_words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(size))
    return (words.where(F.size("words") > 0)
            .select("item_id", "words", length.alias("length"),
                    F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
            .select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
            .groupBy("length", "window").agg(F.collect_set("item_id").alias("items"))
            .withColumn("window_hash", F.xxhash64("window")))


def find_contamination(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per document row: n_words, n_hit, n_items, items, spans and contaminated.

    A word is hit when any occurrence of an item's window covers it. ``spans``
    are the occurrences as (start, end) word positions, ``items`` the ids of the
    items found, sorted as strings; an item without an id marks words but is not
    listed. Every input row gives one output row, also a repeated one or one
    without an id; a null or empty text has no words and is clean. Other columns
    of ``documents`` are not looked at.
    """
    windows = item_windows(items, size)
    lengths = [row.length for row in windows.select("length").distinct().collect()]
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    texts = documents.select("doc_id", "text")
    key = F.xxhash64("text").alias("text_key")
    window = F.slice("words", F.col("start"), F.col("length"))
    hits = (texts.select("doc_id", key, normalised_words(F.col("text")).alias("words"))
            .select("doc_id", "text_key", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)))).alias("start"))
            .select("*", F.explode(F.array(*map(F.lit, lengths)) if lengths else F.array().cast("array<int>")).alias("length"))
            .where(F.col("start") + F.col("length") - 1 <= F.size("words"))
            .select("doc_id", "text_key", "start", F.col("length").alias("n"), window.alias("found"), F.xxhash64(window).alias("found_hash")))
    hits = hits.join(windows, (F.col("found_hash") == F.col("window_hash")) & (F.col("found") == F.col("window")))
    spans = (hits.groupBy("doc_id", "text_key")
             .agg(F.sort_array(F.collect_set(F.struct(F.col("start"), (F.col("start") + F.col("n")).alias("end")))).alias("spans"),
                  F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
             .withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"}))
    n_words = F.size(normalised_words(F.col("text"))).cast("long")
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["until"]), F.lit(0))).alias("n"),
            F.greatest(span["end"], done["until"]).alias("until")),
        lambda done: done["n"])
    return (texts.select("doc_id", key, n_words.alias("n_words"))
            .join(spans, F.col("doc_id").eqNullSafe(F.col("hit_id")) & F.col("text_key").eqNullSafe(F.col("hit_key")), "left")
            .select("doc_id", "text_key", "n_words",
                    F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    "spans", F.col("spans").isNotNull().alias("contaminated")))


def drop_contaminated(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The documents in which no window of a test item occurs, with all their columns."""
    found = (find_contamination(documents, items, size).where("contaminated")
             .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct())
    return documents.join(found, documents["doc_id"].eqNullSafe(found["hit_id"])
                          & (F.xxhash64(documents["text"]) == found["hit_key"]), "left_anti")

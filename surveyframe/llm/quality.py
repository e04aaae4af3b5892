"""Quality rules: repetition counts and divergence from ordinary language.

A document is compared with a reference for each language: the shares of
character classes and of common words over all documents of that language.
The Jensen-Shannon distance to the nearest reference says how far the
document is from prose of any known language. Documents in other languages
are judged by their repetition and length alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.session import scratch_path

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it was on with as be by at this are from",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un une du que est pour qui dans par plus pas au sur",
}
WORDS = sorted(set(" ".join(COMMON_WORDS.values()).split()))

# Character classes beside letters in lower case and beyond ASCII: capitals, digits, these stops, all other ASCII marks, and white space.
STOPS = ".,;:'\"-()"
PLAIN = r"[a-z\x80-\x{10FFFF}\s]+"

# A document of n words may be at most base + slack / sqrt(n) away from its nearest
# reference: the distance of a random sample falls with the square root of its size.
CHARACTER_BASE, CHARACTER_SLACK = 0.15, 0.8
WORD_BASE, WORD_SLACK = 0.21, 1.2
MIN_WORDS = 50


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _marks(text: Column) -> Column:
    """What remains of ``text`` without plain letters and white space: a small part of prose, so cheap to look through."""
    return F.regexp_replace(text, PLAIN, "")


def _characters(text: Column, characters: str) -> Column:
    """How many characters of ``text`` belong to ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _class_counts(text: Column, marks: Column, word_chars: Column) -> Column:
    """Characters of ``text`` by class: letters, capitals, digits, stops, other marks, white space."""
    known = [F.length(marks) - F.length(F.regexp_replace(marks, kind, "")) for kind in ("[A-Z]+", "[0-9]+")]
    known.append(_characters(marks, STOPS))
    return F.array(word_chars - F.length(marks), *known, F.length(marks) - sum(known[1:], known[0]),
                   F.length(text) - word_chars).cast("array<double>")


def language_references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Per language: shares of the character classes, and of each common word and all other words.

    Summed over all measured documents of the languages in COMMON_WORDS, so there are at most as many
    references; a language without words has none.
    """
    lang, classes, common = (F.col(f"quality.{name}") for name in ("lang", "classes", "common"))
    sums = lambda counts, size: F.array(*[F.sum(counts[i]) for i in range(size)])
    rows = (measured.where(lang.isin(*COMMON_WORDS)).groupBy(lang.alias("lang"))
            .agg(sums(classes, 6).alias("classes"), sums(common, len(WORDS) + 1).alias("common")).collect())
    return {row.lang: tuple([n / sum(counts) for n in counts] for counts in (row.classes, row.common))
            for row in rows if sum(row.common)}


def divergence(counts: Column, total: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between counts and the reference shares."""
    def part(n: Column, q: Column) -> Column:
        p = n / total
        return (F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
                + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)) / 2

    parts = F.zip_with(counts, F.array(*map(F.lit, reference)), part)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def _once(value: Column) -> Column:
    """The value, computed here: explode() keeps the optimizer from copying it to every place that reads it."""
    return F.explode(F.array(value))


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more in the text."""
    windows = F.arrays_zip(words, *[F.slice(words, k + 1, F.size(words)) for k in range(1, size)])
    hashes = F.transform(windows, lambda window, i: F.struct(F.xxhash64(window).alias("h"), i.alias("i")))

    def count(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda x, j: (F.get(ordered, j + 1)["h"] == x["h"]) | (F.get(ordered, j - 1)["h"] == x["h"]))
        covered = F.flatten(F.transform(repeated, lambda x: F.sequence(x["i"], x["i"] + size - 1)))
        return F.size(F.array_distinct(covered))

    counted = F.transform(F.array(F.sort_array(hashes)), count)[0]
    return F.when(F.size(words) > size, counted).otherwise(0)


def measure(documents: DataFrame, *carried: Column) -> DataFrame:
    """The carried columns of every document, with a struct ``quality`` of its language and all its counts."""
    text = F.coalesce("text", F.lit(""))
    staged = documents.select(*carried, F.struct("lang", text.alias("text"), split_words(text).alias("words")).alias("quality"))
    text, words = F.col("quality.text"), F.col("quality.words")
    names = [name for name in staged.columns if name != "quality"]
    staged = staged.select(*names, _once(F.struct(
        "quality.*", F.filter(words, lambda w: w.isin(*WORDS)).alias("common"), _marks(text).alias("marks"),
        F.length(F.array_join(words, "")).alias("word_chars"))).alias("quality"))
    common, marks, word_chars = (F.col(f"quality.{name}") for name in ("common", "marks", "word_chars"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return staged.select(*names, _once(F.struct(
        "quality.lang",
        F.length(text).alias("n_chars"),
        F.size(words).cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        _characters(marks, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).cast("long").alias("n_repeat_words"),
        _class_counts(text, marks, word_chars).alias("classes"),
        F.concat(F.transform(F.array(*map(F.lit, WORDS)), lambda w: F.size(common) - F.size(F.array_remove(common, w))),
                 F.array(F.size(words) - F.size(common))).cast("array<double>").alias("common"))).alias("quality"))


def judge_quality(documents: DataFrame, *carried: Column) -> DataFrame:
    """The carried columns of every input row, with a struct ``quality`` of its counts, distances and verdict.

    Fields: n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier one of the text),
    n_repeat_words (words in three-word windows found twice or more), base_failed (under 50 words, or
    over half of them repeated), character_distance and word_distance (to the nearest reference), kept.
    A null text counts as empty and fails; repeated rows are judged alike. Only the base rules count for
    a document whose language has no reference; its distances are given all the same. One that names no
    language must be near some reference, if there is any. The counts serve both the references and the
    verdicts, so they are written to the checkpoint folder once.
    """
    path = scratch_path(documents.sparkSession, "quality")
    measure(documents, *carried).write.parquet(path)
    staged = documents.sparkSession.read.parquet(path)
    references = language_references(staged)
    names = [name for name in staged.columns if name != "quality"]
    q = F.col("quality")
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    nearest = lambda counts, total, i: (F.least(*[divergence(counts, total, r[i]) for r in references.values()], F.lit(1.0))
                                        if references else F.lit(0.0))
    long_enough = F.greatest(q["n_words"], F.lit(1))
    staged = staged.select(*names, _once(F.struct(
        *[q[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (q["lang"].isNull() | q["lang"].isin(*references)).alias("compared"),
        nearest(q["classes"], F.greatest(q["n_chars"], F.lit(1)), 0).alias("character_distance"),
        nearest(q["common"], long_enough, 1).alias("word_distance"))).alias("quality"))
    noise = 1 / F.sqrt(long_enough)
    near = ((q["character_distance"] <= CHARACTER_BASE + CHARACTER_SLACK * noise)
            & (q["word_distance"] <= WORD_BASE + WORD_SLACK * noise))
    return staged.select(*names, _once(q.withField("kept", ~q["base_failed"] & (~q["compared"] | near)).dropFields("compared")).alias("quality"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns unchanged."""
    return judge_quality(documents, F.struct("*").alias("document")).where("quality.kept").select("document.*")

"""Word-list statistics. Lengths, prefixes and reversals count Unicode code points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Runs of Unicode white space separate words.
WHITESPACE_RUN = r"(?U)\s+"


def word_list(df: DataFrame, text: str = "text", lower: bool = False,
              alias: str = "word") -> DataFrame:
    """One row per white-space separated token of ``text`` (each occurrence).

    Empty tokens are dropped; ``lower`` applies full Unicode lower-casing.
    """
    value = F.lower(F.col(text)) if lower else F.col(text)
    tokens = F.filter(F.split(value, WHITESPACE_RUN), lambda t: t != "")
    return df.select(F.explode(tokens).alias(alias))


def length_stats(words: DataFrame, word: str = "word") -> DataFrame:
    """Entries, mean length (whole number, half to even), min and max length."""
    n = F.length(word)
    return words.agg(F.count(F.lit(1)).alias("entries"),
                     F.bround(F.avg(n), 0).cast("bigint").alias("avg_length"),
                     F.min(n).alias("min_length"), F.max(n).alias("max_length"))


def charset_counts(words: DataFrame, word: str = "word") -> DataFrame:
    """Entries made only of decimal digits (Nd) and only of letters (L*)."""
    return words.agg(F.count_if(F.col(word).rlike(r"^\p{Nd}+$")).alias("digit_only"),
                     F.count_if(F.col(word).rlike(r"^\p{L}+$")).alias("letter_only"))


def length_histogram(words: DataFrame, word: str = "word") -> DataFrame:
    """Entries per length and each length's popularity rank (1 = modal length).

    The rank window runs over one row per distinct length.
    """
    counts = words.groupBy(F.length(word).alias("length")).agg(
        F.count(F.lit(1)).alias("entries"))
    w = Window.orderBy(F.col("entries").desc(), F.col("length").asc())
    return counts.withColumn("popularity_rank", F.row_number().over(w))


def top_affixes(words: DataFrame, n: int = 3, k: int = 5, word: str = "word") -> DataFrame:
    """The ``k`` most common ``n``-character prefixes and suffixes; shorter words count whole.

    One pass over the words emits a (side, affix) pair for each side; the top
    ``k`` per side are ranked over the aggregated counts (one row per affix).
    """
    prefix = F.substring(word, 1, n)
    suffix = F.when(F.length(word) <= n, F.col(word)).otherwise(F.substring(word, -n, n))
    pairs = words.select(F.explode(F.array(
        F.struct(F.lit("prefix").alias("side"), prefix.alias("affix")),
        F.struct(F.lit("suffix").alias("side"), suffix.alias("affix")))).alias("_a")).select("_a.*")
    counts = pairs.groupBy("side", "affix").agg(F.count(F.lit(1)).alias("entries"))
    w = Window.partitionBy("side").orderBy(F.col("entries").desc(), F.col("affix").asc())
    return (counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
            .select("side", "affix", "entries"))


def extreme_words(words: DataFrame, k: int = 5, word: str = "word") -> DataFrame:
    """The ``k`` longest and ``k`` shortest distinct entries; ties by entry."""
    distinct = words.select(F.col(word).alias("word")).distinct().withColumn(
        "length", F.length("word"))
    longest = distinct.orderBy(F.col("length").desc(), F.col("word").asc()).limit(k)
    shortest = distinct.orderBy(F.col("length").asc(), F.col("word").asc()).limit(k)
    return (longest.select(F.lit("longest").alias("kind"), "word", "length")
            .unionByName(shortest.select(F.lit("shortest").alias("kind"), "word", "length")))


def count_containing(words: DataFrame, text: str = "ё", word: str = "word") -> DataFrame:
    """Entries containing ``text``."""
    return words.agg(F.count_if(F.col(word).contains(text)).alias("entries"))


def palindromes(words: DataFrame, word: str = "word") -> DataFrame:
    """Distinct entries equal to their reversal (single characters too), with occurrences."""
    return (words.filter(F.col(word) == F.reverse(F.col(word)))
            .groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("occurrences")))

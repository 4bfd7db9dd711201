"""Word-list jobs over the text of ``documents``.

The word list is every white-space separated token of every document
(each occurrence, case kept); the dictionary list is the same tokens
lower-cased. Documents are tokenised where they are stored: one
``explode`` per row, then grouped counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import words as wd
from kiln.sources import read_table

# Unicode white space as a character class for DuckDB (its \s is ASCII only).
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

_WORDS = f"""
SELECT w AS word FROM (SELECT unnest(regexp_split_to_array(text, '{_WS}')) AS w FROM documents)
WHERE w <> ''
"""
_DICT = f"SELECT lower(word) AS word FROM ({_WORDS})"

WORD_LENGTH_STATS_SQL = f"""
SELECT COUNT(*)::BIGINT AS entries, ROUND_EVEN(AVG(length(word)), 0)::BIGINT AS avg_length,
       MIN(length(word))::INTEGER AS min_length, MAX(length(word))::INTEGER AS max_length
FROM ({_WORDS})
"""

WORD_CHARSET_COUNTS_SQL = f"""
SELECT COUNT(*) FILTER (WHERE regexp_full_match(word, '\\p{{Nd}}+'))::BIGINT AS digit_only,
       COUNT(*) FILTER (WHERE regexp_full_match(word, '\\p{{L}}+'))::BIGINT AS letter_only
FROM ({_WORDS})
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT length, entries, ROW_NUMBER() OVER (ORDER BY entries DESC, length)::INTEGER AS popularity_rank
FROM (SELECT length(word)::INTEGER AS length, COUNT(*)::BIGINT AS entries FROM ({_DICT}) GROUP BY 1)
"""

WORD_TOP_AFFIXES_SQL = f"""
(SELECT 'prefix' AS side, left(word, 3) AS affix, COUNT(*)::BIGINT AS entries FROM ({_WORDS})
 GROUP BY 2 ORDER BY entries DESC, affix LIMIT 5)
UNION ALL
(SELECT 'suffix' AS side, right(word, 3) AS affix, COUNT(*)::BIGINT AS entries FROM ({_WORDS})
 GROUP BY 2 ORDER BY entries DESC, affix LIMIT 5)
"""

WORD_EXTREMES_SQL = f"""
WITH d AS (SELECT DISTINCT word, length(word)::INTEGER AS length FROM ({_DICT}))
(SELECT 'longest' AS kind, word, length FROM d ORDER BY length DESC, word LIMIT 5)
UNION ALL
(SELECT 'shortest' AS kind, word, length FROM d ORDER BY length, word LIMIT 5)
"""

WORD_LETTER_COUNT_SQL = f"""
SELECT COUNT(*) FILTER (WHERE contains(word, 'ё'))::BIGINT AS entries FROM ({_DICT})
"""

WORD_PALINDROMES_SQL = f"""
SELECT word, COUNT(*)::BIGINT AS occurrences FROM ({_DICT}) WHERE word = reverse(word) GROUP BY word
"""


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return docs.select("text")


def word_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word list: tokens of all documents, case kept."""
    return wd.word_list(_texts(spark, base_dir), "text")


def dictionary_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dictionary list: tokens of all documents, lower-cased."""
    return wd.word_list(_texts(spark, base_dir), "text", lower=True)


def word_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries and mean, min and max length of the word list."""
    return wd.length_stats(word_entries(spark, base_dir))


def word_charset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries of only digits and of only letters."""
    return wd.charset_counts(word_entries(spark, base_dir))


def word_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per length of the dictionary list with popularity ranks."""
    return wd.length_histogram(dictionary_entries(spark, base_dir))


def word_top_affixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most common three-character prefixes and suffixes."""
    return wd.top_affixes(word_entries(spark, base_dir), 3, 5)


def word_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five longest and five shortest distinct dictionary entries."""
    return wd.extreme_words(dictionary_entries(spark, base_dir), 5)


def word_letter_count(spark: SparkSession, base_dir: str, letter: str = "ё") -> DataFrame:
    """Dictionary entries containing ``letter``."""
    return wd.count_containing(dictionary_entries(spark, base_dir), letter)


def word_palindromes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct dictionary entries that read the same backwards, with occurrences."""
    return wd.palindromes(dictionary_entries(spark, base_dir))

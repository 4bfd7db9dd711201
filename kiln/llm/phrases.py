"""Phrases whose words stand together more often than apart, from word indexes of shards of text.

Each shard of text has its own index: its suffixes sorted by their first words,
with the word before each (a Burrows-Wheeler transform), for both reading
directions. A phrase is an interval of either order. Extending an interval by a
word at its left or right end gives longer phrases with their counts, up to a
chosen length. Spark adds up the shards' counts and scores the phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.tables import stored
from kiln.llm.words import BLANK, PHRASE_END, Known, slices, split_words

# Words that a task gathers before it indexes those of one language. A longer text is indexed whole.
SHARD_WORDS = 2_000_000
# Parts in which the phrases of a language are ranked before their best are ranked together.
RANK_PARTS = 64

BATCH_ROWS = 100_000

COUNTS = "lang string, first string, third string, n long"


class Side:
    """One reading direction: ranges of suffixes by first word, and the word before each suffix."""

    def __init__(self, words: np.ndarray, kinds: int, depth: int) -> None:
        key, span = words.astype(np.int64), kinds
        for ahead in range(1, depth):
            if span * kinds >= 1 << 62:
                distinct, key = np.unique(key, return_inverse=True)
                span = len(distinct)
            key, span = key * kinds + np.roll(words, -ahead), span * kinds
        self.before = words[np.argsort(key) - 1]
        self.first = np.cumsum(np.append(0, np.bincount(words, minlength=kinds)))

    @cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Every word's places in ``before``, in order, and where each word's begin: counting a word is one search."""
        numbered = np.sort(self.before * np.int64(len(self.before) + 1) + np.arange(len(self.before)))
        return numbered, np.cumsum(np.append(0, np.bincount(self.before, minlength=len(self.first) - 1)))

    def begin(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the interval of a phrase begins once ``word`` stands before it; it began at ``place``."""
        numbered, starts = self.places
        return self.first[word] + np.searchsorted(numbered, word * np.int64(len(self.before) + 1) + place) - starts[word]


class Phrases(NamedTuple):
    """Phrases of one length: a column of numbers for each of their words, their counts, and where their intervals begin."""

    words: list[np.ndarray]
    count: np.ndarray
    forward: np.ndarray | None
    backward: np.ndarray | None


class PhraseIndex:
    """Two-way index of a sequence of words numbered from 1, in which 0 separates pieces.

    Intervals are exact for phrases of up to ``depth`` words.
    """

    def __init__(self, words: np.ndarray, depth: int) -> None:
        self.kinds, self.depth = int(words.max(initial=0)) + 1, depth
        self.forward = Side(words, self.kinds, depth)
        self.backward = Side(words[::-1], self.kinds, depth)

    def single_words(self) -> Phrases:
        count = np.diff(self.forward.first)
        word = 1 + np.flatnonzero(count[1:])
        return Phrases([word], count[word], self.forward.first[word], self.backward.first[word])

    def extend(self, phrases: Phrases, left: bool) -> tuple[Phrases, Phrases]:
        """Every phrase with one more word at its left or right end, and how often phrases stand where their piece ends."""
        side, begin, other = ((self.forward, phrases.forward, phrases.backward) if left
                              else (self.backward, phrases.backward, phrases.forward))
        size = len(phrases.words) + 1
        skipped = np.cumsum(phrases.count) - phrases.count
        place = np.arange(phrases.count.sum()) + np.repeat(begin - skipped, phrases.count)
        number = np.repeat(np.arange(len(begin)) * self.kinds, phrases.count)
        found, count = np.unique(number + side.before[place], return_counts=True)
        number, word = np.divmod(found, self.kinds)
        inside = word > 0
        own = shared = None
        if size < self.depth:
            # In the other order the longer phrases share the old phrase's interval, in order of the added word.
            shared = (other[number] + np.cumsum(count) - count - skipped[number])[inside]
        bare = Phrases([column[number[~inside]] for column in phrases.words], count[~inside], None, None)
        number, word, count = number[inside], word[inside], count[inside]
        if size < self.depth - 1:
            own = side.begin(word, begin[number])
        words = [column[number] for column in phrases.words]
        return Phrases([word, *words] if left else [*words, word], count, *((own, shared) if left else (shared, own))), bare


def count_phrases(documents: DataFrame) -> DataFrame:
    """Counts of each shard's words, word pairs, and words that follow a pair: ``lang``, ``first``, ``third`` and ``n``.

    Needs ``text`` (null: no words) and ``lang`` (null: ``und``). A-Z are
    lower-cased. Spaces and tabs separate words; ``.,;:!?`` and line ends
    separate pieces, which no phrase crosses. ``first`` is a word, or a pair with
    the word that follows it as ``third`` (null where the piece ends). An empty
    ``first`` has the number of all words. Every shard has rows of its own, so
    callers add them up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: defaultdict[str, Shard] = defaultdict(Shard)
        for batch in slices(batches):
            for lang in pc.unique(batch.column("lang")):
                shards[lang.as_py()].add(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
            while sum(shard.size for shard in shards.values()) >= SHARD_WORDS:
                largest = max(shards, key=lambda lang: shards[lang].size)
                yield from shards.pop(largest).counts(largest)
        for lang, shard in shards.items():
            yield from shard.counts(lang)

    return documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")).mapInArrow(run, COUNTS)


def frequent_phrases(documents: DataFrame, least: int) -> DataFrame:
    """Phrases of one to three words that occur ``least`` times: ``lang``, ``phrase``, ``size`` and ``n``; size 0 counts all words."""
    # Shards have added up their own counts, so the rows are dealt out as they are.
    # A pair and all that follows it meet in one task, and the pair's count is their sum.
    dealt = count_phrases(documents).repartition("lang", "first")
    both = F.when(F.col("third").isNull(), F.array("third")).otherwise(F.array(F.lit(None), "third"))
    size = F.when(F.col("third").isNotNull(), 3).when(F.col("first") == "", 0).when(F.col("first").contains(" "), 2).otherwise(1)
    return (dealt.select("lang", "first", F.explode(both).alias("third"), "n")
            .groupBy("lang", "first", "third").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("first") == ""))
            .select("lang", F.concat_ws(" ", "first", "third").alias("phrase"), size.alias("size"), "n"))


def collocations(documents: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words keep company most: two or three words, found ``least`` times.

    A phrase that occurs ``a`` times is cut in two, and the parts occur ``l`` and
    ``r`` times. Its ``score`` is 1000000 a a / (l r), rounded down, at the cut
    that makes it lowest (of several, the first). A phrase is left out when a
    longer one around it has at least ``covered`` % of its occurrences. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``; equal scores rank by ``a``, then by the phrase's bytes.
    Repeated rows count each time; other columns are ignored; without words
    there are no rows.
    """
    counts = stored(frequent_phrases(documents, least), "phrase_counts")
    frequent = counts.filter("size > 0").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = frequent.filter("size > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) "
                   "div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    pairs = F.expr("array(substring_index(phrase, ' ', 2), substring_index(phrase, ' ', -2))")
    around = (frequent.filter("size = 3").select("lang", F.explode(pairs).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = lowest.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    best_first = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    for keys in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))).filter(F.col("rank") <= top)
    return kept.join(counts.filter("size = 0").select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


# The same phrases, for three words, ten occurrences, 50 % and the best 2000.
COLLOCATIONS_SQL = """
WITH pieces AS (
  SELECT COALESCE(lang, 'und') AS lang, list_filter(string_split_regex(piece, '[ \\t]+'), lambda w: w <> '') AS words
  FROM (SELECT lang, unnest(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                               '[.,;:!?\\n\\x0B\\f\\r]')) AS piece FROM documents)
), places AS (
  SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2),
                                           lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
  FROM pieces, (VALUES (1), (2), (3)) s(size)
), total AS (
  SELECT lang, SUM(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), f AS (
  SELECT lang, size, phrase, COUNT(*) AS n FROM places GROUP BY ALL
), candidates AS (
  SELECT lang, size, phrase, n AS a, string_split(phrase, ' ') AS w FROM f WHERE size > 1 AND n >= 10
), cuts AS (
  SELECT lang, phrase, a, k, array_to_string(w[1:k], ' ') AS left_part, array_to_string(w[k + 1:], ' ') AS right_part
  FROM candidates, (VALUES (1), (2)) cut(k) WHERE k < size
), scored AS (
  SELECT c.lang, c.phrase, a, k, l.n AS l, r.n AS r, 1000000::HUGEINT * a * a // (l.n::HUGEINT * r.n) AS score
  FROM cuts c JOIN f l ON l.lang = c.lang AND l.phrase = c.left_part JOIN f r ON r.lang = c.lang AND r.phrase = c.right_part
), around AS (
  SELECT lang, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase, a AS longer
  FROM candidates WHERE size = 3
), lowest AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), kept AS (
  SELECT s.* FROM lowest s LEFT JOIN (SELECT lang, phrase, MAX(longer) AS longer FROM around GROUP BY ALL) l USING (lang, phrase)
  WHERE longer IS NULL OR 100 * longer < 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score::BIGINT AS score
FROM kept JOIN total USING (lang)
QUALIFY rank <= 2000
"""


class Shard:
    """Text of one language that is being gathered for an index."""

    def __init__(self) -> None:
        self.known, self.texts, self.parts, self.size = Known(), [""], [np.zeros(1, np.int32)], 0

    def add(self, texts: pa.Array) -> None:
        words = split_words(texts, BLANK | PHRASE_END, lower=True)
        if not len(words.code):
            return
        self.texts += self.known.add(words)
        number = self.known.find(words.code) + 1
        # A piece ends where a mark or another text follows.
        marks = np.cumsum(np.append(0, PHRASE_END[words.raw]), dtype=np.int32)
        cut = np.flatnonzero((words.row[1:] != words.row[:-1]) | (marks[words.start[1:]] > marks[words.end[:-1]])) + 1
        self.parts += [np.insert(number, cut, 0).astype(np.int32), np.zeros(1, np.int32)]
        self.size += len(number)

    def counts(self, lang: str) -> Iterator[pa.RecordBatch]:
        """The rows of :func:`count_phrases`."""
        if not self.size:
            return
        index = PhraseIndex(np.concatenate(self.parts), 3)
        names, words = pa.array(self.texts), index.single_words()
        self.parts.clear()
        yield from _rows(lang, names, Phrases([np.zeros(1, np.int64)], np.array([self.size]), None, None))
        yield from _rows(lang, names, words)
        pairs = index.extend(words, left=True)[0]
        for found in index.extend(pairs, left=False):
            yield from _rows(lang, names, found)


def _rows(lang: str, names: pa.Array, phrases: Phrases) -> Iterator[pa.RecordBatch]:
    for begin in range(0, len(phrases.count), BATCH_ROWS):
        first, *others = (names.take(pa.array(column[begin:begin + BATCH_ROWS])) for column in phrases.words)
        if others:
            first = pc.binary_join_element_wise(first, others[0], " ")
        third = others[1] if len(others) > 1 else pa.nulls(len(first), pa.string())
        count = pa.array(phrases.count[begin:begin + BATCH_ROWS].astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(first)), first, third, count], ["lang", "first", "third", "n"])

"""Toxicity of texts by a support vector machine on a subsequence string kernel.

The kernel counts the letter sequences that two words share, gaps allowed, so
``i-d.i_ot`` stays close to the word it hides. It is approximated by Nystrom
features, the similarities to a few landmark words, on which a linear
classifier is trained. A text scores as its most toxic word.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import stored
from kiln.llm.words import SPACE, Known, Words, give_back, slices, split_words

# Shared sequences of ORDER letters count; each letter they span multiplies by DECAY.
ORDER, DECAY = 3, 0.7
# Longer words are scored in overlapping pieces of this many letters.
PIECE = 24
# Characters put between letters are left out of a word.
PUNCTUATION = dict.fromkeys(map(ord, string.punctuation))
# Margins beyond this are equally sure.
CLIP = 10.0
# Sequences looked up at once, and text bytes scored at once.
BATCH = 1 << 17
SCORED_BYTES = 1 << 19


def encode(words: list[str], width: int) -> np.ndarray:
    """Code points of words in rows of ``width``, padded with zeros."""
    joined = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return joined.reshape(len(words), width)


def string_kernel(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Subsequence kernel of every row of ``words`` with every row of ``others``."""
    width = others.shape[1]
    gap = np.subtract.outer(np.arange(width), np.arange(width))
    reach = np.where(gap <= 0, DECAY ** np.abs(gap), 0).astype(np.float32)
    shape = (len(words), len(others), width)
    before = [np.ones(shape, np.float32), *(np.zeros(shape, np.float32) for _ in range(ORDER - 1))]
    total = np.zeros(shape[:2], np.float32)
    for letter in words.T:
        same = ((letter[:, None, None] == others[None]) & (letter != 0)[:, None, None]) * np.float32(DECAY ** 2)
        for level in range(ORDER - 1, -1, -1):
            ended = same * before[level]
            if level == ORDER - 1:
                total += ended.sum(2)
            else:
                upper = before[level + 1]
                upper *= np.float32(DECAY)
                # Sequences that end at a letter of the other word count from its next letter on.
                upper[:, :, 1:] += (ended.reshape(-1, width) @ reach).reshape(shape)[:, :, :-1]
    return total


def pieces(word: str) -> list[str]:
    return [word[i:i + PIECE] for i in range(0, max(1, len(word) - PIECE // 2), PIECE // 2)]


@dataclass
class Model:
    """A trained classifier: landmarks, weights on their similarities, and the score's slope and offset."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    @cached_property
    def sequences(self) -> tuple[np.ndarray, np.ndarray]:
        """The letters of the landmarks, and one weight for each sequence of ``ORDER`` of them.

        A margin is a weighted sum of kernels, and each kernel a sum over
        sequences, so the weights can be added up by sequence once. Scoring a
        word then takes no comparison with every landmark.
        """
        marks = encode(self.landmarks, max(map(len, self.landmarks)))
        letters = np.unique(marks[marks > 0])
        table = np.zeros((len(letters) + 1,) * ORDER)
        scaled = self.weights / np.sqrt(_diagonal(marks))
        for mark, weight in zip(marks, scaled):
            own = np.searchsorted(letters, mark[mark > 0]) + 1
            at, decay = _sequences(len(own))
            np.add.at(table, tuple(own[at].T), weight * decay)
        return letters, table

    def margins(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word from the toxic side's border."""
        bare = [w.lower().translate(PUNCTUATION) for w in words]
        parts = [(i, p) for i, w in enumerate(bare) for p in pieces(w)]
        distinct = sorted({p for _, p in parts}, key=len)
        got: dict[str, float] = {}
        for length, same in groupby(distinct, len):
            some = list(same)
            step = max(1, BATCH // max(1, len(_sequences(length)[1])))
            for i in range(0, len(some), step):
                got.update(zip(some[i:i + step], self._of_length(some[i:i + step], length)))
        result = np.full(len(words), -np.inf)
        np.maximum.at(result, [i for i, _ in parts], [got[p] for _, p in parts])
        return result

    def _of_length(self, words: list[str], length: int) -> np.ndarray:
        if length < ORDER:
            return np.full(len(words), self.bias)
        letters, table = self.sequences
        rows = encode(words, length)
        at = np.minimum(np.searchsorted(letters, rows), len(letters) - 1)
        own = np.where(letters[at] == rows, at + 1, 0)
        places, decay = _sequences(length)
        total = table[tuple(own[:, places[:, k]] for k in range(ORDER))] @ decay
        # A word of NUL characters alone is like no other.
        norm = np.sqrt(_diagonal(rows))
        return np.divide(total, norm, out=np.zeros(len(words)), where=norm > 0) + self.bias


@lru_cache(maxsize=None)
def _sequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of ``ORDER`` letters in order in a word of this length, and how far each decays."""
    places = np.array(list(combinations(range(length), ORDER)), np.int64).reshape(-1, ORDER)
    return places, DECAY ** (places[:, -1] - places[:, 0] + 1.0) if len(places) else np.zeros(0)


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values scaled to 1 for equal words; words too short for the kernel get 0."""
    rows, marks = encode(words, max(map(len, words)) or 1), encode(landmarks, max(map(len, landmarks)))
    norms = np.sqrt(np.outer(_diagonal(rows), _diagonal(marks)))
    kernel = np.concatenate([string_kernel(rows[i:i + 256], marks) for i in range(0, len(rows), 256)])
    return np.divide(kernel, norms, out=np.zeros(norms.shape), where=norms > 0)


def _diagonal(rows: np.ndarray) -> np.ndarray:
    """``K(w, w)`` for each row, by the same recursion with one partner a row."""
    n, width = rows.shape
    before = np.zeros((ORDER, n, width + 1))
    before[0] = 1
    total = np.zeros(n)
    for i in range(width):
        same = ((rows[:, i, None] == rows) & (rows[:, i, None] != 0)) * DECAY ** 2
        total += (same * before[ORDER - 1][:, :-1]).sum(1)
        for level in range(ORDER - 2, -1, -1):
            ended = same * before[level][:, :-1]
            run = np.zeros(n)
            before[level + 1] *= DECAY
            for j in range(width):
                run = run * DECAY + ended[:, j]
                before[level + 1][:, j + 1] += run
    return total


def _fit(features: np.ndarray, toxic: np.ndarray, cost: float = 100.0) -> np.ndarray:
    """Weights and bias of a linear classifier by Newton steps on the squared hinge loss."""
    x = np.hstack([features, np.ones((len(features), 1))])
    y, w = np.where(toxic, 1.0, -1.0), np.zeros(x.shape[1])
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1)) * len(y) * cost
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * share[active, None]
        step = np.linalg.solve(np.eye(len(w)) + a.T @ x[active], a.T @ y[active])
        if np.allclose(step, w, atol=1e-6):
            break
        w = step
    return w


def _disguised(word: str) -> list[str]:
    """The word as it is and with a letter doubled, added or changed."""
    half = len(word) // 2
    return [word, word[:half] + word[half - 1:], word[:half] + "x" + word[half:], word[:half] + "0" + word[half + 1:]]


def train(labelled: DataFrame, max_rows: int = 6_000, landmarks: int = 128, support: int = 3) -> Model | None:
    """Fit a model to ``text`` and ``toxic`` (0 or 1) of about ``max_rows`` labelled rows.

    Beyond that many, rows are chosen by the hash of their text. The toxic
    words are those that nine in ten of their texts are toxic for, in more
    texts than chance explains. Near copies of one toxic text share all their
    words, so texts with the same smallest hash of three words in a row count once. Returns None
    where the labels hold no such word.
    """
    labelled = labelled.filter("text is not null and toxic is not null").select("text", "toxic")
    share = max_rows / max(labelled.count(), 1)
    sample = stored(labelled.withColumn("row", F.xxhash64("text")).filter(
        F.pmod("row", F.lit(1_000_003)) < F.lit(share * 1_000_003)), "labelled")
    words = sample.select("row", "toxic", F.split(F.lower("text"), r"[ \t-\r]+").alias("words"))
    words = words.withColumn("group", F.array_min(F.transform(
        "words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))))
    bare = F.regexp_replace("word", r"\p{Punct}+", "")
    words = words.select("row", "toxic", "group", F.explode(F.array_distinct("words")).alias("word")).withColumn("word", bare)
    counts = stored(words.filter(F.length("word").between(ORDER, PIECE)).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("bad"), F.count_distinct("group").alias("groups")), "words")
    rows, bad = sample.select("row", "toxic").distinct().agg(F.count("*"), F.sum("toxic")).first()
    if not bad or bad == rows:
        return None
    often = counts.filter(F.col("n") >= support).count()
    least = max(support, 1 + np.log(max(often, 1)) / np.log(rows / bad))
    found = [r.word for r in counts.filter(
        (F.col("groups") >= F.lit(float(least))) & (F.col("bad") >= 0.9 * F.col("n")) & (2 * F.col("groups") >= F.col("n")))
        .orderBy(F.desc("groups"), "word").limit(300).collect()]
    clean = [r.word for r in counts.filter("bad < 0.3 * n").orderBy(F.xxhash64("word")).limit(20_000).collect()]
    if not found or not clean:
        return None
    # Landmarks: the toxic words least like those before them, then clean ones.
    marks = found[:1]
    alike = similarities(found, marks)[:, 0]
    while len(marks) < min(landmarks * 3 // 4, len(found)):
        marks.append(found[int(np.argmin(alike))])
        alike = np.maximum(alike, similarities(found, marks[-1:])[:, 0])
    marks = sorted({*marks, *clean[:landmarks - len(marks)]})
    values, vectors = np.linalg.eigh(similarities(marks, marks))
    scale = (vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T

    toxic = [v for w in found for v in _disguised(w)]
    against = clean[:1500]
    for _ in range(3):
        features = similarities(toxic + against, marks) @ scale
        w = _fit(features, np.arange(len(features)) < len(toxic))
        model = Model(marks, scale @ w[:-1], w[-1])
        margins = model.margins(clean)
        against = sorted({*against, *(clean[i] for i in np.argsort(-margins)[:1500])})
    graded = score(sample, model).select("toxic", "margin").filter("margin > double('-Infinity')").collect()
    model.slope, model.offset = _calibrated(np.array([g.margin for g in graded]), np.array([g.toxic for g in graded], float))
    return model


def _calibrated(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (logistic regression)."""
    bad = toxic.sum()
    target = np.where(toxic == 1, (bad + 1) / (bad + 2), 1 / (len(toxic) - bad + 2))
    x = np.stack([np.clip(margins, -CLIP, CLIP), np.ones(len(margins))], 1)
    w = np.array([1.0, 0.0])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w = w + step / max(1, np.abs(step).max())
    return float(w[0]), float(w[1])


@dataclass
class _Met:
    """The words that a worker has met and their margins. It starts afresh beyond ``LIMIT`` words."""

    LIMIT = 2_000_000
    known: Known = field(default_factory=Known)
    margins: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def rate(self, words: Words, model: Model) -> np.ndarray:
        if len(self.margins) > self.LIMIT:
            self.__init__()
        # Only distinct words are looked up among the many known ones.
        code, sample, place = np.unique(words.code, return_index=True, return_inverse=True)
        if fresh := self.known.add(words._replace(code=code, start=words.start[sample], end=words.end[sample])):
            self.margins = np.append(self.margins, model.margins(fresh))
        return self.margins[self.known.find(code)][place]


@lru_cache(maxsize=1)
def _met(key: str) -> _Met:
    """What this worker keeps for the model ``key`` from one task to the next."""
    return _Met()


def _spelled(words: Words) -> Iterator[tuple[int, str]]:
    """Row and letters of every run of three or more words of one character, as in ``s p e l l``."""
    # Bytes that begin a character, counted up to each place.
    begun = np.append(0, np.cumsum((words.raw & 0xC0) != 0x80))
    single = begun[words.end] - begun[words.start] == 1
    change = np.flatnonzero(np.diff(np.concatenate([[False], single, [False]]).astype(np.int8)))
    for a, b in zip(change[::2], change[1::2]):
        cuts = [a, *(np.flatnonzero(np.diff(words.row[a:b])) + a + 1), b]
        for i, j in zip(cuts, cuts[1:]):
            if j - i >= 3:
                yield int(words.row[i]), b"".join(words.raw[x:y].tobytes() for x, y in zip(words.start[i:j], words.end[i:j])).decode()


def score_batches(batches: Iterator[pa.RecordBatch], model: Model, met: _Met) -> Iterator[pa.RecordBatch]:
    """The batches with the last columns ``margin`` and ``score``, in small slices, so that a task needs little memory."""
    for part in slices(batches, size=SCORED_BYTES):
        words = split_words(part.column("text"), SPACE)
        margin = np.full(len(part), -np.inf)
        if len(words.code):
            filled = np.flatnonzero(np.diff(words.first))
            margin[filled] = np.maximum.reduceat(met.rate(words, model), words.first[filled])
            if spelled := list(_spelled(words)):
                np.maximum.at(margin, [r for r, _ in spelled], model.margins([w for _, w in spelled]))
        rated = 1 / (1 + np.exp(-np.clip(model.slope * np.clip(margin, -CLIP, CLIP) + model.offset, -30, 30)))
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(margin), pa.array(rated)], [*part.schema.names, "margin", "score"])
    # The last texts are dropped first.
    part = words = None
    give_back()


def score(documents: DataFrame, model: Model | None) -> DataFrame:
    """Add ``margin`` (of the most toxic word) and ``score`` (0 to 1) to rows with ``text``.

    All columns are kept but earlier ones of these two names. A null or empty
    text, or one without words, has margin minus infinity and the lowest score.
    So have all texts where training found nothing toxic (``model`` is None).
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return score_batches(batches, model, _met(model.key))

    chosen = documents.select(*[c for c in documents.columns if c not in ("margin", "score")])
    if model is None:
        return chosen.withColumns({"margin": F.lit(float("-inf")), "score": F.lit(0.0)})
    schema = chosen.withColumns({"margin": F.lit(0.0), "score": F.lit(0.0)}).schema
    return chosen.mapInArrow(rate, schema)

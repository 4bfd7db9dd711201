"""Byte-pair encoding of documents with a public word-end vocabulary, and decoding.

A batch's distinct words are encoded together. An index maps each mergeable
pair to all its places in them; the pair of lowest rank is merged everywhere at
once, and the pairs that this makes join the index. Files in the JSON format of
the ``tokenizers`` library are read; that library also splits texts into words.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from kiln.llm.words import SPACE, Known, give_back, slices, split_words

# Words that a worker keeps encoded; beyond them it starts afresh, with the same results.
KEPT_WORDS = 1_000_000
# Text bytes handled at once, and new words encoded together: more take more memory, fewer take more time.
ENCODED_BYTES = 1 << 19
LEARNED_WORDS = 100_000


class Encoder:
    """A vocabulary with its merges, and the words encoded so far."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        vocab = spec["model"]["vocab"]
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # The library writes each byte of a word as one letter; ids of a byte within a word, and at its end.
        self.bytes = {ord(c): b for b, c in _byte_letters().items()}
        self.inner = np.array([vocab[_byte_letters()[b]] for b in range(256)], np.int32)
        self.last = np.array([vocab[_byte_letters()[b] + self.end] for b in range(256)], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs])
        self.right = np.array([vocab[b] for _, b in pairs])
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        made = {t: r for r, t in reversed([*enumerate(self.merged.tolist())])}
        if any(max(made.get(a, -1), made.get(b, -1)) >= r for r, (a, b) in enumerate(zip(self.left.tolist(), self.right.tolist()))):
            raise ValueError("a merge comes before the merges that make its parts")
        keys = self.left << 32 | self.right
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.forget()

    def forget(self) -> None:
        self.known = Known()
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, texts: list[str]) -> None:
        """Encode further texts without white space and keep their ids."""
        parts: dict[bytes, int] = {}
        flat, counts = [], []
        for text in texts:
            before = len(flat)
            word, mark = (text[:-1], text[-1:]) if text[-1] in ".,;:!?" else (text, "")
            if word.isalpha() and max(word) < "\u0130":
                # Latin letters, with or without a mark behind, are the bulk of most texts.
                flat.append(parts.setdefault(word.lower().encode(), len(parts)))
                if mark:
                    flat.append(parts.setdefault(mark.encode(), len(parts)))
            else:
                for piece in self.split_special.split(text) if self.split_special and "<" in text else [text]:
                    if piece in self.special:
                        flat.append(-1 - self.special[piece])
                    elif piece:
                        clean = self.library.normalizer.normalize_str(piece)
                        flat += [parts.setdefault(w.translate(self.bytes).encode("latin-1"), len(parts))
                                 for w, _ in self.library.pre_tokenizer.pre_tokenize_str(clean)]
            counts.append(len(flat) - before)
        ids, ends = self._merge(list(parts))
        flat = np.array(flat, np.int64)
        word = np.maximum(flat, 0)
        begin = np.append(ends, 0)[word]
        length = np.where(flat < 0, 1, np.append(ends, 0)[word + 1] - begin)
        got = spans(np.append(ids, 0), np.where(flat < 0, 0, begin), length)
        got[(np.cumsum(length) - length)[flat < 0]] = -1 - flat[flat < 0]
        sizes = np.cumsum(np.append(0, length))[np.cumsum([0, *counts])]
        self.ids = np.append(self.ids, got.astype(np.int32))
        self.ends = np.append(self.ends, self.ends[-1] + sizes[1:])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_order[at], -1)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word's ids begin."""
        first = np.cumsum([0, *map(len, words)])
        raw = np.frombuffer(b"".join(words), np.uint8)
        token = self.inner[raw]
        token[first[1:] - 1] = self.last[raw[first[1:] - 1]]
        n = len(token)
        before, after = np.arange(-1, n - 1, dtype=np.int32), np.arange(1, n + 1, dtype=np.int32)
        before[first[:-1]], after[first[1:] - 1] = -1, -1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(places: np.ndarray) -> None:
            """Add the pairs that begin at these places to the index."""
            places = places[after[places] >= 0]
            rank = self._ranks(token[places], token[after[places]])
            places, rank = places[rank >= 0], rank[rank >= 0]
            if not len(rank):
                return
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            bounds = [0, *cuts.tolist(), len(rank)]
            for a, b in zip(bounds, bounds[1:]):
                r = int(rank[a])
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(places[a:b])

        enter(np.arange(n, dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            # Earlier merges may have changed a listed place.
            at = at[(token[at] == self.left[rank]) & (after[at] >= 0)]
            at = at[token[after[at]] == self.right[rank]]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                taken, kept = -1, []
                for place, follows in zip(at.tolist(), after[at].tolist()):
                    if place != taken:
                        kept.append(place)
                        taken = follows
                at = np.array(kept)
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = self.merged[rank], -1
            after[at] = after[gone]
            following = after[at]
            before[following[following >= 0]] = at[following >= 0]
            previous = before[at]
            enter(np.unique(np.concatenate([previous[previous >= 0], at])))
        kept = token >= 0
        return token[kept], np.cumsum(np.append(0, kept))[first]

    def encode(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The batch in slices with the last columns ``ids`` and ``ids_sha256``."""
        if len(self.ends) > KEPT_WORDS:
            self.forget()
        parts, fresh = [], []
        for part in slices([batch], size=ENCODED_BYTES):
            words = split_words(part.column("text"), SPACE)
            # Only distinct words are looked up among the many known ones.
            code, sample, place = np.unique(words.code, return_index=True, return_inverse=True)
            fresh += self.known.add(words._replace(code=code, start=words.start[sample], end=words.end[sample]))
            parts.append((part, self.known.find(code).astype(np.int32)[place], words.first))
            if len(fresh) >= LEARNED_WORDS:
                self.learn(fresh)
                fresh = []
        if fresh:
            self.learn(fresh)
        for part, number, first in parts:
            length = self.ends[number + 1] - self.ends[number]
            ids = spans(self.ids, self.ends[number], length)
            ends = np.cumsum(np.append(0, length))[first].astype(np.int32)
            raw = ids.astype("<u4")
            digests = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, ids), pa.array(digests)],
                                             [*part.schema.names, "ids", "ids_sha256"])


@lru_cache(maxsize=1)
def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if visible in Latin-1, else the next from U+0100 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


def spans(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``values[b:b+n]`` for every begin and length, in a row."""
    return values[np.arange(length.sum()) + np.repeat(begin - (np.cumsum(length) - length), length)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The worker's encoder, with the words it has met in earlier tasks."""
    return Encoder(definition)


@lru_cache(maxsize=1)
def _tokens(definition: str) -> dict[int, bytes]:
    """The text of each token id, which is all that decoding needs."""
    spec = json.loads(definition)
    return {i: t.encode() for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def encode(documents: DataFrame, definition: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, without special tokens around them.

    ``ids_sha256`` is the hash of the ids as little-endian unsigned 32-bit
    integers. ``definition`` is the text of a tokenizer file. A null or empty
    text has an empty list. Other columns are kept, but for earlier ones of
    these names.
    """
    chosen = documents.drop("ids", "ids_sha256")
    held = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(held.value)
        for batch in batches:
            yield from encoder.encode(batch)
            give_back()

    return chosen.mapInArrow(run, T.StructType([
        *chosen.schema, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("ids_sha256", T.StringType())]))


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the tokens of ``ids`` joined by spaces, special ones included.

    The vocabulary drops white space and letter case, so this is its own
    spelling of the text, not the text. A null list gives an empty text.
    """
    chosen = encoded.drop("decoded")
    held = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(held.value).__getitem__
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                texts = [b" ".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                                 [*part.schema.names, "decoded"])

    return chosen.mapInArrow(run, T.StructType([*chosen.schema, T.StructField("decoded", T.StringType())]))

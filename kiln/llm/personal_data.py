"""Personal data in texts: addresses and numbers of exact form, and what a trained tagger adds.

Patterns find mail and network addresses, card and telephone numbers of
regular form. A character tagger reads the whole text and adds spans that the
patterns miss, such as ``jane at example dot com``. It is trained on the regular
spans of a sample, as they are and rewritten into irregular forms.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import stored
from kiln.llm.tagger import Tagger, classes
from kiln.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
SIGN = re.compile("[0-9@]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NETWORK = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Characters of a window in training and in reading; windows that are read overlap.
WINDOW, READ, OVERLAP = 64, 256, 32
# A tagged span is added if its least sure character is at least this probable.
SURE = 0.9
BATCH = 512
# Ways to write the at sign and the dots of an address, and what stands between the parts of numbers.
ADDRESS = ((" at ", " dot "), (" at ", "."), ("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", "."))
BETWEEN = {1: (" . ", "[.]", ",", "-", " dot "), 2: (".", "/", "_", "  ", " - "), 3: (" ", "-", ".", "/", "")}
DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

Span = tuple[int, int, int]  # start, kind, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, in one pass: each at sign with what stands around it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def regular_spans(text: str) -> list[Span]:
    """Spans of exact form, by start and kind. Those of different kinds may overlap."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in NETWORK.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _irregular(kind: int, span: str, draw: random.Random) -> str:
    """A regular span written in a way that the patterns miss."""
    if kind == 0:
        at, dot = draw.choice(ADDRESS)
        return span.replace(".", dot).replace("@", at)
    parts = re.findall("[0-9]+", span)
    if kind == 2:
        digits = "".join(parts)
        parts = [digits[i:i + 4] for i in range(0, len(digits), 4)]
    elif kind == 3:
        # Without the country's code, if that stands apart.
        parts = parts[draw.randrange(2) if len(parts) > 2 else 0:]
        if draw.random() < 0.25:
            return " ".join(DIGITS[int(d)] for d in "".join(parts))
    return draw.choice(BETWEEN[kind]).join(parts)


def _rewritten(text: str, spans: list[Span], draw: random.Random) -> tuple[str, list[Span]]:
    """The text with its spans in irregular forms, and where they stand then."""
    out, new, done, length = [], [], 0, 0
    for a, kind, b in spans:
        if a >= done:
            out += [text[done:a], _irregular(kind, text[a:b], draw)]
            begin = length + a - done
            length = begin + len(out[-1])
            new.append((begin, kind, length))
            done = b
    return "".join([*out, text[done:]]), new


def _tags(spans: list[Span], start: int) -> np.ndarray:
    """Tags of a window: 0 outside, then for each kind one for a span's first character and one for others."""
    tags = np.zeros(WINDOW, np.int64)
    for a, kind, b in spans:
        tags[max(a - start, 0):max(b - start, 0)] = 2 * kind + 2
        if 0 <= a - start < WINDOW:
            tags[a - start] = 2 * kind + 1
    return tags


def _examples(text: str) -> Iterator[tuple[int, str, list[int]]]:
    """Labelled windows of a text, each with its sort.

    Sorts are 0 for regular spans, 1 for irregular ones, 2 for digits and at
    signs outside of spans, and 3 for one window from anywhere.
    """
    draw = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    spans = regular_spans(text) if SIGN.search(text) else []
    places = [(3, text, spans, draw.randrange(len(text)))]
    if spans:
        other, moved = _rewritten(text, spans, draw)
        places += [(0, text, spans, a) for a, _, _ in spans] + [(1, other, moved, a) for a, _, _ in moved]
    end = 0
    for m in SIGN.finditer(text):
        if m.start() >= end and not any(a <= m.start() < b for a, _, b in spans):
            places.append((2, text, spans, m.start()))
            end = m.start() + WINDOW
    for sort, source, labels, at in places:
        start = max(0, at - draw.randrange(-WINDOW // 4, WINDOW - 8))
        yield sort, source[start:start + WINDOW].ljust(WINDOW), _tags(labels, start).tolist()


def train(documents: DataFrame, max_windows: int = 4_800) -> Tagger | None:
    """Fit a tagger to windows of ``documents``, labelled with the regular spans in them.

    At most ``max_windows`` different windows are used, as many of each sort (see
    ``_examples``), chosen by their hash. Returns None if no text has a regular span.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = [row for text in part.column("text").to_pylist() if text for row in _examples(text)]
            yield pa.RecordBatch.from_pydict({"sort": pa.array([r[0] for r in rows], pa.int32()),
                                              "window": pa.array([r[1] for r in rows], pa.string()),
                                              "tags": pa.array([r[2] for r in rows], pa.list_(pa.int64()))})

    windows = stored(documents.select("text").mapInArrow(cut, "sort int, window string, tags array<long>")
                     .groupBy("sort", "window").agg(F.min("tags").alias("tags")), "windows")
    rows = [row for sort in range(4) for row in windows.filter(F.col("sort") == sort).orderBy(
        F.xxhash64("window"), "tags").limit(max_windows // 4).collect()]
    if not any(r.sort == 0 for r in rows):
        return None
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.fit(np.array([classes(r.window) for r in rows]), np.array([r.tags for r in rows]), steps=600, batch=64, rate=0.03)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger reads in each text.

    Windows overlap. Each character takes its tag from the window in whose
    middle it lies most, and spans are read from the text's tags as a whole.
    """
    found: list[list[Span]] = [[] for _ in texts]
    places = [(i, s) for i, text in enumerate(texts) for s in range(0, max(len(text) - OVERLAP, min(len(text), 1)), READ - OVERLAP)]
    open_span: list | None = None  # text, start, kind, end, least probability
    for k in range(0, len(places), BATCH):
        some = places[k:k + BATCH]
        read = classes("".join([texts[i][s:s + READ].ljust(READ) for i, s in some])).reshape(-1, READ)
        tags, sure = tagger.decode(read)
        for row in np.flatnonzero(tags.any(1)).tolist():
            i, start = some[row]
            low = OVERLAP // 2 if start else 0
            high = READ - OVERLAP // 2 if start + READ < len(texts[i]) else READ
            for at in (low + np.flatnonzero(tags[row, low:high])).tolist():
                kind, first, place = (int(tags[row, at]) - 1) // 2, tags[row, at] % 2 == 1, start + at
                if open_span and not first and open_span[0] == i and open_span[2] == kind and open_span[3] == place:
                    open_span[3], open_span[4] = place + 1, min(open_span[4], sure[row, at])
                else:
                    # What doesn't begin with a first character is a piece of a span, not one.
                    _close(open_span, found)
                    open_span = [i, place, kind, place + 1, sure[row, at]] if first else None
    _close(open_span, found)
    return [[(a, kind, min(b, len(text))) for a, kind, b in spans if a < len(text)] for text, spans in zip(texts, found)]


def _close(span: list | None, found: list[list[Span]]) -> None:
    if span and span[4] >= SURE:
        found[span[0]].append((span[1], span[2], span[3]))


def find_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """All spans in ``text``, by ``doc_id``: ``regular`` ones and ``added`` ones.

    Both are arrays of ``start``, ``kind`` (a place in ``KINDS``) and ``end``
    (exclusive), in code points, sorted. Spans that the tagger reads are added
    where they touch no regular one. A null or empty text has none.
    """
    kind = "array<struct<start:int,kind:int,end:int>>"
    held = documents.sparkSession.sparkContext.broadcast(tagger)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for part in slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            regular = [regular_spans(t) if SIGN.search(t) else [] for t in texts]
            read = tagged_spans(texts, held.value) if held.value else [[] for _ in texts]
            added = [[s for s in new if not any(s[0] < b and a < s[2] for a, _, b in old)] for new, old in zip(read, regular)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array([[dict(zip(("start", "kind", "end"), s)) for s in row] for row in rows], struct)
                                          for rows in (regular, added))], ["doc_id", "regular", "added"])

    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id long, regular {kind}, added {kind}")

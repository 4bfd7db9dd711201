"""Token ids of a corpus in compact binary files, written and read on the executors.

Documents are encoded with a byte-level vocabulary and stored in order of their
ids. A token is stored as its place in the order of frequency, in one to four
bytes, and its length in two bits of a separate control byte that four tokens
share, so common tokens take one byte and a lookup table decodes many at once.

A file holds, in little-endian order: eight bytes ``KILNTOK1``; as 64-bit
integers the file's place among all files (partition and number), and its counts
of documents, control bytes, data bytes and distinct tokens; each document's id; a byte
each that is 0 for a null id; each document's number of tokens; the token ids in
order of frequency as 32-bit integers; the control bytes, of which each document
begins a new one; the data bytes; and a line end.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm.bpe import spans
from kiln.operators.ordering import range_bucket
from kiln.session import run_dir
from kiln.llm.words import Known, Words, row_words, slices, utf8_bytes

MAGIC = b"KILNTOK1"
# Tokens after which a file is closed (a document is never split), and tokens packed or unpacked at once (a multiple of four).
FILE_TOKENS = 8_000_000
AT_ONCE = 1_000_000
PACKED = {"doc_id": "long", "file": "string", "row": "long", "n_tokens": "long", "control": "binary", "data": "binary"}
# Text bytes encoded at once.
ENCODED_BYTES = 1 << 19
# Pieces of text that a worker keeps encoded; beyond them it starts afresh, with the same results.
KEPT_PIECES = 1_000_000

# For each control byte the lengths of its four tokens; for each length the bits that count.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)

_ASCII = np.arange(256)
_VISIBLE = (_ASCII > 0x20) & (_ASCII != 0x7F)
_SPACE = np.isin(_ASCII, [0x20, *range(0x09, 0x0E)])
_ALPHANUMERIC = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])
_MARK = _VISIBLE & ~_ALPHANUMERIC & (_ASCII < 0x80)
# First bytes of the letters that may be white space beyond ASCII, by their length.
_WIDE_SPACE = {2: [0xC2], 3: [0xE1, 0xE2, 0xE3]}


def split_pieces(texts: pa.Array, whole: Sequence[bytes] = ()) -> Words:
    """Cut texts into short pieces that repeat often, without cutting through the strings of ``whole``.

    Cuts are made before white space, after a single line end, and between a
    letter or digit and a mark. A byte-level vocabulary splits texts at all of
    these, so the pieces can be encoded one by one.
    """
    raw, offsets = utf8_bytes(texts)
    if not len(raw):
        return row_words(raw, offsets, *np.zeros((2, 0), np.int64))
    # Bytes that surely end, and surely begin, a visible letter.
    ends, begins = _VISIBLE[raw], _VISIBLE[raw]
    for length, firsts in _WIDE_SPACE.items():
        at = np.flatnonzero(np.isin(raw[:max(0, len(raw) - length + 1)], firsts))
        ends[at + length - 1], begins[at] = False, False
    cut = ends[:-1] & _SPACE[raw[1:]] | _ALPHANUMERIC[raw[:-1]] & _MARK[raw[1:]]
    cut[1:] |= ends[:-2] & (raw[1:-1] == 0x0A) & begins[2:]
    cut = np.append(True, cut)
    if whole:
        for found in re.finditer(b"|".join(map(re.escape, whole)), raw.tobytes()):
            cut[found.start() + 1:found.end()] = False
    cut[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    start = np.flatnonzero(cut)
    return row_words(raw, offsets, start, np.append(start, len(raw))[1:])


class PieceEncoder:
    """A tokenizer and the pieces it has encoded so far; texts repeat most of their pieces."""

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.whole = [token.content.encode() for token in self.library.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.ends = Known(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in a row, and where each text's begin and end."""
        if len(self.ends) > KEPT_PIECES:
            self.forget()
        pieces = split_pieces(texts, self.whole)
        # Only distinct pieces are looked up among the many known ones.
        code, sample, place = np.unique(pieces.code, return_index=True, return_inverse=True)
        fresh = self.known.add(pieces._replace(code=code, start=pieces.start[sample], end=pieces.end[sample]))
        # One by one: for batches the library starts threads of its own, which only compete with other tasks.
        found = [self.library.encode(piece, add_special_tokens=False).ids for piece in fresh]
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64))
        number = self.known.find(code)
        length = (self.ends[number + 1] - self.ends[number])[place]
        return spans(self.ids, self.ends[number][place], length), np.cumsum(np.append(0, length))[pieces.first]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def _width(definition: str) -> str:
    """The narrowest type that holds every id of the vocabulary."""
    return "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4"


def _joined(lists: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of byte strings in a row, and where each string's begin and end."""
    offsets = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset:lists.offset + len(lists) + 1]
    data = np.frombuffer(lists.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data.view(kind), (offsets - offsets[0]) // np.dtype(kind).itemsize


def _strings(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The reverse of :func:`_joined`."""
    offsets = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def encode_batches(batches: Iterator[pa.RecordBatch], encoder: PieceEncoder, kind: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` of each document, encoded in small slices, so that a task needs little memory."""
    for batch in slices(batches, size=ENCODED_BYTES):
        ids, ends = encoder.encode(batch.column("text"))
        ids = np.insert(ids, ends[1:], end_id).astype(kind)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _strings(ids, ends + np.arange(len(ends)))], ["doc_id", "ids"])
    # The worker lives on for later steps, which need the room.
    pa.default_memory_pool().release_unused()


def encode_documents(documents: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``, the bytes of the text's token ids and ``end_id``. A null text has the end id alone."""
    held = documents.sparkSession.sparkContext.broadcast(definition)
    kind = _width(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(batches, _encoder(held.value), kind, end_id)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def _token_counts(encoded: DataFrame, kind: str) -> DataFrame:
    """How often each token occurs, counted in each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_joined(batch.column("ids"), kind)[0], minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def pack(numbers: np.ndarray, at: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes for ``room`` places, data bytes and data lengths of 32-bit numbers that stand ``at`` these places."""
    length = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    sizes = np.zeros(room, np.uint8)
    sizes[at] = length - 1
    sizes = sizes.reshape(-1, 4)
    control = sizes[:, 0] | sizes[:, 1] << 2 | sizes[:, 2] << 4 | sizes[:, 3] << 6
    return control, numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]], length


def unpack(control: np.ndarray, data: np.ndarray, real: np.ndarray) -> np.ndarray:
    """The numbers at the ``real`` ones of all places; the others have no data."""
    length = LENGTHS[control].ravel()[real]
    begin = np.cumsum(length) - length
    last = len(data)
    padded = np.append(data, np.uint8(0)).astype(np.uint32)
    found = padded[begin] | padded[np.minimum(begin + 1, last)] << 8
    if length.max(initial=0) > 2:
        found |= padded[np.minimum(begin + 2, last)] << 16 | padded[np.minimum(begin + 3, last)] << 24
    return found & MASKS[length]


def write_tokens(documents: DataFrame, definition: str, folder: str, end_id: int) -> None:
    """Encode ``text`` of every document and write the tokens to files in ``folder``, in ascending order of ``doc_id``.

    ``definition`` is the text of a tokenizer file for byte-level encoding;
    ``end_id`` follows each document. Null ids come first. Rows of one id keep the
    order in which they were encoded. Other columns are ignored. An empty table
    gives no files with content.
    """
    spark = documents.sparkSession
    kind = _width(definition)
    path = run_dir(spark, "encoded")
    encode_documents(documents, definition, end_id).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.schema("doc_id long, ids binary").parquet(path)
    # One row for each entry of the vocabulary at most.
    counts = _token_counts(encoded, kind).collect()
    by_count = np.array([r.id for r in sorted(counts, key=lambda r: (-r.n, r.id))], np.int64)
    files = max(1, -(-sum(r.n for r in counts) // FILE_TOKENS))
    held = spark.sparkContext.broadcast(by_count)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.zeros(int(held.value.max(initial=-1)) + 1, np.uint32)
        place[held.value] = np.arange(len(held.value))
        for batch in batches:
            ids, ends = _joined(batch.column("ids"), kind)
            for begin, end in _runs(ends, AT_ONCE):
                size = np.diff(ends[begin:end + 1])
                # Every document begins with a control byte of its own; the places behind its last token take no data.
                room = np.cumsum(np.append(0, -(-size // 4) * 4))
                at = np.arange(size.sum()) + np.repeat(room[:-1] - (ends[begin:end] - ends[begin]), size)
                control, data, taken = pack(place[ids[ends[begin]:ends[end]]], at, int(room[-1]))
                used = np.append(0, np.cumsum(taken))[ends[begin:end + 1] - ends[begin]]
                yield pa.RecordBatch.from_arrays([*batch.slice(begin, end - begin).columns[:3], pa.array(size.astype(np.int64)),
                                                  _strings(control, room // 4), _strings(data, used)], list(PACKED))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, number, parts, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            ends = np.append(0, np.cumsum(batch.column("n_tokens").to_numpy()))
            for begin, end in _runs(ends, FILE_TOKENS // 4):
                parts.append(batch.slice(begin, end - begin))
                size += ends[end] - ends[begin]
                if size >= FILE_TOKENS:
                    yield _file(parts, held.value, partition, number)
                    number, parts, size = number + 1, [], 0
        if parts:
            yield _file(parts, held.value, partition, number)

    place = ["doc_id", "file", "row"]
    # Bounds from the ids alone, so that nothing is packed just to find them.
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(range_bucket(encoded, "doc_id", files))
    (encoded.select("doc_id", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "ids")
     .mapInArrow(packed, ", ".join(f"{name} {kind}" for name, kind in PACKED.items())).repartitionById(files + 1, part).sortWithinPartitions(*place)
     .mapInArrow(joined, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none").text(folder))


def _runs(ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` values each, at least a row."""
    begin = 0
    while begin < len(ends) - 1:
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + size, "right")) - 1)
        yield begin, end
        begin = end


def _file(parts: list[pa.RecordBatch], order: np.ndarray, partition: int, number: int) -> pa.RecordBatch:
    """One file's content."""
    doc_ids, sizes = (pa.chunked_array([part.column(name) for part in parts]).combine_chunks() for name in ("doc_id", "n_tokens"))
    control, data = ([_joined(part.column(name), "u1")[0].tobytes() for part in parts] for name in ("control", "data"))
    content = b"".join([
        MAGIC, np.array([partition, number, len(sizes), sum(map(len, control)), sum(map(len, data)), len(order)], "<i8").tobytes(),
        doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(), doc_ids.is_valid().to_numpy(False).astype(np.uint8).tobytes(),
        sizes.to_numpy().astype("<i8").tobytes(), order.astype("<u4").tobytes(), *control, *data])
    return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])


class TokenFile:
    """The parts of one file's content."""

    def __init__(self, content: bytes) -> None:
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        self.partition, self.number, docs, control, data, kinds = np.frombuffer(content, "<i8", 6, 8).tolist()
        at = 56
        parts = []
        for kind, count in (("<i8", docs), ("u1", docs), ("<i8", docs), ("<u4", kinds), ("u1", control), ("u1", data)):
            parts.append(np.frombuffer(content, kind, count, at))
            at += parts[-1].nbytes
        self.doc_ids, self.named, self.sizes, self.order, self.control, self.data = parts
        self.tokens = int(self.sizes.sum())

    def documents(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Runs of documents with all their tokens."""
        room = np.cumsum(np.append(0, -(-self.sizes // 4)))
        used = 0
        for begin, end in _runs(room, AT_ONCE // 4):
            control, size = self.control[room[begin]:room[end]], self.sizes[begin:end]
            real = np.arange(size.sum()) + np.repeat(4 * (room[begin:end] - room[begin]) - (np.cumsum(size) - size), size)
            taken = int(LENGTHS[control].ravel()[real].sum())
            yield slice(begin, end), self.order[unpack(control, self.data[used:used + taken], real)]
            used += taken


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).filter("length > 1").select("content")


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    ``with_ids=False`` leaves out the ids, for checks and indexes.
    """
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [TokenFile(content.as_py()) for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays([pa.array([getattr(f, c) for f in files], pa.int64()) for c in
                                              ("partition", "number", "tokens")], ["partition", "number", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_py())
                before = np.cumsum(file.sizes) - file.sizes
                for docs, ids in file.documents():
                    raw, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(np.append(0, file.sizes[docs]))
                    sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
                    columns = [pa.array(np.full(len(sums), file.partition)), pa.array(np.full(len(sums), file.number)),
                               pa.array(file.doc_ids[docs], mask=file.named[docs] == 0), pa.array(before[docs]),
                               pa.array(file.sizes[docs]), pa.array(sums, pa.int64())]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32)))
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = ["partition", "number", "doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    files = _contents(spark, folder).mapInArrow(sizes, "partition long, number long, tokens long")
    # One row for each file.
    earlier = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("partition", "number", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    rows = _contents(spark, folder).mapInArrow(run, ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in names))
    return rows.join(starts, ["partition", "number"]).withColumn("start", F.col("start") + F.col("before")).select(*names[2:])

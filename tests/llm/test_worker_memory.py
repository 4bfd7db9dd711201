"""What a worker holds at once while it encodes, scores or compares large batches, and what it keeps."""

from __future__ import annotations

import random
import resource
import tracemalloc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pytest

from kiln.llm import bpe, ngram_join, toxicity
from kiln.llm.words import slices


@pytest.fixture(scope="module")
def batch() -> pa.RecordBatch:
    """Made-up texts of 6 MB in all, each with 150 words of its own and 750 usual ones."""
    rng = random.Random(7)
    usual = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(3000)]
    texts = [" ".join([*("".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(150)), *rng.choices(usual, k=750)])
             for _ in range(1000)]
    return pa.RecordBatch.from_pydict({"doc_id": range(1000), "text": texts})


def peak(work: Callable[[], Iterator[pa.RecordBatch]]) -> float:
    """Most memory that Python and numpy take in the course of ``work``, in MB."""
    tracemalloc.start()
    try:
        assert sum(len(part) for part in work()) == 1000
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_byte_pair_encoding_takes_little_memory(batch, tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    assert peak(lambda: encoder.encode(batch)) < 140


def test_scoring_takes_little_memory(batch):
    model = toxicity.Model(["badword", "worse", "clean"], np.array([1.0, 1.0, -1.0]), 0.0)
    assert peak(lambda: toxicity.score_batches(iter([batch]), model, toxicity._Met())) < 60


def test_signing_ngram_sets_takes_little_memory(batch):
    hashed = batch.append_column("text_hash", batch.column("doc_id"))
    often = np.ones(ngram_join.SKETCH, np.int64)
    assert peak(lambda: ngram_join.sign_sets(iter([hashed]), 5, 80, often)) < 45


def test_freed_memory_goes_back_to_the_system(batch):
    def resident() -> float:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * resource.getpagesize() / 1e6

    # The last of many small arrays stays, so the C library cannot simply cut off the end of its heap.
    arrays = [np.ones(8000) for _ in range(1500)]
    last = arrays.pop()
    arrays.clear()
    before = resident()
    assert sum(len(part) for part in slices(iter([batch]))) == len(batch)
    assert before - resident() > 60
    assert last.all()

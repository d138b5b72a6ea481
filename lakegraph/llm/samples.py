"""Which rows models learn from, and small slices of what tasks read."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_part(part: int, of: int) -> Column:
    """Whether the crc32 of a row's doc_id, as text, leaves `part` when divided by `of`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == part


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most `max_rows` labelled documents, picked by a hash of their id.

    Rows without an id or a label are left out; the picked ids are bounded, so they are broadcast.
    """
    ids = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    picked = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def slices(batches: Iterator[pd.DataFrame], rows: int = 512) -> Iterator[pd.DataFrame]:
    """The batches in smaller parts, so that what a task makes of them stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows].reset_index(drop=True)


def text_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about `size` bytes of the column `text`; one long text is a part of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield batch.slice(a, b - a)


_kept: dict[tuple, object] = {}


def kept_in_worker(make: Callable, *arguments):
    """What `make` gives for `arguments`, made once in a Python worker and kept for its next tasks of this kind."""
    if (make, *arguments) not in _kept:
        free_worker()
        _kept[make, *arguments] = make(*arguments)
    return _kept[make, *arguments]


def free_worker() -> None:
    """Drop what tasks of another kind kept in this Python worker, before a task that needs the memory.

    Allocators keep freed memory for later use, over 100 MB after large batches of texts, so they are told to return it.
    """
    _kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)

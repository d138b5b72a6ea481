"""Count terms in packed form: short ones as one or two 64-bit integers, long ones by length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.llm.samples import text_slices

CHUNK = 4 << 20  # bytes of text packed at once
COUNTS = "lang string, source string, term binary, n long, docs long"

_BYTES = np.arange(256)
LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z")) | (_BYTES >= 128)
LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)


def radix_order(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """`order`, which lists places in `keys`, sorted by unsigned key, 16 bits at a time; equal keys keep their order."""
    for shift in range(0, 8 * keys.itemsize, 16):
        digit = (keys >> keys.dtype.type(shift)).astype(np.uint16)
        if len(digit) and (digit != digit[0]).any():
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def packed_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to 8 bytes of `data` from each start as an unsigned integer, padded with zeros on the right.

    `data` must go on for 8 bytes after the last start. Numeric order is byte order.
    """
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    free = (8 * (8 - np.clip(lengths, 0, 8))).astype(np.uint64)
    words = windows[starts].astype(np.uint64)
    return np.where(lengths > 0, words >> np.minimum(free, 63) << np.minimum(free, 63), np.uint64(0))


def sorted_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per bucket of terms: their places in order of term and group, and where a new term or group begins.

    One bucket holds terms of up to 8 bytes as one integer each, one those of up to 16 as two; longer terms
    have a bucket for each length, sorted as bytes. Equal terms of a group keep their order.
    """
    for low, high in ((0, 8), (8, 16)):
        places = np.flatnonzero((lengths > low) & (lengths <= high))
        order = np.arange(len(places))
        keys = [group[places]]
        for at in range(0, high, 8):
            keys.append(packed_words(data, starts[places] + at, lengths[places] - at))
        for key in keys[:0:-1] + keys[:1]:
            order = radix_order(key, order)
        yield places[order], np.logical_or.reduce([np.diff(key[order], prepend=~key[order[:1]]) != 0 for key in keys])
    long = np.flatnonzero(lengths > 16)
    long = long[np.argsort(lengths[long], kind="stable")]
    for places in np.split(long, np.flatnonzero(np.diff(lengths[long])) + 1):
        if len(places):
            width = int(lengths[places[0]])
            terms = np.array([data[s : s + width].tobytes() for s in starts[places].tolist()], f"S{width}")
            order = np.lexsort((terms, group[places])) if len(places) > 1 else np.zeros(1, np.int64)
            terms, places = terms[order], places[order]
            yield places, np.concatenate([[True], (terms[1:] != terms[:-1]) | np.diff(group[places]).astype(bool)])


def count_chunk(texts: list[bytes], group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """(group, term, occurrences, texts) of every term in each group of `texts`, where `group` numbers the texts' groups."""
    raw = np.frombuffer(b"\0".join([b"", *texts, bytes(16)]), np.uint8)
    letter = LETTER[raw]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    data, lengths = LOWER[raw], ends - starts
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts)
    of = group[text].astype(np.uint32)
    found = []
    for places, new in sorted_runs(data, starts, lengths, of):
        first = np.flatnonzero(new)
        if len(first):
            new_text = new | (np.diff(text[places], prepend=-1) != 0)
            found.append((places[first], np.diff(first, append=len(places)), np.add.reduceat(new_text.astype(np.int64), first)))
    if not found:
        return np.zeros(0, np.int64), pa.array([], pa.binary()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, n, docs = (np.concatenate(x) for x in zip(*found))
    offsets = np.concatenate([[0], np.cumsum(lengths[places])])
    spread = np.arange(offsets[-1]) + np.repeat(starts[places] - offsets[:-1], lengths[places])
    terms = pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[spread])])
    return of[places].astype(np.int64), terms, n, docs


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in each group of `docs` (text, lang, source), and documents with it.

    A term is a longest run of ASCII letters and other characters beyond ASCII, with A-Z lower-cased, as UTF-8.
    Nulls count as empty; a very long text or term is counted whole; an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, CHUNK):
            numbers: dict[tuple, int] = {}
            keys = zip(part["lang"].to_pylist(), part["source"].to_pylist())
            group = np.array([numbers.setdefault(key, len(numbers)) for key in keys], np.int64)
            of, terms, n, documents = count_chunk(part["text"].to_pylist(), group)
            langs, sources = (pa.array(names, pa.string()).take(pa.array(of)) for names in zip(*numbers))
            yield pa.record_batch([langs, sources, terms, pa.array(n), pa.array(documents)], ["lang", "source", "term", "n", "docs"])

    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return filled.mapInArrow(count, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))

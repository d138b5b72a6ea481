"""Remove long byte strings that occur more than once in a corpus, by sorting sampled suffixes.

Every string of `length` bytes holds a sampled position: where the hash of the next 64 bytes
is smallest. The choice depends on the string alone, so all copies of a string are sampled at
the same place. Naming the sampled contexts settles most suffixes at once; only those at the edges of
copied passages are compared one by one by their own prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.samples import free_worker
from lakegraph.session import materialize
from lakegraph.sources.raw import read_raw_table

CORE = 64
PIECE = 1 << 18
STEP = 8
TEXTS = 512  # texts of a task handled at once
MAX_BROADCAST_BYTES = 64 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def core_hashes(data: bytes) -> np.ndarray:
    """A hash of the CORE bytes from each position on."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()
    n = len(data) - CORE + 1
    out = words[:n] * MIX
    for k in range(8, CORE, 8):
        out ^= out >> np.uint64(29)
        out += words[k : k + n]
        out *= MIX
    return out ^ (out >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def sampled_suffixes(data: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """(position, first, last): each sampled position and the starts of the strings that it stands for.

    Long texts are sampled in pieces; a run of starts may be cut there, which only leaves more
    of them to be compared one by one.
    """
    for begin in range(0, len(data) - length + 1, PIECE):
        piece = data[begin : begin + PIECE + length - 1]
        hashes = core_hashes(piece)
        places = np.arange(len(hashes), dtype=np.uint64)
        ranked = (hashes & ~np.uint64((1 << 24) - 1)) | places  # equal hashes: the leftmost wins
        chosen = sliding_minimum(ranked, length - CORE + 1) & np.uint64((1 << 24) - 1)
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        last = np.append(first[1:], len(chosen)) - 1
        yield from zip((chosen[first].astype(np.int64) + begin).tolist(), (first + begin).tolist(), (last + begin).tolist())


def by_span(keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """Rows (core, span, places) of the places in `found` (at, first, last, core, span), in the order of their first place.

    Places with the same core and span share a row, so a passage that many texts hold travels once for all of them.
    """
    order = np.lexsort((found[:, 4], found[:, 3]))
    new = np.append(True, (np.diff(found[order, 3:], axis=0) != 0).any(axis=1))
    leader = np.empty(len(found), np.int64)
    leader[order] = order[new][np.cumsum(new) - 1]
    order = np.argsort(leader, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(leader[order]) != 0))
    columns = [keys, found[:, 0], found[:, 1], found[:, 2]]
    place = pa.StructArray.from_arrays([pa.array(c[order]) for c in columns], ["key", "at", "first", "last"])
    places = pa.ListArray.from_arrays(pa.array(np.append(heads, len(found)), pa.int32()), place)
    return pa.record_batch([pa.array(found[order[heads], 3]), pa.array(found[order[heads], 4]), places], ["core", "span", "places"])


def placed(texts: DataFrame, find: Callable[[dict], Iterator[tuple[int, int, int, int, int]]]) -> DataFrame:
    """(core, span, places) of what `find` yields for each row of `texts`: at, first, last, core and span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                rows = batch.slice(at, TEXTS).to_pylist()
                found = [list(find(row)) for row in rows]
                keys = np.repeat(np.array([row["key"] for row in rows], np.int64), [len(some) for some in found])
                if len(keys):
                    yield by_span(keys, np.array([place for some in found for place in some], np.uint64).view(np.int64))

    return texts.mapInArrow(run, "core long, span long, places array<struct<key: long, at: long, first: long, last: long>>")


def covered(ranges: pa.ListArray, length: int) -> pa.ListArray:
    """Maximal byte ranges (first, end) covered by strings of `length` bytes whose starts lie in each text's ranges (first, last)."""
    flat = ranges.flatten()
    first, end = flat.field("first").to_numpy(), flat.field("last").to_numpy() + length
    text = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
    shift = text * (end.max(initial=0) + 1)  # lays the texts one after the other
    order = np.argsort(first + shift, kind="stable")
    first, end, text, shift = first[order], end[order] + shift[order], text[order], shift[order]
    reach = np.maximum.accumulate(end)
    apart = (first + shift)[1:] > reach[:-1]
    head, tail = np.flatnonzero(np.append(True, apart)[: len(first)]), np.flatnonzero(np.append(apart, True)[: len(first)])
    spans = pa.StructArray.from_arrays([pa.array(first[head]), pa.array((reach - shift)[tail])], ["first", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[head], np.arange(len(ranges) + 1)), pa.int32()), spans)


def beside_text(texts: DataFrame, ranges: DataFrame, name: str) -> DataFrame:
    """`texts` with the ranges (at, first, last) of their key as a list; texts without any are left out.

    The ranges are broadcast while they stay below 64 MB, so that texts aren't shuffled; beyond that both sides are.
    """
    grouped = materialize(ranges.groupBy("key").agg(F.collect_list(F.struct("at", "first", "last")).alias("ranges")), name)
    size = grouped.agg(F.sum(F.size("ranges") * 24 + 48)).first()[0] or 0
    return texts.join(F.broadcast(grouped) if size <= MAX_BROADCAST_BYTES else grouped, "key")


def settle(samples: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Sort out `samples` (core, span, places): starts that repeat, and places still open.

    `core` names the bytes that all strings of a place share, `span` all bytes they cover. A core that
    occurs once says that nothing repeats there; equal spans repeat all their starts. What is open are
    single spans of a repeated core, with one example of each other span of that core.
    """
    n = F.sum(F.size("places")).alias("n")
    same = F.min("span") == F.max("span")
    cores = materialize(samples.groupBy("core").agg(n, same.alias("same")).filter("n > 1").select("core", "same"), f"{name}-cores")
    mixed_only = lambda c: F.when(~F.col("same"), F.col(c)).alias(c)
    found = materialize(samples.join(cores, "core").select("places", "same", mixed_only("core"), mixed_only("span")), f"{name}-found")
    mixed = found.filter("not same")
    place = F.min(F.array_min("places")).alias("place")
    spans = materialize(mixed.groupBy("span").agg(n, F.min("core").alias("core"), place), f"{name}-spans")
    repeated = materialize(spans.filter("n > 1").select("span"), f"{name}-repeated")
    unlike = materialize(spans.groupBy("core").agg(F.min("n").alias("fewest")).filter("fewest = 1").select("core"), f"{name}-unlike")
    settled = found.filter("same").select("places").unionAll(mixed.join(repeated, "span").select("places"))
    return settled.select(F.inline("places")).select("key", "first", "last"), spans.join(unlike, "core").select("place.*")


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """(key, first, last): ranges of positions in `texts` (key, data) whose next `length` bytes also start elsewhere.

    Three levels of names settle ever smaller ranges of starts: all that one sampled position stands for,
    then eight at a time counted from that position, then single ones by their own prefix.
    Only ranges where a copied passage begins or ends reach the next level.
    """
    digest = xxhash.xxh64_intdigest

    def sample(row: dict) -> Iterator[tuple[int, int, int, int, int]]:
        data = row["data"]
        for at, first, last in sampled_suffixes(data, length):
            yield at, first, last, digest(data[at : at + CORE]), digest(data[first : last + length])

    def split(row: dict) -> Iterator[tuple[int, int, int, int, int]]:
        data = row["data"]
        for r in row["ranges"]:
            low = r["first"]
            while low <= r["last"]:
                top = r["at"] - (r["at"] - low) // STEP * STEP
                high = min(r["last"], top)
                yield top, low, high, digest(data[top : top - STEP + 1 + length]), digest(data[low : high + length])
                low = high + 1

    def single(row: dict) -> Iterator[tuple[int, int, int, int, int]]:
        for r in row["ranges"]:
            for i in range(r["first"], r["last"] + 1):
                prefix = digest(row["data"][i : i + length])
                yield i, i, i, prefix, prefix

    long_enough = texts.filter(F.octet_length("data") >= length)
    wide, open_wide = settle(materialize(placed(long_enough, sample), "samples"), "wide")
    narrow, open_narrow = settle(materialize(placed(beside_text(long_enough, open_wide, "open-wide"), split), "parts"), "narrow")
    starts = materialize(placed(beside_text(long_enough, open_narrow, "open-narrow"), single), "starts")
    return wide.unionAll(narrow).unionAll(settle(starts, "single")[0])


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every row of `docs` with the bytes left after removing repeated strings.

    Adds `kept` (the remaining bytes, joined), `n_bytes` and `removed` (ranges first, end). A
    byte goes when it lies in a string of `length` bytes (at least 72) that also starts anywhere
    else in the corpus, in the same text included; all strings are judged on the input. Strings never
    cross texts. Null texts count as empty; repeated rows repeat each other's strings, so
    long ones vanish entirely; an empty table stays empty.
    """
    if length < CORE + 8:
        raise ValueError(f"length must be at least {CORE + 8}")
    data = F.coalesce(F.encode(F.col("text"), "UTF-8"), F.lit(b""))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    starts = repeated_starts(keyed.select(F.col("_key").alias("key"), data.alias("data")), length)
    spans_type = "array<struct<first: long, end: long>>"

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("key"), covered(batch.column("ranges"), length)], ["_key", "removed"])

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        rows = []
        for text, spans in zip(texts, removed):
            edges = [0, *(edge for r in spans for edge in (r["first"], r["end"])), len(text)]
            rows.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pd.Series(rows)

    marks = starts.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    spans = materialize(marks.mapInArrow(merge, f"_key long, removed {spans_type}"), "removed-spans")
    size = spans.agg(F.sum(F.size("removed") * 16 + 48)).first()[0] or 0
    marked = keyed.join(F.broadcast(spans) if size <= MAX_BROADCAST_BYTES else spans, "_key", "left")
    removed = F.coalesce("removed", F.array().cast(spans_type))
    return marked.select(
        *(marked[c] for c in docs.columns if c not in ("kept", "n_bytes", "removed")),
        cut(data, removed).alias("kept"), F.octet_length(data).cast("long").alias("n_bytes"), removed.alias("removed"),
    )


def strip_repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What removing strings of 200 repeated bytes takes from each document, with a hash of the rest."""
    cut = remove_repeated_strings(read_raw_table(spark, base, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["first"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.components import connected_components
from lakegraph.llm.samples import free_worker
from lakegraph.session import materialize
from lakegraph.sources.raw import read_raw_table

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)

# A 64-bit fingerprint is cut into three segments: (shift, width).
SEGMENTS = ((42, 22), (21, 21), (0, 21))

# Generator polynomial of the binary [23, 12] Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_GENERATOR = 0b110001110101


def fingerprint(text: str | None, words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of non-blank bytes with A-Z lower-cased; each shingle counts through its
    XXH64 (seed 42). A bit is set where over half the hashes set it. A text with fewer words
    is one shingle; without words the fingerprint is zero.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = [e + i for i, e in enumerate(accumulate(map(len, tokens)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], 42) for s, e in zip(starts, ends[words - 1 :] or [len(joined)])])
    columns = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(columns)).view(">i8")[0])


def fingerprint_column(text: Column | str, words: int = 3) -> Column:
    """`fingerprint` of a text column."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        free_worker()
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def golay_errors() -> np.ndarray:
    """The correctable error (up to three of 23 bits) of each of the 2,048 syndromes."""
    bits = 1 << np.arange(23)
    one = np.append(bits, 0)
    errors = np.unique(one[:, None, None] ^ one[None, :, None] ^ one[None, None, :])
    table = np.zeros(2048, np.int64)
    table[golay_syndrome(errors)] = errors
    return table


def golay_syndrome(values: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit value by the generator polynomial."""
    rest = values.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


def golay_keys(values: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Indices of the codewords that a value or a one-bit neighbour of it decodes to, as 24 columns.

    Every value lies within three bits of exactly one codeword. Two values at most two bits
    apart have a common neighbour one bit from each, so they share at least one index.
    """
    near = values[:, None] ^ np.append(0, 1 << np.arange(23))[None, :]
    return (near ^ errors[golay_syndrome(near)]) >> 11


def bucket_keys(fingerprints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: fingerprints within two bits of each other share a key.

    Two differing bits leave one of three segments untouched; that segment's exact value and
    the Golay indices of the next segment make the key, at most 18 for each fingerprint.
    """
    words = fingerprints.view(np.uint64)
    parts = [((words >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64) for shift, width in SEGMENTS]
    rows, keys = [], []
    for i, part in enumerate(parts):
        near = np.sort(golay_keys(parts[(i + 1) % 3], errors), axis=1)
        first = np.ones(near.shape, bool)
        first[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(first)
        rows.append(row)
        keys.append((i << 34) | (part[row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values in column `fingerprint` at most `max_bits` (0 to 2) apart."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        errors = golay_errors()
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            rows, keys = bucket_keys(values, errors)
            yield pd.DataFrame({"key": keys, "value": values[rows]})

    keys = materialize(fingerprints.select("fingerprint").distinct().mapInPandas(keyed, "key long, value long"), "golay-keys")
    left, right = keys.select("key", F.col("value").alias("a")), keys.select("key", F.col("value").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return left.join(right, (left["key"] == right["key"]) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `docs` (doc_id, text).

    Equal fingerprints form one class; classes link when their fingerprints differ in at most
    `max_bits` bits, and component_id is the smallest doc_id reachable over links. Only
    distinct fingerprints are compared, so exact copies cost one row each. Null and blank
    texts have fingerprint zero and link like any other; an empty table gives no rows.
    """
    marked = materialize(docs.select("doc_id", fingerprint_column("text", words).alias("fingerprint")), "fingerprints")
    classes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    links = materialize(fingerprint_links(classes, max_bits), "fingerprint-links")
    ends = links.join(classes.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("x")), "a").join(
        classes.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("y")), "b"
    )
    groups = connected_components(ends, "x", "y")
    named = materialize(
        classes.join(groups, classes["first_id"] == groups["id"], "left").select(
            "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
        ),
        "components",
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints as hexadecimal text, one row per document."""
    found = near_duplicates(read_raw_table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

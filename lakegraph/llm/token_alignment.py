"""Align the tokens of two public tokenizers, and count linked token pairs through inverted document bitmaps."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakegraph.llm.samples import kept_in_worker, text_slices
from lakegraph.session import materialize
from lakegraph.sources.raw import read_raw_table

BLOCK_BYTES = 8 << 20  # text whose documents share a bitmap
SLICE_BYTES = 1 << 20  # text split into words at once
PLACE_BITS = 16
ID_BITS = 20
MAX_WORDS = 200_000  # kept at hand in a task
MAX_WORD_BYTES = 32 << 20
# Both tokenizers start a new token where one of these follows a visible character.
WORD_START = re.compile(r"(?<=\S)(?=[ \n])")

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
INDEX = f"block long, place int, {DOCUMENT}, pair long, plane int, n long, bitmap binary"
SCORED = DOCUMENT.replace("groups_sha256", "n_best long, count_sum long, groups_sha256")


def byte_level_table() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 characters stand for themselves, the rest follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Tokens of words by both tokenizers, cut into groups where both end; words met before are kept at hand.

    A word begins with the white space before it. Neither tokenizer joins what `WORD_START` parts, so a text's
    tokens and groups are those of its words in a row.
    """

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        table = byte_level_table()
        vocabulary = sorted(self.a.get_vocab(with_added_tokens=True).items(), key=lambda x: x[1])
        self.a_bytes = [bytes(table[c] for c in token) for token, _ in vocabulary]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        # Ids as text, followed by what comes after them within a group and at its end.
        self.a_texts, self.b_texts = (np.array([[b"%d," % i, b"%d%s" % (i, end)] for i in range(len(x))], object) for x, end in ((self.a_bytes, b"|"), (self.b_bytes, b";")))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes | None] = []  # of each word, None if a tokenizer changes its bytes
        self.counts = array("q")  # of each word: tokens of both kinds, groups, links
        self.pairs = array("q")  # links of all words in a row
        self.size = 0

    def words(self, texts: list[str | None]) -> list[list[int]]:
        """Numbers of the words of each text with a blank before it, in order; none for a null or empty text."""
        split = [WORD_START.split(" " + t) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.known))
        for at in range(0, len(new), 4096):
            part = new[at : at + 4096]
            a = [x.ids for x in self.a.encode_batch_fast(part, add_special_tokens=False)]
            # The piece tokenizer puts a blank before what it reads; the letter after that keeps it off the word.
            b = [ids[1:] for ids in self.b.encode(["x" + w for w in part], num_threads=1)]
            data = [w.encode("utf-8", "replace") for w in part]
            kept = [x == b"".join(map(self.a_bytes.__getitem__, i)) == b"".join(map(self.b_bytes.__getitem__, j)) for x, i, j in zip(data, a, b)]
            changed = [w for w, k in zip(part, kept) if not k]
            self.size += sum(map(len, data))
            self.known.update(zip([*itertools.compress(part, kept), *changed], itertools.count(len(self.groups))))
            self._learn(list(itertools.compress(a, kept)), list(itertools.compress(b, kept)))
            self.groups += [None] * len(changed)
            self.counts.extend([0] * 4 * len(changed))
        return [list(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, a_ids: list[list[int]], b_ids: list[list[int]]) -> None:
        """Keep groups, counts and links of words that have these tokens, as if the words stood in one text."""
        a, b = (np.fromiter(itertools.chain.from_iterable(x), np.int64) for x in (a_ids, b_ids))
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # Between two neighbouring ends lies one token of each kind, and every two that overlap meet there once.
        ends = np.union1d(a_ends, b_ends)
        self.pairs.frombytes((a[np.searchsorted(a_ends, ends)] << ID_BITS | b[np.searchsorted(b_ends, ends)]).tobytes())
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        word_ends = a_ends[np.cumsum(n_a) - 1] if len(n_a) else a_ends
        shared = a_ends[a_last]
        n_groups, n_links = (np.diff(np.searchsorted(x, word_ends, "right"), prepend=0) for x in (shared, ends))
        self.counts.frombytes(np.stack([n_a, n_b, n_groups, n_links], axis=1).tobytes())
        # A group writes its A ids, then its B ids: each token moves on by those of the other kind before it.
        texts = np.empty(len(a) + len(b), object)
        a_upto, b_upto = np.flatnonzero(a_last) + 1, np.concatenate([[0], np.flatnonzero(b_last) + 1])
        texts[np.arange(len(a)) + b_upto[np.cumsum(a_last) - a_last]] = self.a_texts[a, a_last.astype(int)]
        texts[np.arange(len(b)) + a_upto[np.cumsum(b_last) - b_last]] = self.b_texts[b, b_last.astype(int)]
        stops = np.cumsum(n_a + n_b).tolist()
        self.groups += [b"".join(texts[s:e]) for s, e in zip([0, *stops], stops)]

    def digests(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text its four counts and the checksum of its groups; then the pair and the text of every link."""
        if len(self.known) > MAX_WORDS or self.size > MAX_WORD_BYTES:
            self.forget()
        found = [[] if any(self.groups[w] is None for w in set(words)) else words for words in self.words(texts)]
        checksums = [hashlib.sha256(b"".join([self.groups[w] for w in words])[:-1]).hexdigest() if words else "" for words in found]
        words = np.fromiter(itertools.chain.from_iterable(found), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(w) for w in found])
        counts = np.frombuffer(self.counts, np.int64).reshape(-1, 4)
        sums = np.zeros((len(texts), 4), np.int64)
        np.add.at(sums, text, counts[words])
        links = counts[:, 3]
        starts, n = (np.cumsum(links) - links)[words], links[words]
        at = np.arange(n.sum()) + np.repeat(starts - (np.cumsum(n) - n), n)
        return sums, checksums, np.frombuffer(self.pairs, np.int64)[at], np.repeat(text, n)


def link_keys(pairs: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of pair and document, and how often each occurs."""
    return np.unique(pairs << PLACE_BITS | docs, return_counts=True)


def bitmaps(parts: list[tuple[np.ndarray, np.ndarray]], n_docs: int) -> Iterator[pa.RecordBatch]:
    """(pair, plane, n, bitmap) of the links of a block of documents, n being the documents in the bitmap.

    `parts` are the `link_keys` of different documents. Plane 0 marks the documents that hold a pair. Plane k marks those
    in which bit k - 1 of the number of the pair's further occurrences is set. So a pair's links are a weighted sum of popcounts.
    """
    keys, times = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, further = keys[order], times[order] - 1
    yield from plane_bitmaps(keys, 0, n_docs)
    for bit in range(int(further.max(initial=0)).bit_length()):
        yield from plane_bitmaps(keys[further >> bit & 1 == 1], bit + 1, n_docs)


def plane_bitmaps(keys: np.ndarray, plane: int, n_docs: int) -> Iterator[pa.RecordBatch]:
    """One compressed bitmap for each pair in `keys`, which are sorted pairs with the place of a document each.

    A bitmap of few documents lists their places in 16 bits each. One of many has a bit for each document of the
    block, and an odd number of bytes to tell it from a list.
    """
    pair, place = keys >> PLACE_BITS, (keys & (1 << PLACE_BITS) - 1).astype("<u2")
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    n = np.diff(first, append=len(keys))
    width = n_docs // 16 * 2 + 3
    many = 2 * n > width
    offsets = np.concatenate([[0], np.cumsum(2 * n[~many])]).astype(np.int32)
    lists = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(place[~np.repeat(many, n)])])
    maps = []
    for at, size in zip(first[many].tolist(), n[many].tolist()):
        bits = np.zeros(8 * width, bool)
        bits[place[at : at + size]] = True
        maps.append(np.packbits(bits).tobytes())
    for some, data in ((~many, lists), (many, pa.array(maps, pa.binary()))):
        yield pa.record_batch([pair[first[some]], np.full(len(data), plane, np.int32), n[some], data], ["pair", "plane", "n", "bitmap"])


def places(data: list[bytes]) -> np.ndarray:
    """Places of the documents in each bitmap of `data`, one bitmap after the other."""
    return np.concatenate([np.flatnonzero(np.unpackbits(np.frombuffer(x, np.uint8))) if len(x) % 2 else np.frombuffer(x, "<u2") for x in data])


def index_pairs(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The inverted index of `docs` (doc_id, text): rows for documents, and rows for pairs with their bitmaps.

    Documents are read in blocks of about 8 MB of text; both kinds of row carry the block.
    """
    schema = to_arrow_schema(StructType.fromDDL(INDEX))

    def filled(block: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {"block": pa.array(np.full(len(batch), block)), **dict(zip(batch.schema.names, batch.columns))}
        return pa.record_batch([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(len(batch), f.type) for f in schema], schema=schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_in_worker(Aligner, byte_level, pieces)
        block, n_docs, size = TaskContext.get().partitionId() << 32, 0, 0
        links: list[tuple[np.ndarray, np.ndarray]] = []
        for part in text_slices(batches, SLICE_BYTES):
            if size > BLOCK_BYTES or n_docs + len(part) > 1 << PLACE_BITS:
                for found in bitmaps(links, n_docs):
                    yield filled(block, found)
                block, n_docs, size, links = block + 1, 0, 0, []
            sums, checksums, pair, text = aligner.digests(part["text"].to_pylist())
            place = pa.array(np.arange(n_docs, n_docs + len(part)))
            yield filled(block, pa.record_batch([place, part["doc_id"], *map(pa.array, sums.T.copy()), pa.array(checksums)], ["place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]))
            links.append(link_keys(pair, text + n_docs))
            n_docs, size = n_docs + len(part), size + part["text"].nbytes
        aligner.forget()
        if links:
            for found in bitmaps(links, n_docs):
                yield filled(block, found)

    return docs.select("doc_id", "text").mapInArrow(index, INDEX)


def pair_counts(index: DataFrame) -> DataFrame:
    """(pair, a, b, documents, links) of every linked pair of token ids in an index.

    Blocks hold different documents, so the popcount of a pair's merged bitmaps is the sum over its blocks.
    """
    times = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    counts = index.filter("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("documents"), F.sum(F.col("n") * times).alias("links")
    )
    return counts.select("pair", F.shiftright("pair", ID_BITS).alias("a"), F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b"), "documents", "links")


def score_block(rows: pa.Table) -> pa.Table:
    """Documents of a block with the scores that the bitmaps of their pairs return."""
    docs = rows.filter(pc.is_valid(rows["place"])).sort_by("place")
    found = rows.filter(pc.is_null(rows["place"]))
    best, total = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    if len(found):
        times = 1 << np.maximum(found["plane"].to_numpy().astype(np.int64) - 1, 0)
        at, n = places(found["bitmap"].to_pylist()), found["n"].to_numpy()
        np.add.at(total, at, np.repeat(times * found["links"].to_numpy(), n))
        np.add.at(best, at, np.repeat(times * found["best"].to_numpy().astype(np.int64), n))
    names = [f.split()[0] for f in SCORED.split(", ")]
    columns = {**{c: docs[c] for c in names if c in docs.column_names}, "n_best": pa.array(best), "count_sum": pa.array(total)}
    return pa.table([columns[c] for c in names], names=names)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers lie in each text of `docs` (doc_id, text), and how common its links are.

    `byte_level` is the path of a byte-level BPE file (A) and `pieces` that of a sentencepiece model (B); both read
    the text with a blank before it. An A and a B token link where their bytes overlap. Columns: n_a and n_b tokens,
    n_groups between the places where both end, n_links, count_sum, which adds up how many links in all documents
    have the same pair of ids, n_best, the links whose pair is the commonest for its B id, and groups_sha256 of all groups.

    Texts that are null or empty, or that a tokenizer changes, have zeros. Repeated rows count as documents of their own;
    very long texts are read whole; an empty table gives no rows.
    """
    index = materialize(index_pairs(docs, byte_level, pieces), "pair-index")
    counts = materialize(pair_counts(index), "pair-counts")
    best = counts.groupBy("b").agg(F.max("links").alias("most"))
    # Pairs grow with the documents, so their scores are never sent whole to every task.
    scores = counts.join(best, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best")).hint("merge")
    returned = index.filter("pair IS NOT NULL").select("pair", "block", "plane", "n", "bitmap").join(scores, "pair").drop("pair")
    rows = index.filter("pair IS NULL").drop("pair", "plane", "n", "bitmap").unionByName(returned, allowMissingColumns=True)
    return rows.groupBy("block").applyInArrow(score_block, SCORED)


def token_groups(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """(doc_id, groups): each text's groups written out, as `a1,a2|b1;a3|b2,b3` with ids of both tokenizers; empty without tokens."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_in_worker(Aligner, byte_level, pieces)
        for part in text_slices(batches, SLICE_BYTES):
            found = [[aligner.groups[w] for w in words] for words in aligner.words(part["text"].to_pylist())]
            texts = ["" if None in groups else b"".join(groups)[:-1].decode() for groups in found]
            yield pa.record_batch([part["doc_id"], pa.array(texts, pa.string())], ["doc_id", "groups"])
            aligner.forget()

    return docs.select("doc_id", "text").mapInArrow(write, "doc_id long, groups string")


def align_corpus(spark: SparkSession, base: str) -> DataFrame:
    """All documents under the byte-level and the piece tokenizer in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_raw_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

"""Pack tokenized documents into fixed-size training sequences by cutting-stock patterns."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.samples import kept_in_worker
from lakegraph.session import materialize
from lakegraph.sources.raw import read_raw_table

CAPACITY = 2048
STEP = 32  # width of a histogram class, in tokens
END_ID = 1
GROUP = 4096  # pieces packed together in one task
MAX_WORDS = 600_000
MARK = b";"
TOGETHER = 2000  # new words encoded as one string


class Tokens:
    """Token ids of texts by a public tokenizer file, with the ids of words met before kept at hand.

    The tokenizer ignores case and never joins what white space parts, so a text's ids are those of its words in a
    row. New words are encoded many at a time, with a mark between them whose id shows where each ends.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer.from_file(path)  # for lower-case ASCII words, which normalising leaves as they are
        self.plain.normalizer = None
        self.mark = self.tokenizer.encode(MARK.decode(), add_special_tokens=False).ids[0]
        self.known: dict[bytes, bytes] = {}
        self.max_words = max_words

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text and its end mark."""
        split = [normal_text(t).split() for t in texts]
        known = self.known
        new = list(set().union(*split).difference(known))
        plain, other, alone = [], [], []
        for word in new:
            (alone if MARK in word else plain if word.isascii() and word == word.lower() else other).append(word)
        for tokenizer, words in ((self.plain, plain), (self.tokenizer, other)):
            for at in range(0, len(words), TOGETHER):
                alone += self._learn(tokenizer, words[at : at + TOGETHER])
        for word, found in zip(alone, self.tokenizer.encode_batch_fast([w.decode() for w in alone], add_special_tokens=False)):
            known[word] = np.array(found.ids, "<u4").tobytes()
        end = np.array([END_ID], "<u4").tobytes()
        ids = [b"".join(map(known.__getitem__, words)) + end for words in split]
        for word in new[max(0, len(new) - max(0, len(known) - self.max_words)) :]:
            del known[word]
        return ids

    def _learn(self, tokenizer, words: list[bytes]) -> list[bytes]:
        """Keep the ids of `words`; returns them if some character turned into a mark, so that they must be encoded one by one."""
        text = (b" " + MARK + b" ").join(words).decode()
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(words) - 1:
            return words
        data, ends = ids.tobytes(), (4 * marks).tolist()
        self.known.update(zip(words, (data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(data)]))))
        return []


def normal_text(text: str | None) -> bytes:
    """A text with A-Z lower-cased; unchanged if it may hold special tokens."""
    data = (text or "").encode("utf-8", "replace")
    return data if b"<|" in data else data.lower()


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, max_words: int = MAX_WORDS) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids) for each piece of at most `capacity` tokens of `docs` (doc_id, text)."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = kept_in_worker(Tokens, tokenizer, max_words)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [
                    (doc_id, start, min(capacity, len(ids) // 4 - start), len(ids) // 4, ids[4 * start : 4 * (start + capacity)])
                    for doc_id, ids in zip(part["doc_id"].to_pylist(), tokens.encode(part["text"].to_pylist()))
                    for start in range(0, len(ids) // 4, capacity)
                ]
                columns = [pa.array(c, pa.binary() if i == 4 else pa.int64()) for i, c in enumerate(zip(*rows))]
                yield pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of sizes that fits into `capacity`, by dynamic programming over the space used."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        value[room] = value[room - 1]
        if fits:
            gains = value[room - sizes[:fits]] + prices[:fits]
            best = int(np.argmax(gains))
            if gains[best] > value[room] + 1e-12:
                value[room], choice[room] = gains[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return value[capacity], pattern


def cutting_patterns(demand: dict[int, int], capacity: int) -> list[tuple[float, dict[int, int]]]:
    """(times, {size: count}) patterns that meet `demand` of each size with the fewest sequences, as a linear program.

    Column generation: the simplex method holds one pattern for each size; the knapsack program
    finds the pattern that its dual prices value most, until none is worth more than a sequence.
    """
    sizes = np.array(sorted(demand), np.int64)
    need = np.array([demand[s] for s in sizes.tolist()], float)
    if not len(sizes):
        return []
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        worth, pattern = best_pattern(prices, sizes, capacity)
        if worth <= 1 + 1e-7:
            break
        times, change = np.linalg.solve(basis, need), np.linalg.solve(basis, pattern)
        limits = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(limits))] = pattern
    times = np.linalg.solve(basis, need)
    found = [(float(t), {int(s): int(n) for s, n in zip(sizes, column) if n}) for t, column in zip(times, basis.T) if t > 1e-9]
    return sorted(found, key=lambda x: -x[0])


def assign(lengths: list[int], patterns: list[tuple[float, dict[int, int]]], share: float, capacity: int) -> list[list[int]]:
    """Sequences, as lists of places in `lengths`, for one group that holds `share` of all pieces.

    Pieces ranked by length fill each pattern as often as its rounded share allows; what is left over,
    longest first, goes where it leaves the least room.
    """
    ranked: dict[int, list[int]] = defaultdict(list)
    for place in sorted(range(len(lengths)), key=lengths.__getitem__):
        ranked[-(-lengths[place] // STEP) * STEP].append(place)
    sequences: list[list[int]] = []
    for times, pattern in patterns:
        fits = min((len(ranked[size]) // n for size, n in pattern.items()), default=0)
        for _ in range(min(fits, int(times * share))):
            sequences.append([ranked[size].pop() for size, n in pattern.items() for _ in range(n)])
    rooms: list[tuple[int, int]] = sorted((capacity - sum(lengths[p] for p in s), i) for i, s in enumerate(sequences))
    for place in sorted((p for places in ranked.values() for p in places), key=lambda p: -lengths[p]):
        at = bisect_left(rooms, (lengths[place], -1))
        if at < len(rooms):
            room, sequence = rooms.pop(at)
        else:
            room, sequence = capacity, len(sequences)
            sequences.append([])
        sequences[sequence].append(place)
        insort(rooms, (room - lengths[place], sequence))
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, max_words: int = MAX_WORDS) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids, sequence_id, offset): every token of `docs` in exactly one piece.

    Only documents of more than `capacity` tokens are cut. The histogram of all piece lengths, in
    classes of 32 tokens, gives one linear program whose patterns every task then applies to its own pieces,
    a few thousand at a time, so no piece is shuffled. Sequence ids are unique, not consecutive.

    Each Python worker remembers the ids of up to `max_words` words; fewer take less memory and more time.

    A null or empty text is one piece with the end mark; repeated rows are packed like others;
    an empty table gives no rows.
    """
    pieces = materialize(tokenize(docs, tokenizer, capacity, max_words), "token-pieces")
    sizes = pieces.groupBy((F.ceil(F.col("length") / STEP) * STEP).alias("size")).count().collect()
    total = sum(r["count"] for r in sizes)
    patterns = cutting_patterns({int(r["size"]): r["count"] for r in sizes}, capacity)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                group = batch.slice(at, GROUP)
                lengths = group["length"].to_pylist()
                sequences = assign(lengths, patterns, len(lengths) / total, capacity)
                ids, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
                for i, places in enumerate(sequences):
                    offset = 0
                    for place in places:
                        ids[place], offsets[place] = first + i, offset
                        offset += lengths[place]
                first += len(sequences)
                # The token ids pass through as they came, never as Python objects.
                yield pa.record_batch([*group.columns, pa.array(ids), pa.array(offsets)], [*group.schema.names, "sequence_id", "offset"])

    return pieces.mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long")


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the lower-casing word tokenizer in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces of 2,048-token sequences, with a checksum of each piece's ids."""
    packed = pack_documents(read_raw_table(spark, base, "documents"), word_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Prediction by partial matching over bytes: a pretrained context trie scored with NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

ORDER = 4  # bytes of context
END = b"\n"
BLOCK = 1 << 20
CODE_BITS = 8 * (ORDER + 1)


def context_codes(data: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The last order + 1 bytes up to each position from `order` on, as one integer."""
    codes = np.zeros(len(data) - order, np.int64)
    for k in range(order + 1):
        codes = (codes << 8) | data[k : len(data) - order + k]
    return codes


def joined(texts: Sequence[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one byte array, each after `order` end bytes and closed by one; starts and ends of what is coded."""
    data = np.frombuffer(b"".join(END * order + t + END for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    ends = np.cumsum(sizes + order)
    return data, ends - sizes, ends


def count_codes(texts: Sequence[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (context, byte) codes of the texts and how often each occurs."""
    data, starts, ends = joined(texts, order)
    coded = np.ones(len(data), bool)
    for k in range(order):
        coded[starts - 1 - k] = False
    found = [np.unique(context_codes(data[max(0, at - order) : at + BLOCK], order)[coded[max(order, at) : at + BLOCK]], return_counts=True) for at in range(0, len(data), BLOCK) if len(data[max(0, at - order) : at + BLOCK]) > order]
    codes, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([n for _, n in found])).astype(np.int64)


def slot_of(codes: np.ndarray, shift: np.uint64) -> np.ndarray:
    """The leading bits of a hash of each code."""
    return ((codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> shift).view(np.int64)


@dataclass
class Level:
    """Trie nodes of one context length, sorted by code (context, then byte)."""

    codes: np.ndarray
    log_count: np.ndarray
    contexts: np.ndarray
    first_total: np.ndarray  # log10 of the total, escape included, when coding starts here
    first_escape: np.ndarray
    next_total: np.ndarray  # the same one level below, without the bytes already excluded here
    next_escape: np.ndarray


class ByteModel:
    """Code lengths under a trie of (context, byte) counts.

    Coding starts at the longest context the trie holds. A byte not seen there escapes to the
    next shorter context with probability distinct / (total + distinct), and bytes seen in
    the longer context are excluded from the counts below. After the empty context all
    bytes not yet excluded are equally likely. Probabilities of all 256 bytes sum to one.

    A part of the counts that holds every context with the same last two bytes gives the same code lengths after
    those bytes as all counts do, once `pairs` brings the sorted two-byte codes of the whole and their counts.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int = ORDER, pairs: tuple[np.ndarray, np.ndarray] | None = None):
        self.order = order
        by_order = []
        for k in range(order, -1, -1):
            if k < order:
                codes, where = np.unique(codes & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
                counts = np.bincount(where, counts, minlength=len(codes))
                if k == 1 and pairs is not None:
                    codes, counts = pairs[0], pairs[1].astype(np.float64)
            else:
                by = np.argsort(codes)
                codes, counts = codes[by], counts[by].astype(np.float64)
            by_order.insert(0, (codes, counts))
        self.levels: list[Level] = []
        for k, (codes, counts) in enumerate(by_order):
            contexts, start = np.unique(codes >> 8, return_index=True)
            total = np.add.reduceat(counts, start) if len(codes) else np.zeros(0)
            distinct = np.diff(np.append(start, len(codes))).astype(np.float64)
            log_total = np.log10(total + distinct)
            next_total, next_escape = np.zeros(len(contexts)), np.zeros(len(contexts))
            if k:
                below, below_counts = by_order[k - 1]
                same = below_counts[np.searchsorted(below, codes & ((1 << 8 * k) - 1))]
                parent = self.levels[k - 1]
                at = np.searchsorted(parent.contexts, contexts & ((1 << 8 * (k - 1)) - 1))
                rest = self._total[at] - (np.add.reduceat(same, start) if len(codes) else 0)
                new = self._distinct[at] - distinct
                some = rest > 0.5
                next_total[some] = np.log10(rest[some] + new[some])
                next_escape[some] = np.log10(new[some]) - next_total[some]
            self.levels.append(Level(codes, np.log10(counts), contexts, log_total, np.log10(distinct) - log_total, next_total, next_escape))
            self._total, self._distinct = total, distinct
        seen = len(by_order[0][0])
        self.unseen = -np.log10(256 - seen) if seen < 256 else 0.0
        top = self.levels[-1]
        direct = top.log_count - top.first_total[np.searchsorted(top.contexts, top.codes >> 8)]
        # One slot for each hash of a full code, held by its most frequent code; the rest takes the general way.
        self.shift = np.uint64(64 - max(10, (4 * len(top.codes)).bit_length()))
        self.slot_codes = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.slot_scores = np.zeros(len(self.slot_codes))
        by_count = np.argsort(top.log_count, kind="stable")
        slots = slot_of(top.codes[by_count], self.shift)
        self.slot_codes[slots] = top.codes[by_count]
        self.slot_scores[slots] = direct[np.searchsorted(top.codes, self.slot_codes[slots])]

    @staticmethod
    def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        at = np.minimum(np.searchsorted(table, values), len(table) - 1)
        return at, table[at] == values

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each code after the bytes before it."""
        slots = slot_of(codes, self.shift)
        known = self.slot_codes[slots] == codes
        out = np.where(known, self.slot_scores[slots], 0.0)
        rest = np.flatnonzero(~known)
        values, scores = codes[rest], np.zeros(len(rest))
        total, escape = np.zeros(len(rest)), np.zeros(len(rest))
        started, open_ = np.zeros(len(rest), bool), np.ones(len(rest), bool)
        for k in range(self.order, -1, -1):
            level = self.levels[k]
            own = values & ((1 << 8 * (k + 1)) - 1)
            context, exists = self._find(level.contexts, own >> 8)
            if not len(level.contexts):
                continue
            first = exists & ~started
            total = np.where(first, level.first_total[context], total)
            escape = np.where(first, level.first_escape[context], escape)
            started |= exists
            node, seen = self._find(level.codes, own)
            hit = open_ & seen
            scores[hit] += level.log_count[node[hit]] - total[hit]
            open_ &= ~seen
            missed = open_ & started
            scores[missed] += escape[missed]
            total, escape = level.next_total[context], level.next_escape[context]
        scores[open_] += self.unseen
        out[rest] = scores
        return out

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """log10 probability of each text and its end."""
        if not len(texts):
            return np.zeros(0)
        data, starts, ends = joined(texts, self.order)
        sums = np.zeros(len(texts))
        for at in range(self.order, len(data), BLOCK):
            upto = min(at + BLOCK, len(data))
            values = np.append(0.0, np.cumsum(self.log10(context_codes(data[at - self.order : upto], self.order))))
            sums += values[np.clip(ends, at, upto) - at] - values[np.clip(starts, at, upto) - at]
        return sums


@dataclass
class CodeScores:
    """log10 probabilities of some (context, byte) codes, sorted by code.

    Only these arrays travel to the tasks; each Python worker builds the larger hash table once.
    """

    codes: np.ndarray
    scores: np.ndarray

    def __reduce__(self):
        return CodeScores, (self.codes, self.scores)

    @cached_property
    def slots(self) -> tuple[np.uint64, np.ndarray, np.ndarray]:
        """Hash shift, and one code with its score for each hash; the last of several codes holds the slot."""
        shift = np.uint64(64 - max(10, (4 * len(self.codes)).bit_length()))
        held = np.full(1 << (64 - int(shift)), -1, np.int64)
        at = slot_of(self.codes, shift)
        held[at] = self.codes
        scores = np.zeros(len(held))
        own = held[at] == self.codes
        scores[at[own]] = self.scores[own]
        return shift, held, scores

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each code, 0 where it is not held, and the places of those."""
        shift, held, scores = self.slots
        at = slot_of(codes, shift)
        known = held[at] == codes
        out = np.where(known, scores[at], 0.0)
        rest = np.flatnonzero(~known)
        if not len(self.codes):
            return out, rest
        at = np.minimum(np.searchsorted(self.codes, codes[rest]), len(self.codes) - 1)
        known = self.codes[at] == codes[rest]
        out[rest[known]] = self.scores[at[known]]
        return out, rest[~known]

    def score(self, texts: Sequence[bytes]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """For each text the sum over its held codes, and its other codes with how often each occurs."""
        data, starts, ends = joined(texts)
        sums, others = np.zeros(len(texts)), []
        for at in range(ORDER, len(data), BLOCK):
            upto = min(at + BLOCK, len(data))
            codes = context_codes(data[at - ORDER : upto])
            scores, rest = self.find(codes)
            values = np.append(0.0, np.cumsum(scores))
            sums += values[np.clip(ends, at, upto) - at] - values[np.clip(starts, at, upto) - at]
            owner = np.searchsorted(ends, rest + at, "right")
            coded = rest + at >= starts[owner]
            others.append(owner[coded] << CODE_BITS | codes[rest[coded]])
        keys, n = np.unique(np.concatenate(others), return_counts=True)
        cuts = np.searchsorted(keys >> CODE_BITS, np.arange(1, len(texts)))
        return sums, np.split(keys & ((1 << CODE_BITS) - 1), cuts), np.split(n, cuts)

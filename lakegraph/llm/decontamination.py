"""Find benchmark questions in documents, also with other numbers, names or units."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.samples import free_worker
from lakegraph.session import materialize
from lakegraph.sources.raw import read_raw_table

WINDOW = 5
MIN_SHARE = 0.8
MAX_BROADCAST_ROWS = 1_000_000

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars euro euros cent cents usd eur gbp degrees celsius fahrenheit mph kmh".split()
)

# Bytes that part words, and the marks that close a sentence and stay as tokens of their own.
STOPS = (b".", b"!", b"?", b"\n")
WORD_BYTES = bytes(b if chr(b).isalnum() or b >= 128 or bytes([b]) in STOPS else 32 for b in range(256))
INSIDE_NUMBER = re.compile(rb"(?<=[0-9])[.,:/](?=[0-9])")

# What a token is, kept in the lowest bits of its code.
WORD, CAPITAL, NAME, NUMBER, UNIT, STOP = range(6)
KIND = 7
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 1 << 3, 2 << 3, 3 << 3
MIX = np.uint64(0x9E3779B97F4A7C15)


class TokenCodes(dict):
    """Token -> a hash of its lower-case form with its kind; emptied when it grows large.

    Capitalised words are names, save the `ordinary` ones.
    """

    def __init__(self, ordinary: frozenset[str] = frozenset()):
        self.ordinary = ordinary

    def __missing__(self, token: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        text = token.decode("utf-8", "replace")
        word = text.lower()
        if token in STOPS:
            kind = STOP
        elif text[0].isdigit():
            kind = NUMBER
        elif word in UNITS:
            kind = UNIT
        else:
            capital = text[0] != word[0] and text[1:] == word[1:]
            kind = WORD if not capital else CAPITAL if word in self.ordinary else NAME
        code = self[token] = xxhash.xxh64_intdigest(word) >> 4 << 3 | kind
        return code


def tokens_of(text: str | None) -> list[bytes]:
    """Words, numbers and sentence marks of a text as written, closed by a sentence mark."""
    data = INSIDE_NUMBER.sub(b"", (text or "").encode("utf-8", "replace")).translate(WORD_BYTES)
    for stop in STOPS:
        data = data.replace(stop, b" " + stop.replace(b"\n", b".") + b" ")
    return data.split() + [b"."]


def templates(tokens: list[bytes], codes: TokenCodes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Two readings of the words among `tokens`, each as slot codes, their places there and the words before each.

    Places and words before have one entry more, for the end.

    All numbers share one code, unit words after a number another, and capitalised words that don't open a
    sentence a third; other words keep their own, whatever their case. The second reading also takes names
    that open a sentence for names, and neighbouring names for one, so that names of any length line up; the
    first still meets texts that write such a word in lower case.
    """
    found = np.fromiter(map(codes.__getitem__, tokens), np.int64, len(tokens))
    kind = found & KIND
    before = np.append(STOP, kind[:-1])
    slots = found & ~KIND
    slots[kind == NUMBER] = NUMBER_SLOT
    slots[(kind == UNIT) & (before == NUMBER)] = UNIT_SLOT
    slots[((kind == CAPITAL) | (kind == NAME)) & (before != STOP)] = NAME_SLOT
    words = np.append(0, np.cumsum(kind != STOP))
    places = np.append(np.flatnonzero(kind != STOP), len(tokens))
    yield slots[places[:-1]], places, words[places]
    slots[kind == NAME] = NAME_SLOT
    name = slots == NAME_SLOT
    places = np.append(np.flatnonzero((kind != STOP) & ~(name & np.append(False, name[:-1]))), len(tokens))
    yield slots[places[:-1]], places, words[places]


def window_hashes(slots: np.ndarray, reading: int) -> np.ndarray:
    """A signed hash of every window of five template words; a shorter text is one window, an empty one none."""
    n = max(1, len(slots) - WINDOW + 1) if len(slots) else 0
    out = np.full(n, reading, np.uint64)
    for k in range(min(WINDOW, len(slots))):
        out = (out ^ (out >> np.uint64(31))) * MIX + slots[k : k + n].view(np.uint64)
    return ((out ^ (out >> np.uint64(29))) * MIX).view(np.int64)


class WindowFilter:
    """The benchmark's windows, behind a table of their leading 20 bits that turns most others away."""

    def __init__(self, windows: list[int]):
        self.windows = np.sort(np.array(windows, np.int64))
        self.leading = np.zeros(1 << 20, bool)
        self.leading[self.windows.view(np.uint64) >> np.uint64(44)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where `hashes` holds a window of the benchmark."""
        maybe = np.flatnonzero(self.leading[hashes.view(np.uint64) >> np.uint64(44)])
        at = np.searchsorted(self.windows, hashes[maybe])
        return maybe[np.append(self.windows, 0)[at] == hashes[maybe]] if len(self.windows) else maybe[:0]


def consistent(pairs: list[tuple[str, str]]) -> bool:
    """Whether each value in a question's slots stands for one value in a document; two may become equal there."""
    return len({a for a, _ in pairs}) == len(set(pairs))


def ordinary_words(texts: DataFrame) -> frozenset[str]:
    """Words that `texts` (text) write in lower case at least as often as with a capital inside a sentence."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        codes = TokenCodes()
        for batch in batches:
            uses: Counter[str] = Counter()
            for text in batch["text"]:
                tokens = tokens_of(text)
                for before, token in zip([b"."] + tokens, tokens):
                    kind = codes[token] & KIND
                    if kind == WORD or (kind == NAME and before not in STOPS):
                        uses[token.decode("utf-8", "replace").lower()] += 1 if kind == WORD else -1
            yield pd.DataFrame({"word": list(uses), "n": list(uses.values())})

    counts = texts.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return frozenset(r["word"] for r in counts.filter("n >= 0").collect())


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, share, changed) for each benchmark item that stands in a document.

    Every text becomes a template, and its windows of five template words meet those of the benchmark
    (item_id, text) in a hash join. An item is reported at the place where at least 0.8 of its windows line up and where
    each value in its slots has one value in the document; `changed` says whether any value differs. `start` and
    `end` count the document's words.

    A word that opens a sentence is a name unless the benchmark mostly writes it in lower case elsewhere. Texts are
    compared with such names, and names of several words, as one value and, apart from that, word by word.

    The benchmark's windows are broadcast up to a million rows, else joined by hash. Null and
    empty texts match nothing; so do items of fewer than five words
    and rows without an id. Repeated items count once; repeated documents are reported once.
    """
    items = benchmark.select("item_id", "text").filter("item_id is not null").dropDuplicates(["item_id"])
    ordinary = docs.sparkSession.sparkContext.broadcast(ordinary_words(items))

    def values_at(tokens: list[bytes], slots: np.ndarray, places: np.ndarray, i: int) -> list[str]:
        """What stands in the slots of a window; nothing for its other words."""
        ends = places[i : i + WINDOW + 1].tolist()
        return [b" ".join(t for t in tokens[p:q] if t not in STOPS).decode("utf-8", "replace").lower() if 0 < s <= NAME_SLOT else "" for s, p, q in zip(slots[i : i + WINDOW].tolist(), ends, ends[1:])]

    def item_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = TokenCodes(ordinary.value)
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                tokens = tokens_of(text)
                for reading, (slots, places, words) in enumerate(templates(tokens, codes)):
                    hashes = window_hashes(slots, reading).tolist()
                    rows += [(h, item, reading, i, words[i], len(hashes), values_at(tokens, slots, places, i)) for i, h in enumerate(hashes)]
            yield pd.DataFrame(rows, columns=["window", "item_id", "reading", "item_at", "item_word", "windows", "item_values"])

    listed = materialize(items.mapInPandas(item_windows, "window long, item_id long, reading int, item_at int, item_word int, windows int, item_values array<string>"), "benchmark-windows")
    few = listed.count() <= MAX_BROADCAST_ROWS
    known = docs.sparkSession.sparkContext.broadcast(WindowFilter([r["window"] for r in listed.select("window").distinct().collect()])) if few else None

    def document_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        codes = TokenCodes(ordinary.value)
        for batch in batches:
            rows = []
            for part in (batch.iloc[i : i + 256] for i in range(0, len(batch), 256)):
                split = [tokens_of(text) for text in part["text"]]
                tokens = [t for tokens in split for t in tokens]
                ends = np.cumsum([len(t) for t in split])
                keys, ids = part["row"].to_numpy(), part["doc_id"].to_numpy()
                for reading, (slots, places, words) in enumerate(templates(tokens, codes)):
                    hashes = window_hashes(slots, reading)
                    hits = np.arange(len(hashes)) if known is None else known.value.places(hashes)
                    owner = np.searchsorted(ends, places[:-1], "right")
                    first = np.searchsorted(owner, np.arange(len(split)))
                    hits = hits[owner[np.minimum(hits + WINDOW, len(owner)) - 1] == owner[hits]]
                    until = words[np.minimum(np.arange(len(words)) + WINDOW, len(slots))]
                    rows += [(h, keys[o], ids[o], i - first[o], words[i] - words[first[o]], until[i] - words[first[o]], values_at(tokens, slots, places, i)) for i, h, o in zip(hits.tolist(), hashes[hits].tolist(), owner[hits].tolist())]
            yield pd.DataFrame(rows, columns=["window", "row", "doc_id", "doc_at", "doc_word", "doc_end", "doc_values"])

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text").filter("doc_id is not null")
    found = keyed.mapInPandas(document_windows, "window long, row long, doc_id long, doc_at int, doc_word int, doc_end int, doc_values array<string>")
    joined = found.join(F.broadcast(listed) if few else listed, "window")

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for item, readings in group.groupby("item_id"):
            seen = []
            for _, hits in readings.groupby("reading"):
                by_place = defaultdict(dict)
                for hit in hits.itertuples(index=False):
                    by_place[hit.doc_at - hit.item_at][hit.item_at] = hit
                windows = int(hits["windows"].iloc[0])
                places = []
                for _, lined in sorted(by_place.items()):
                    share = len(lined) / windows
                    pairs = [p for hit in lined.values() for p in zip(hit.item_values, hit.doc_values)]
                    if share >= MIN_SHARE and consistent(pairs):
                        first, last = lined[min(lined)], lined[max(lined)]
                        places.append((max(0, first.doc_word - first.item_word), last.doc_end, share, any(a != b for a, b in pairs)))
                seen += [p for p in places if not any(p[0] < q[1] and q[0] < p[1] for q in seen)]
            rows += [(group["doc_id"].iloc[0], item, *p) for p in seen]
        return pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "share", "changed"])

    return joined.groupBy("row").applyInPandas(verify, "doc_id long, item_id long, start long, end long, share double, changed boolean")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every place in a document where a benchmark question stands, as written or with other values."""
    return find_benchmark_items(read_raw_table(spark, base, "documents"), read_raw_table(spark, base, "benchmark"))

"""Find licence phrases and slightly altered licence notices in documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.samples import slices
from lakegraph.sources.raw import read_raw_table

# Phrases that must stand word by word, with their labels.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Short notices that may be slightly altered, with their labels.
NOTICES = (
    ("licensed under the gnu general public license", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("licensed under the apache license version 2", "apache"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person", "mit"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("mozilla public license version 2", "mpl"),
    ("creative commons attribution", "cc-by"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("licensed under cc by sa", "cc-by-sa"),
    ("creative commons zero universal", "cc0"),
)

CHARACTERS_PER_EDIT = 15

# Digits, letters with A-Z lower-cased, and all bytes of non-ASCII characters; the rest is blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, lower-cased letters and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def allowed_edits(notice: str) -> int:
    return max(1, len(notice) // CHARACTERS_PER_EDIT)


def seeds(notice: str) -> list[tuple[int, str]]:
    """(offset, piece): with one piece more than edits allowed, some piece survives any alteration."""
    n = allowed_edits(notice) + 1
    cuts = [len(notice) * i // n for i in range(n + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


@cache
def notice_search(notices: tuple[tuple[str, str], ...]):
    """An automaton over all seeds, and two bounded-error patterns for each notice: its next match and its best match."""
    found: dict[str, list[tuple[int, int]]] = {}
    for i, (notice, _) in enumerate(notices):
        for offset, piece in seeds(notice):
            found.setdefault(piece, []).append((i, offset))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    pattern = lambda notice: rf"\b(?:{regex.escape(notice, literal_spaces=True)}){{e<={allowed_edits(notice)}}}\b"
    patterns = [(regex.compile(pattern(notice)), regex.compile("(?b)" + pattern(notice))) for notice, _ in notices]
    return automaton, patterns


def word_end(words: str, place: int) -> int:
    """Where the word that reaches `place` ends."""
    blank = words.find(" ", place)
    return blank if blank >= 0 else len(words)


def altered_places(words: str, notice: str, patterns: tuple[regex.Pattern, regex.Pattern], begin: int, end: int) -> Iterator[regex.Match]:
    """Each match in a range, put where it needs the fewest edits nearby, so that long ranges are read once."""
    following, best = patterns
    while found := following.search(words, begin, end):
        reach = word_end(words, found.start() + len(notice) + 2 * allowed_edits(notice))
        found = best.search(words, found.start(), reach) or found
        yield found
        begin = found.end()


def blanks_before(words: str, places: list[int]) -> list[int]:
    """How many blanks stand before each place, counted in one pass."""
    before, last, n = {}, 0, 0
    for place in sorted(set(places)):
        n += words.count(" ", last, place)
        before[place], last = n, place
    return [before[place] for place in places]


def find_phrases(words: str, phrases: Sequence[tuple[str, str]] = PHRASES) -> list[tuple[str, int]]:
    """(label, first word) of every place where a phrase's words stand in a row; `words` are joined by blanks."""
    framed, places = f" {words} ", []
    for phrase, label in phrases:
        found, at = [], framed.find(f" {phrase} ")
        while at >= 0:
            found.append(at)
            at = framed.find(f" {phrase} ", at + 1)
        places += [(label, word) for word in blanks_before(framed, found)]
    return places


def find_notices(words: str, notices: tuple[tuple[str, str], ...] = NOTICES) -> list[tuple[str, int, int, int, int]]:
    """(label, start, end, edits, notice length) of every notice that stands in `words` with few edits.

    Exact seeds name the candidate places, which reach to the end of a word; overlapping places of one notice
    are searched once.
    """
    automaton, patterns = notice_search(notices)
    places: dict[int, list[tuple[int, int]]] = {}
    for last, (length, uses) in automaton.iter(words):
        for i, offset in uses:
            size, slack = len(notices[i][0]), allowed_edits(notices[i][0])
            begin = last + 1 - length - offset - slack
            windows = places.setdefault(i, [])
            first, reached = windows.pop() if windows and begin <= windows[-1][1] else (begin, 0)
            end = begin + size + 2 * slack
            windows.append((max(0, min(first, begin)), word_end(words, end) if end > reached else reached))
    return [
        (notices[i][1], m.start(), m.end(), sum(m.fuzzy_counts), len(notices[i][0]))
        for i, windows in places.items()
        for begin, end in windows
        for m in altered_places(words, notices[i][0], patterns[i], begin, end)
    ]


def scan_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """(doc_id, n_words, places, notices) for each row of `docs` (doc_id, text).

    places: label and first word of each exact phrase. notices: label, first word, matched
    text, edits and likeness (1 minus edits by length) of each notice found with bounded
    errors. Null and empty texts have no words and empty lists; repeated rows are scanned alike.
    """
    phrases, notices = tuple(map(tuple, phrases)), tuple(map(tuple, notices))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = normal_words(text)
                words = b" ".join(tokens).decode("utf-8", "replace")
                exact = [{"label": label, "word": word} for label, word in find_phrases(words, phrases)]
                altered = find_notices(words, notices)
                near = [
                    {"label": label, "word": word, "text": words[start:end], "edits": edits, "likeness": 1 - edits / size}
                    for (label, start, end, edits, size), word in zip(altered, blanks_before(words, [start for _, start, *_ in altered]))
                ]
                rows.append((doc_id, len(tokens), exact, near))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "places", "notices"])

    return docs.select("doc_id", "text").mapInPandas(
        scan,
        "doc_id long, n_words long, places array<struct<label: string, word: long>>, "
        "notices array<struct<label: string, word: long, text: string, edits: int, likeness: double>>",
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels of all documents: exact phrases, those that altered notices add, and a confidence."""
    found = scan_licenses(read_raw_table(spark, base, "documents"))
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        join(F.col("places.label")).alias("base_labels"),
        join(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.likeness"), F.lit(0.0))).alias("score"),
        F.transform("notices", lambda n: n["text"]).alias("notice_texts"),
    )

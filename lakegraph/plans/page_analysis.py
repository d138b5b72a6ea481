"""Run a caller's own analyses over research pages, keeping each result or error."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lakegraph.plans.document_graph import document_chunks
from lakegraph.sources.book import Book

Analysis = Callable[[str], object]
RESULTS = "source_path string, analysis string, success boolean, data string, error string"


def amount_after(phrase: str) -> Analysis:
    """An analysis that reads the whole dollars after the first occurrence of a phrase."""
    pattern = re.compile(re.escape(phrase) + r"([0-9][0-9,]*)")

    def read(text: str) -> str:
        found = pattern.search(text)
        if found is None:
            raise ValueError(f"no amount after '{phrase}'")
        return found[1].replace(",", "")

    return read


def length(text: str) -> int:
    if not text:
        raise ValueError("empty text")
    return len(text)


ANALYSES: dict[str, Analysis] = {"income": amount_after("annual income of $"), "market_size": amount_after("addressable market is $"), "length": length}


def analyze(texts: DataFrame, analyses: dict[str, Analysis]) -> DataFrame:
    """One row for each of `texts` (source_path, text) and analysis, with its value as text or its error.

    An analysis that fails on a text, whatever it raises, costs only that row. A null text counts as empty.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, text in zip(batch["source_path"], batch["text"]):
                for name, analysis in analyses.items():
                    try:
                        rows.append((path, name, True, str(analysis(text or "")), None))
                    except Exception as error:
                        rows.append((path, name, False, None, str(error) or type(error).__name__))
            yield pd.DataFrame(rows, columns=["source_path", "analysis", "success", "data", "error"])

    return texts.select("source_path", "text").mapInPandas(run, RESULTS)


def analyze_pages(spark: SparkSession, base: str, analyses: dict[str, Analysis] = ANALYSES, names: Sequence[str] | None = None) -> DataFrame:
    """Analyse the text of every current research page; `names` picks some of the analyses, and unknown ones are skipped."""
    docs, _ = document_chunks(Book(spark, base).profile_pages)
    return analyze(docs, {n: f for n, f in analyses.items() if names is None or n in names})

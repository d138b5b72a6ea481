"""Toxicity by the votes of the nearest labelled documents under exact TF-IDF cosine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.license_scan import normal_words
from lakegraph.llm.samples import in_part, labelled_sample, slices
from lakegraph.session import materialize
from lakegraph.sources.raw import read_raw_table

THRESHOLD = 0.3
COMMON = 32  # terms of at least one in 32 examples are kept as dense rows
BLOCK = 1024  # neighbouring examples that share one largest weight for each term
MIN_EVIDENCE = 24.0  # likelihood ratio (G-test) of terms named as telling, about one in a million by chance


def term_evidence(sample: DataFrame) -> DataFrame:
    """(term, evidence) for all words of `sample` (text, label 0 or 1): how far beyond chance label 1 uses it, else 0.

    Equal texts count once, else every word of a much copied document would look telling.
    """
    sample = sample.dropDuplicates(["text", "label"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label in (0, 1):
                found: Counter[bytes] = Counter()
                for text in batch["text"][batch["label"] == label]:
                    found.update(set(normal_words(text)))
                yield pd.DataFrame({"term": list(found), "label": label, "n": list(found.values())})

    sizes = {label: n for label, n in sample.groupBy("label").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    counts = sample.mapInPandas(count, "term binary, label int, n long").groupBy("term").agg(F.sum(F.col("n") * F.col("label")).alias("hits"), F.sum("n").alias("n"))
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    hits, n = F.col("hits"), F.col("n")
    evidence = 2 * (part(hits, n * share) + part(n - hits, n * (1 - share)))
    return counts.select("term", F.when(hits > n * max(0.5, share), evidence).otherwise(0.0).alias("evidence"))


def known_counts(words: list[bytes], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the distinct known words and how often each occurs."""
    counts = Counter(words)
    found = np.fromiter(map(numbers.get, counts, repeat(-1)), np.int64, len(counts))
    known = found >= 0
    return found[known], np.fromiter(counts.values(), np.int64, len(counts))[known]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class NearestExamples:
    """Exact top-k cosine search over labelled sparse vectors in a block-max inverted index.

    Terms that many examples share are multiplied as a dense matrix, which gives every example a first part of
    its cosine. The other terms have postings, cut into blocks of similar examples with the largest weight of
    each. Postings of a block are read only if its best first part and these weights can reach the k-th best.
    """

    def __init__(self, ids: list[int], labels: list[int], vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int, block: int = BLOCK):
        n = len(ids)
        self.block, self.n_blocks = block, max(1, -(-n // block))
        term = np.concatenate([t for t, _ in vectors] or [np.zeros(0)]).astype(np.int64)
        weight = np.concatenate([w for _, w in vectors] or [np.zeros(0)]).astype(np.float32)
        example = np.repeat(np.arange(n), [len(t) for t, _ in vectors])
        common = np.flatnonzero(np.bincount(term, minlength=n_terms) * COMMON >= max(1, n))
        self.row = np.full(n_terms, -1, np.int32)
        self.row[common] = np.arange(len(common))
        dense = self.row[term] >= 0
        rows = np.zeros((len(common), n), np.float32)
        rows[self.row[term[dense]], example[dense]] = weight[dense]
        order = self._neighbours_together(rows)
        self.rows = np.zeros((len(common), self.n_blocks * block), np.float32)
        self.rows[:, :n] = rows[:, order]
        self.ids, self.labels = np.array(ids, np.int64)[order], np.array(labels, np.float64)[order]

        term, weight, example = term[~dense], weight[~dense], np.argsort(order)[example[~dense]]
        by = np.lexsort((example, term))
        self.example, self.weight = example[by].astype(np.int32), weight[by]
        part = term[by] * self.n_blocks + self.example // block
        first = np.flatnonzero(np.diff(part, prepend=-1))
        self.part_start = np.append(first, len(part))
        self.part_block = part[first] % self.n_blocks
        self.part_most = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.term_start = np.searchsorted(part[first], np.arange(n_terms + 1) * self.n_blocks)

    @staticmethod
    def _neighbours_together(rows: np.ndarray) -> np.ndarray:
        """An order of the examples by the main directions of their common terms, such as their language."""
        if not rows.size:
            return np.arange(rows.shape[1])
        _, axes = np.linalg.eigh((rows @ rows.T).astype(np.float64))
        main = axes[:, -6:].T @ rows
        return np.lexsort([main[0], *(main[1:] > np.median(main[1:], axis=1, keepdims=True))])

    def search_all(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the positions and cosines of the k nearest examples with a positive cosine, nearest first."""
        left = np.zeros((len(vectors), len(self.rows)), np.float32)
        for line, (terms, weights) in zip(left, vectors):
            common = self.row[terms] >= 0
            line[self.row[terms[common]]] = weights[common]
        return [self._finish(scores, terms, weights, k) for scores, (terms, weights) in zip(left @ self.rows, vectors)]

    def _finish(self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the postings of the blocks that can hold one of the k nearest to `scores`, then pick those."""
        rare = self.row[terms] < 0
        starts, ends = self.term_start[terms[rare]], self.term_start[terms[rare] + 1]
        parts, weights = ranges(starts, ends), np.repeat(weights[rare], ends - starts)
        blocks = self.part_block[parts]
        bound = scores.reshape(self.n_blocks, -1).max(axis=1) + np.bincount(blocks, weights * self.part_most[parts], minlength=self.n_blocks)
        best = np.arange(self.n_blocks) == bound.argmax()
        for _ in range(2):
            inside = best[blocks]
            starts, ends = self.part_start[parts[inside]], self.part_start[parts[inside] + 1]
            at = ranges(starts, ends)
            scores = scores + np.bincount(self.example[at], self.weight[at] * np.repeat(weights[inside], ends - starts), minlength=len(scores))
            least = np.partition(scores, -k)[-k] - 1e-6 if len(scores) > k else 0.0
            best = (bound >= least) & ~best
        near = np.flatnonzero((scores >= least) & (scores > 0))
        near = near[np.lexsort((self.ids[near], -np.round(scores[near], 6)))][:k]
        return near, scores[near]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for one vector."""
        return self.search_all([(terms, weights)], k)[0]


def fit_calibration(votes: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """(shift, slope) of the logistic curve from a share of votes to how often such documents have label 1.

    Targets are drawn slightly towards each other, so that labels which votes separate fully give a finite slope.
    """
    hits = labels.sum()
    target = np.where(labels > 0, (hits + 1) / (hits + 2), 1 / (len(labels) - hits + 2))
    inputs, curve = np.stack([np.ones(len(votes)), votes], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, inputs.T @ (target - p) - 1e-3 * curve), -2, 2)
    return float(curve[0]), float(curve[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, neighbours: int = 15) -> DataFrame:
    """(doc_id, score, evidence, cosines, terms) for every row of `docs` (doc_id, text).

    The vectors hold all words of a text, weighted by TF-IDF with document frequencies over all texts, and more
    the more they speak for toxicity among the labelled documents. The nearest examples vote with their squared
    cosines, and the score is how often examples with such a toxic share of votes among the others are toxic.
    `evidence` lists those examples' ids, `terms` the document's telling terms.

    `labels` has doc_id and toxic (0 or 1); at most `max_examples` labelled documents, picked by
    a hash of their id, serve as examples. Terms that no example has would scale all cosines of a document
    alike, which changes neither order nor score, so they are left out. Texts without words, null and empty ones
    included, take the overall toxic share. Without labels every score is 0. Repeated rows score alike.
    """
    spark = docs.sparkSession
    sample = materialize(labelled_sample(docs, labels, "toxic", max_examples).dropDuplicates(["doc_id"]), "toxicity-examples")
    known = term_evidence(sample).orderBy("term").toArrow()
    terms, evidence = known["term"].to_pylist(), known["evidence"].to_numpy()
    numbers = spark.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def count_terms(texts: pd.Series) -> list[tuple[np.ndarray, np.ndarray]]:
        return [known_counts(normal_words(text), numbers.value) for text in texts]

    def count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(numbers.value), np.int64)
        for batch in slices(batches):
            for used, _ in count_terms(batch["text"]):
                found[used] += 1
        yield pd.DataFrame({"term": np.flatnonzero(found), "n": found[found > 0]})

    def count_examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = count_terms(batch["text"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "terms": [t for t, _ in found], "counts": [n for _, n in found]})

    frequency = np.ones(len(terms))
    used = docs.select("text").mapInPandas(count_documents, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency[used["term"].to_numpy()] = used["n"].to_numpy()
    importance = np.log(1 + docs.count() / frequency) * (1 + evidence / 4)

    def vector(found: np.ndarray, counts: np.ndarray, importance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(counts)) * importance[found]
        return found, (weights / max(np.linalg.norm(weights), 1e-300)).astype(np.float32)

    examples = sample.mapInPandas(count_examples, "doc_id long, label int, terms array<int>, counts array<int>").toArrow()
    ids, toxic, vectors = examples["doc_id"].to_pylist(), examples["label"].to_pylist(), []
    for batch in examples.to_batches():
        found, counts, ends = batch["terms"].values.to_numpy(), batch["counts"].values.to_numpy(), batch["terms"].offsets.to_numpy()
        vectors += [vector(found[a:b], counts[a:b], importance) for a, b in zip(ends, ends[1:])]
    overall = float(np.mean(toxic)) if toxic else 0.0
    index = NearestExamples(ids, toxic, vectors, len(terms))
    telling = {int(i): terms[i].decode("utf-8", "replace") for i in np.flatnonzero(evidence >= MIN_EVIDENCE)}
    shared = spark.sparkContext.broadcast((index, importance, telling))

    def vote(batches: Iterator[pd.DataFrame], curve: tuple[float, float] | None, apart: bool = False) -> Iterator[pd.DataFrame]:
        """Scores by the toxic share of votes, put through `curve` if given; `apart`: no example votes on itself."""
        near, importance, names = shared.value
        for batch in slices(batches, 256):
            rows = []
            vectors = [vector(t, c, importance) for t, c in count_terms(batch["text"])]
            for doc_id, (found, _), (places, cosines) in zip(batch["doc_id"], vectors, near.search_all(vectors, neighbours + apart)):
                if apart:
                    other = near.ids[places] != doc_id
                    places, cosines = places[other][:neighbours], cosines[other][:neighbours]
                votes = cosines**2
                score = votes @ near.labels[places] / votes.sum() if len(places) else overall
                if curve and len(places):
                    score = 1 / (1 + np.exp(-curve[0] - curve[1] * score))
                rows.append((doc_id, float(min(1.0, score)), near.ids[places].tolist(), cosines.tolist(), [names[t] for t in found.tolist() if t in names]))
            yield pd.DataFrame(rows, columns=["doc_id", "score", "evidence", "cosines", "terms"])

    columns = "doc_id long, score double, evidence array<long>, cosines array<double>, terms array<string>"
    curve = None
    if 0 < overall < 1:  # with one label only, there is nothing to fit
        among = sample.select("doc_id", "text").mapInPandas(lambda batches: vote(batches, None, apart=True), columns).select("doc_id", "score").toPandas()
        curve = fit_calibration(among["score"].to_numpy(), among["doc_id"].map(dict(zip(ids, toxic))).to_numpy(float))
    return docs.select("doc_id", "text").mapInPandas(lambda batches: vote(batches, curve), columns)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents by examples from three quarters of the labels."""
    scored = score_toxicity(read_raw_table(spark, base, "documents"), read_raw_table(spark, base, "labels").filter(~in_part(2, 4)))
    return scored.select("doc_id", in_part(2, 4).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")

"""Document quality by attention-based multiple-instance learning over passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.samples import free_worker, in_part, labelled_sample
from lakegraph.sources.raw import read_raw_table

PASSAGE_BYTES = 1024
THRESHOLD = 0.3


def _byte_classes() -> np.ndarray:
    """Upper case, lower case, digits, blanks, line ends, sentence marks, other symbols, non-ASCII."""
    of = np.full(256, 6)
    of[128:] = 7
    for k, members in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t", b"\n\r", b".,;:?'\"()-")):
        of[list(members)] = k
    return of


CLASSES = _byte_classes()
N_FEATURES = 64 + 5


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features for each passage of a whole text; an empty text is one empty passage.

    Features: shares of neighbouring byte classes, share of distinct words, of words that
    repeat the word before, mean word length, and the passage's size.
    """
    data = (text or "").encode("utf-8", "replace")
    passages = [data[i : i + PASSAGE_BYTES] for i in range(0, len(data), PASSAGE_BYTES)] or [b""]
    kinds = CLASSES[np.frombuffer(data, np.uint8)]
    out = np.zeros((len(passages), N_FEATURES), np.float32)
    if len(kinds) > 1:
        at = np.arange(len(kinds) - 1) // PASSAGE_BYTES
        pairs = np.bincount(at * 64 + kinds[:-1] * 8 + kinds[1:], minlength=64 * len(passages)).reshape(-1, 64)
        out[:, :64] = np.sqrt(pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)))
    for row, passage in zip(out, passages):
        words = passage.split()
        n = len(words)
        if n:
            row[64] = len(set(words)) / n
            row[65] = sum(map(bytes.__eq__, words, words[1:])) / n
            row[66] = min(4.0, len(passage) / n / 8)
            row[67] = np.sqrt(len(set(words)) / n)
        row[68] = len(passage) / PASSAGE_BYTES
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Gated attention over encoded passages, then a logistic score of their weighted mean."""

    def __init__(self, hidden: int = 16, gate: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.weights = {
            "encode": draw(N_FEATURES, hidden), "shift": np.zeros(hidden), "look": draw(hidden, gate), "open": draw(hidden, gate),
            "attend": draw(gate), "out": draw(hidden), "bias": np.zeros(1),
        }
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def _forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(np.append(starts, len(features)))
        hidden = np.tanh(features @ w["encode"] + w["shift"])
        look, gate = np.tanh(hidden @ w["look"]), _sigmoid(hidden @ w["open"])
        raised = np.exp(np.clip((look * gate) @ w["attend"], -30, 30))
        share = raised / np.repeat(np.add.reduceat(raised, starts), sizes)
        pooled = np.add.reduceat(hidden * share[:, None], starts)
        return {"hidden": hidden, "look": look, "gate": gate, "share": share, "pooled": pooled, "sizes": sizes, "score": _sigmoid(pooled @ w["out"] + w["bias"])}

    def _gradients(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(features, starts)
        error = (f["score"] - labels) / len(labels)
        pooled = error[:, None] * w["out"]
        of_passage = np.repeat(pooled, f["sizes"], axis=0)
        gain = (of_passage * f["hidden"]).sum(axis=1)
        mean_gain = np.repeat(np.add.reduceat(gain * f["share"], starts), f["sizes"])
        logit = f["share"] * (gain - mean_gain)
        mixed = logit[:, None] * w["attend"]
        look = mixed * f["gate"] * (1 - f["look"] ** 2)
        gate = mixed * f["look"] * f["gate"] * (1 - f["gate"])
        hidden = (of_passage * f["share"][:, None] + look @ w["look"].T + gate @ w["open"].T) * (1 - f["hidden"] ** 2)
        return {
            "encode": features.T @ hidden, "shift": hidden.sum(axis=0), "look": f["hidden"].T @ look, "open": f["hidden"].T @ gate,
            "attend": (f["look"] * f["gate"]).T @ logit, "out": f["pooled"].T @ error, "bias": error.sum(keepdims=True),
        }

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, steps: int = 250, rate: float = 0.02, decay: float = 1e-4) -> PassageAttention:
        """Learn from whole documents (their passages' features) and one label each, with Adam."""
        if not len(labels):
            return self
        features = np.concatenate(documents).astype(np.float64)
        starts = np.cumsum([0, *map(len, documents[:-1])])
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 0.02
        features = (features - self.mean) / self.scale
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, g in self._gradients(features, starts, labels).items():
                g = g + decay * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        if not documents:
            return np.zeros(0)
        starts = np.cumsum([0, *map(len, documents[:-1])])
        return self._forward((np.concatenate(documents) - self.mean) / self.scale, starts)["score"]


def train_quality_model(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> PassageAttention:
    """Fit on every passage of at most `max_documents` labelled documents, picked by a hash of their id.

    `labels` has doc_id and quality (0 or 1). Without any labelled document all texts score alike.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "features": [encode_passages(t).tobytes() for t in batch["text"]]})

    sample = labelled_sample(docs, labels, "quality", max_documents)
    rows = sample.mapInPandas(encode, "doc_id long, label int, features binary").toPandas().sort_values(["doc_id", "label"])
    return PassageAttention().fit([np.frombuffer(f, np.float32).reshape(-1, N_FEATURES) for f in rows["features"]], rows["label"].to_numpy(float))


def quality_score(text: Column | str, model: PassageAttention) -> Column:
    """How likely each whole text is good prose, 0 to 1; a null or empty text is one empty passage."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        free_worker()
        for texts in batches:
            scores = [model.score([encode_passages(t) for t in texts.iloc[i : i + 256]]) for i in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate([*scores, np.zeros(0)]))

    return score(text)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of all documents by a model that learns from four fifths of the labels."""
    docs = read_raw_table(spark, base, "documents")
    model = train_quality_model(docs, read_raw_table(spark, base, "labels").filter(~in_part(0, 5)))
    scored = docs.select("doc_id", quality_score("text", model).alias("score"))
    return scored.select("doc_id", in_part(0, 5).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

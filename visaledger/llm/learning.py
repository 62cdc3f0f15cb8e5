"""What the text classifiers share: a bounded labelled sample, an optimiser and thresholds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from visaledger.llm.common import held_out

#: Characters that the sample's texts hold together, about: where texts are long, fewer are drawn.
SAMPLE_CHARS = 64_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """Up to about ``rows`` labelled texts or ``SAMPLE_CHARS``, half of each label, as text, lang, y and weight.

    Whole texts are drawn by a hash of their id from those that are not held out, long ones as likely as short ones;
    ``weight`` is how many labelled texts of the same label a drawn one stands for. An id labelled twice has its larger label.
    """
    ids = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()) \
        .groupBy("doc_id").agg(F.max(label).alias("y"))
    texts = docs.where(F.col("text").isNotNull())
    held = texts.select("doc_id", F.length("text").alias("chars")).join(ids, "doc_id") \
        .groupBy("y").agg(F.count("*").alias("n"), F.sum("chars").alias("chars")).collect()
    share = {r.y: min(1.0, rows / 2 / r.n, SAMPLE_CHARS / 2 / max(r.chars, 1)) for r in held}
    if not share:
        return pd.DataFrame({"text": [], "lang": [], "y": [], "weight": []})
    limit = F.create_map(*(F.lit(v) for y, s in share.items() for v in (int(y), int(s * (1 << 30)))))
    drawn = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < limit[F.col("y")])
    found = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "lang", "y").toPandas().sort_values(["doc_id", "text"], ignore_index=True)
    found["weight"] = found.y.map({y: 1 / s for y, s in share.items()})
    return found


class Adam:
    """Adam steps for a list of arrays, in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for p, g, m, s in zip(self.parameters, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * m / (np.sqrt(s) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def best_threshold(p: np.ndarray, y: np.ndarray, weight: np.ndarray, default: float = 0.5) -> float:
    """The probability that parts the labels best (share of 1s above it less share of 0s); midway between two texts."""
    if len(np.unique(y)) < 2:
        return default
    order = np.argsort(-p, kind="stable")
    ones, zeros = np.cumsum((weight * y)[order]), np.cumsum((weight * (1 - y))[order])
    gain = ones / ones[-1] - zeros / zeros[-1]
    ends = np.append(p[order][:-1] > p[order][1:], True)
    at = int(np.argmax(np.where(ends, gain, -2)))
    below = p[order][at + 1] if at + 1 < len(p) else 0.0
    return float(np.clip((p[order][at] + below) / 2, 1e-3, 1 - 1e-3))


def rescaled(p: np.ndarray, threshold: np.ndarray | float, to: float) -> np.ndarray:
    """Probabilities stretched so that the threshold falls on ``to``; 0, 1 and the order stay."""
    return np.where(p < threshold, p / threshold * to, to + (p - threshold) / (1 - threshold) * (1 - to))

"""Text quality from a convolutional network over raw bytes, trained and run in numpy.

Filters look at chunks of 8 bytes that start every 4 bytes, so they cover the whole text and
overlap. Each filter's strongest response in the text is kept, and a logistic unit turns these
into the probability that the text is good.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from visaledger.llm.common import map_texts
from visaledger.llm.learning import Adam, best_threshold, labelled_sample, rescaled, sigmoid

CHUNK = 8
STRIDE = 4
FILTERS = 24

#: Chunks handled in one step.
STEP = 1 << 14

#: Labelled texts learnt from, passes over them, and texts in a batch.
SAMPLE = 5000
EPOCHS = 8
BATCH = 32


class ByteNetwork:
    """Filter tables (place in chunk, byte, filter), output weights and the threshold."""

    def __init__(self) -> None:
        rng = np.random.default_rng(11)
        self.filters = rng.normal(0, 0.1, (CHUNK, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, dtype=np.float32)
        self.out = rng.normal(0, 0.3, FILTERS + 1).astype(np.float32)
        self.threshold = 0.5

    def strongest(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's largest response, the byte where that chunk starts, and the padded bytes."""
        data = text.encode("utf-8", "surrogatepass")
        chunks = max(1, -(-(len(data) - CHUNK) // STRIDE) + 1)
        data = np.frombuffer(data.ljust((chunks - 1) * STRIDE + CHUNK, b"\0"), dtype=np.uint8)
        best, where = np.full(FILTERS, -np.inf, dtype=np.float32), np.zeros(FILTERS, dtype=np.int64)
        for start in range(0, chunks, STEP):
            n = min(STEP, chunks - start)
            part = data[start * STRIDE:]
            z = sum(np.take(self.filters[k], part[k:k + (n - 1) * STRIDE + 1:STRIDE], axis=0) for k in range(CHUNK))
            at = z.argmax(axis=0)
            top = z[at, np.arange(FILTERS)]
            where = np.where(top > best, (start + at) * STRIDE, where)
            best = np.maximum(best, top)
        return best + self.bias, where, data

    def probability(self, text: str) -> float:
        return float(sigmoid(np.maximum(self.strongest(text)[0], 0) @ self.out[:-1] + self.out[-1]))

    def fit(self, sample: pd.DataFrame) -> "ByteNetwork":
        """Learn from four fifths of the sample and set the threshold on the rest."""
        rng = np.random.default_rng(5)
        check = np.arange(len(sample)) % 5 == 0
        texts, y = sample.text.tolist(), sample.y.to_numpy(dtype=np.float32)
        learn = np.flatnonzero(~check)
        adam = Adam([self.filters, self.bias, self.out], 0.01)
        for _ in range(EPOCHS):
            rng.shuffle(learn)
            for start in range(0, len(learn), BATCH):
                d_filters, d_bias, d_out = (np.zeros_like(p) for p in adam.parameters)
                batch = learn[start:start + BATCH]
                for i in batch:
                    best, where, data = self.strongest(texts[i])
                    pooled = np.maximum(best, 0)
                    error = (sigmoid(pooled @ self.out[:-1] + self.out[-1]) - y[i]) / len(batch)
                    back = error * self.out[:-1] * (best > 0)
                    d_out += error * np.append(pooled, 1)
                    d_bias += back
                    for k in range(CHUNK):
                        d_filters[k, data[where + k], np.arange(FILTERS)] += back
                adam.step([d_filters, d_bias, d_out])
        held = sample[check]
        self.threshold = best_threshold(np.array([self.probability(t) for t in held.text]), held.y.to_numpy(),
                                        held.weight.to_numpy())
        return self


def score_quality(docs: DataFrame, labels: DataFrame, good_from: float = 0.7, rows: int = SAMPLE,
                  keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all by default) with ``score``: how likely ``labels.quality`` is 1, 0 to 1.

    The network learns from up to ``rows`` labelled texts that are not held out; every whole text is
    then scored from its bytes alone. Scores are stretched so that ``good_from`` is the best place
    to part the labels. Null reads as empty text. Without labels every score is near one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteNetwork().fit(labelled_sample(docs, labels, "quality", rows)))

    def make():
        network = shared.value
        return lambda texts: [rescaled(np.array([network.probability(t) for t in texts]), network.threshold, good_from)]

    return map_texts(docs, docs.columns if keep is None else keep, "score double", make)

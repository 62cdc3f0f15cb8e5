"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of an n-gram binds its
letters: each is rotated by its place and all are multiplied. The bundle (sum) of a
text's n-gram vectors is its profile, the bundle of a language's texts is the
language's prototype, and a text belongs to the prototype of the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from visaledger.llm.common import map_texts, slices

#: Length of every vector, and letters in an n-gram.
DIMENSIONS = 512
GRAM = 3

#: N-grams whose vectors one worker remembers; the memory is emptied when full.
KNOWN_GRAMS = 16_000

#: Texts profiled together.
GROUP = 192

UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """For each code point: itself when it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.int64)
    return np.where([chr(p).isalpha() for p in range(0x110000)], points, 0)


class Profiler:
    """N-gram counts and profiles of whole texts."""

    def __init__(self) -> None:
        self.letters = letter_table()
        self.keys = np.empty(0, dtype=np.int64)
        self.vectors = np.empty((0, DIMENSIONS), dtype=np.int8)

    def grams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams of a text's lower-cased words, with their counts.

        Everything between letters counts as one gap. A text without letters has no n-gram.
        """
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        found = self.letters[points]
        found = np.concatenate(([0], found, [0]))
        found = found[np.concatenate(([True], (found[1:] != 0) | (found[:-1] != 0)))]
        if len(found) < GRAM:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        key = found[:len(found) - GRAM + 1].copy()
        for i in range(1, GRAM):
            key = key << 21 | found[i:len(found) - GRAM + 1 + i]
        return np.unique(key, return_counts=True)

    def gram_vectors(self, keys: np.ndarray) -> np.ndarray:
        """Vectors of distinct, sorted n-grams."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = keys[self.keys[at] != keys] if len(self.keys) else keys
        if len(new):
            if len(self.keys) + len(new) > KNOWN_GRAMS:
                self.keys, self.vectors, new = self.keys[:0], self.vectors[:0], keys
            made = np.ones((len(new), DIMENSIONS), dtype=np.int8)
            for place in range(GRAM):
                points = new >> 21 * (GRAM - 1 - place) & 0x1FFFFF
                distinct, where = np.unique(points, return_inverse=True)
                signs = np.stack([np.roll(np.random.default_rng(int(p)).integers(0, 2, DIMENSIONS) * 2 - 1, place)
                                  for p in distinct]).astype(np.int8)
                made *= signs[where]
            self.keys, self.vectors = np.append(self.keys, new), np.concatenate((self.vectors, made))
            order = np.argsort(self.keys)
            self.keys, self.vectors = self.keys[order], self.vectors[order]
            at = np.searchsorted(self.keys, keys)
        return self.vectors[at].astype(np.float32)

    def profiles(self, texts: list[str], rows: np.ndarray | None = None) -> np.ndarray:
        """One bundle for each text, or for all texts given the same row; zeros where no text has letters."""
        rows = np.arange(len(texts)) if rows is None else rows
        found = [self.grams(t) for t in texts]
        keys, where = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        if not len(keys):
            return np.zeros((rows.max() + 1, DIMENSIONS), dtype=np.float32)
        counts = np.zeros((rows.max() + 1, len(keys)), dtype=np.float32)
        cells = (np.repeat(rows, [len(k) for k, _ in found]), where)
        if len(counts) == len(texts):
            counts[cells] = np.concatenate([n for _, n in found])
        else:
            np.add.at(counts, cells, np.concatenate([n for _, n in found]).astype(np.float32))
        return sum(counts[:, i:i + KNOWN_GRAMS // 2] @ self.gram_vectors(keys[i:i + KNOWN_GRAMS // 2])
                   for i in range(0, len(keys), KNOWN_GRAMS // 2))


def learn_prototypes(docs: DataFrame, learn_from: Column, text: str = "text",
                     lang: str = "lang") -> dict[str, np.ndarray]:
    """The bundle of all texts of each language among the rows where ``learn_from`` holds.

    Rows with a null text or language teach nothing. Each task bundles its own rows, so what
    is shuffled and returned is one vector for each language and task, then for each language.
    """
    schema = StructType.fromDDL("lang string, place int, total double")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, totals = Profiler(), {}
        for batch in batches:
            for part in slices(batch, "text"):
                langs, texts = part.column("lang").to_pylist(), part.column("text").to_pylist()
                for start in range(0, len(texts), GROUP):
                    names, rows = np.unique(langs[start:start + GROUP], return_inverse=True)
                    made = profiler.profiles(texts[start:start + GROUP], rows)
                    for name, vector in zip(names.tolist(), made):
                        totals[name] = totals.get(name, 0.0) + vector.astype(np.float64)
        for name, vector in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * DIMENSIONS, pa.string()), pa.array(range(DIMENSIONS), pa.int32()),
                 pa.array(vector)], names=schema.names)

    taught = docs.where(learn_from & F.col(text).isNotNull() & F.col(lang).isNotNull()) \
        .select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sums = taught.mapInArrow(bundle, schema).groupBy("lang", "place").agg(F.sum("total").alias("total")) \
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("vector"))
    found = {r.lang: np.array([v.total for v in r.vector]) for r in sums.collect()}
    return {name: found[name] for name in sorted(found) if np.any(found[name])}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[str] | None = None,
                      text: str = "text") -> DataFrame:
    """Columns ``keep`` (all by default) with ``lang_pred`` and ``score``, read from the text alone.

    ``score`` is the cosine with the nearest prototype, at least 0. A null text, or one without
    any letter, gets ``und`` and 0, as does every text when there are no prototypes. Equal
    cosines go to the first language in code-point order. Kept columns named like the new ones give way.
    """
    names = list(prototypes)
    matrix = np.stack([v / np.linalg.norm(v) for v in prototypes.values()], axis=1).astype(np.float32) \
        if names else np.zeros((DIMENSIONS, 1), dtype=np.float32)

    def make():
        profiler = Profiler()

        def predict(texts: list[str]) -> list:
            langs, scores = [], []
            for start in range(0, len(texts), GROUP):
                made = profiler.profiles(texts[start:start + GROUP])
                norms = np.linalg.norm(made, axis=1)
                cosines = made @ matrix / np.maximum(norms, 1e-9)[:, None]
                best = cosines.argmax(axis=1)
                known = (norms > 0) & bool(names)
                langs += [names[b] if k else UNDETERMINED for b, k in zip(best, known)]
                scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64))
            return [langs, np.concatenate(scores) if scores else []]

        return predict

    return map_texts(docs, docs.columns if keep is None else keep, "lang_pred string, score double", make, text)

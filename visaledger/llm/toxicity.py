"""Toxicity from a convolutional network over words, trained and run in numpy.

A word's vector is the sum of the hashed vectors of the word and of its beginnings, so that
unseen forms of a known stem are understood. Filters of one, two and three words slide over the text,
each one's strongest response is kept, and a logistic unit turns these into a probability. How
high it must be depends on the language, which is guessed from the same hashed words.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from visaledger.llm.common import map_texts
from visaledger.llm.learning import Adam, best_threshold, labelled_sample, rescaled, sigmoid

#: Hashed vectors, their length, and the beginnings of a word that have one.
BUCKETS = 1 << 15
SIZE = 16
BEGINNINGS = (3, 5, 7)
FEATURES = 1 + len(BEGINNINGS)

#: Filter widths in words, and filters of each width.
WIDTHS = (1, 2, 3)
FILTERS = 8
TAPS = sum(WIDTHS)

#: Labelled texts learnt from, passes over them, and texts in a batch.
SAMPLE = 8000
EPOCHS = 8
BATCH = 64

#: Labelled toxic texts a language needs for a threshold of its own.
OWN_THRESHOLD = 15

#: Words whose responses one worker remembers, and words of a text handled in one step.
KNOWN_WORDS = 200_000
STEP = 1 << 15

WORD = re.compile(r"\w+")


def features(word: str) -> list[int]:
    """Buckets of a word and its beginnings. The last bucket stands for nothing."""
    return [crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS] + [
        crc32(f"{word[:n]}-".encode("utf-8", "surrogatepass")) % BUCKETS if len(word) >= n else BUCKETS
        for n in BEGINNINGS]


class WordNetwork:
    """Vectors, filters and output weights; word counts by language, and thresholds."""

    def __init__(self) -> None:
        rng = np.random.default_rng(3)
        self.vectors = rng.normal(0, 0.1, (BUCKETS + 1, SIZE)).astype(np.float32)
        self.vectors[-1] = 0
        self.filters = rng.normal(0, 0.3, (TAPS, SIZE, FILTERS)).astype(np.float32)
        self.bias = np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32)
        self.out = rng.normal(0, 0.3, len(WIDTHS) * FILTERS + 1).astype(np.float32)
        self.languages = np.zeros((BUCKETS + 1, 1), dtype=np.float32)
        self.thresholds = np.array([0.5])
        self.known: dict[str, int] = {}
        self.responses = np.empty((0, TAPS * FILTERS + 1), dtype=np.float32)

    def convolve(self, taps: np.ndarray) -> np.ndarray:
        """Responses of all filters at each word but the last two, from each word's response to each tap."""
        n, at, out = len(taps) - WIDTHS[-1] + 1, 0, []
        for width in WIDTHS:
            out.append(sum(taps[i:i + n, (at + i) * FILTERS:(at + i + 1) * FILTERS] for i in range(width)))
            at += width
        return np.concatenate(out, axis=1) + self.bias

    def taps(self, ids: np.ndarray) -> np.ndarray:
        """The response of words to each tap, for rows of feature buckets."""
        return self.vectors[ids].sum(axis=1) @ self.filters.transpose(1, 0, 2).reshape(SIZE, -1)

    def strongest(self, text: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in a padded text, and the word where it begins; ``table`` holds the words' buckets."""
        best, where = np.full(len(self.bias), -np.inf, dtype=np.float32), np.zeros(len(self.bias), dtype=np.int64)
        for start in range(0, len(text) - WIDTHS[-1] + 1, STEP):
            response = self.convolve(self.taps(table[text[start:start + STEP + WIDTHS[-1] - 1]]))
            at = response.argmax(axis=0)
            top = response[at, np.arange(len(at))]
            where = np.where(top > best, start + at, where)
            best = np.maximum(best, top)
        return best, where

    def fit(self, sample: pd.DataFrame) -> "WordNetwork":
        """Learn from four fifths of the sample; set thresholds by language on all of it."""
        rng = np.random.default_rng(5)
        seen: dict[str, int] = {}
        table: list[list[int]] = []
        texts = []
        for text in sample.text:
            ids = []
            for word in WORD.findall(text.lower()):
                if word not in seen:
                    seen[word] = len(table)
                    table.append(features(word))
                ids.append(seen[word])
            texts.append(np.array(ids, dtype=np.int32))
        nothing = len(table)
        table = np.array([*table, [BUCKETS] * FEATURES])
        pad = np.full(WIDTHS[-1] - 1, nothing, dtype=np.int32)
        texts = [np.concatenate((t if len(t) else pad[:1], pad)) for t in texts]
        self.learn_languages(sample.lang, texts, table)

        y = sample.y.to_numpy(dtype=np.float32)
        check = np.arange(len(sample)) % 5 == 0
        learn = np.flatnonzero(~check)
        adam = Adam([self.vectors, self.filters, self.bias, self.out], 0.01)
        column = np.arange(len(self.bias)) % FILTERS
        for _ in range(EPOCHS):
            rng.shuffle(learn)
            for start in range(0, len(learn), BATCH):
                batch = learn[start:start + BATCH]
                words = np.concatenate([texts[i] for i in batch])
                starts = np.cumsum([0] + [len(texts[i]) for i in batch])
                best, where = map(np.stack, zip(*(self.strongest(texts[i], table) for i in batch)))
                pooled = np.maximum(best, 0)
                error = (sigmoid(pooled @ self.out[:-1] + self.out[-1]) - y[batch]) / len(batch)
                back = error[:, None] * self.out[:-1] * (best > 0)
                d_vectors, d_filters = np.zeros_like(self.vectors), np.zeros_like(self.filters)
                tap = 0
                for g, width in enumerate(WIDTHS):
                    own = slice(g * FILTERS, (g + 1) * FILTERS)
                    for i in range(width):
                        buckets = table[words[starts[:-1, None] + where[:, own] + i]]
                        d_filters[tap] = np.einsum("bfd,bf->df", self.vectors[buckets].sum(axis=2), back[:, own])
                        d_word = self.filters[tap].T[None] * back[:, own, None]
                        np.add.at(d_vectors, buckets, d_word[:, :, None, :])
                        tap += 1
                d_vectors[-1] = 0
                adam.step([d_vectors, d_filters, back.sum(axis=0), np.append(error @ pooled, error.sum())])

        p = np.array([self.pool(self.strongest(t, table)[0]) for t in texts])
        by_word = self.languages[table].sum(axis=1)
        lang = np.array([by_word[t].sum(axis=0).argmax() for t in texts])
        weight = sample.weight.to_numpy() * np.where(check, 4, 1)  # texts not learnt from count more
        overall = best_threshold(p, y, weight)
        self.thresholds = np.array([
            best_threshold(p[lang == i], y[lang == i], weight[lang == i], overall)
            if y[lang == i].sum() >= OWN_THRESHOLD else overall for i in range(self.languages.shape[1])])
        return self

    def learn_languages(self, langs: pd.Series, texts: list[np.ndarray], table: np.ndarray) -> None:
        """Log frequency of each bucket in each language."""
        names = sorted(langs.dropna().unique())
        if names:
            counts = np.full((BUCKETS + 1, len(names)), 0.5)
            for lang, text in zip(langs, texts):
                if lang in names:
                    np.add.at(counts[:, names.index(lang)], table[text].ravel(), 1)
            self.languages = np.log(counts / counts[:-1].sum(axis=0)).astype(np.float32)
            self.languages[-1] = 0

    def pool(self, best: np.ndarray) -> float:
        """Probability that a text with these largest responses is toxic."""
        return float(sigmoid(np.maximum(best, 0) @ self.out[:-1] + self.out[-1]))

    def recall(self, words: list[str]) -> np.ndarray:
        """Numbers of words whose responses are in memory; new words are added."""
        new = list(dict.fromkeys(w for w in words if w not in self.known))
        if new:
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known.clear()
                new = list(dict.fromkeys(words))
            ids = np.array([features(w) for w in new])
            made = np.concatenate((self.taps(ids), self.languages[ids].sum(axis=1)), axis=1)
            start = len(self.known)
            if len(self.responses) < start + len(new):
                grown = np.empty((max(2 * len(self.responses), start + len(new)), made.shape[1]), dtype=np.float32)
                if start:
                    grown[:start] = self.responses[:start]
                self.responses = grown
            self.responses[start:start + len(new)] = made
            self.known.update(zip(new, range(start, start + len(new))))
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def score(self, text: str, toxic_from: float) -> float:
        """Probability that a text is toxic, stretched so that its language's threshold is ``toxic_from``."""
        words = WORD.findall(text.lower())
        best = np.full(len(self.bias), -np.inf, dtype=np.float32)
        lang = np.zeros(self.languages.shape[1])
        for start in range(0, max(1, len(words)), STEP):
            part = words[start:start + STEP + WIDTHS[-1] - 1]
            numbers = self.recall(part)  # may replace the table of responses
            found = self.responses[numbers] if part else np.zeros((1, TAPS * FILTERS + len(lang)), np.float32)
            lang += found[:STEP, TAPS * FILTERS:].sum(axis=0)
            taps = found[:, :TAPS * FILTERS]
            if len(part) < STEP + WIDTHS[-1] - 1:  # the text ends here, or with the first word of the next step
                taps = np.concatenate((taps, np.zeros((WIDTHS[-1] - 1, taps.shape[1]), np.float32)))
            best = np.maximum(best, self.convolve(taps).max(axis=0))
        return float(rescaled(self.pool(best), self.thresholds[lang.argmax()], toxic_from))


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_from: float = 0.3, rows: int = SAMPLE,
                   keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all by default) with ``score``: how likely ``labels.toxic`` is 1, 0 to 1.

    The network learns from up to ``rows`` labelled texts that are not held out; every whole text is
    then scored from its words alone. Scores are stretched so that ``toxic_from`` is the best place
    to part the labels in the text's language. Null reads as empty text. Without labels scores mean nothing, but are defined.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordNetwork().fit(labelled_sample(docs, labels, "toxic", rows)))

    def make():
        network = shared.value
        return lambda texts: [[network.score(t, toxic_from) for t in texts]]

    return map_texts(docs, docs.columns if keep is None else keep, "score double", make)

"""Context-tree weighting against a plain recursion over small made-up texts."""

import math
from collections import Counter

import pytest

from visaledger.llm import context_trees
from pyspark.sql import functions as F

DEPTH = context_trees.DEPTH
#: Made up for the test: repeats, accents, white space, upper case, null and empty texts.
TEXTS = ["The cat sat on the mat", "the  cat\tate the Rat\n", "", None, "ñandú ñandú", "x" * 40,
         "the cat sat", "the cat sat", "a dog ran", "\x0b \x0c", "unseen words only: zyx"]


def symbols(text):
    """Each byte of a text with the bytes before it, nearest first."""
    data = b" ".join((text or "").encode().lower().split()) + b"\n"
    padded = b"\n" * DEPTH + data
    return [(padded[i:i + DEPTH][::-1], byte) for i, byte in enumerate(data)]


def plain_scores(texts, learn):
    """log10 probability of each text, by recursion over contexts, node by node."""
    counts = Counter()
    longer = {}
    for text in (t for t, known in zip(texts, learn) if known):
        for context, byte in symbols(text):
            for k in range(8):
                node, bit = 1 << k | byte >> (8 - k), byte >> (7 - k) & 1
                for d in range(DEPTH + 1):
                    counts[context[:d], node, bit] += 1
                    if d:
                        longer.setdefault((context[:d - 1], node), set()).add(context[:d])

    def estimate(context, node):
        zeros, ones = counts[context, node, 0], counts[context, node, 1]
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    memory = {}

    def explained(context, node):
        if (context, node) not in memory:
            own = estimate(context, node)
            if len(context) < DEPTH:
                rest = sum(explained(c, node) for c in longer.get((context, node), ()))
                top = max(own, rest)
                own = top + math.log(math.exp(own - top) + math.exp(rest - top)) - math.log(2)
            memory[context, node] = own
        return memory[context, node]

    def chance(context, node, bit, d=0):
        zeros, ones = counts[context[:d], node, 0], counts[context[:d], node, 1]
        if not zeros + ones:
            return 0.5
        own = ((ones if bit else zeros) + .5) / (zeros + ones + 1)
        if d == DEPTH or context[:d + 1] not in longer.get((context[:d], node), ()):
            return own
        weight = math.exp(estimate(context[:d], node) - math.log(2) - explained(context[:d], node))
        return weight * own + (1 - weight) * chance(context, node, bit, d + 1)

    return [sum(math.log10(chance(context, 1 << k | byte >> (8 - k), byte >> (7 - k) & 1))
                for context, byte in symbols(text) for k in range(8)) for text in texts]


def scored(spark, texts, learn):
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, learn)), "id long, text string, learn boolean")
    return {r.id: r for r in context_trees.log_scores(rows, F.col("learn"), keep=["id"]).collect()}


def test_scores_equal_a_plain_recursion(spark):
    learn = [i not in (4, 7, 10) for i in range(len(TEXTS))]
    found = scored(spark, TEXTS, learn)
    assert [found[i].score for i in range(len(TEXTS))] == pytest.approx(plain_scores(TEXTS, learn), abs=1e-6)
    words = [[*(t or "").encode().lower().split(), b""] for t in TEXTS]
    counts = Counter(w for ws, known in zip(words, learn) if known for w in ws)
    total = sum(counts.values())
    for i, ws in enumerate(words):
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + .1) / (total + .1 * (len(counts) + 1))) for w in ws))


def test_nothing_learnt_gives_every_bit_an_even_chance(spark):
    found = scored(spark, ["ab", None], [False, None])
    assert found[0].score == pytest.approx(24 * math.log10(0.5)) and found[1].score == pytest.approx(8 * math.log10(0.5))
    assert (found[0].n_known, found[0].train_tokens, found[0].base_score) == (0, 0, 0.0)
    assert scored(spark, ["a"], [True]).keys() == {0} and not scored(spark, [], [])


def test_blocks_and_steps_do_not_change_scores(spark, monkeypatch):
    """Texts longer than a block and a sorting step, repeated rows, and columns named like new ones."""
    texts = ["lorem ipsum dolor " * 3000, "lorem ipsum", "dolor sit"] * 2
    rows = spark.createDataFrame([(i % 3, t, 7) for i, t in enumerate(texts)], "id long, text string, SCORE int").coalesce(1)
    whole = context_trees.log_scores(rows, F.lit(True))
    assert whole.columns == ["id", "text", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    monkeypatch.setattr(context_trees, "BLOCK_BYTES", 1000)
    cut = context_trees.log_scores(rows, F.lit(True))
    key = lambda r: (r.id, r.score)
    a, b = sorted(whole.collect(), key=key), sorted(cut.collect(), key=key)
    assert len(a) == 6 and [r.text for r in a] == [r.text for r in b]
    assert [r.score for r in a] == pytest.approx([r.score for r in b])
    assert a[0].score == pytest.approx(plain_scores(texts, [True] * 6)[a[0].id], rel=1e-6)

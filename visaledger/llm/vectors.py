"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree is fitted by one task on a bounded sample of its own: each node projects its vectors on the line between two of them
and splits them in half. Every vector is then stored in one leaf of each tree. A query walks
all trees at once through one priority queue, which always opens the node that lies least far
beyond the splits passed so far, until the leaves it has reached hold the wanted share of the
index. The vectors in those leaves are compared with the query exactly.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from visaledger.llm.common import materialised

#: Number of trees.
TREES = 8

#: A leaf holds a tenth of the index, which limits the leaves that a query visits and so its partial results,
#: but at least and at most so many vectors. The upper bound is what one task holds.
LEAF_SHARE = 0.1
LEAF, LARGEST_LEAF = 1024, 50_000

#: Vectors that one tree is fitted on at most, but for the chance of a draw by hash.
SAMPLE = 5_000

#: Share of the index that a query is compared with. Vectors without any clusters need about half
#: of it for nine in ten of the true neighbours; clustered ones do with much less.
SHARE = 0.6

#: Queries of one leaf that a task takes at once.
QUERY_BLOCK = 20_000


def fit_tree(sample: np.ndarray, leaf: float, rng: np.random.Generator) -> list[tuple]:
    """Nodes (direction, middle, lower child, upper child), or (share of the sample,) for a leaf."""
    nodes: list[tuple] = []

    def grow(rows: np.ndarray) -> int:
        at = len(nodes)
        nodes.append((len(rows) / len(sample),))
        if len(rows) > leaf:
            best = None
            for _ in range(3):  # the widest of a few lines splits neighbours least
                a, b = sample[rng.choice(rows, 2, replace=False)]
                line = (a - b) / max(np.linalg.norm(a - b), 1e-12)
                along = sample[rows] @ line
                if best is None or along.std() > best[1].std():
                    best = line, along
            line, along = best
            middle = np.median(along)
            if (along <= middle).all():
                middle = along.mean()
            lower = along <= middle
            if lower.any() and not lower.all():
                nodes[at] = (line, middle, grow(rows[lower]), grow(rows[~lower]))
        return at

    grow(np.arange(len(sample)))
    return nodes


def leaves_of(tree: list[tuple], vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector, as a node number."""
    at = np.zeros(len(vectors), dtype=np.int64)
    for i, node in enumerate(tree):  # children stand after their parents
        if len(node) > 1:
            here = np.flatnonzero(at == i)
            lower = vectors[here] @ node[0] <= node[1]
            at[here] = np.where(lower, node[2], node[3])
    return at


def leaves_for(forest: list[list[tuple]], query: np.ndarray, share: float) -> list[tuple[int, int]]:
    """Leaves (tree, node) nearest to a query, enough to hold ``share`` of the index together."""
    queue = [(0.0, t, 0) for t in range(len(forest))]
    missed = np.ones(len(forest))
    found = []
    while queue and 1 - missed.prod() < share:
        beyond, t, at = heapq.heappop(queue)
        while len(node := forest[t][at]) > 1:
            margin = float(query @ node[0]) - node[1]
            at, other = (node[2], node[3]) if margin <= 0 else (node[3], node[2])
            heapq.heappush(queue, (beyond + margin * margin, t, other))
        missed[t] -= node[0]
        found.append((t, at))
    return found


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """One row (vec_id, v) for each id with a vector that can be compared.

    Null and zero vectors, and those with null or non-finite components, take no part, nor do
    vectors of another length than most. Of several vectors with one id the first in order stays.
    """
    element = "float" if rows.schema[vector].dataType.elementType.typeName() == "float" else "double"
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    found = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast(f"array<{element}>").alias("v")) \
        .where(F.col("vec_id").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0))
    common = found.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return found.where(F.size("v") == (common.n if common else 0)).groupBy("vec_id").agg(F.min("v").alias("v"))


def without_surplus_copies(vectors: DataFrame, k: int) -> DataFrame:
    """More copies of one vector than a query can return, itself aside, change nothing."""
    copies = Window.partitionBy("v").orderBy("vec_id")
    return vectors.withColumn("copy", F.row_number().over(copies)).where(f"copy <= {k + 1}").select("vec_id", "v")


def stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column).astype(float)


def fit_forest(index: DataFrame, held: int, prepare: Callable[[np.ndarray], np.ndarray]) -> list[list[tuple]]:
    """Trees for an index of ``held`` vectors, each fitted in a task of its own; only the planes of their nodes come back."""
    leaf = min(max(LEAF, LEAF_SHARE * held), LARGEST_LEAF) / held

    def fit(drawn: pd.DataFrame) -> pd.DataFrame:
        rows = prepare(stacked(drawn.sort_values("vec_id").v))
        tree = fit_tree(rows, max(1.0, leaf * len(rows)), np.random.default_rng(int(drawn.tree.iloc[0])))
        return pd.DataFrame({"nodes": [pickle.dumps(tree)]})

    drawn = index.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))) \
        .where(F.pmod(F.xxhash64("vec_id", "tree"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / held)))
    return [pickle.loads(r.nodes) for r in drawn.groupBy("tree").applyInPandas(fit, "nodes binary").collect()]


def nearest(rows: DataFrame, is_query, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product for each query: query_id, rank, vec_id, score.

    ``is_query`` is a condition on vec_id. All rows but the query's own are candidates; equal scores
    rank by smaller id. Queries get fewer rows only when fewer candidates exist in their leaves.
    """
    vectors = materialised(usable_vectors(rows, vec_id, vector), "vectors")
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    facts = vectors.agg(F.count("*").alias("n"), F.max(length).alias("longest"),
                        F.count(F.when(is_query, 1)).alias("queries"), F.max(F.size("v")).alias("d")).first()
    result = "query_id bigint, vec_id bigint, score double"
    if not facts.n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    index = materialised(without_surplus_copies(vectors, k), "vector-index")
    held = index.count()

    def lifted(v: np.ndarray) -> np.ndarray:
        """One more component makes all stored vectors equally long, so nearest means largest product."""
        return np.column_stack((v, np.sqrt(np.maximum(facts.longest ** 2 - (v * v).sum(axis=1), 0))))

    forest = spark.sparkContext.broadcast(fit_forest(index, held, lifted))
    blocks = -(-facts.queries // QUERY_BLOCK) or 1

    def store(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            matrix = lifted(stacked(frame.v)) if len(frame) else np.empty((0, facts.d + 1))
            for t, tree in enumerate(forest.value):
                leaf = leaves_of(tree, matrix)
                for block in range(blocks):
                    yield pd.DataFrame({"leaf": (leaf * TREES + t) * blocks + block, "vec_id": frame.vec_id, "v": frame.v})

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [((at * TREES + t) * blocks + q // 20 % blocks, q, v) for q, v in zip(frame.vec_id, frame.v)
                    for t, at in leaves_for(forest.value, np.append(v, 0.0).astype(float), SHARE)]
            yield pd.DataFrame(rows, columns=["leaf", "vec_id", "v"])

    def compare(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, c = stacked(asked.v), stacked(stored.v)
        ids, own = stored.vec_id.to_numpy(), asked.vec_id.to_numpy()
        out = []
        step = max(1, (4 << 20) // len(c))
        for start in range(0, len(q), step):
            part = q[start:start + step]
            scores = part @ c.T
            scores[own[start:start + step, None] == ids] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.finfo(float).max)
            # Matrix products round by position, so near ties stay and the kept pairs are summed in order.
            row, col = np.nonzero((scores >= (least - 1e-9 * np.abs(least))[:, None]) & (scores > -np.inf))
            exact = np.zeros(len(row))
            for i in range(q.shape[1]):
                exact += part[row, i] * c[col, i]
            out.append(pd.DataFrame({"query_id": own[start + row], "vec_id": ids[col], "score": exact}))
        return pd.concat(out)

    schema = f"leaf bigint, vec_id bigint, v {index.schema['v'].dataType.simpleString()}"
    stored = index.mapInPandas(store, schema).groupBy("leaf")
    asked = vectors.where(is_query).repartition("vec_id").mapInPandas(ask, schema).groupBy("leaf")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asked.cogroup(stored).applyInPandas(compare, result) \
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(ranked)).where(f"rank <= {k}") \
        .select("query_id", "rank", "vec_id", "score")

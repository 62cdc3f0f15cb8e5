"""SimHash fingerprints, and groups of documents whose fingerprints lie close together.

Fingerprints are compared in bit-sliced form: the words of a block hold one bit plane
each for up to 64 fingerprints, so a few bitwise operations move 64 distances on at once.
Candidates come from the pigeonhole principle: cut into ``radius + 6`` parts, two
fingerprints within the radius agree on at least 6 of them, so comparing those that share
6 parts misses no pair. No block can outgrow memory either, because the parts left over
(16 bits at radius 2) allow only so many different fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from visaledger.llm.common import map_texts, materialised
from visaledger.llm.components import label_components, local_components

BITS = 64
SEED = 42
SHARED_PARTS = 6

#: Pairs of a fingerprint and a block handled in one step.
STEP = 1 << 17

#: Shingles of one text whose bits are counted in one step.
COUNTED = 1 << 15


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text: a bit is set when over half of the shingles' hashes have it.

    A to Z count as lower case; words are what ASCII white space separates. Fewer words than a
    shingle needs make one shingle; no word gives zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    n = max(1, len(words) - shingle_words + 1) if words else 0
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, COUNTED):
        part = words[start:start + COUNTED + shingle_words - 1]
        grams = [b" ".join(part)] if n == 1 else map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, keep: list[str] | None = None, shingle_words: int = 3,
                 text: str = "text") -> DataFrame:
    """Columns ``keep`` (all by default) and ``simhash`` (64 bits as a long) of each whole text."""
    def make():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    return map_texts(docs, docs.columns if keep is None else keep, "simhash bigint", make, text)


def close_pairs(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs within ``radius`` bits, among rows that share a key; rows come sorted by key."""
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(keys)))
    group = np.cumsum(new) - 1
    blocks = -(-size // 64)
    first = np.cumsum(blocks) - blocks
    place = np.arange(len(keys)) - start[group]
    lane = first[group] * 64 + place
    stored = np.zeros(blocks.sum() * 64, dtype=np.uint64)
    stored[lane] = prints.view(np.uint64)
    owner = np.zeros(len(stored), dtype=np.int64)
    owner[lane] = np.arange(len(keys))
    filled = np.zeros(len(stored), dtype=bool)
    filled[lane] = True
    pack = lambda bits: np.packbits(bits, bitorder="little").view(np.uint64)
    planes = [pack((stored >> np.uint64(b) & np.uint64(1)).astype(bool)) for b in range(BITS)]
    empty = ~pack(filled)

    # Each fingerprint meets its own block (only the lanes after it) and the later blocks of its key.
    own = lane // 64
    meets = first[group] + blocks[group] - own
    ends = np.cumsum(meets)
    left, right = [], []
    begin = 0
    while begin < len(keys):
        stop = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + STEP)))
        who = np.repeat(np.arange(begin, stop), meets[begin:stop])
        block = own[who] + np.arange(len(who)) - np.repeat(ends[begin:stop] - meets[begin:stop] -
                                                           (ends[begin - 1] if begin else 0), meets[begin:stop])
        upto = (np.uint64(2) << (lane[who] % 64).astype(np.uint64)) - np.uint64(1)
        far = empty[block] | np.where(block == own[who], upto, np.uint64(0))
        mine = prints.view(np.uint64)[who]
        counter = [np.zeros(len(who), dtype=np.uint64) for _ in range(radius.bit_length())]
        for b in range(BITS):
            carry = planes[b][block] ^ (np.uint64(0) - (mine >> np.uint64(b) & np.uint64(1)))
            for i, held in enumerate(counter):
                counter[i], carry = held ^ carry, held & carry
            far |= carry | over(counter, radius)
            if b % 8 == 7:  # abandon blocks in which every lane is beyond the radius
                alive = far != np.uint64(0xFFFFFFFFFFFFFFFF)
                if not alive.all():
                    who, block, far, mine = who[alive], block[alive], far[alive], mine[alive]
                    counter = [c[alive] for c in counter]
        near = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(near)
        left.append(who[row])
        right.append(owner[block[row] * 64 + bit])
        begin = stop
    return np.concatenate(left), np.concatenate(right)


def over(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose count, held as bit planes from low to high, exceeds the radius."""
    above, equal = np.uint64(0), np.uint64(0xFFFFFFFFFFFFFFFF)
    for i in reversed(range(len(counter))):
        if radius >> i & 1:
            equal = equal & counter[i]
        else:
            above = above | equal & counter[i]
    return above


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``simhash`` within ``radius`` bits.

    Within a block only links to the smallest member of each connected part are returned, so
    their number stays below the number of members.
    """
    parts = radius + SHARED_PARTS
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = [sum(((1 << edges[p + 1]) - (1 << edges[p])) for p in kept)
             for kept in combinations(range(parts), SHARED_PARTS)]
    signed = lambda m: m - (1 << BITS) if m >= 1 << BITS - 1 else m
    keyed = prints.select("simhash", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(F.lit(signed(m)).cast("long")))
        for i, m in enumerate(masks)))).alias("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, dtype=np.int64),) * 2

        def found(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            same = keys[1:] == keys[:-1]
            shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
            keys, values = keys[shared], values[shared]
            if not len(keys):
                return pa.RecordBatch.from_pydict({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
            root = local_components(len(keys), *close_pairs(keys, values, radius))
            linked = root != np.arange(len(keys))
            return pa.RecordBatch.from_pydict({"a": values[linked], "b": values[root[linked]]})

        for batch in batches:
            keys, values = (np.concatenate((h, batch.column(c).to_numpy())) for h, c in zip(held, ("key", "simhash")))
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held = (keys[whole:], values[whole:])
            if whole:
                yield found(keys[:whole], values[:whole])
        yield found(*held)

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2, doc_id: str = "doc_id",
                          text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row for each document: doc_id, columns ``keep`` (none by default), simhash, root and component_id.

    Documents link when their fingerprints differ in at most ``radius`` bits; root is the smallest
    fingerprint that links reach, which no other group has, and component_id the smallest doc_id,
    the document's own included. Equal fingerprints are one node, so a
    group of copies of any size costs one comparison. Null and blank texts have fingerprint zero
    and link like any other. Repeated rows all stay; a null doc_id never names a component unless
    all of its members are null.
    """
    keep = keep or []
    prints = materialised(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), *keep, F.col(text).alias("text")),
                                       ["doc_id", *keep], shingle_words), "simhash")
    nodes = materialised(prints.groupBy("simhash").agg(F.min("doc_id").alias("least")), "simhash-nodes")
    joined = label_components(links(nodes.select("simhash"), radius))
    member = joined.select(F.col("node").alias("simhash"), "root")
    reached = nodes.join(member, "simhash").groupBy("root").agg(F.min("least").alias("component_id"))
    named = member.join(reached, "root").select("simhash", "root", "component_id")
    return prints.join(nodes.join(named, "simhash", "left")
                       .select("simhash", F.coalesce("root", "simhash").alias("root"),
                               F.coalesce("component_id", "least").alias("component_id")), "simhash") \
        .select("doc_id", *keep, "simhash", "root", "component_id")

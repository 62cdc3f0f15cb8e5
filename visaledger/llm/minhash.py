"""One-permutation MinHash fingerprints, as DataFrame expressions.

Every word shingle is hashed once. The hash's high bits choose one of ``BINS`` bins, and a bin keeps
its smallest hash. Empty bins are filled by optimal densification: each tries the bins in a random
order of its own, the same for every text, and copies the first that is not empty. Of each bin
only the low ``KEPT_BITS`` bits are stored; as unequal bins agree by chance once in
2**KEPT_BITS, the likeness of two fingerprints is corrected for that bias.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from visaledger.llm.common import without

BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 4
SHINGLE_WORDS = 5

#: Places an empty bin tries by hash before it compares all filled bins.
TRIES = 6

#: Bins stored in one long, and a long with the lowest bit of each of them set.
IN_WORD = 64 // KEPT_BITS
LOWEST = sum(1 << KEPT_BITS * i for i in range(IN_WORD))


def word_hashes(text: Column) -> Column:
    """Hash of each word, in order; ASCII white space separates words."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingle_hashes(words: Column) -> Column:
    """Hash of each run of five word hashes. Fewer words, or none, are one shingle."""
    return F.when(F.size(words) >= SHINGLE_WORDS, F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))),
        lambda x, i: F.xxhash64(x, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS))))) \
        .otherwise(F.array(F.xxhash64(words)))


def bin_of(value: Column) -> Column:
    """Bin of a hash: rises with the hash, so that bins are runs of a sorted array."""
    return F.shiftright(value, 64 - BIN_BITS).cast("int") + BINS // 2


def smallest_of_bins(hashes: Column) -> Column:
    """The smallest hash of each bin that has any, from sorted hashes."""
    return F.filter(hashes, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(hashes, i - 1))))


def with_gaps(found: Column) -> Column:
    """All bins in order: the hashes in ``found`` in their places, null in the empty bins."""
    gap = lambda n: F.array_repeat(F.lit(None).cast("bigint"), n)
    return F.concat(gap(bin_of(F.get(found, F.lit(0)))), F.flatten(F.transform(
        found, lambda x, i: F.concat(F.array(x), gap(
            F.coalesce(bin_of(F.get(found, i + 1)), F.lit(BINS)) - bin_of(x) - 1)))))


def densified(sparse: Column, found: Column) -> Column:
    """Fill the empty bins of ``sparse``; ``found`` holds its filled bins.

    Each value is hashed once more with its bin's number, so that bins with copies of one hash keep different bits.
    """
    last_resort = lambda i: F.array_min(F.transform(found, lambda y: F.struct(F.xxhash64(i, bin_of(y)).alias("order"), y.alias("kept"))))["kept"]
    return F.transform(sparse, lambda x, i: F.xxhash64(i, F.coalesce(
        x, *(F.get(sparse, F.xxhash64(i, F.lit(t)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for t in range(TRIES)),
        last_resort(i))))


def packed(full: Column) -> Column:
    """The low bits of all bins, packed into longs."""
    return F.when(F.size(full) == BINS, F.transform(F.sequence(F.lit(0), F.lit(BINS // IN_WORD - 1)), lambda k: F.aggregate(
        F.slice(full, k * IN_WORD + 1, IN_WORD), F.lit(0).cast("bigint"),
        lambda word, x: F.shiftleft(word, KEPT_BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << KEPT_BITS) - 1))))))


def with_fingerprint(rows: DataFrame, text: str | Column, name: str) -> DataFrame:
    """Add ``name``: the packed fingerprint (an array of longs) of a whole text.

    Equal texts have equal fingerprints, whatever their white space. Null, empty and blank texts
    share one fingerprint. A column of that name gives way.
    """
    others = [F.col(f"`{c}`") for c in without(rows.columns, [name])]
    words, hashes, found, sparse = (f"__{name}_{part}" for part in ("words", "hashes", "found", "sparse"))
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # One step for each array that a later step reads more than once, so that none is computed again.
    rows = rows.select(*others, word_hashes(text).alias(words))
    rows = rows.select(*others, F.sort_array(shingle_hashes(F.col(words))).alias(hashes))
    rows = rows.select(*others, smallest_of_bins(F.col(hashes)).alias(found))
    rows = rows.select(*others, found, with_gaps(F.col(found)).alias(sparse))
    rows = rows.select(*others, densified(F.col(sparse), F.col(found)).alias(sparse))
    return rows.select(*others, packed(F.col(sparse)).alias(name))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1."""
    def unequal(x: Column, y: Column) -> Column:
        z = x.bitwiseXOR(y)
        z = z.bitwiseOR(F.shiftrightunsigned(z, 1))
        z = z.bitwiseOR(F.shiftrightunsigned(z, 2))
        return F.bit_count(z.bitwiseAND(F.lit(LOWEST)))

    differing = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda n, x: n + x)
    by_chance = 2.0 ** -KEPT_BITS
    return F.greatest(F.lit(0.0), (1 - differing / BINS - by_chance) / (1 - by_chance))


def as_text(fingerprint: str | Column) -> Column:
    """A fingerprint in hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def with_following(docs: DataFrame, doc_id: str, columns: list[str],
                   make: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``make(docs)`` and ``next_<column>`` of the document that follows in descending id; the first follows the last.

    Ids are cut into ranges of about equal size, one window each, so no task orders all rows; the
    last row of a range takes the first row of the range below. Rows with equal ids follow each
    other by ``columns``; null ids come last.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(doc_id, [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0]
    part = range_of(F.col(doc_id), sorted(set(cuts or [])))
    order = [F.col(doc_id).desc_nulls_last(), *(F.col(c) for c in columns)]
    window = Window.partitionBy("__range").orderBy(*order)

    rows = make(docs).withColumn("__range", part)
    tops = docs.groupBy(part.alias("__range")).agg(F.max(doc_id).alias("__top"))
    below = Window.partitionBy(F.lit(1)).orderBy(F.col("__range").desc())
    tops = tops.withColumn("__taker", F.coalesce(F.lag("__range").over(below),
                                                 F.min("__range").over(Window.partitionBy(F.lit(1)))))
    # One row for each range, so its size is bounded.
    heads = make(docs.join(F.broadcast(tops), F.col(doc_id).eqNullSafe(F.col("__top")))) \
        .withColumn("__place", F.row_number().over(Window.partitionBy("__taker").orderBy(*order))) \
        .where("__place = 1").select("__taker", F.struct(*columns).alias("__head"))
    following = F.lead(F.struct(*columns)).over(window)
    rows = rows.withColumn("__next", following) \
        .join(heads, F.col("__range") == F.col("__taker"), "left") \
        .withColumn("__next", F.coalesce("__next", "__head"))
    return rows.select(*(F.col(c) for c in rows.columns if not c.startswith("__")), *(F.col("__next")[c].alias(f"next_{c}") for c in columns))


def range_of(value: Column, cuts: list) -> Column:
    """Number of ``cuts`` (sorted) at or below a value, found in two short steps; 0 for null."""
    step = max(1, math.isqrt(len(cuts)))
    groups = [cuts[i:i + step] for i in range(0, len(cuts), step)]
    if not groups:
        return F.lit(0)
    upto = lambda items: F.size(F.filter(items, lambda c: c <= value))
    group = upto(F.array(*(F.lit(g[0]) for g in groups)))
    within = F.get(F.array(*(F.array(*map(F.lit, g)) for g in groups)), group - 1)
    return F.when(value.isNull() | (group == 0), 0).otherwise((group - 1) * step + upto(within))


def edit_sensitivity(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each document and of an edited copy, with their likeness.

    The copy's last third gives way to the opening of the document that follows in descending
    id. Returns doc_id, text, edited, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness to the copy, and to the following document). Null reads as empty text.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_following(docs, "doc_id", ["text", "fingerprint"],
                          lambda some: with_fingerprint(some, "text", "fingerprint"))
    third = F.floor(F.length("text") / 3).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substr("text", F.lit(1), F.length("text") - third),
                                              F.substr("next_text", F.lit(1), third)))
    return with_fingerprint(rows, "edited", "edited_fingerprint").select(
        "doc_id", "text", "edited", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))

"""Removal of passages that an earlier text already holds, byte by byte.

The method refines buckets of text positions. The first bucket of a position is its next 8 bytes;
pairs of bucket identifiers at later offsets then give the buckets of 16, 32, 44, 64 and finally
100 bytes, so that two positions share the last bucket when their 100-byte strings are equal.

Only a few positions need to be compared across documents. Of all 44-byte strings inside a window of
100 bytes the one with the smallest hash is its anchor, so equal windows have equal anchors, and
neighbouring windows mostly share one. A stretch is the run of windows with one anchor; only stretches
are shuffled. Buckets with one member end there. In the others, stretches that are equal as a whole
are settled at once, and the windows of one stretch of each kind go on to the 100-byte buckets.
What one slice of texts can settle alone is settled there, so a passage that millions of documents
share sends at most two rows a slice to the task that holds its anchor.
Identifiers have 64 bits; unequal strings share one with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from visaledger.llm.common import materialised, slices, without

#: Length in bytes of a repeated string, and of an anchor.
LENGTH = 100
ANCHOR = 44

#: Window starts handled in one step, below 2**PLACE_BITS.
STEP = 1 << 17
PLACE_BITS = 18

#: Layout of a place: its byte position, then the number of windows in this many bits.
COUNT_BITS = 7

#: Stands for a null document id while documents are compared; it comes before all others.
NULL_ID = -(1 << 63)


def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bucket identifiers of longer strings from those of their two parts."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the ANCHOR-byte and the LENGTH-byte string at each position that has one."""
    by8 = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(np.uint64)[:, 0]
    by16 = paired(by8[:-8], by8[8:])
    by32 = paired(by16[:-16], by16[16:])
    by44 = paired(by32[:-12], by32[12:])
    by64 = paired(by32[:-32], by32[32:])
    return by44, paired(by64[:-36], by64[36:])


def stretches(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (anchor bucket, whole bucket, first window, number of windows) over one text's bytes."""
    wide = LENGTH - ANCHOR + 1
    for begin in range(0, len(data) - LENGTH + 1, STEP):
        anchors, windows = buckets(data[begin:begin + STEP + LENGTH - 1])
        least = (anchors >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) + np.arange(len(anchors), dtype=np.uint64)
        span = 1
        while span < wide:
            more = min(span, wide - span)
            least = np.minimum(least[:-more], least[more:])
            span += more
        place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        count = np.diff(np.append(first, len(place)))
        whole = paired(windows[first], windows[first + count - 1]) ^ count.astype(np.uint64)
        yield anchors[place[first]].view(np.int64), whole.view(np.int64), begin + first, count


def place_of(start: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    return start.astype(np.int64) << COUNT_BITS | count


def windows_of(places) -> tuple[np.ndarray, np.ndarray]:
    """First windows and window counts of places."""
    places = np.asarray(places, dtype=np.int64)
    return places >> COUNT_BITS, places & (1 << COUNT_BITS) - 1


def kinds_of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of rows (anchor, whole, doc, hash, place) in that order: where each kind of stretch begins, whether its
    anchor has a kind before it, and which rows repeat the first of their kind in another place.
    """
    new_anchor = np.concatenate(([True], rows[0, 1:] != rows[0, :-1]))
    new_kind = new_anchor | np.concatenate(([True], rows[1, 1:] != rows[1, :-1]))
    kinds = np.flatnonzero(new_kind)
    first = kinds[np.cumsum(new_kind) - 1]
    return kinds, ~new_anchor[kinds], ~new_kind & (rows[2:] != rows[2:, first]).any(axis=0)


def settle_in_slice(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Decide what one slice's stretches show by themselves; ``open`` is null for the others.

    Repeats of a stretch in the slice are settled. Of an anchor with several kinds, the first two stay
    undecided: they show every other slice that the anchor has several. Its further kinds are open.
    """
    rows = np.stack([np.concatenate(c) for c in zip(*found)])
    rows = rows[:, np.lexsort(rows[::-1])]
    kinds, another, settled = kinds_of(rows)
    third = another & np.concatenate(([False], another[:-1]))
    sent = np.concatenate((kinds[~third], kinds[third], np.flatnonzero(settled)))
    undecided = np.arange(len(sent)) < len(kinds) - third.sum()
    is_open = np.arange(len(sent)) < len(kinds)
    anchor, whole = np.where(undecided, rows[:2, sent], 0)
    return pa.RecordBatch.from_pydict({"anchor": anchor, "whole": whole, "doc": rows[2, sent], "hash": rows[3, sent],
                                       "place": rows[4, sent], "open": pa.array(is_open, mask=undecided)})


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 2 << 20):
            rows: list[tuple[np.ndarray, ...]] = []
            for doc, own, text in zip(*(part.column(c).to_pylist() for c in ("doc", "hash", "text"))):
                data = text.encode("utf-8")
                if len(data) >= LENGTH:
                    rows += [(anchor, whole, np.full(len(first), doc), np.full(len(first), own), place_of(first, count))
                             for anchor, whole, first, count in stretches(np.frombuffer(data, dtype=np.uint8))]
            if rows:
                yield settle_in_slice(rows)


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by anchor, whole bucket, document, text hash and place: those settled and those to refine.

    A stretch equal to an earlier one is settled (``open`` false): all its windows are repeats. The
    first of each kind stays open when its anchor has several kinds. Other stretches are unique.
    Only the last kind seen is held between batches. A repeated row is the same text, not a repeat.
    Stretches decided before pass through.
    """
    last = None  # the first stretch of the last kind seen, and whether it waits for a second kind
    waits = False
    for batch in batches:
        undecided = pc.is_null(batch.column("open"))
        yield batch.filter(pc.invert(undecided)).select(["doc", "hash", "place", "open"])
        batch = batch.filter(undecided)
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(c).to_numpy() for c in ("anchor", "whole", "doc", "hash", "place")])
        if last is not None:
            rows = np.concatenate((last[:, None], rows), axis=1)
        kinds, another, settled = kinds_of(rows)
        followed = np.concatenate((another[1:], [False]))
        is_open = another | followed
        if last is not None:  # the held stretch stands first again; if it does not wait, it was returned before
            is_open[0] = waits and followed[0]
        if last is None or len(kinds) > 1:
            waits = not another[-1]
        last = rows[:, kinds[-1]].copy()
        found = np.concatenate((np.flatnonzero(settled), kinds[is_open]))
        yield pa.RecordBatch.from_pydict({"doc": rows[2, found], "hash": rows[3, found], "place": rows[4, found],
                                          "open": np.arange(len(found)) >= settled.sum()})


def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 100-byte bucket of every window in the open stretches."""
    for batch in batches:
        for part in slices(batch, "text", 2 << 20):
            found = []
            for doc, own, text, places in zip(*(part.column(c).to_pylist() for c in ("doc", "hash", "text", "open"))):
                if not places:
                    continue
                start, count = windows_of(places)
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                values = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
                at.sort()
                while len(at):
                    upto = int(np.searchsorted(at, at[0] + STEP))
                    ids = buckets(values[at[0]:at[upto - 1] + LENGTH])[1][at[:upto] - at[0]].view(np.int64)
                    found.append((ids, ids, np.full(upto, doc), np.full(upto, own), place_of(at[:upto], 1)))
                    at = at[upto:]
            if found:
                yield settle_in_slice(found)


def without_repeats(data: bytes, *places) -> tuple[bytes, int, int]:
    """What stays of a text, how many bytes go, and in how many runs."""
    change = np.zeros(len(data) + 1, dtype=np.int32)
    for some in places:
        if some is not None and len(some):
            start, count = windows_of(some)
            np.add.at(change, start, 1)
            np.add.at(change, start + count + LENGTH - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    if not gone.any():
        return data, 0, 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, dtype=np.uint8)[~gone].tobytes(), int(gone.sum()), runs


@F.pandas_udf(StringType())
def as_text(kept: pd.Series) -> pd.Series:
    """The text that kept bytes hold; a character that a cut has split goes as a whole."""
    return kept.map(lambda data: data.decode("utf-8", "ignore"))


def cut_repeated_passages(docs: DataFrame, keep: list[str] | None = None, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Columns ``keep`` (all but the text by default), n_bytes, n_removed, n_spans and ``kept``.

    ``kept`` holds the text's UTF-8 bytes without those covered by a 100-byte string that also starts
    earlier: in a document of smaller id, or further ahead in the same one. Overlapping strings count,
    and all are judged on the input. n_spans counts the removed runs. Null reads as empty text; texts
    under 100 bytes stay whole. A null id comes before all others. Rows with one id and different texts
    are different documents, in the order of a hash of their texts; rows that repeat are one document and
    have the same result. Kept columns named like a new one give way.
    """
    new = ["n_bytes", "n_removed", "n_spans", "kept"]
    kept = without(without(docs.columns, [text]) if keep is None else keep, new)
    doc = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NULL_ID))
    texts = docs.select(*(F.col(f"`{c}`").alias(f"k_{i}") for i, c in enumerate(kept)),
                        doc.alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("hash", F.xxhash64("text"))
    columns = "anchor bigint, whole bigint, doc bigint, hash bigint, place bigint, open boolean"
    task = F.when(F.col("open").isNull(), F.col("anchor")).otherwise(F.xxhash64("doc", "hash", "place"))
    one_text = ["doc", "hash"]  # ids may be null or repeated, so an id alone can stand for any number of texts

    def settled(stretch: DataFrame) -> DataFrame:
        return stretch.repartition(task).sortWithinPartitions("anchor", "whole", "doc", "hash", "place") \
            .mapInArrow(settle, "doc bigint, hash bigint, place bigint, open boolean")

    known = materialised(settled(texts.select("doc", "hash", "text").mapInArrow(find_stretches, columns)), "stretches")
    # Rows that repeat send the same places, hence sets.
    places = known.groupBy(one_text).agg(F.collect_set(F.when(~F.col("open"), F.col("place"))).alias("settled"),
                                         F.collect_set(F.when(F.col("open"), F.col("place"))).alias("open"))
    # Both uses of this join read the same columns, so the texts are shuffled once.
    joined = texts.join(places, one_text, "left")
    again = settled(joined.mapInArrow(open_windows, columns)) \
        .groupBy(one_text).agg(F.collect_set("place").alias("windows"))
    schema = StructType([StructField(c, docs.schema[c].dataType) for c in kept]
                        + StructType.fromDDL("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").fields)
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for value, *some in zip(part.column("text").to_pylist(),
                                        *(part.column(c).to_pylist() for c in ("settled", "windows"))):
                    data = value.encode("utf-8")
                    left, removed, runs = without_repeats(data, *some)
                    rows.append((len(data), removed, runs, left))
                made = [pa.array(values, type=arrow.field(name).type) for name, values in zip(new, zip(*rows))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(f"k_{i}").cast(arrow.field(c).type) for i, c in enumerate(kept)] + made, schema=arrow)

    return joined.join(again, one_text, "left").mapInArrow(cut, schema)

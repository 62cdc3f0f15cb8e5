"""Repair of conversation structure by generalised LR parsing.

A well-formed conversation is empty, or an optional system turn and then pairs of a user's and an assistant's
turn. Damaged ones are parsed with every repair that keeps them on the grammar's table: delete a turn, give it the
role that fits, or insert an empty one. The stacks of all repairs form one graph. Stacks that reach the same
state after the same turns merge into the one of least (cost, audit), the audit being the letters of the edits.
All audits of the same turns end with an edit of the last one, so none begins another, and merging early is exact.

A conversation is parsed in spans of turns side by side, from every state that a span may begin in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from visaledger.llm.common import materialised

#: States: nothing read, system turn read, user turn read, assistant turn read. (state, initial of a role) -> next state.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}

#: The role that a repaired or inserted turn takes in each state.
WANTED = {0: "user", 1: "user", 2: "assistant", 3: "user"}

#: Inserts that end a conversation in each state.
CLOSING = {0: "", 1: "II", 2: "I", 3: ""}

INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1

#: Turn numbers of one span, as a power of two.
SPAN_BITS = 10

WHITE = " \t\n\x0b\x0c\r"

Tops = dict[int, tuple[int, str]]


def merged(tops: Iterable[tuple[int, int, str]]) -> Tops:
    """The best (cost, audit) of each state."""
    best: Tops = {}
    for state, cost, audit in tops:
        if state not in best or (cost, audit) < best[state]:
            best[state] = cost, audit
    return best


def read_turn(tops: Tops, initial: str, fault: str | None) -> Tops:
    """The tops of the stacks after one more turn, with any inserts before it."""
    ready = tops
    for _ in SHIFT:
        ready = merged([(s, *top) for s, top in ready.items()] +
                       [(SHIFT[s, WANTED[s][0]], cost + INSERT, audit + "I") for s, (cost, audit) in ready.items()])
    after = [(s, cost + DELETE, audit + "D") for s, (cost, audit) in ready.items()]
    if fault in (None, "truncated"):
        extra = TRUNCATED if fault else 0
        after += [(SHIFT[s, initial], cost + extra, audit + "K") for s, (cost, audit) in ready.items() if (s, initial) in SHIFT]
        after += [(SHIFT[s, WANTED[s][0]], cost + REROLE + extra, audit + "R") for s, (cost, audit) in ready.items()]
    return merged(after)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def in_batches(rows: Iterable[dict], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held, held_text = [], 0
    for row in rows:
        held.append(row)
        held_text += len(row.get("text") or "")
        if len(held) == size or held_text > 8 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, held_text = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def parse_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tops of each span, for every state that it may begin in, with what else is counted along the way."""
    def parsed():
        for row in rows_of(batches):
            turns = row["turns"]
            tops: list[Tops] = [{s: (0, "")} for s in WANTED]
            for t in turns:
                tops = [read_turn(each, t["initial"], t["fault"]) for each in tops]
            roles = [t["initial"] for t in turns]
            yield {"conv_id": row["conv_id"], "span": row["span"], "first": roles[0], "last": roles[-1],
                   "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                   "tops": [{"start": start, "state": s, "cost": cost, "audit": audit}
                            for start, each in enumerate(tops) for s, (cost, audit) in each.items()]}
    top = pa.struct([("start", pa.int32()), ("state", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    yield from in_batches(parsed(), pa.schema([("conv_id", pa.int64()), ("span", pa.int64()), ("first", pa.string()), ("last", pa.string()),
                                               ("illegal", pa.int64()), ("tops", pa.list_(top))]), 256)


def joined_spans(spans: Iterable[dict]) -> tuple[int, int, str]:
    """Illegal neighbours, cost and audit of a conversation from its spans in order.

    Audits of equal length in turns are compared by rank, so the text before a span is never read again.
    """
    illegal, last = 0, None
    tops = {0: (0, 0, None)}  # state -> cost, rank of the audit, (last part of the audit, parts before it)
    for span in spans:
        illegal += span["illegal"] + (last is not None and last + span["first"] not in ("su", "ua", "au"))
        last = span["last"]
        best = {}
        for t in span["tops"]:
            if t["start"] in tops:
                cost, rank, before = tops[t["start"]]
                offer = cost + t["cost"], rank, t["audit"], before
                if t["state"] not in best or offer[:3] < best[t["state"]][:3]:
                    best[t["state"]] = offer
        order = sorted(best, key=lambda s: best[s][1:3])
        tops = {s: (best[s][0], order.index(s), best[s][2:]) for s in best}
    cost, _, state = min((cost + INSERT * len(CLOSING[s]), rank, s) for s, (cost, rank, _) in tops.items())
    parts, link = [CLOSING[state]], tops[state][2]
    while link:
        parts.append(link[0])
        link = link[1]
    return illegal, cost, "".join(reversed(parts))


def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def joined():
        for conv_id, spans in groupby(rows_of(batches), itemgetter("conv_id")):
            illegal, cost, audit = joined_spans(spans)
            yield {"conv_id": conv_id, "illegal": illegal, "cost": cost, "audit": audit}
    yield from in_batches(joined(), pa.schema([("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns. Each conversation's audit comes first, then its turns in order."""
    def edited():
        for conv_id, rows in groupby(rows_of(batches), itemgetter("conv_id")):
            state, position, turns = 0, 0, rows
            for edit in next(rows)["audit"]:
                row = {"role": None, "text": ""} if edit == "I" else next(turns)
                if edit == "D":
                    continue
                role = row["role"] if edit == "K" else WANTED[state]
                state = SHIFT[state, role[0]]
                yield {"conv_id": conv_id, "position": position, "role": role, "text": row["text"], "edit": edit}
                position += 1
    yield from in_batches(edited(), pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()),
                                               ("text", pa.string()), ("edit", pa.string())]))


def digest_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines; its turns come in order."""
    def digests():
        for conv_id, rows in groupby(rows_of(batches), itemgetter("conv_id")):
            digest, between = hashlib.sha256(), b""
            for row in rows:
                digest.update(between + f"{row['role']}:{row['text']}".encode())
                between = b"\n"
            yield {"conv_id": conv_id, "digest": digest.hexdigest()}
    yield from in_batches(digests(), pa.schema([("conv_id", pa.int64()), ("digest", pa.string())]))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with a digest of role and text, which also orders turns of one number. Null roles and texts read as one space."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text")) \
        .withColumn("digest", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))))


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation (conv_id, turn, role, text): its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns by their first fault (no text, role and
    text seen earlier, no full stop, exclamation or question mark at the end), ``illegal`` neighbours that no conversation has.
    ``audit`` holds one letter for each edit, in order: K keep, R give the fitting role, D delete, I insert an empty turn; of equally cheap
    ones it is the first in ASCII order. Blank and repeated turns are always deleted. Turns go by number, nulls first, turns
    of one number by a digest. Nothing of a text but its digest is moved.
    """
    end = F.rtrim("text", F.lit(WHITE))
    earlier = Window.partitionBy("conv_id", "digest").orderBy("turn")
    facts = ordered_turns(turns).select("conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"), (end == "").alias("blank"),
                                        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("open")) \
        .withColumn("again", F.row_number().over(earlier) > 1) \
        .withColumn("fault", F.expr("CASE WHEN blank THEN 'blank' WHEN again THEN 'duplicate' WHEN open THEN 'truncated' END")) \
        .withColumn("span", F.coalesce(F.floor(F.col("turn") / (1 << SPAN_BITS)), F.lit(-1 << 62)))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    spans = materialised(facts.groupBy("conv_id", "span").agg(
        F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("number"),
                                             "digest", "again", "initial", "fault"))).alias("turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("numbers"),
        count("blank"), count("duplicate"), count("truncated")), "conversation-spans")
    repairs = spans.select("conv_id", "span", F.transform("turns", lambda t: F.struct(t.initial.alias("initial"), t.fault.alias("fault"))).alias("turns")) \
        .mapInArrow(parse_spans, "conv_id bigint, span bigint, first string, last string, illegal bigint, "
                                 "tops array<struct<start int, state int, cost bigint, audit string>>") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "span") \
        .mapInArrow(join_spans, "conv_id bigint, illegal bigint, cost bigint, audit string")
    sums = spans.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    return repairs.join(sums, F.col("conv_id").eqNullSafe(F.col("id"))) \
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repair_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that remain or are new (conv_id, position, role, text, edit), conversation by conversation and in order.

    ``repairs`` was found for the same turns. They pass through in a stream, so a conversation may have any length.
    """
    columns = ["conv_id", "audit", "turn", "digest", "role", "text"]
    plans = repairs.select("conv_id", "audit", *(F.lit(None).alias(c) for c in columns[2:]))
    return plans.unionByName(ordered_turns(turns).withColumn("audit", F.lit(None)).select(columns)) \
        .repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "digest") \
        .select("conv_id", "audit", "role", "text") \
        .mapInArrow(apply_edits, "conv_id bigint, position bigint, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of each conversation that :func:`repair_turns` returned with any turn."""
    return repaired.mapInArrow(digest_turns, "conv_id bigint, digest string")

"""Language-model scores by context-tree weighting over bytes.

A text is lower-cased (A-Z) and written as its words, single spaces between them and a line feed at
its end. A byte is eight binary decisions, each a node of a tree over the bits before it. Every node
counts its zeros and ones behind each context of 0 to 5 bytes, which gives a Krichevsky-Trofimov
estimate per context length, and the lengths are mixed: a context's own estimate weighs as much as it
explained the corpus better than its longer contexts did. The mixed probability of every
byte behind its context, summed over a text as a logarithm, is the text's code length.

The corpus is counted in blocks. A few blocks together ask once for each word and byte string they hold,
and the answers meet their texts again, so the model is held whole nowhere.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visaledger.llm.common import give_memory_back, materialised, slices, without

#: Bytes of the longest context.
DEPTH = 5

#: Byte strings whose contexts agree in so many nearest bytes meet in one task: at most 2**24 of them.
SHARED = 3

#: Text of one block, in bytes; a longer single text is a block of its own.
BLOCK_BYTES = 32 << 20

#: Blocks that ask together: fewer questions, but more answers held at once.
BLOCKS_TOGETHER = 3

#: Text handled in one step, in bytes.
STEP_BYTES = 2 << 20

#: Closes a text. No word holds it, so it also marks the keys of byte strings among those of words.
END = b"\n"

#: Nodes on the way to each byte: a one, then the bits decided so far.
PATH = np.array([[1 << k | byte >> (8 - k) for k in range(8)] for byte in range(256)])
BITS = np.array([[byte >> (7 - k) & 1 for k in range(8)] for byte in range(256)])

NEW_FIELDS = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for every byte of the texts and the ``DEPTH`` bytes before it, and where each text starts.

    The nearest byte of the context comes first and the byte itself last. Line feeds stand before a text.
    """
    gap = END * DEPTH
    joined = np.frombuffer(gap + (END + gap).join(texts) + END, dtype=np.uint8)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    is_text = np.ones(len(joined), dtype=bool)
    is_text[(starts + DEPTH * np.arange(len(texts)))[:, None] + np.arange(DEPTH)] = False
    keys = np.zeros(len(joined) - DEPTH, dtype=np.int64)
    for back in (*range(1, DEPTH + 1), 0):
        keys <<= 8
        keys |= joined[DEPTH - back:len(joined) - back]
    return keys[is_text[DEPTH:]], starts


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts (or how often it occurs)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    if counts is None:
        return keys[first], np.diff(first, append=len(keys))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def as_binary(keys: np.ndarray) -> pa.Array:
    """Numbers of byte strings as binary values."""
    data = np.empty((len(keys), DEPTH + 2), dtype=np.uint8)
    data[:, 0] = END[0]
    data[:, 1:] = keys.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 7 - DEPTH:]
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * (DEPTH + 2)
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def as_numbers(values: pa.Array) -> np.ndarray:
    """The reverse of :func:`as_binary`."""
    if not len(values):
        return np.empty(0, dtype=np.int64)
    width = DEPTH + 2
    data = np.frombuffer(values.buffers()[2], dtype=np.uint8)[values.offset * width:][:len(values) * width].reshape(-1, width)
    found = np.zeros((len(data), 8), dtype=np.uint8)
    found[:, 7 - DEPTH:] = data[:, 1:]
    return found.view(">i8").ravel().astype(np.int64)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x of 0.5 or more, to about 1e-10."""
    low = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) \
        + 1 / (1260 * x ** 5) - low


class Level:
    """The estimates of all nodes behind the contexts of one length.

    ``chance`` is the probability of a one, ``seen`` whether the node was ever reached, ``explained``
    the logarithm of the mixed probability of all that was seen there, and ``own`` how
    much the context's own estimate weighs against those of the contexts one byte longer.
    """

    def __init__(self, nodes: np.ndarray, ones: np.ndarray, total: np.ndarray, longer: np.ndarray | None):
        self.nodes, self.ones, self.total = nodes, ones, total
        self.chance, self.seen = (ones + 0.5) / (total + 1), total > 0
        alone = log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - log_gamma(total + 1.0) - np.log(np.pi)
        self.explained = alone if longer is None else np.logaddexp(alone, longer) - np.log(2)
        self.own = np.exp(alone - np.log(2) - self.explained)

    def shorter(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same nodes behind contexts one byte shorter: their counts, and what this level explained there."""
        parents, at = np.unique(self.nodes >> 16 << 8 | self.nodes & 255, return_inverse=True)
        return parents, *(np.bincount(at, x, len(parents)) for x in (self.ones, self.total, self.explained))

    def mix(self, at: np.ndarray, bits: np.ndarray, p: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bring this level into the probability ``p`` that longer contexts give to each bit, where they are known."""
        chance = np.where(bits, self.chance[at], 1 - self.chance[at])
        own = np.where(known, self.own[at], 1.0)
        return np.where(self.seen[at], own * chance + (1 - own) * p, p), self.seen[at]


def ways(keys: np.ndarray, depth: int) -> np.ndarray:
    """The eight nodes on the way to each key's last byte, behind ``depth`` bytes of context."""
    return (keys >> 8 * (DEPTH - depth + 1) << 8)[:, None] | PATH[keys & 255]


def long_levels(keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels from the longest contexts down to those of ``SHARED`` bytes."""
    nodes, at = np.unique(ways(keys, DEPTH), return_inverse=True)
    weights = np.repeat(counts, 8)
    levels = [Level(nodes, np.bincount(at.ravel(), weights * BITS[keys & 255].ravel(), len(nodes)),
                    np.bincount(at.ravel(), weights, len(nodes)), None)]
    while len(levels) <= DEPTH - SHARED:
        levels.append(Level(*levels[-1].shorter()))
    return levels


def short_levels(nodes: np.ndarray, ones: np.ndarray, total: np.ndarray, longer: np.ndarray) -> list[Level]:
    """The remaining levels, down to no context at all."""
    levels = [Level(nodes, ones, total, longer)]
    while len(levels) < SHARED:
        levels.append(Level(*levels[-1].shorter()))
    return levels


def code_lengths(keys: np.ndarray, counts: np.ndarray, short: list[Level]) -> np.ndarray:
    """log10 of the mixed probability of each key's last byte behind the bytes before it."""
    bits = BITS[keys & 255]
    p, known = np.full(bits.shape, 0.5), np.zeros(bits.shape, dtype=bool)
    for depth, level in zip(range(DEPTH, -1, -1), long_levels(keys, counts) + short):
        p, known = level.mix(np.searchsorted(level.nodes, ways(keys, depth)), bits, p, known)
    return np.log10(p).sum(axis=1)


def looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key; ``known`` is in order. Keys are sorted in steps, so that searches stay near each other."""
    out, step = np.empty(len(keys)), 1 << 15
    for start in range(0, len(keys), step):
        part = keys[start:start + step] << 15
        part |= np.arange(len(part))
        part.sort()
        key = part >> 15
        first = np.flatnonzero(np.diff(key, prepend=-1))
        out[start + (part & step - 1)] = np.repeat(values[np.searchsorted(known, key[first])],
                                                   np.diff(first, append=len(key)))
    return out


class Block:
    """What one block of texts holds: words and byte strings, with their counts in the texts to learn from."""

    def __init__(self, group: int):
        self.group, self.size = group, 0
        self.words: Counter[bytes] = Counter()
        self.strings: list[tuple[np.ndarray, np.ndarray]] = []
        self.pending = 0

    def add(self, texts: list[bytes], learn: list[bool]) -> None:
        self.size += sum(map(len, texts))
        for counts in (True, False):
            chosen = [t for t, known in zip(texts, learn) if known == counts]
            if chosen:
                keys, found = summed(byte_strings(chosen)[0])
                self.strings.append((keys, found * counts))
                self.pending += len(keys)
                words = (t.split() for t in chosen)
                if counts:
                    self.words.update(chain.from_iterable(words))
                    self.words[b""] += len(chosen)
                else:
                    self.words.update(dict.fromkeys(chain([b""], chain.from_iterable(words)), 0))

        if self.pending > 1 << 20:
            self.merge()

    def merge(self) -> None:
        self.strings, self.pending = [summed(*map(np.concatenate, zip(*self.strings)))], 0

    def rows(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        self.merge()
        keys, counts = self.strings[0]
        for column, n in ((pa.array(self.words.keys(), pa.binary()), pa.array(self.words.values(), pa.int64())),
                          (as_binary(keys), pa.array(counts))):
            rows = pa.RecordBatch.from_arrays([pa.array(np.full(len(n), self.group)), column, n,
                                               pa.nulls(len(n), pa.binary())], schema=schema)
            yield from (rows.slice(i, 1 << 16) for i in range(0, len(n), 1 << 16))


def counted_blocks(docs: DataFrame, learn: Column, keep: list[str], text: str) -> DataFrame:
    """The blocks of all texts: rows (asker, key, n) of what they hold, and rows (asker, pack) of the texts."""
    schema = to_arrow_schema(StructType.fromDDL("asker bigint, key binary, n bigint, pack binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(TaskContext.get().partitionId() // BLOCKS_TOGETHER << 32)
        for part in chain.from_iterable(slices(batch, "__text", STEP_BYTES) for batch in batches):
            texts = [b" ".join(t.lower().split()) for t in part.column("__text").to_pylist()]
            if block.size and block.size + sum(map(len, texts)) > BLOCK_BYTES:
                yield from block.rows(schema)
                block = Block(block.group + 1)
            block.add(texts, part.column("__learn").to_pylist())
            kept = pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(texts, pa.large_binary())],
                                              names=[*map(str, range(len(keep))), "text"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, kept.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
                out.write_batch(kept)
            yield pa.RecordBatch.from_arrays([pa.array([block.group]), pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()),
                                              pa.array([sink.getvalue().to_pybytes()], pa.binary())], schema=schema)
        if block.strings:
            yield from block.rows(schema)
        del block
        give_memory_back()

    inputs = [F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(keep)]
    return docs.select(*inputs, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"),
                       F.coalesce(learn, F.lit(False)).alias("__learn")).mapInArrow(run, "asker bigint, key binary, n bigint, pack binary")


def whole_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys in order with their counts, cut only between contexts that differ in their ``SHARED`` nearest bytes."""
    keys, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    for batch in batches:
        waiting.append((as_numbers(batch.column("key")), batch.column("n").to_numpy()))
        held += batch.num_rows
        if held > 50_000:
            keys, counts = map(np.concatenate, zip(*waiting))
            cut = np.searchsorted(keys, keys[-1] >> 8 * (DEPTH + 1 - SHARED) << 8 * (DEPTH + 1 - SHARED))
            if cut:
                yield keys[:cut], counts[:cut]
            waiting, held = [(keys[cut:], counts[cut:])], 0
    if waiting:
        keys, counts = map(np.concatenate, zip(*waiting))
        if len(keys):
            yield keys, counts


def explained_by_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node one byte of context nearer than the long levels: its counts, and what those explained."""
    for keys, counts in whole_contexts(batches):
        yield pa.RecordBatch.from_arrays(list(map(pa.array, long_levels(keys, counts)[-1].shorter())),
                                         names=["node", "ones", "total", "longer"])
    give_memory_back()


def hashes(words: Iterable[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(hash, words), dtype=np.int64, count=count)


class Answers:
    """What the corpus says about the words and byte strings of a few blocks.

    Words are held as their 64-bit hashes in this process, which takes a tenth of a dictionary's memory.
    """

    def __init__(self):
        self.waiting: list[tuple[np.ndarray, ...]] = []

    def add(self, keys: pa.Array, values: np.ndarray) -> None:
        is_string = pc.starts_with(keys, END)
        chosen = is_string.to_numpy(zero_copy_only=False)
        words = keys.filter(pc.invert(is_string)).to_pylist()
        self.waiting.append((as_numbers(keys.filter(is_string)), values[chosen], hashes(words, len(words)), values[~chosen]))

    def ready(self) -> None:
        """Put the answers in order, when all have come."""
        if self.waiting:
            strings, lengths, words, counts = map(np.concatenate, zip(*self.waiting))
            self.waiting = []
            order = np.argsort(strings)
            self.strings, self.lengths = strings[order], lengths[order]
            order = np.argsort(words)
            self.words, self.counts = words[order], counts[order]

    def scores(self, texts: list[bytes], learnt: int, distinct: int) -> tuple[np.ndarray, ...]:
        """The new columns for texts of this block."""
        tokens = [[*t.split(), b""] for t in texts]
        sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        first = np.cumsum(sizes) - sizes
        n = self.counts[np.searchsorted(self.words, hashes(chain.from_iterable(tokens), sizes.sum()))]
        base = np.log10((n + 0.1) / (learnt + 0.1 * (distinct + 1)))
        keys, starts = byte_strings(texts)
        return (sizes, np.add.reduceat((n > 0).astype(np.int64), first), np.full(len(texts), learnt),
                np.add.reduceat(base, first), np.add.reduceat(looked_up(keys, self.strings, self.lengths), starts))


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of equal values."""
    edges = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return zip(edges[:-1], edges[1:]) if len(values) else iter(())


def log_scores(docs: DataFrame, learn: Column, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Columns ``keep`` (all by default) plus the word counts and log10 probabilities of each whole text.

    Learns from the rows where ``learn`` holds. ``n_tokens`` counts the words and the text's end, ``n_known``
    those that occur in what was learnt, ``train_tokens`` all tokens learnt. ``base_score`` takes tokens as independent,
    with 0.1 added to each count and to one unknown token; ``score`` is the context trees'. Null texts read as empty:
    they consist of their end. With nothing to learn from, every bit has an even chance. Repeated rows
    each count and keep their row; kept columns named like a new one give way to it.
    """
    spark = docs.sparkSession
    new = StructType.fromDDL(NEW_FIELDS)
    keep = without(docs.columns if keep is None else keep, new.names)
    blocks = materialised(counted_blocks(docs, learn, keep, text), "text-blocks", "zstd")
    asked = materialised(blocks.where("key is not null").groupBy("asker", "key").agg(F.sum("n").alias("n")), "questions", "zstd")
    counts = materialised(asked.groupBy("key").agg(F.sum("n").alias("n")), "key-counts", "zstd")
    is_string = F.startswith("key", F.lit(END))
    facts = counts.where(~is_string).agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    learnt, distinct = facts.n or 0, facts.distinct

    strings = counts.where(is_string).repartition(F.substring("key", 2, SHARED)).sortWithinPartitions("key")
    nodes = strings.mapInArrow(explained_by_longer, "node bigint, ones double, total double, longer double") \
        .groupBy("node").agg(F.sum("ones"), F.sum("total"), F.sum("longer")).orderBy("node").toPandas()  # 2**24 rows at most
    short = spark.sparkContext.broadcast(short_levels(*(nodes.iloc[:, i].to_numpy() for i in range(4))))

    # Code lengths keep 24 bits, which makes the answers compress to half their size.
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in whole_contexts(batches):
            yield pa.RecordBatch.from_arrays([as_binary(keys), pa.array(np.float32(code_lengths(keys, n, short.value)).astype(float))],
                                             names=["key", "value"])
        give_memory_back()

    replies = strings.mapInArrow(answer, "key binary, value double") \
        .unionByName(counts.where(~is_string).select("key", F.col("n").cast("double").alias("value")))
    schema = StructType([docs.schema[c] for c in keep] + new.fields)
    arrow = to_arrow_schema(schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers, complete = Answers(), False
        for batch in batches:
            is_pack = batch.column("pack").is_valid().to_numpy(zero_copy_only=False)
            for start, stop in runs(is_pack):
                if not is_pack[start]:
                    if complete:
                        answers, complete = Answers(), False
                    answers.add(batch.column("key").slice(start, stop - start), batch.column("value").to_numpy(zero_copy_only=False)[start:stop])
                    continue
                answers.ready()
                complete = True
                for pack in batch.column("pack").slice(start, stop - start):
                    rows = pa.ipc.open_stream(pack.as_buffer()).read_next_batch()
                    made = answers.scores(rows.column("text").to_pylist(), learnt, distinct)
                    yield pa.RecordBatch.from_arrays(
                        [*(rows.column(i).cast(arrow.field(i).type) for i in range(len(keep))), *map(pa.array, made)], schema=arrow)
        del answers
        give_memory_back()

    # The answers come first, then the texts they are for. The sort keeps them together.
    packs = blocks.where("pack is not null").select("asker", F.lit(None).cast("binary").alias("key"),
                                                    F.lit(None).cast("double").alias("value"), "pack")
    return asked.join(replies, "key").select("asker", "key", "value", F.lit(None).cast("binary").alias("pack")) \
        .unionByName(packs).repartition("asker").sortWithinPartitions("asker", F.col("pack").isNotNull()) \
        .select("key", "value", "pack").mapInArrow(score, schema)

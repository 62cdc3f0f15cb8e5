"""Alignment of two tokenizers by inverted bitmaps of token pairs.

Both tokenizers cut the same bytes. A token of one and a token of the other are linked where their
bytes overlap. Every linked pair of ids has a posting for each block of documents: a compressed bitmap of the
documents that hold it, and bit planes for how often they hold it beyond once. Popcounts give the pair's documents
and links in the whole corpus, and the postings take these scores back to the documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visaledger.llm.bpe import SPACE, byte_letters
from visaledger.llm.common import materialised, slices, without

#: Text of one block, in bytes, and the documents it may hold at most (their numbers take 16 bits).
BLOCK_BYTES = 16 << 20
BLOCK_DOCS = 1 << 16

#: Bits of a token id within a pair's number.
ID_BITS = 23

#: No token of either vocabulary reaches from other text into a space that more text follows.
UNIT = re.compile(f"(?<=[^{SPACE}])(?= +[^ ])")

COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
POSTING = "pair bigint, all_docs boolean, weight bigint, n bigint, docs binary"


def read_pieces(path: str | None = None) -> bytes:
    """A sentence-piece model's bytes; by default piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class Aligner:
    """Two tokenizers, and the alignment of every unit of text met so far."""

    def __init__(self, definition: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        if any("▁" in p.lstrip("▁") for p in names):
            raise ValueError("a piece of the vocabulary reaches across a space, so texts can't be aligned by words")
        self.forget()

    def forget(self) -> None:
        self.units: dict[str, int] = {}
        self.groups: list[bytes | None] = []
        self.counts, self.links = [np.empty((0, 4), dtype=np.int64)], [np.empty(0, dtype=np.int64)]

    def learn(self, units: list[str]) -> None:
        """Align new units. A unit that a tokenizer alters has no groups."""
        ids_a = [e.ids for e in self.a.encode_batch(units, add_special_tokens=False)]
        ids_b = self.b.encode([u[1:] for u in units], num_threads=1)  # it puts a space before every text
        join = lambda tokens, ids: b"".join(map(tokens.__getitem__, ids))
        good = [join(self.bytes_a, x) == join(self.bytes_b, y) == u.encode() for u, x, y in zip(units, ids_a, ids_b)]
        ids_a, ids_b = ([x if ok else [] for x, ok in zip(ids, good)] for ids in (ids_a, ids_b))
        sizes = np.array([[len(x), len(y)] for x, y in zip(ids_a, ids_b)], dtype=np.int64).reshape(-1, 2)
        flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=n) for ids, n in zip((ids_a, ids_b), sizes.sum(axis=0)))
        ends_a, ends_b = (np.cumsum(np.fromiter((len(tokens[i]) for i in flat.tolist()), dtype=np.int64, count=len(flat)))
                          for tokens, flat in ((self.bytes_a, flat_a), (self.bytes_b, flat_b)))

        # Between two neighbouring token ends, of whichever tokenizer, lies exactly one link.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last = np.cumsum(sizes, axis=0)
        unit_end = np.where(last[:, 0] > 0, np.append(0, ends_a)[last[:, 0]], 0)
        upto = np.column_stack((np.searchsorted(shared, unit_end, side="right"), np.searchsorted(ends, unit_end, side="right")))
        self.counts.append(np.column_stack((sizes, np.diff(upto, axis=0, prepend=0))))
        self.links.append(flat_a[at_a] << ID_BITS | flat_b[at_b])

        # A group's text: ids of one tokenizer, a bar, ids of the other, a semicolon.
        group = np.concatenate((np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)))
        side = np.repeat([0, 1], [len(flat_a), len(flat_b)])
        closes = np.concatenate((np.isin(ends_a, shared, assume_unique=True), np.isin(ends_b, shared, assume_unique=True)))
        order = np.argsort(group * 2 + side, kind="stable")
        marks = np.where(closes, side + 1, 0)[order].tolist()
        words = [b"%d%c" % (i, b",|;"[m]) for i, m in zip(np.concatenate((flat_a, flat_b))[order].tolist(), marks)]
        stops = last.sum(axis=1).tolist()
        self.groups += [b"".join(words[i:j]) if ok else None for i, j, ok in zip([0, *stops], stops, good)]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Counts and group digest of each text, and its links as (text number, pair)."""
        split = [UNIT.split(" " + t) if t else [] for t in texts]
        new = list(dict.fromkeys(u for units in split for u in units if u not in self.units))
        self.units.update(zip(new, range(len(self.units), len(self.units) + len(new))))
        for start in range(0, len(new), 20_000):
            self.learn(new[start:start + 20_000])
        self.counts, self.links = [np.concatenate(self.counts)], [np.concatenate(self.links)]
        counts, found = self.counts[0], [list(map(self.units.__getitem__, units)) for units in split]
        digests = []
        for i, units in enumerate(found):
            groups = list(map(self.groups.__getitem__, units))
            if None in groups:
                groups, found[i] = [], []
            digests.append(hashlib.sha256(b"".join(groups)[:-1]).hexdigest() if groups else "")
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        units = np.fromiter(chain.from_iterable(found), dtype=np.int64, count=sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        totals = np.zeros((len(texts), 4), dtype=np.int64)
        np.add.at(totals, owner, counts[units])
        each, starts = counts[units, 3], np.cumsum(counts[:, 3]) - counts[:, 3]
        at = np.repeat(starts[units] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        return totals, digests, np.repeat(owner, each), self.links[0][at]


def postings(keys: np.ndarray, times: np.ndarray, docs: int) -> Iterator[list[pa.Array]]:
    """Compressed bitmaps (columns pair, all_docs, weight, n and docs), from sorted keys (pair, document) and how often each occurs.

    The first bitmap of a pair holds all its documents. The others are the bits of how often it occurs in them again.
    A bitmap is a list of 16-bit document numbers where that is shorter than one bit for each document.
    """
    extra = times - 1
    for plane in range(-1, int(extra.max(initial=0)).bit_length()):
        chosen = keys if plane < 0 else keys[extra >> plane & 1 > 0]
        pairs, first, n = np.unique(chosen >> 16, return_index=True, return_counts=True)
        numbers, full = (chosen & 0xFFFF).astype("<u2"), -(-docs // 8)
        dense = np.flatnonzero(2 * n > full)
        stays = np.ones(len(numbers), dtype=bool)
        parts = []
        for i in dense.tolist():
            stays[first[i]:first[i] + n[i]] = False
            bits = np.zeros(docs, dtype=np.uint8)
            bits[numbers[first[i]:first[i] + n[i]]] = 1
            parts.append(np.packbits(bits))
        for rows, sizes, data in ((np.delete(np.arange(len(pairs)), dense), 2 * np.delete(n, dense), numbers[stays]),
                                  (dense, np.full(len(dense), full), np.concatenate(parts or [np.empty(0, dtype=np.uint8)]))):
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            same = lambda value: pa.array(np.full(len(rows), value))
            yield [pa.array(pairs[rows]), same(plane < 0), same(1 << max(plane, 0)), pa.array(n[rows]), pa.Array.from_buffers(
                pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])]


def aligned_blocks(docs: DataFrame, definition: str, pieces: bytes, keep: list[str], text: str) -> DataFrame:
    """Rows (block, number, ``keep``, counts, groups_sha256) of documents, and rows (block, pair, ...) of their postings."""
    schema = StructType([*StructType.fromDDL("block bigint, number bigint").fields, *(docs.schema[c] for c in keep),
                         *StructType.fromDDL(f"{COUNTS}, groups_sha256 string, {POSTING}").fields])
    for field in schema.fields:
        field.nullable = True
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast((definition, pieces))

    def rows(n: int, columns: dict[int, pa.Array]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[i].cast(f.type) if i in columns else pa.nulls(n, f.type)
                                           for i, f in enumerate(arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        block, size, number = TaskContext.get().partitionId() << 32, 0, 0
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            keys, times = map(np.concatenate, zip(*held))
            order = np.argsort(keys)
            for columns in postings(keys[order], times[order], number):
                n = len(columns[0])
                made = rows(n, {0: pa.array(np.full(n, block)), **dict(enumerate(columns, len(arrow) - len(columns)))})
                yield from (made.slice(i, 1 << 16) for i in range(0, n, 1 << 16))

        for part in chain.from_iterable(slices(batch, "__text", 2 << 20) for batch in batches):
            texts = part.column("__text").to_pylist()
            if number and (size > BLOCK_BYTES or number + len(texts) > BLOCK_DOCS):
                yield from flush()
                aligner.forget()
                held.clear()
                block, size, number = block + 1, 0, 0
            totals, digests, owner, pairs = aligner.align(texts)
            keys, times = np.unique(pairs << 16 | owner + number, return_counts=True)
            held.append((keys, times))
            columns = [pa.array(np.full(len(texts), block)), pa.array(np.arange(number, number + len(texts))), *part.columns[:-1],
                       *(pa.array(totals[:, i]) for i in range(4)), pa.array(digests, pa.string())]
            yield rows(len(texts), dict(enumerate(columns)))
            size, number = size + sum(map(len, texts)), number + len(texts)
        if number:
            yield from flush()
        pa.default_memory_pool().release_unused()

    return docs.select(*(F.col(f"`{c}`") for c in keep), F.coalesce(F.col(text), F.lit("")).alias("__text")).mapInArrow(run, schema)


def returned_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the scores that postings bring to each document; a block's postings come together."""
    names = ["block", "number", "n_best", "count_sum"]
    block, sums = None, np.zeros((BLOCK_DOCS, 2), dtype=np.int64)

    def done() -> Iterator[pa.RecordBatch]:
        found = np.flatnonzero(sums[:, 1])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block)), pa.array(found), *map(pa.array, sums[found].T)], names=names)
        sums[:] = 0

    for batch in batches:
        blocks, weight, n, links, best = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "weight", "n", "links", "best"))
        values = np.column_stack((weight * best, weight * links))
        bitmaps = batch.column("docs").to_pylist()
        sizes = np.fromiter(map(len, bitmaps), dtype=np.int64, count=len(bitmaps))
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, stop in zip(edges[:-1], edges[1:]) if len(blocks) else ():
            if blocks[start] != block:
                if block is not None:
                    yield from done()
                block = int(blocks[start])
            here = np.arange(start, stop)
            listed = here[sizes[here] == 2 * n[here]]
            numbers = np.frombuffer(b"".join(bitmaps[i] for i in listed), dtype="<u2")
            np.add.at(sums, numbers, np.repeat(values[listed], n[listed], axis=0))
            for i in here[sizes[here] != 2 * n[here]].tolist():
                numbers = np.flatnonzero(np.unpackbits(np.frombuffer(bitmaps[i], dtype=np.uint8)))
                sums[numbers] += values[i]
    if block is not None:
        yield from done()


def pair_scores(found: DataFrame) -> DataFrame:
    """One row for each linked pair: its documents and links in the corpus, and whether no pair of its second id has more links."""
    second = Window.partitionBy(F.col("pair").bitwiseAND((1 << ID_BITS) - 1))
    return found.where("pair is not null").groupBy("pair") \
        .agg(F.sum(F.col("n") * F.col("weight")).alias("links"), F.sum(F.when(F.col("all_docs"), F.col("n"))).alias("documents")) \
        .withColumn("best", (F.col("links") == F.max("links").over(second)).cast("bigint"))


def align_tokenizers(docs: DataFrame, definition: str, pieces: bytes, keep: list[str] | None = None,
                     text: str = "text") -> tuple[DataFrame, DataFrame]:
    """How two tokenizers cut each whole text, and how often each pair of their ids is linked.

    ``definition`` is a byte-level BPE file's text, ``pieces`` a sentence-piece model's bytes. Documents have ``keep`` (all by default),
    the tokens of each tokenizer ``n_a`` and ``n_b``, groups between shared token ends ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent of its second id, ties included), ``count_sum`` (corpus-wide links of each link's pair,
    added up) and ``groups_sha256``, a digest of the ids by group. Null and empty texts, and those that
    a tokenizer alters, have zeros and an empty digest. Repeated rows each count. Kept columns named like new ones give way.

    Pairs have ``first_id``, ``second_id``, ``documents``, ``links`` and ``best``.
    """
    result = [f.name for f in StructType.fromDDL(COUNTS).fields] + ["n_best", "count_sum", "groups_sha256"]
    names = without(docs.columns if keep is None else keep, result)
    clear = {c: f"kept {i}" for i, c in enumerate(names)}  # names that no working column has
    inner = docs.select(*(F.col(f"`{c}`").alias(clear[c]) for c in names), F.col(text).alias("__whole"))
    found = materialised(aligned_blocks(inner, definition, pieces, list(clear.values()), "__whole"), "token-pairs", "zstd")
    scores = materialised(pair_scores(found), "pair-scores", "zstd")
    brought = found.where("pair is not null").select("block", "pair", "weight", "n", "docs") \
        .join(scores.select("pair", "links", "best"), "pair").drop("pair") \
        .repartition("block").sortWithinPartitions("block") \
        .mapInArrow(returned_scores, "block bigint, number bigint, n_best bigint, count_sum bigint")
    documents = found.where("pair is null").join(brought, ["block", "number"], "left").select(
        *(F.col(f"`{clear[c]}`").alias(c) for c in names),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in result[:-1]), "groups_sha256")
    mask = (1 << ID_BITS) - 1
    return documents, scores.select(F.shiftright("pair", ID_BITS).alias("first_id"), F.col("pair").bitwiseAND(mask).alias("second_id"),
                                    "documents", "links", "best")

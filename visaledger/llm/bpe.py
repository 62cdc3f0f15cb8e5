"""Byte-level BPE as a streaming transducer with bounded lookahead, and its decoder.

A merge list fixes how far text still to come can change tokens already formed:
:func:`sufficient_lookahead` derives that distance, so the encoder reads a long
piece in windows, emits every token that ends further from the window's end than
the lookahead, and continues behind it. Memory stays constant for pieces of any length.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from visaledger.llm.common import map_texts

#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space as the split pattern sees it. No token spans a point between other text and white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: Text is worked off in blocks of about this many characters, or of so many tokens.
BLOCK_CHARS = 1 << 16

#: Words and pieces whose ids one worker remembers: about this many new ones, and as many before them.
KNOWN_PIECES = 120_000

#: Longer pieces hardly ever return and are not remembered, in characters.
KEPT_CHARS = 64


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, as letter -> byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end that decide whether any continuation can still change it.

    Two texts that agree up to a point can only differ left of it when a merge takes
    the last common token to the right in one of them. That moves the point left by the
    merge's left part, and the next such merge must come later in the list and have a
    right part that starts with the token just taken. The answer is the longest such chain.
    """
    reach: dict[bytes, int] = {}
    longest = 0
    for left, right in reversed(merges):
        here = len(left) + reach.get(left, 0)
        longest = max(longest, here)
        for end in range(1, len(right) + 1):
            if reach.get(right[:end], 0) < here:
                reach[right[:end]] = here
    return longest


class ByteBPE:
    """Encoder and decoder for a byte-level BPE file in the ``tokenizers`` JSON layout."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.ranks = {pair: rank for pair, (rank, _) in self.merges.items()}
        self.made = [vocab[a + b] for a, b in pairs]
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.tokens = [b""] * (1 + max(chain(vocab.values(), added.values())))
        for token, i in vocab.items():
            self.tokens[i] = as_bytes(token)
        for token, i in added.items():
            self.tokens[i] = token.encode("utf-8")
        self.added = added
        self.specials = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) \
            if added else None
        self.lookahead = sufficient_lookahead([(as_bytes(a), as_bytes(b)) for a, b in pairs])
        self.step = max(256, max(map(len, self.tokens)))
        self.pattern = regex.compile(PATTERN)
        self.cut = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
        self.word = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.known = KnownPieces(self)

    def merge_few(self, piece: bytes) -> list[int]:
        """The same as :meth:`merge`, by going over all ranks each time; faster for a few dozen bytes."""
        ids = list(map(self.byte_ids.__getitem__, piece))
        rank, made, none = self.ranks.get, self.made, len(self.made)
        ranks = list(map(rank, zip(ids, ids[1:]), repeat(none)))
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i] = token = made[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], token), none)
            if i < len(ranks):
                ranks[i] = rank((token, ids[i + 1]), none)
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges to one window: lowest rank first, leftmost first among equals."""
        if len(piece) < 48:
            return self.merge_few(piece)
        ids = [self.byte_ids[b] for b in piece]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges = self.merges
        heap = [(m[0], i, ids[i], ids[i + 1], m[1]) for i in range(n - 1)
                if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, made = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = made, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := merges.get((made, ids[k])):
                    heapq.heappush(heap, (m[0], i, made, ids[k], m[1]))
            if (h := before[i]) >= 0 and (m := merges.get((ids[h], made))):
                heapq.heappush(heap, (m[0], h, ids[h], made, m[1]))
        return [t for t in ids if t >= 0]

    def stream(self, piece: bytes) -> Iterator[int]:
        """Token ids of one piece, emitted as soon as no later byte can change them."""
        start, window = 0, self.step + self.lookahead
        while len(piece) - start > window:
            end = 0
            for token in self.merge(piece[start:start + window]):
                end += len(self.tokens[token])
                if end > self.step:
                    end -= len(self.tokens[token])
                    break
                yield token
            start += end
        yield from self.merge(piece[start:] if start else piece)

    def blocks(self, text: str) -> Iterator[str]:
        """The text in parts; each but the last ends before white space that follows other text."""
        start = 0
        while len(text) - start > BLOCK_CHARS:
            found = self.cut.search(text, start + BLOCK_CHARS)
            if not found:
                break
            yield text[start:found.start()]
            start = found.start()
        yield text[start:] if start else text

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; strings of added tokens become those tokens."""
        parts, start = [], 0
        for found in self.specials.finditer(text) if self.specials else ():
            parts += [*self._blockwise(text[start:found.start()]), np.int32(self.added[found.group()]).tobytes()]
            start = found.end()
        parts += self._blockwise(text[start:] if start else text)
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    def _blockwise(self, text: str) -> Iterator[bytes]:
        for block in self.blocks(text):
            self.known.make_room()
            yield b"".join(map(self.known.__getitem__, self.word.findall(block)))

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids; a character split between tokens is held until its last byte arrives."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids, out = np.asarray(ids, dtype=np.int64).tolist(), []
        for start in range(0, len(ids), BLOCK_CHARS):
            out.append(machine.decode(b"".join(map(self.tokens.__getitem__, ids[start:start + BLOCK_CHARS]))))
        return "".join(out) + machine.decode(b"", final=True)


class KnownPieces(dict):
    """Ids of words, and of the pieces that the split pattern cuts them into, as 32-bit numbers in bytes.

    Every piece not held yet goes through the streaming encoder.
    """

    def __init__(self, bpe: ByteBPE):
        super().__init__()
        self.bpe, self.older = bpe, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if not ids:
            one = piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha())
            parts = [piece] if one else self.bpe.pattern.findall(piece)
            ids = b"".join(map(self.__getitem__, parts)) if len(parts) > 1 \
                else array("i", self.bpe.stream(piece.encode("utf-8"))).tobytes()
        if len(piece) <= KEPT_CHARS:
            self[piece] = ids
        return ids

    def make_room(self) -> None:
        if len(self) > KNOWN_PIECES:
            self.older = dict(self)
            self.clear()


_LOADED: dict[str, ByteBPE] = {}


def tokenizer(definition: str) -> ByteBPE:
    """The tokenizer of a definition, built once per Python process."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = ByteBPE(definition)
    return _LOADED[definition]


def read_definition(path: str | None = None) -> str:
    """A tokenizer file's text; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, definition: str, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all by default) and ``token_ids``: the ids of each whole text.

    A null or empty text has no ids. Repeated rows stay. A column named token_ids gives way.
    The definition (a file of a few megabytes) is sent to the workers once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        bpe = tokenizer(shared.value)
        return lambda texts: [[bpe.encode(text) for text in texts]]

    return map_texts(docs, docs.columns if keep is None else keep, "token_ids array<int>", make, at_once=2 << 20)


def decode_documents(tokens: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``: the text of each row's ``token_ids`` (null ids: empty text)."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)
    tokens = tokens.drop("decoded")
    schema = StructType([*tokens.schema.fields, StructField("decoded", StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        bpe = tokenizer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [bpe.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else ""
                         for ids in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema=arrow)

    return tokens.mapInArrow(run, schema)

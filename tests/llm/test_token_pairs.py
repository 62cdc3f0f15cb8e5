"""Token pairs against whole-text tokenizing and a plain count of overlapping byte ranges."""

import hashlib
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from visaledger.llm import token_pairs
from visaledger.llm.bpe import byte_letters, read_definition

#: Made up for the test: spacing of all kinds, control characters, other scripts, names of special tokens.
TEXTS = ["The cat sat on the mat.", "  two  spaces \n\n and\tlines \n", " ", "   ", "", None, "a ", "naïve ñandú　x\xa0 y", "<|endoftext|> <s></s>",
         "a▁b", "▁", "日本語のテキスト 和文", "\x00\x1c zero", "it's 1234 don't!?  ", "x" * 3000, "The cat sat on the mat.", "é ﬁ ok",
         "\n a", "a  b", "🙂 🙂🙂  🙂", "the cat " * 700]


def plain(texts):
    letters = byte_letters()
    a, b = Tokenizer.from_str(read_definition()), SentencePieceProcessor(model_proto=token_pairs.read_pieces())
    a.encode_special_tokens = True
    rows, links = [], []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        spans = []
        for tokens in (bytes_a, bytes_b):
            end, found = 0, []
            for t in tokens:
                found.append((end, end := end + len(t)))
            spans.append(found)
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[",".join(str(i) for i, (_, e) in zip(ids, found) if low < e <= high) for ids, found in ((ids_a, spans[0]), (ids_b, spans[1]))]
                  for low, high in zip([0, *shared], shared)]
        rows.append((len(ids_a), len(ids_b), len(groups), hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()))
        links.append([(x, y) for x, (s, e) in zip(ids_a, spans[0]) for y, (t, f) in zip(ids_b, spans[1]) if s < f and t < e])
    return rows, links


@pytest.mark.parametrize("block_bytes", [1 << 24, 50])
def test_alignment_equals_plain_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(token_pairs, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "id long, text string, pair string").repartition(3)
    found, pairs = token_pairs.align_tokenizers(docs, read_definition(), token_pairs.read_pieces(), keep=["id", "pair"])
    rows, links = plain(TEXTS)
    counts = Counter(pair for each in links for pair in each)
    documents = Counter(pair for each in links for pair in set(each))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    assert {(r.first_id, r.second_id): (r.links, r.documents, r.best) for r in pairs.collect()} == \
        {p: (n, documents[p], int(n == best[p[1]])) for p, n in counts.items()}
    assert sorted(map(tuple, found.collect())) == [
        (i, "kept", a, b, groups, len(each), sum(counts[p] == best[p[1]] for p in each), sum(counts[p] for p in each), digest)
        for i, ((a, b, groups, digest), each) in enumerate(zip(rows, links))]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "id long, text string")
    found, pairs = token_pairs.align_tokenizers(docs, read_definition(), token_pairs.read_pieces())
    assert found.columns[:2] == ["id", "text"] and not found.collect() and not pairs.collect()

"""Corpus operators against plain recomputation on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from visaledger.llm import bpe, common, components, language, learning, minhash, mixing, passages, quality, simhash, stages, \
    toxicity, vectors, warc

WORDS = "river stone paper lamp green walks under seven cloud table north quick".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, a near copy, a repeated row, nulls, blanks and one without spaces."""
    texts = [prose(1, 300), prose(2, 40), prose(1, 300), prose(1, 299) + " end", None, "", "  \n", "x" * 5000, "Ünï 漢字",
             prose(2, 40) + prose(3, 30)]
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None, prose(9, 30), None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.ByteBPE(bpe.read_definition())


def test_tokens_equal_the_library_and_decode_back(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(4)
    texts = ["", " ", "a" * 9000, "<|endoftext|> a<|endoftext|>", "it's 12  \x1cfine\n\n  ", "漢字🙂 é" * 50] + [
        "".join(draw.choice(letters) for _ in range(4000)) for letters in ("ab", "-= ", "th ein", "\n \t x", "aé漢 ")]
    for text, ids in zip(texts, map(tokenizer.encode, texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert tokenizer.decode(ids) == text


def test_lookahead_follows_the_longest_chain():
    assert bpe.sufficient_lookahead([]) == 0
    assert bpe.sufficient_lookahead([(b"a", b"b"), (b"c", b"a")]) == 2
    assert bpe.sufficient_lookahead([(b"c", b"a"), (b"a", b"b")]) == 1


def test_near_duplicate_groups_equal_comparison_of_all_pairs(spark, docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    ids = sorted({r.doc_id for r in rows if r.doc_id is not None})
    prints = {r.doc_id: r.simhash for r in rows}
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]) % (1 << 64) == 0 or ((prints[a] ^ prints[b]) % (1 << 64)).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == root
    assert prints[4] == prints[5] == prints[6] == 0


def test_bit_sliced_pairs_equal_brute_force():
    draw = np.random.default_rng(1)
    base = draw.integers(-2 ** 63, 2 ** 63 - 1, 4)
    prints = np.unique(base[draw.integers(0, 4, 700)] ^ (1 << draw.integers(0, 16, 700)) ^ (1 << draw.integers(0, 16, 700)))
    a, b = simhash.close_pairs(np.zeros(len(prints), dtype=np.int64), prints, 2)
    near = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= 2
    assert set(zip(a, b)) == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (51, 50)], "a bigint, b bigint")
    found = {r.node: r.root for r in components.label_components(links).collect()}
    assert found == {**{i: 0 for i in range(31)}, 50: 50, 51: 50}


def kept_by_search(rows) -> dict[int, bytes]:
    """What stays of each text when every 100-byte string is looked up among all earlier ones."""
    seen, kept = set(), {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - 99):
            if data[start:start + 100] in seen:
                gone[start:start + 100] = [True] * 100
            seen.add(data[start:start + 100])
        kept[row.doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return kept


def test_repeated_passages_equal_byte_by_byte_search(spark, docs):
    found = passages.cut_repeated_passages(docs.where("doc_id is not null"), keep=["doc_id"]).collect()
    wanted = kept_by_search(docs.where("doc_id is not null").distinct().collect())
    assert len(found) == 11
    assert all(bytes(r.kept) == wanted[r.doc_id] and r.n_removed == r.n_bytes - len(r.kept) for r in found)


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_passage_shared_by_most_texts_is_cut_everywhere_but_once(spark, partitions):
    shared = [prose(100, 40), prose(101, 25)]
    rows = [(i, prose(i, i % 9) + shared[i % 7 == 0][i % 3:] + prose(i % 50, 20), None, None, 0) for i in range(240)]
    few = spark.createDataFrame(rows, SCHEMA).repartition(partitions, "doc_id")
    found = passages.cut_repeated_passages(few, keep=["doc_id"]).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == kept_by_search(few.collect())


def test_texts_without_id_lose_only_their_own_repeats(spark):
    """Among thousands of texts, two agree in the first 23 bits of a hash; each must keep its own bytes."""
    seen = {}
    for i in range(100_000):
        twice, once = (prose(i, 20) + " ") * 2, prose(i + 200_000, 40)
        seen[xxhash.xxh64_intdigest(twice.encode()) >> 41] = twice
        if other := seen.get(xxhash.xxh64_intdigest(once.encode()) >> 41):
            break
    table = spark.createDataFrame([(None, t, None, None, 0) for t in (other, once, once)], SCHEMA)
    found = {r.n_bytes: r for r in passages.cut_repeated_passages(table, keep=["doc_id"]).collect()}
    assert bytes(found[len(once)].kept).decode() == once
    assert bytes(found[len(other)].kept).decode() == other[:len(other) // 2]


def test_slices_send_few_rows_of_a_common_anchor():
    kinds = np.arange(1000)
    rows = (np.zeros(1000, dtype=np.int64), kinds // 2, kinds, kinds, np.ones(1000, dtype=np.int64))
    sent = passages.settle_in_slice([rows]).to_pydict()
    assert sent["open"].count(None) == 2 and sent["open"].count(True) == 498 and sent["open"].count(False) == 500


def test_mix_takes_near_the_target(spark):
    rows = [(i, prose(i, 50 + i % 90), None, "abcd"[i % 4] if i % 7 else None, 0) for i in range(400)]
    found = mixing.words_taken(*mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), block_words=32)).toPandas()
    assert len(found) == 400 and (found.taken <= 2 * found["size"]).all()
    by = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "max"))
    assert (abs(by.taken - by.target) <= 0.5).all()
    assert abs(by.target.sum() - 1.5 * found["size"].sum()) < 1


def targets_by_rounds(sizes: dict[str, int]) -> dict[str, float]:
    """Share 150 % of all words by weight, again and again, until no source is above twice its words."""
    weight = dict(zip(sorted(sizes), [5, 2, 1] * len(sizes)))
    left, open_, found = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if each * weight[s] > 2 * sizes[s]}
        if not full:
            return found | {s: each * weight[s] for s in open_}
        found |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return found


@pytest.mark.parametrize("words", [lambda i: 120, lambda i: 1 + i * i % 700])
def test_every_small_source_gives_its_target(spark, words):
    rows = [(i, prose(i, words(i)), None, f"s{i:02}", 0) for i in range(30)]
    found = mixing.words_taken(*mixing.mix_sources(spark.createDataFrame(rows, SCHEMA))).collect()
    wanted = targets_by_rounds({f"s{i:02}": words(i) for i in range(30)})
    assert len(found) == 30
    for r in found:
        assert r.target == pytest.approx(wanted[r.source]) and abs(r.taken - r.target) <= 0.5 and r.taken <= 2 * r.size


def test_mix_deals_whole_blocks_in_slot_order(spark):
    rows = [(i % 90 or None, prose(i, 20 + i % 50), None, "ab"[i % 2] if i % 7 else None, 0) for i in range(200)]
    mix, placed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), block_words=32)
    sizes = {r.source: r.source_size for r in placed.collect()}
    due = {r.source: round(r.target) for r in placed.collect()}
    slots = {}
    for r in sorted(mix.collect(), key=lambda r: (r.slot, r.offset)):
        slots.setdefault(r.slot, []).append(r)
    turns = dict.fromkeys(sizes, 0)
    for parts in slots.values():
        source = parts[0].source
        begin = turns[source] % -(-sizes[source] // 32) * 32
        at = begin
        for r in parts:
            assert (r.source, r.start + r.first_word, r.offset) == (source, at, at - begin)
            at += r.words
        due[source] -= at - begin
        assert at == min(begin + 32, sizes[source]) or due[source] == 0
        turns[source] += 1
    assert not any(due.values())
    assert list(slots) == list(range(len(slots))) and len({p[0].source for p in list(slots.values())[:8]}) > 1


def test_mixed_texts_are_the_words_of_their_ranges(spark):
    texts = ["\n " + prose(i, 5 + i * 7).replace("r", "r \t", 9) + " \n" * (i % 3) for i in range(40)]
    rows = [(i % 9 or None, t, None, "ab"[i % 2], 0) for i, t in enumerate([*texts, texts[3], None, " "])]
    rows.append(rows[5])
    table = spark.createDataFrame(rows, SCHEMA)
    mix, _ = mixing.mix_sources(table, share=2.0, weights=(1,), block_words=16)
    found = {(r.slot, r.offset): r for r in mixing.mixed_texts(table, mix, block_words=16).collect()}
    ranges = mix.join(table.withColumn("row", common.row_hash(table)).select("row", "text").distinct(), "row").collect()
    assert len(found) == len(ranges) == mix.count()
    whole = {}
    for r in ranges:
        piece = found[r.slot, r.offset]
        assert piece.text.split() == r.text.split()[r.first_word:r.first_word + r.words] and piece.doc_id == r.doc_id
        whole.setdefault((r.source, r.start, r.text), {})[r.first_word] = piece.text
    assert len(whole) == 42 and all("".join(p[i] for i in sorted(p)) == text for (_, _, text), p in whole.items())


def test_mixing_stage_takes_the_share_of_a_single_long_document(spark):
    rows = [(1, prose(1, 20_000), None, "a", 0), (2, prose(2, 20_000), None, "b", 0), (3, prose(3, 60_000), None, "c", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    wanted = {r.source: r.target for r in mixing.words_taken(*mixing.mix_sources(table)).collect()}
    found = stages.mix_sources(spark, table, "").groupBy("source").agg(F.sum(mixing.word_count("text")).alias("words"))
    assert all(abs(r.words - wanted[r.source]) <= 0.5 for r in found.collect())


def test_fingerprint_likeness_is_near_the_true_overlap(spark, docs):
    text = prose(5, 600)
    cut = " ".join(text.split()[:400]) + " " + prose(6, 200)
    pair = spark.createDataFrame([(text, cut, text)], "a string, b string, c string")
    for name in "abc":
        pair = minhash.with_fingerprint(pair, name, f"f{name}")
    near, same = pair.select(minhash.likeness("fa", "fb"), minhash.likeness("fa", "fc")).first()
    assert same == 1 and abs(near - 396 / 796) < 0.15
    assert minhash.edit_sensitivity(docs).count() == docs.count()


def test_languages_are_told_apart(spark):
    rows = [(i, prose(i, 30) if i % 2 else " ".join("zwölf äpfel über grün".split() * 5), "en" if i % 2 else "de", "a", 0)
            for i in range(20)] + [(90, None, "en", "a", 0), (91, "12 !", None, "a", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    learnt = language.learn_prototypes(table, F.col("doc_id") < 10)
    found = {r.doc_id: r.lang_pred for r in language.identify_language(table, learnt).collect()}
    assert all(found[i] == ("en" if i % 2 else "de") for i in range(20)) and found[90] == found[91] == "und"


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é" * 600
    pages = [(1, "http://a.example/ x", long), (7, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "w"))
    rows = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert (rows[1].record_type, rows[1].refers_to, rows[1].payload) == ("revisit", 7, None)
    assert bytes(rows[7].payload).decode() == long and rows[5].payload_bytes == 0 and rows[4].record_type == "response"
    assert rows[1].payload_digest == rows[7].payload_digest == hashlib.sha1(long.encode()).hexdigest()


def test_dictionary_leads_an_archive():
    records = [f"record {i} {prose(i, 60)}".encode() for i in range(200)]
    archive = b"".join(row + b"\n" for row in warc.compress(iter(records)))
    assert archive[:4] == warc.DICTIONARY_MAGIC.to_bytes(4, "little")
    assert list(warc.read_records(archive)) == records


def test_nearest_vectors_reach_nine_tenths(spark):
    data = np.random.default_rng(2).normal(size=(600, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(700, None), (701, [0.0] * 8), (702, [float("nan")] * 8)]
    found = vectors.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0)
    hits = 0
    by_query = found.toPandas().groupby("query_id")
    for query, own in by_query:
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(own.vec_id))
    assert len(by_query) == 30 and hits >= 0.9 * 600


def test_trees_are_fitted_on_the_index_without_surplus_copies(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 0.5)
    monkeypatch.setattr(vectors, "LEAF_SHARE", 0.0)
    data = [*np.random.default_rng(3).normal(size=(40, 4)).tolist(), *[[1.0, 2.0, 3.0, 4.0]] * 100]
    index = vectors.without_surplus_copies(spark.createDataFrame(list(enumerate(data)), "vec_id bigint, v array<double>"), k=5)
    assert index.count() == 46
    forest = vectors.fit_forest(index, 46, lambda rows: rows)
    leaves = [sorted(round(46 * node[0]) for node in tree if len(node) == 1) for tree in forest]
    assert leaves == [[1] * 40 + [6]] * vectors.TREES


@pytest.mark.parametrize("element", ["float", "double"])
def test_nearest_vectors_rank_ties_by_id_and_score_in_double_precision(spark, element):
    """Against every product, in one leaf: copies, opposite and unequally long vectors, repeated ids, and hardly any candidates."""
    data = np.random.default_rng(4).integers(-3, 4, size=(90, 3)) / np.float32(7)
    data = data[(data != 0).any(axis=1)].astype(np.float32 if element == "float" else float)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    schema = f"vec_id bigint, embedding array<{element}>"
    found = vectors.nearest(spark.createDataFrame([*rows, rows[3], (None, [1.0] * 3), (900, [None] * 3)], schema), F.col("vec_id") % 20 == 0)
    exact = data.astype(float)
    expected = []
    for q in range(0, len(data), 20):
        scores = [(-sum(a * b for a, b in zip(exact[q], exact[i])), i) for i in range(len(data)) if i != q]
        expected += [(q, rank, i, pytest.approx(-s, abs=1e-15)) for rank, (s, i) in enumerate(sorted(scores)[:20], 1)]
    assert sorted(map(tuple, found.collect())) == expected
    few = vectors.nearest(spark.createDataFrame(rows[:3], schema), F.col("vec_id") == 0)
    assert [r["rank"] for r in few.collect()] == [1, 2]
    assert not vectors.nearest(spark.createDataFrame([], schema), F.col("vec_id") == 0).collect()


def test_toxicity_of_long_texts_does_not_depend_on_steps(monkeypatch):
    network = toxicity.WordNetwork()
    texts = [prose(i, i % 13) for i in range(100)]
    whole = [network.score(t, 0.3) for t in texts]
    monkeypatch.setattr(toxicity, "STEP", 4)
    assert [network.score(t, 0.3) for t in texts] == pytest.approx(whole, abs=1e-6)


@pytest.mark.parametrize("label, score", [("toxic", toxicity.score_toxicity), ("quality", quality.score_quality)])
def test_classifiers_learn_from_very_long_texts(spark, label, score):
    """All texts of one kind have over 100,000 characters."""
    ids = range(120)
    rows = [(i, prose(i, 60 if i % 4 else 16_000), "en", "a", 0) for i in ids]
    rows += [(500, prose(500, 16_000), "en", "a", 0), (501, prose(501, 60), "en", "a", 0), (502, None, "en", "a", 0),
             (503, "", "en", "a", 0)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in ids], f"doc_id bigint, {label} int")
    found = {r.doc_id: r.score for r in score(spark.createDataFrame(rows, SCHEMA), labels, 0.5, keep=["doc_id"]).collect()}
    assert len(found) == 124 and all(0 <= s <= 1 for s in found.values())
    assert found[500] > 0.5 > found[501]


def test_sample_draws_fewer_texts_where_they_are_long(spark, monkeypatch):
    monkeypatch.setattr(learning, "SAMPLE_CHARS", 40_000)
    rows = [(i, "x" * 1000, "en", "a", 0) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id bigint, toxic int")
    found = learning.labelled_sample(spark.createDataFrame(rows, SCHEMA), labels, "toxic", 1000)
    assert 15 <= len(found) <= 70 and 150 < found.weight.sum() < 600


def test_stages_leave_other_columns_alone(spark):
    names = "score lang_pred row n_bytes kept room pieces part slot offset others taken size root simhash Target".split()
    table = spark.createDataFrame([(i, prose(i, 200), "en", "ab"[i % 2], 0) for i in range(8)], SCHEMA)
    table = table.select("doc_id", *(F.when(F.col("doc_id") != 3, F.concat(F.lit(n), "doc_id")).alias(n) for n in names),
                         "text", "lang", "source", "n_chars")
    for stage in (stages.keep_identified_languages, stages.keep_one_of_near_duplicates, stages.cut_repeated_passages, stages.mix_sources):
        found = stage(spark, table, "")
        assert found.columns[:len(table.columns)] == table.columns
        rows = found.collect()
        assert {r.doc_id for r in rows} == set(range(8))
        assert all(r[n] == (None if r.doc_id == 3 else f"{n}{r.doc_id}") for r in rows for n in names)
    assert stages.encode_tokens(spark, found, "").columns[:4] == ["doc_id", "source", "mix_slot", "mix_offset"]


def test_stages_keep_clean_documents_and_take_empty_tables(spark, docs):
    rows = stages.keep_one_of_near_duplicates(spark, docs, "").collect()
    kept = [r.doc_id for r in rows]
    assert 0 in kept and 2 not in kept and kept.count(1) == 1
    empty = docs.where("false")
    for stage in (stages.keep_identified_languages, stages.keep_one_of_near_duplicates, stages.cut_repeated_passages,
                  stages.mix_sources, stages.encode_tokens):
        assert stage(spark, empty, "").count() == 0


def test_one_document_of_each_near_duplicate_group_stays_whatever_its_id(spark):
    a, b, c, d, e = (prose(i, 80) for i in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, c), (2, e), (3, e), (3, d), (None, d)]
    table = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA)
    kept = stages.keep_one_of_near_duplicates(spark, table, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (0, b), (1, c), (1, d), (2, e)])


def test_mixing_stage_takes_documents_without_words(spark):
    texts = [None, "", "  \n", "\n", prose(1, 400), prose(2, 400)]
    rows = [(i, t, None, "a", 0) for i, t in enumerate(texts)]
    found = stages.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id for r in found} == {4, 5}
    assert stages.mix_sources(spark, spark.createDataFrame(rows[:4], SCHEMA), "").count() == 0

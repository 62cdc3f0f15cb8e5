"""Corpus jobs over a folder of tables: each runs one operator on a whole table.

Every function takes (spark, tables_dir) and returns a digest of the operator's output
that is small enough to keep: ids, counts and hashes instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from visaledger.llm import bpe, context_trees, language, minhash, mixing, passages, quality, simhash, \
    token_pairs, toxicity, vectors, warc
from visaledger.llm.common import held_out, read_table


def sha256_of(text) -> F.Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    prototypes = language.learn_prototypes(docs, ~held_out())
    found = language.identify_language(docs, prototypes, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    definition = bpe.read_definition()
    ids = bpe.encode_documents(read_table(spark, tables_dir, "documents"), definition, keep=["doc_id"])
    return bpe.decode_documents(ids, definition).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        sha256_of(F.col("decoded")).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy, and how alike they look."""
    found = minhash.edit_sensitivity(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), sha256_of(F.col("edited")).alias("edited_sha256"),
        minhash.as_text("fingerprint").alias("fingerprint"),
        minhash.as_text("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixing.words_taken(*mixing.mix_sources(read_table(spark, tables_dir, "documents")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    found = passages.cut_repeated_passages(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return vectors.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as the archives hold it: payload length and digest, and what a revisit refers to."""
    return warc.archive_and_read(read_table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, and whether it counts as toxic (from 0.3)."""
    found = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "labels"), toxic_from=0.3, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, and whether it counts as good (from 0.7)."""
    found = quality.score_quality(read_table(spark, tables_dir, "documents"),
                                  read_table(spark, tables_dir, "labels"), good_from=0.7, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a byte model and a word model of nine tenths of them."""
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return context_trees.log_scores(read_table(spark, tables_dir, "documents"), ~held, keep=["doc_id"]) \
        .select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut every document, and how usual its token pairs are."""
    return token_pairs.align_tokenizers(read_table(spark, tables_dir, "documents"), bpe.read_definition(), token_pairs.read_pieces(),
                                        keep=["doc_id"])[0]

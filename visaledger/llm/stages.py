"""Corpus preparation steps: each takes (spark, docs, tables_dir) and returns the documents it keeps.

Further columns of the documents may have any name and pass through all steps but the last unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from visaledger.llm import bpe, language, mixing, passages, simhash
from visaledger.llm.common import held_out, row_hash, without

#: The columns that the steps work with.
KNOWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_other_columns(stage: Stage) -> Stage:
    """Let a step see the columns it knows, and carry all others past its working columns in a single one."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = without(docs.columns, list(KNOWN_COLUMNS))
        if not others:
            return stage(spark, docs, tables_dir)
        cols = [F.col(f"`{c}`") for c in others]
        # A hash of a struct skips its nulls, so where they are is held beside it.
        packed = F.struct(F.struct(*cols).alias("columns"), F.array(*(c.isNull() for c in cols)).alias("nulls"))
        known = without(docs.columns, others)
        done = stage(spark, docs.select(*known, packed.alias("others")), tables_dir)
        added = without(done.columns, [*known, "others"])
        return done.select(*(F.col("others.columns").getField(c).alias(c) if c in others else F.col(c)
                             for c in without(docs.columns, added)), *added)
    return run


@carrying_other_columns
def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified: null texts, and texts without a letter.

    Without any labelled text to learn from, nothing can be identified and every document stays.
    """
    prototypes = language.learn_prototypes(docs, ~held_out())
    if not prototypes:
        return docs
    named = language.identify_language(docs, prototypes)
    return named.where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


@carrying_other_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints lie within 2 bits: the one with the smallest id.

    Null ids come last. Where several rows of a group have that id, one of them stays.
    """
    rows = docs.withColumn("row", row_hash(docs))
    groups = simhash.near_duplicate_groups(rows, shingle_words=3, radius=2, keep=["row"])
    kept = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")) \
        .select(F.col("first.row").alias("row"))
    return rows.join(kept, "row").dropDuplicates(["row"]).select(docs.columns)


@carrying_other_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document holds; drop documents that lose all their text.
    """
    found = passages.cut_repeated_passages(docs, keep=[c for c in docs.columns if c != "text"])
    return found.where("n_bytes > n_removed or n_bytes = 0") \
        .withColumn("text", passages.as_text("kept")) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@carrying_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of all sources, in pieces of documents; ordered by the added columns mix_slot and mix_offset.

    A source gives its share to the word, however long its documents are. A document without words has
    nothing to give to the mix.
    """
    mix, _ = mixing.mix_sources(docs)
    return mixing.mixed_texts(docs, mix).withColumnsRenamed({"slot": "mix_slot", "offset": "mix_offset"}) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, or of every piece of a mix with its place there."""
    place = [c for c in ("mix_slot", "mix_offset") if c in docs.columns]
    return bpe.encode_documents(docs, bpe.read_definition(), keep=["doc_id", "source", *place])

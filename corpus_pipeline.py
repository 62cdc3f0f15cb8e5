"""Prepare a text corpus for training: identify language, drop duplicates, mix sources, make tokens.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns of
``documents``; mixing cuts them into pieces and adds their place in the mix, and the last returns
token ids. A stage works on everything its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visaledger.llm import stages
from visaledger.llm.common import materialised, read_table

STAGES = [
    ("identify_language", stages.keep_identified_languages),
    ("drop_near_duplicates", stages.keep_one_of_near_duplicates),
    ("cut_repeated_passages", stages.cut_repeated_passages),
    ("mix_sources", stages.mix_sources),
    ("encode_tokens", stages.encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the mix of documents that pass all stages, to be read by mix_slot and mix_offset; every stage's result is written as Parquet."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialised(stage(spark, docs, tables_dir), name)
    return docs

"""Readers for the bronze tables, the rule table and the landing-zone metadata tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visaledger.schemas import FILING_COLUMNS, FILING_LINEAGE, PETITION_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table in a folder (a file `<name>.parquet` or a directory)."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_filings(spark: SparkSession, folder: str) -> DataFrame:
    """All bronze filing releases as one table, columns aligned by name."""
    df = read_table(spark, folder, "lca_filings")
    return df.select(*[F.col(c) for c in FILING_COLUMNS + FILING_LINEAGE])


def read_petitions(spark: SparkSession, folder: str) -> DataFrame:
    """All bronze petition releases as one table, columns aligned by name."""
    return read_table(spark, folder, "uscis_petitions").select(*PETITION_COLUMNS)


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "role_rules").select(
        F.col("priority").cast("int"), "role_family", "pattern", F.col("is_data_role").cast("boolean")
    )


def collect_rules(rules: DataFrame) -> list[tuple[int, str, str, bool]]:
    """Bring the rule table, which is configuration, to the driver in order of priority."""
    rows = rules.orderBy("priority").collect()
    return [(int(r["priority"]), r["role_family"], r["pattern"], bool(r["is_data_role"])) for r in rows]


def files_state(spark: SparkSession, paths: list[str]) -> tuple[int, str]:
    """Number of files under the paths, and a digest of every file's path, size and time of change.

    Spark lists the files, at any depth and on any file system; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count(F.lit(1)), F.sum(each)).first()
    return found[0], str(found[1])


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the cluster's file system (any Hadoop scheme)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def partition_values(spark: SparkSession, root: str, depth: int) -> list[tuple[str, ...]]:
    """Values of the partition folders (`column=value`) under a table's folder, from its listing alone."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([root.rstrip("/"), *["*=*"] * depth]))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    parts = [str(f.getPath().toString()).split("/")[-depth:] for f in found or ()]
    return [tuple(p.split("=", 1)[1] for p in each) for each in parts]

"""Streaming upsert of the latest row per case as bronze filing rows arrive.

Bronze release files are read as a Structured Streaming file source; each
micro-batch is staged, reduced to its newest row per case, and merged into a
case table with ``foreachBatch``. The case table is stored in parts
``<table>/v=<first>-<last>``, each with the newest row per case of the merges it
covers. A merge writes its own rows only; every eighth one also takes in the seven
parts before it, every 64th the seven larger ones before those, and so on. So a row is
rewritten a few times however many batches follow, and a reader brings a few parts together.
Because the parts keep whole staged rows and all steps use the batch job's
total order (release, then deterministic tie-breakers), the merge is commutative: any
arrival order and any batch split give the same final table as
:func:`visaledger.operators.cases.latest_release`.

Replays are harmless: merging rows again changes nothing,
and the stream's checkpoint (in the shared work folder) restarts from the
first uncommitted batch after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visaledger.operators.cases import latest_release
from visaledger.operators.staging import STAGED_FILING_COLUMNS, stage_filings
from visaledger.schemas import FILING_SCHEMA
from visaledger.sources.bronze import is_folder, table_path

CASE_COLUMNS: tuple[str, ...] = (
    "case_number", "source_fiscal_year", "source_quarter", "source_file", "case_status", "decision_date",
)

# Parts of about one size that are merged into a larger one.
PARTS_PER_MERGE = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_parts(spark: SparkSession, table_dir: str) -> list[tuple[int, int, str]]:
    """First merge, last merge and path of the committed parts that make up the table, oldest first.

    A part within the range of another one has been taken in by it. ``v=<last>`` covers everything up to its number.
    """
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            first, _, last = name[2:].rpartition("-")
            found.append((int(first or 0), int(last), f"{table_dir.rstrip('/')}/{name}"))
    parts: list[tuple[int, int, str]] = []
    for part in sorted(found, key=lambda p: (p[0], -p[1])):
        if not parts or part[1] > parts[-1][1]:
            parts.append(part)
    return parts


def read_case_table(spark: SparkSession, table_dir: str, with_keys: bool = False) -> DataFrame | None:
    """The case table as last committed (whole staged rows with `with_keys`), or None."""
    parts = table_parts(spark, table_dir)
    if not parts:
        return None
    df = spark.read.parquet(*[path for _, _, path in parts])
    if len(parts) > 1:
        df = latest_release(df)
    return df if with_keys else df.select(*CASE_COLUMNS)


def merge_batch(table_dir: str):
    """foreachBatch function merging one micro-batch into the case table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = table_parts(spark, table_dir)
        # Merging a batch again changes nothing, so merges count on whatever the batch's number is.
        first = last = parts[-1][1] + 1 if parts else 0
        taken: list[str] = []
        while len(before := parts[1 - PARTS_PER_MERGE:]) == PARTS_PER_MERGE - 1 \
                and all(b - a <= last - first for a, b, _ in before):
            taken += [path for _, _, path in before]
            first, parts = before[0][0], parts[:1 - PARTS_PER_MERGE]
        rows = stage_filings(batch).select(*STAGED_FILING_COLUMNS)
        if taken:
            rows = spark.read.parquet(*taken).unionByName(rows)
        latest_release(rows).write.mode("overwrite").option("compression", "zstd").parquet(
            f"{table_dir.rstrip('/')}/v={first}-{last}")
    return merge


def upsert_latest_cases(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> StreamingQuery:
    """Start the stream over the bronze release files of a folder; it processes what is available, then stops.

    A batch takes as many files as the cluster has cores, unless `max_files_per_trigger` says otherwise.
    `file_pattern` restricts the files read (a glob on file names, such as one table's file).
    """
    files = max_files_per_trigger or spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(FILING_SCHEMA).option("maxFilesPerTrigger", files)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    stream = reader.parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(merge_batch(table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_latest_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the upsert stream over the bronze filing table to completion and return the case table."""
    from visaledger.session import new_run_folder

    run = new_run_folder(spark, "cases-stream")
    table = table_path(tables_dir, "lca_filings")
    folder, pattern = (table, None) if is_folder(spark, table) else (tables_dir, "lca_filings.parquet")
    query = upsert_latest_cases(spark, folder, f"{run}/cases", f"{run}/checkpoint", file_pattern=pattern)
    query.awaitTermination()
    table = read_case_table(spark, f"{run}/cases")
    if table is None:
        return spark.createDataFrame([], stage_filings(spark.createDataFrame([], FILING_SCHEMA))
                                     .select(*CASE_COLUMNS).schema)
    return table

"""Helpers shared by the corpus operators: table access, Arrow text maps and materialised steps."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visaledger.session import new_run_folder

#: Text handled at once by one Python step, in bytes; a single longer text still goes whole.
SLICE_BYTES = 8 << 20

#: Rows that pass between Spark and Python at once hold about this many bytes; both sides keep such a batch in memory.
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder.

    Also prepares the session: Python workers can import this package from any working directory, and
    long texts reach them in small batches.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialised(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write to the shared work folder and read back: later steps do not repeat the work before it."""
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from; a null id counts as empty text."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def row_hash(docs: DataFrame) -> Column:
    """64 bits that only equal rows share (but for a chance of 2**-64): a hash of all columns, nulls told apart."""
    return F.xxhash64(*(x for c in docs.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())))


def without(columns: list[str], dropped: list[str]) -> list[str]:
    """Column names left when columns of those names (in any case) give way to new ones."""
    lowered = {c.lower() for c in dropped}
    return [c for c in columns if c.lower() not in lowered]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes together."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    yield batch.slice(start)


def give_memory_back() -> None:
    """Return freed memory to the system at a task's end: Python workers live on and wait through other steps."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def map_texts(docs: DataFrame, keep: list[str], fields: str,
              make: Callable[[], Callable[[list[str]], list]], text: str = "text",
              at_once: int = SLICE_BYTES) -> DataFrame:
    """Columns ``keep`` plus ``fields`` (a DDL list), computed from each whole text; null reads as empty.

    ``make`` runs once per task and returns a function from a list of texts to one
    sequence per new field; texts of about ``at_once`` bytes go together. Kept columns named like a new field give way to it.
    """
    new = StructType.fromDDL(fields)
    keep = without(keep, new.names)
    schema = StructType([docs.schema[c] for c in keep] + new.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, "__text", at_once):
                made = compute(part.column("__text").to_pylist())
                arrays = [part.column(c).cast(arrow.field(c).type) for c in keep]
                arrays += [pa.array(values, type=arrow.field(name).type)
                           for name, values in zip(new.names, made)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)
        give_memory_back()

    inputs = [F.col(f"`{c}`") for c in keep] + [F.coalesce(F.col(text), F.lit("")).alias("__text")]
    return docs.select(*inputs).mapInArrow(run, schema)

"""What the corpus operators share: session set-up, work tables and flat-array helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.session import configure, new_work_path

#: Rows per Arrow batch. Texts may be long, so batches stay small.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> SparkSession:
    """Settings every corpus operator needs; safe to call repeatedly."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


class WorkTables:
    """Tables that one run writes under the session's shared work folder.

    A written table cuts lineage, survives lost executors, and has a size that
    Spark knows when it plans a join, so only small ones are broadcast.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_path(spark, name)
        self.count = 0
        self.paths: dict[int, str] = {}

    def put(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote and nothing reads any more."""
        jvm = self.spark._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def crc_bucket(key: str, buckets: int):
    """crc32 of a key's decimal text, modulo ``buckets``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % buckets


def group_name(column: Column) -> Column:
    """Text key of a group that is never null: ``-`` for null, which sorts first, else ``=`` and the value."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("-"))


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of some fields. Each counts with its length, so no two rows share an encoding."""
    parts = [F.when(c.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string"))) for c in fields]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def add_columns(df: DataFrame, text_col: str, ddl: str,
                make: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """Append columns computed from batches of whole texts.

    ``make`` runs once per task and returns the function from a batch's texts to
    its new columns, so lookup tables are built once.
    """
    from pyspark.sql.types import StructType, _parse_datatype_string

    added = _parse_datatype_string(ddl)
    schema = StructType([*df.schema.fields, *added.fields])
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            columns = work(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             names=[*batch.schema.names, *(f.name for f in added.fields)])

    return df.mapInArrow(run, schema)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start .. start+length-1`` of all spans, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)

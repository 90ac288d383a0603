"""Helpers shared by the text jobs: tables stored between steps, rows as plain Python values."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from platewise.session import work_path

SLICE_ROWS = 256
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Cuts the lineage (a lost executor costs no recomputation), runs expensive
    steps once, and gives the optimizer the table's true size.
    """
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries in this block delete their shuffle files when they end, not when the driver next collects garbage."""
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One of the tables in a base folder."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[list[list]]:
    """The columns of Arrow batches as Python lists, a few rows at a time, so long texts stay few in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield [column.to_pylist() for column in part.columns]


def with_columns(frame: DataFrame, inputs: list[str], added: str,
                 prepare: Callable[[], Callable[..., list[list]]]) -> DataFrame:
    """Add columns that Python computes from some of the others.

    ``prepare`` runs once per task and returns a function from lists of input
    values to one list per added column.  Columns that bear the name of an
    added one are replaced; all others pass through as Arrow data, untouched.
    """
    fields = StructType.fromDDL(added).fields
    frame = frame.drop(*(field.name for field in fields))
    names = [*frame.columns, *(field.name for field in fields)]
    places = [frame.columns.index(name) for name in inputs]
    types = [to_arrow_type(field.dataType) for field in fields]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                found = function(*(part.column(k).to_pylist() for k in places))
                arrays = [pa.array(values, kind) for values, kind in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names)

    return frame.mapInArrow(compute, StructType([*frame.schema.fields, *fields]))

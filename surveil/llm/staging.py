"""Tables that a job writes to the shared folder and reads again.

A stage that several later steps read, or that is costly to repeat, is written
once.  Losing an executor afterwards costs only a re-read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from surveil.session import run_path, ship_package


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a fresh folder of the shared store and read it back."""
    path = run_path(df.sparkSession, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def type_of(df: DataFrame, column: str) -> str:
    """The SQL name of a column's type, for schemas that pass it through."""
    return df.schema[column].dataType.simpleString()


def texts(df: DataFrame, text_col: str) -> DataFrame:
    """The frame with its text column as a string, whatever it was."""
    if isinstance(df.schema[text_col].dataType, T.StringType):
        return df
    return df.withColumn(text_col, df[text_col].cast("string"))


def map_batches(df: DataFrame, each: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str) -> DataFrame:
    """Apply a function to every Arrow batch of rows."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := each(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)

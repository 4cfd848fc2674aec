"""Persistence for the arrays of a bounded-size model, stored as one Parquet row on any Spark-supported file system."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from roadbeat.llm.arrays import list_array


def write_arrays(
    spark: SparkSession, path: str, **arrays: np.ndarray | pa.Array
) -> None:
    """Write named 1-D arrays to the directory ``path``. Fails if the path already exists."""
    table = pa.table(
        {
            name: list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, pa.Array]:
    table = spark.read.parquet(path).toArrow()
    return {name: table[name][0].values for name in table.column_names}

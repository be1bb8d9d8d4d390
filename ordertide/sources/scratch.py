"""Temporary files and tables scoped to a single job."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordertide.session import new_work_folder
from ordertide.sources.filesystem import resolve_path

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new temporary directory on shared storage and delete it on exit."""
    scratch_dir = new_work_folder(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        filesystem, path = resolve_path(spark, scratch_dir)
        filesystem.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as temporary Parquet files and reads it back.

    Like a checkpoint, this truncates lineage and survives executor loss. Unlike a checkpoint, it
    allows column pruning and gives the optimiser accurate size statistics.
    """
    with scratch_folder(spark) as scratch_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize

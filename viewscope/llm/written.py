"""Keeps intermediate rows as tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewscope.session import work_path


def _write(table: DataFrame) -> tuple[DataFrame, str]:
    spark = table.sparkSession
    path = work_path(spark, "corpus_steps", uuid.uuid4().hex)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path), path


def written(table: DataFrame) -> DataFrame:
    """The same rows, read from a Parquet table in the shared folder.

    This cuts lineage as a checkpoint does and takes less room. Later steps read only the columns that they
    need, and a join of two such tables lets Spark split the rows of a frequent key.
    """
    return _write(table)[0]


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like ``written`` whose tables are removed when the block ends.

    What the block returns must not read them any more, so it is checkpointed or written for good inside.
    """
    made = []

    def passing(table: DataFrame) -> DataFrame:
        rows, path = _write(table)
        made.append(path)
        return rows

    try:
        yield passing
    finally:
        for name in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps.

    Spark keeps them until the driver's garbage collector finds their plans unused, which may take longer than a job
    whose steps are all written.
    """
    spark.sparkContext._jvm.System.gc()

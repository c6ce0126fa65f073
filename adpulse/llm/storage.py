"""What jobs share with the cluster: intermediate tables, and this package."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

import adpulse
from adpulse.session import job_folder

#: Texts that a Python worker gets at once; a longer text comes alone.
BATCH_BYTES = 4 << 20
#: Workers are kept between tasks, so they give freed arrays back to the system instead of holding them.
FREE_EARLY = {"MALLOC_MMAP_THRESHOLD_": "4194304", "MALLOC_TRIM_THRESHOLD_": "16777216", "ARROW_DEFAULT_MEMORY_POOL": "system"}
#: Spark already gives every core a task.
ONE_THREAD = {"TOKENIZERS_PARALLELISM": "false"}
#: Spark then deletes a job's shuffle files when the job ends, not when the driver next collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: For every open ``passing_tables``, the folders that go when it ends; the innermost is last.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stored`` writes inside, when all that needs it is done.

    What is returned from inside must itself be ``stored`` with ``keep``.  It
    then stays until an enclosing ``passing_tables`` ends.
    """
    made: list[str] = []
    token = _passing.set((*_passing.get(), made))
    try:
        yield
    finally:
        _passing.reset(token)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back.

    Later branches read the copy instead of repeating the work, and a lost
    executor recovers from it.
    """
    spark, folder = df.sparkSession, job_folder(df.sparkSession, name)
    path = f"{folder}/rows"
    for made in _passing.get()[::-1][keep:keep + 1]:
        made.append(folder)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder that the driver uses, and bound what they get at once.

    Clusters that install the package elsewhere on executors aren't affected.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    folder = os.path.dirname(os.path.dirname(os.path.abspath(adpulse.__file__)))
    environment = spark.sparkContext.environment
    for name, value in (FREE_EARLY | ONE_THREAD).items():
        environment.setdefault(name, value)
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*filter(None, paths), folder])

"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marginbook.files import TempDirectory
from marginbook.session import is_local

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marginbook-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory, deleted when the application or `scratch_scope` exits."""
    scratch_dir = TempDirectory(spark, f"{get_checkpoint_dir(spark)}/marginbook")
    if (cleanup := _cleanup_stack.get()) is not None:
        cleanup.callback(scratch_dir.remove)
    return scratch_dir.path


def output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output directory: ``target``, or a scratch directory for a trial run."""
    return target or create_scratch_dir(spark)


def lasting_folder(spark: SparkSession, target: str | None) -> str:
    """Like `output_folder`, but never deleted, since a catalog may still reference it."""
    return target or f"{get_checkpoint_dir(spark)}/marginbook/published-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    The result survives executor loss, has no upstream lineage and is deterministic across reads.
    Its size is also known, so Spark broadcasts it in a join if it is small, and otherwise uses a
    shuffle that allows skewed partitions to be split. The files are deleted when the application
    or the enclosing `scratch_scope` exits.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's `materialize` output on exit. Intended for long-running applications."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield

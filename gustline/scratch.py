"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gustline.sources.files import HadoopFileSystem

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gustline-"))
    return sc.getCheckpointDir()


def create_scratch_dir(
    spark: SparkSession, purpose: str, parent_dir: str | None = None
) -> str:
    """A new, empty folder under `parent`, by default under `spark.checkpoint.dir`.

    It lasts until the end of the enclosing `short_lived_scratch`, or else of the application.
    """
    parent_dir = parent_dir or _get_checkpoint_dir(spark)
    scratch_dir = f"{parent_dir.rstrip('/')}/gustline-{purpose}-{uuid.uuid4().hex}"
    remove_dir = HadoopFileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    if (cleanup := _cleanup_stack.get()) is not None:
        cleanup.callback(remove_dir)
    return scratch_dir


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Results must be written to tables first."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write `df` to shared storage and read it back, so that it is computed only once.

    Parquet is used instead of `checkpoint()` to allow column pruning in later passes and give the
    planner accurate size statistics. `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    df.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)

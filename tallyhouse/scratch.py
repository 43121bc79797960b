"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.files import FileSystem
from tallyhouse.session import default_settings

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Without this, a completed step's shuffle files remain on disk until garbage collection triggers their cleanup.
SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_scope: ContextVar[tuple[SparkSession, str] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Bind `materialize` results to `spark` within the block and delete their files on exit."""
    scratch_dir = scratch_folder(spark, "step")
    token = _scope.set((spark, scratch_dir))
    try:
        yield
    finally:
        _scope.reset(token)
        FileSystem(spark, scratch_dir).remove(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet once and read them back.

    This truncates lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics. The files are kept until the enclosing `scratch_scope` exits or, if
    there is none, until the application ends.
    """
    scope = _scope.get()
    spark, scratch_dir = scope or (rows.sparkSession, shared_folder(rows.sparkSession))
    path = f"{scratch_dir}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    if scope is None:
        FileSystem(spark, path).remove_on_exit(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and clean up its intermediate scratch and shuffle files."""
    outer_context = copy_context()
    with scratch_scope(spark), default_settings(spark, SHUFFLE_CLEANUP):
        return outer_context.run(materialize, compute())


def discard(*results: DataFrame) -> None:
    """Delete the files backing `results`, which must come from `materialize` and must not be read again."""
    for df in results:
        path = _materialized_paths.pop(df)
        FileSystem(df.sparkSession, path).remove(path)


def materialize_with(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return the SQL `aggregates` observed over all rows during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        )
    )
    return materialized_df, observation.get

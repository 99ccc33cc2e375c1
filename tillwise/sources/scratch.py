"""Materialize intermediate tables in the cluster's shared directory, ``spark.checkpoint.dir``.

A materialized table survives executor loss, is computed only once, supports column pruning, and
has a known size that can be used to choose a join strategy.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.session import is_local
from tillwise.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_app_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_stored_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, even if configured after startup, so iterative algorithms can truncate lineage."""
    shared_dir = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


def new_scoped_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scope`` or the application exits."""
    return files.join_path(
        _scope.get() or _get_or_create_app_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def new_app_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is kept until the application exits, regardless of any enclosing ``scope``."""
    return files.join_path(
        _get_or_create_app_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit so they don't accumulate in long-running streams."""
    with files.temporary_folder(spark, new_scoped_path(spark, "scope")) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and mark it as stored so that ``materialize`` skips it."""
    df = spark.read.schema(schema).parquet(path)
    if df.columns != schema.names:
        df = df.select(*schema.names)
    _stored_paths[df] = path
    return df


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back, unless it is already stored.

    The copy is bound to ``spark``, which defaults to the session of ``df``.
    """
    if df in _stored_paths:
        return df
    spark = spark or df.sparkSession
    path = new_scoped_path(spark, "table")
    _write(df, path)
    return read_stored(spark, path, df.schema)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = new_scoped_path(spark, "table")
    with scope(spark):
        df = build()
        if is_stored(df) and not _stored_paths[df].startswith(_scope.get()):
            return df
        _write(df, path)
    return read_stored(spark, path, df.schema)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to clean up its scratch data, keeping only its outputs and result."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_with_cleanup(spark, lambda: job(spark, *args, **kwargs))

    return wrapper


def is_stored(df: DataFrame) -> bool:
    """Return whether ``df`` came directly from ``materialize`` or ``read_stored``, so reuse costs only a scan."""
    return df in _stored_paths


def is_stored_at(df: DataFrame, path: str) -> bool:
    """Return whether ``df`` was loaded from ``path`` by ``read_stored``."""
    spark = df.sparkSession
    return df in _stored_paths and files.qualify_path(
        spark, _stored_paths[df]
    ) == files.qualify_path(spark, path)


def stored_bytes(df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame from ``materialize`` or ``read_stored``."""
    return files.size_in_bytes(df.sparkSession, _stored_paths[df])


def _write(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet. Its shuffle files are never reused, so by default delete them without waiting for GC."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        if conf.get(SHUFFLE_CLEANUP_SETTING, None) is None:
            conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(conf.unset, SHUFFLE_CLEANUP_SETTING)
        df.write.parquet(path)


def _get_or_create_app_folder(spark: SparkSession) -> str:
    with _lock:
        shared_dir = get_shared_folder(spark)
        if shared_dir not in _app_folders:
            app_dir = files.join_path(shared_dir, f"tillwise-{uuid.uuid4().hex}")
            files.make_temp_folder(spark, app_dir)
            _app_folders[shared_dir] = app_dir
        return _app_folders[shared_dir]

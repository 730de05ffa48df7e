"""Runtime helpers for jobs: shared scratch storage, checkpointing, concurrency and metrics logging."""

from __future__ import annotations

import json
import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmill.filesystem import Folder

T = TypeVar("T")
Materializer = Callable[[DataFrame], DataFrame]

logger = logging.getLogger("starmill")

_root_lock = threading.Lock()
_scratch_names = ["starmill"]


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _root_lock:
        checkpoint_dir = sc.getCheckpointDir()
        root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            root = tempfile.mkdtemp(prefix="starmill-")
        if not checkpoint_dir:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared root."""
    return "/".join(
        [get_shared_root(spark), *_scratch_names, f"{prefix}-{uuid.uuid4().hex}"]
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place all scratch paths this process creates within the block under a new directory that is deleted on exit.

    Wrap the entire run, including the final write, because a job's DataFrame may read scratch tables.
    """
    _scratch_names.append(f"run-{uuid.uuid4().hex}")
    try:
        yield
    finally:
        Folder(spark, get_shared_root(spark)).remove("/".join(_scratch_names))
        _scratch_names.pop()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def write_scratch(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so downstream steps get column pruning and accurate size statistics."""
    return _write_and_reread(df, make_scratch_path(df.sparkSession, "step"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `write_scratch` whose tables are deleted on exit.

    The tables can't be read after the block ends, so write any result that depends on them elsewhere first.
    """
    scratch_dir = Folder(spark, make_scratch_path(spark, "steps"))
    try:
        yield lambda df: _write_and_reread(df, scratch_dir.path(uuid.uuid4().hex))
    finally:
        scratch_dir.remove(".")


def _write_and_reread(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_with_metrics(
    df: DataFrame, action: Callable[[DataFrame], T], **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Run `action` on `df` and compute aggregate `metrics` over its rows in the same pass."""
    observation = Observation()
    result = action(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads so that their Spark jobs share the cluster.

    Returns their results in order. Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def memoize(func: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that calls `func` on first use and caches its result."""
    lock, cached_func = threading.Lock(), cache(func)

    def wrapper() -> T:
        with lock:
            return cached_func()

    return wrapper


def log_metrics(subject: str, **figures: Any) -> dict[str, Any]:
    """Log a job's metrics as one JSON line on the `starmill` logger and return them."""
    logger.info(
        "%s %s",
        subject,
        json.dumps(figures, default=str),
        extra={"subject": subject, "figures": figures},
    )
    return figures

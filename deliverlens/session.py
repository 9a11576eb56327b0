"""Session settings and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins from runtime sizes
# (broadcasting a side only once its measured size is under the threshold), coalesces small
# shuffle partitions and splits skewed join partitions, such as the lines of one large seller.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "deliverlens",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own session."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Jobs write intermediate tables and stream checkpoints below it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder that every "
            "executor can reach")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/deliverlens/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return the stored table.

    Reusing a stored table avoids recomputing it for every consumer and cuts the lineage, so a
    lost executor recomputes from the stored files rather than from the sources.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def side_by_side(spark: SparkSession, steps: Sequence[Callable[[], Any]]) -> list[Any]:
    """The results of ``steps``, which run at the same time, so that one uses the cores that another leaves idle.  Their jobs
    keep the caller's settings, such as the pool they are scheduled in; a step that fails raises its error here."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in started]

"""Session helpers: a tuned local session and the shared folder for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT_CONF = "tickwise.local.root"
_T = TypeVar("_T")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tickwise",
                  driver_memory: str = "16g") -> SparkSession:
    """A session with AQE on, UTC time, Arrow transfer and no web UI.

    ``driver_memory`` only applies when this call starts the JVM (local mode).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder that written tables, stream checkpoints and lineage cuts go to.

    It is the cluster's ``spark.checkpoint.dir``, which on a cluster must name
    shared storage.  Only a local-mode session without that setting gets a
    fresh folder of its own (one per session), so tests and single-machine
    runs work without configuration.
    """
    conf = spark.conf
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        root = conf.get(_LOCAL_ROOT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before writing tables")
        root = tempfile.mkdtemp(prefix="tickwise-")
        conf.set(_LOCAL_ROOT_CONF, root)
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Path of a named table under the shared folder.

    Tables derived from one landing zone live apart from those of another:
    ``source`` (the input folder) picks a sub-folder named by its hash.
    """
    if source is None:
        return f"{shared_dir(spark)}/tables/{name}"
    tag = hashlib.md5(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/tables/src_{tag}/{name}"


def new_table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A new folder for one run's version of a named table; earlier versions stay readable beside it."""
    return f"{table_path(spark, name, source)}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint under the shared folder and return it.

    Used where one expensive intermediate feeds several later stages, so it is
    computed once and survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)


def at_once(spark: SparkSession, steps: Mapping[str, Callable[[], _T]]) -> dict[str, _T]:
    """Run independent steps side by side and return their results in the order of ``steps``.

    Fitting a model runs hundreds of short jobs one after the other, which leave most of a cluster idle.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(step)) for name, step in steps.items()}
        return {name: r.result() for name, r in running.items()}

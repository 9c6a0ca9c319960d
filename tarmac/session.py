"""Session helpers: building a session, and the shared folders jobs write to.

Jobs never change session settings behind the caller's back. The two helpers
that touch the session only fill a setting that is unset:

* ``checkpoint_root`` makes sure a checkpoint folder exists for iterative jobs.
  On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is.
* ``output_root`` is where jobs that must store tables put them when the caller
  gives no path: ``spark.tarmac.output.dir`` if set, else a folder that all machines share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tarmac.output.dir"
BROADCAST_ROWS_CONF = "spark.tarmac.broadcast.maxRows"
BROADCAST_BYTES_CONF = "spark.tarmac.broadcast.maxBytes"


def build_session(master: str = "local[*]", app_name: str = "tarmac",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs store tables when the caller names none.

    ``spark.tarmac.output.dir`` if set, else the SQL warehouse. On a cluster a
    warehouse on a machine's own disk does not do; there the shared checkpoint
    folder takes its place, and without one the job stops.
    """
    root = _conf(spark, OUTPUT_DIR_CONF)
    if root is None:
        root = _conf(spark, "spark.sql.warehouse.dir")
        on_disk = root is None or root.startswith(("file:", "/"))
        if on_disk and not spark.sparkContext.master.startswith("local"):
            root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        raise ValueError(f"set {OUTPUT_DIR_CONF} to a shared folder for stored tables")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under ``output_root``."""
    return f"{output_root(spark)}/tarmac_runs/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder, setting the cluster's ``spark.checkpoint.dir`` on the context.

    When neither the context nor the session names one, a folder under
    ``output_root`` is used, which is a shared location on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or f"{output_root(spark)}/tarmac_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that later uses read the copy instead of computing it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_row_limit(spark: SparkSession, default: int = 2_000_000) -> int:
    """Largest row count a join side may have to be broadcast."""
    value = _conf(spark, BROADCAST_ROWS_CONF)
    return int(value) if value else default


def broadcast_byte_limit(spark: SparkSession, default: int = 512 * 1024 * 1024) -> int:
    """Largest estimated size in bytes a join side may have to be broadcast."""
    value = _conf(spark, BROADCAST_BYTES_CONF)
    return int(value) if value else default

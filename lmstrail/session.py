"""Spark session settings and the shared work folder.

All timestamps in this package are ``TIMESTAMP_NTZ`` values that hold UTC, and
local times are computed explicitly with ``convert_timezone``. The session
time zone is pinned to UTC so that formatting and casts never shift a value.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only sides whose size was measured at run time (AQE shuffle
    # statistics); the static estimate from compressed file sizes is not a bound.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lmstrail", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``conf`` entries override the defaults, for example
    ``build_session("local[8]", **{"spark.sql.shuffle.partitions": "8"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach). In
    local mode, when it is unset, a fresh folder is created once for the
    session and registered, so tests and single-machine runs work alike.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that all executors can reach"
        )
    local = tempfile.mkdtemp(prefix="lmstrail-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lmstrail/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str = "stage"):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint (a lost executor never
    forces recomputation from the sources) but runs the plan only once, and
    the result is a columnar table that later filters and projections prune.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# On-disk (compressed Parquet) size under which a side is broadcast. Columnar
# compression can expand data several times in memory, so the limit is kept
# well below the in-memory broadcast limits.
BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files below ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def broadcast_if_small(df, path: str, limit: int = BROADCAST_LIMIT_BYTES):
    """Mark ``df`` (read from ``path``) for broadcast when its files are small.

    The size is checked on the files before the plan runs; larger inputs keep
    the shuffle join.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if path_bytes(df.sparkSession, path) <= limit else df


def materialize_small(df, name: str = "stage", limit: int = BROADCAST_LIMIT_BYTES):
    """:func:`materialize`, then broadcast the result if its files are small."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return broadcast_if_small(spark.read.parquet(path), path, limit)


def broadcast_like(df, source):
    """``df``, made from ``source``, marked for broadcast if ``source`` is."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if is_broadcast(source) else df


def is_broadcast(df) -> bool:
    """True when ``df`` carries a broadcast hint at its top."""
    plan = df._jdf.queryExecution().logical().toString()
    return "broadcast" in plan.split("\n", 1)[0].lower()

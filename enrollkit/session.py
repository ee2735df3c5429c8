"""Spark session helpers.

Every job in this package works on an existing ``SparkSession``. ``build_session``
is a convenience for scripts and tests; on a cluster the session comes from the
platform and only ``work_dir`` is used, to find the shared folder that the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps are held as UTC, ANSI mode
# stays on (bad casts use try_cast explicitly), AQE re-plans shuffles at runtime
# and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (seen record ids, for instance) lives in RocksDB on local
    # disk rather than on the JVM heap, so it can grow with the data.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "enrollkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only a local-mode session without one gets a fresh private folder; a cluster
    session without a shared folder is an error, since a machine-local folder
    would not be visible to the other executors.
    """
    sc = spark.sparkContext
    configured = (sc.getConf().get("spark.checkpoint.dir", None)
                  or spark.conf.get("enrollkit.work.dir", None))
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="enrollkit-")
    sc.setCheckpointDir(folder)
    spark.conf.set("enrollkit.work.dir", folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Where the packaged jobs publish: ``enrollkit.output.dir`` or a folder in
    ``work_dir``, with the library version appended."""
    from enrollkit import __version__

    configured = spark.conf.get("enrollkit.output.dir", None)
    base = configured.rstrip("/") if configured else f"{work_dir(spark)}/outputs"
    return f"{base}/v{__version__}"

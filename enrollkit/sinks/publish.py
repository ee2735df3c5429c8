"""Publishing named outputs: replace-on-commit, with a manifest per version.

A named output is a folder with two parts:

- ``data/<attempt>/``: each write goes to a new attempt folder;
- ``_manifests/<attempt>/``: a small JSON manifest, written only after the data
  write has finished, naming the attempt and describing it.

Readers take the manifest committed last, whatever generation time its caller
stated, so a replacement becomes visible at
once and completely; a write stopped midway leaves an attempt folder without a
manifest, which nobody reads. Nothing is ever deleted: earlier versions stay
until a retention job removes them. Outputs split by month keep one manifest
per month, so publishing some months leaves the others' current versions alone.

A ``run_id`` ties outputs to one logical run (for example one scheduled day):
``committed(name, run_id)`` tells a restarted run which outputs it has already
finished.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollkit.sinks.fs import read_committed_json_lines

MANIFEST_SCHEMA = T.StructType([
    T.StructField("output", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("generated_at", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("data_path", T.StringType()),
    T.StructField("committed_at", T.StringType()),
])


def new_attempt(now: datetime) -> str:
    return f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Output:
    """One named output under a root folder."""

    root: str
    name: str

    @property
    def base(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}"

    def data_path(self, attempt: str) -> str:
        return f"{self.base}/data/{attempt}"

    def manifest_path(self, attempt: str) -> str:
        return f"{self.base}/_manifests/{attempt}"

    def manifest_rows(self, spark: SparkSession) -> list[dict]:
        """Every committed manifest row (one per output part), read as metadata."""
        rows = read_committed_json_lines(spark, f"{self.base}/_manifests")
        return [{k: r.get(k) for k in MANIFEST_SCHEMA.names} for r in rows]

    def manifests(self, spark: SparkSession) -> DataFrame:
        """Every committed manifest row as a DataFrame."""
        return spark.createDataFrame(self.manifest_rows(spark), MANIFEST_SCHEMA)

    def current(self, spark: SparkSession) -> list[dict]:
        """The manifest of each part that was committed last."""
        newest: dict[str, dict] = {}
        for m in self.manifest_rows(spark):
            seen = newest.get(m["part"])
            if seen is None or (m["committed_at"], m["attempt"]) > (seen["committed_at"], seen["attempt"]):
                newest[m["part"]] = m
        return list(newest.values())

    def committed(self, spark: SparkSession, run_id: str) -> list[dict]:
        """Manifests committed by a given run."""
        return [m for m in self.manifest_rows(spark) if m["run_id"] == run_id]


def write_manifest(spark: SparkSession, out: Output, attempt: str, rows: list[dict]) -> None:
    committed_at = datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    full = [{**{k: r.get(k) for k in MANIFEST_SCHEMA.names}, "committed_at": committed_at} for r in rows]
    spark.createDataFrame(full, MANIFEST_SCHEMA).coalesce(1).write.json(out.manifest_path(attempt))


def publish(df: DataFrame, out: Output, *, title: str, label: str, now: datetime,
            run_id: str = "", part: str = "", fmt: str = "parquet",
            options: dict[str, str] | None = None, commit_if_empty: bool = True,
            partition_by: list[str] | None = None) -> dict | None:
    """Write ``df`` as the new version of ``out`` and commit it with a manifest
    (title, label, generation time, row count and, when the rows have a
    ``total_orders`` column, its sum). Returns the manifest, or None when the
    result was empty and ``commit_if_empty`` is false (nothing is committed)."""
    spark = df.sparkSession
    attempt = new_attempt(now)
    path = out.data_path(attempt)
    # Row count (and order sum) are gathered while writing; Spark applies the
    # metrics of each write task once, retries included.
    observed = Observation(f"publish-{attempt}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if "total_orders" in df.columns:
        metrics.append(F.coalesce(F.sum("total_orders"), F.lit(0)).cast("long").alias("total_orders"))
    writer = df.observe(observed, *metrics).write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.mode("errorifexists").save(path)
    stats = {"total_orders": None, **observed.get}
    if stats["rows"] == 0 and not commit_if_empty:
        return None
    manifest = {"output": out.name, "part": part, "attempt": attempt, "run_id": run_id,
                "title": title, "label": label, "generated_at": now.isoformat(sep=" "),
                "rows": stats["rows"], "total_orders": stats["total_orders"],
                "data_path": path}
    write_manifest(spark, out, attempt, [manifest])
    return manifest


def publish_by_month(df: DataFrame, out: Output, month_col: str, *, title: str, now: datetime,
                     run_id: str = "") -> list[dict]:
    """Write ``df`` split by ``month_col`` (kept in folder names, not in the rows)
    and commit one manifest per month present. Months absent from ``df`` keep
    their current version."""
    spark = df.sparkSession
    attempt = new_attempt(now)
    path = out.data_path(attempt)
    df.write.partitionBy(month_col).mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    months = written.groupBy(month_col).agg(F.count(F.lit(1)).alias("rows")).collect()
    manifests = [{"output": out.name, "part": r[month_col], "attempt": attempt, "run_id": run_id,
                  "title": title, "label": r[month_col], "generated_at": now.isoformat(sep=" "),
                  "rows": r["rows"], "total_orders": None,
                  "data_path": f"{path}/{month_col}={r[month_col]}"} for r in months]
    if manifests:
        write_manifest(spark, out, attempt, manifests)
    return manifests


def read_current(spark: SparkSession, out: Output, schema: T.StructType | None = None,
                 fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame | None:
    """The current content of an output (all current parts), or None if never published."""
    current = out.current(spark)
    if not current:
        return None
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load([m["data_path"] for m in current])

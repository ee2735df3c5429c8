"""File-system checks through Hadoop's FileSystem API, so they work on any
store Spark reads (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def read_committed_json_lines(spark: SparkSession, folder: str) -> list[dict]:
    """Rows of the small JSON-lines files in every committed sub-folder of
    ``folder`` (one holding a ``_SUCCESS`` marker). Used for manifests, which are
    metadata of a few hundred bytes each; data never goes this way."""
    import json

    fs, root = _status(spark, folder)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    rows = []
    for attempt in fs.listStatus(root):
        if not attempt.isDirectory():
            continue
        files = {f.getPath().getName(): f.getPath() for f in fs.listStatus(attempt.getPath())}
        if "_SUCCESS" not in files:
            continue
        for name, path in sorted(files.items()):
            if not (name.startswith("part-") and name.endswith(".json")):
                continue
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
            try:
                line = reader.readLine()
                while line is not None:
                    if line.strip():
                        rows.append(json.loads(line))
                    line = reader.readLine()
            finally:
                reader.close()
    return rows

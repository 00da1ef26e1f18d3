"""Small helpers for durable outputs on any Hadoop-compatible file system.

Outputs are written by Spark's committers; what these helpers add is an
atomic "current version" pointer and per-stage commit markers, both plain
files renamed into place through the cluster's file system client.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from faregate.session import fresh_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class PassingFolder:
    """A new folder for rows that a job needs for a while; ``delete`` removes it and nothing else."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._path = spark, fresh_folder(spark, purpose)

    def __str__(self) -> str:
        return self._path

    def delete(self) -> None:
        fs, p = _fs(self._spark, self._path)
        fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_json_atomically(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON file under a temporary name, then rename it to a name not yet taken."""
    jvm = spark.sparkContext._jvm
    fs, final = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(json.dumps(payload).encode("utf-8")))
    out.close()
    if fs.exists(final) or not fs.rename(tmp, final):
        raise IOError(f"could not publish {path}")


def read_json(spark: SparkSession, path: str) -> dict | None:
    if not exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return json.loads("\n".join(lines))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in ``folder`` (empty when it does not exist)."""
    if not exists(spark, folder):
        return []
    fs, p = _fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(p))

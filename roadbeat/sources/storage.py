"""Shared storage: staging tables that survive executor loss, JSON metadata files and atomically replaced directories.

Paths are resolved through the Hadoop FileSystem API, so they can refer to any storage that the cluster can access.
"""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadbeat.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="roadbeat-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    app_dir = f"roadbeat-{spark.sparkContext.applicationId}"
    return posixpath.join(get_shared_dir(spark), app_dir, f"{label}-{uuid.uuid4().hex}")


def write_table(rows: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(split_by) if split_by else writer).parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return table.select(*(f"`{name.replace('`', '``')}`" for name in rows.columns))


def write_with_metrics(
    rows: DataFrame, path: str, measures: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`write_table`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    table = write_table(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        ),
        path,
    )
    return table, observation.get


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in a staging table.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics, so the table is broadcast only if it is small.
    """
    return write_table(rows, new_temp_path(rows.sparkSession, label))


def stage_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also return the row count."""
    table, metrics = write_with_metrics(
        rows, new_temp_path(rows.sparkSession, label), {"rows": F.count("*")}
    )
    return table, metrics["rows"]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    resolved = (_resolve_hadoop_path(spark, path) for path in (first, second))
    outer, inner = sorted(
        fs.makeQualified(hadoop_path).toString() + "/" for fs, hadoop_path in resolved
    )
    return inner.startswith(outer)


def write_note(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small metadata file, such as settings or counters, as one line of JSON."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(content)}\n".encode())
    finally:
        stream.close()


def replace_metadata(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Like :func:`write_note`, but rename a temporary file so that readers see either the old or the new metadata."""
    parent_dir, file_name = posixpath.split(path)
    temp_path = posixpath.join(parent_dir, f"_{file_name}.draft")
    write_note(spark, temp_path, content)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_path = fs.makeQualified(hadoop_path)
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        hadoop_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        fs.makeQualified(hadoop.Path(temp_path)), hadoop_path, rename_options
    )


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the metadata at ``path``, or None if the file is missing or partially written (no trailing newline)."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        line = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return json.loads(line) if line.endswith(b"\n") else None


class Version(NamedTuple):
    """A complete snapshot of a :class:`BlueGreenFolder`."""

    number: int
    path: str
    details: dict[str, Any]


@dataclass(frozen=True)
class BlueGreenFolder:
    """A directory whose contents are replaced atomically by a single writer.

    A new version is written to the inactive slot and becomes visible only once its commit metadata is written. A
    failure at any point leaves the previous version intact, and the new version can be computed from the old one.
    """

    spark: SparkSession
    root: str

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        versions = []
        for slot_path in map(self._side, (0, 1)):
            if metadata := read_metadata(self.spark, f"{slot_path}.json"):
                versions.append(
                    Version(metadata["number"], slot_path, metadata["details"])
                )
        return max(versions, key=lambda version: version.number, default=None)

    def successor(self, current: Version | None) -> Version:
        """Return the version to write after ``current``. Overwrite its path, then :meth:`commit` it."""
        number = current.number + 1 if current else 0
        return Version(number, self._side(number), {})

    def commit(self, version: Version, **details: Any) -> None:
        """Make a fully written version the current one."""
        write_note(
            self.spark,
            f"{version.path}.json",
            {"number": version.number, "details": details},
        )

    def _side(self, number: int) -> str:
        return posixpath.join(self.root, ("blue", "green")[number % 2])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Read and write small files, such as reports and manifests, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import math
import re
import uuid
from datetime import date
from typing import Any

from pyspark.sql import Row, SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the paths as a single string, since one Py4J call per path would be slow for thousands of files.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document. New files are created atomically; existing files are overwritten in place."""
    fs, target_path = get_fs_and_path(spark, path)
    is_new = not fs.exists(target_path)
    write_path = (
        target_path.suffix(f".{uuid.uuid4().hex}.draft") if is_new else target_path
    )
    stream = fs.create(write_path, True)
    try:
        stream.write(
            json.dumps(
                _to_json_compatible(document), indent=2, ensure_ascii=False
            ).encode()
        )
    finally:
        stream.close()
    if is_new and not fs.rename(write_path, target_path):
        raise OSError(f"Could not publish {path}")


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _to_json_compatible(value: Any) -> Any:
    """Convert ``value`` to strict JSON types. Dates and datetimes (ISO 8601), NaN and infinity become strings."""
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return {key: _to_json_compatible(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_compatible(item) for item in value]
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, float) and not math.isfinite(value):
        return str(value)
    return value

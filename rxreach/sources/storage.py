"""Shared storage locations and small file-system helpers.

Intermediate tables and checkpoints go under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
can reach. Only a local-mode session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


# Parquet footers read at the same time when a feed's files are checked.
FOOTERS_AT_ONCE = 32


class MissingCheckpointDirError(RuntimeError):
    """A cluster session must name shared storage in ``spark.checkpoint.dir``."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise MissingCheckpointDirError(
                "set spark.checkpoint.dir to a shared folder before running these jobs"
            )
        configured = tempfile.mkdtemp(prefix="rxreach-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's stage tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, conf: dict[str, object]) -> Iterator[None]:
    """Spark SQL settings for the jobs that run inside this block."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int, int]:
    """(bytes, files, folders, modification time) of a path: changes when its files do."""
    fs, hpath = _fs(spark, path)
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (
        int(summary.getLength()),
        int(summary.getFileCount()),
        int(summary.getDirectoryCount()),
        int(status.getModificationTime()),
    )


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Store a short text as one file, replacing an earlier one."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text stored at ``path``, or None."""
    if not path_exists(spark, path):
        return None
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


def parquet_layouts(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """One example file for each column layout that the Parquet footers of ``files`` declare."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def layout(file: str) -> tuple[str, str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString(), path.toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return dict(pool.map(layout, files))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


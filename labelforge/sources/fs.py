"""File-system operations on any Hadoop-supported store (local, HDFS, object stores), through the
session's Hadoop configuration, for the few steps Spark's readers and writers do not cover:
existence checks, renames, small marker files and removal of the library's own temporaries."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, sorted."""
    fs, p = _fs(spark, pattern)
    statuses = fs.globStatus(p)
    return sorted(str(st.getPath()) for st in statuses) if statuses else []


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; ``dst`` must not exist (a rename onto a folder would nest inside it)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(f"cannot rename {src} onto existing {dst}")
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"rename {src} -> {dst} failed")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a temporary file or folder this library created (stages, backups, markers)."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and not fs.delete(p, True):
        raise OSError(f"could not remove {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing an earlier one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()

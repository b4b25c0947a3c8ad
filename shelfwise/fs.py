"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for any scheme the cluster is configured for (local, HDFS, object
stores), so the same code runs in tests and on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly below ``path``; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> list[str]:
    """Data files at any depth below ``path`` (hidden and marker files skipped)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = str(st.getPath().getName())
        if name.endswith(suffix) and not name.startswith(("_", ".")):
            out.append(str(st.getPath().toString()))
    return sorted(out)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see either nothing or all of it.

    Fails if ``path`` already exists, so two writers cannot both publish it.
    """
    fs, p = _path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"._tmp_{p.getName()}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise RuntimeError(f"could not publish {path}: it exists already")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder this library created in the same run."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme included), as Spark reports file paths."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())

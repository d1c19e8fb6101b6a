"""Small file-system helpers over the Hadoop FileSystem of the session.

They work the same on local disks, HDFS and object stores, because they go
through the file system Spark itself uses for the path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, manifests), replacing none."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def stamp(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, number of files and time of change of a file or folder; they differ once its data do."""
    fs, p = _fs(spark, path)
    held = fs.getContentSummary(p)
    return held.getLength(), held.getFileCount(), fs.getFileStatus(p).getModificationTime()

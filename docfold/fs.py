"""Driver-side file operations through Hadoop's FileSystem API.

Jobs keep small pieces of metadata next to their data: which snapshot of a
collection is current, which id ranges a log already holds. These helpers go
through Hadoop's ``FileSystem`` so the same code works on a local disk, HDFS or
any other Hadoop-compatible store that the cluster names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_file(spark: SparkSession, path: str) -> bool:
    fs = _fs(spark, path)
    p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small text file; an existing file is never replaced."""
    fs = _fs(spark, path)
    out = fs.create(_path(spark, path), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``; empty when it does not exist."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def read_text(spark: SparkSession, path: str) -> str | None:
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a folder into place. Atomic on HDFS and local disks, not on plain object stores."""
    fs = _fs(spark, src)
    parent = _path(spark, dst).getParent()
    if parent is not None:
        fs.mkdirs(parent)
    return bool(fs.rename(_path(spark, src), _path(spark, dst)))


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    _fs(spark, path).delete(_path(spark, path), True)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a folder as is, a single file as a glob.

    The file source lists a folder; a single file is named through a one-file
    glob pattern instead.
    """
    if is_file(spark, path) and path:
        return path[:-1] + "[" + path[-1] + "]"
    return path

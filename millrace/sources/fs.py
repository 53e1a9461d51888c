"""File-system calls through Hadoop's ``FileSystem``, so that the same code
works on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p) if status.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file; it appears under its name only when it is whole."""
    fs, target = _fs_and_path(spark, path)
    whole = target.suffix("._writing")
    out = fs.create(whole, True)
    out.write(bytearray(text.encode()))
    out.close()
    # A replay of the same step writes the file again.
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(whole, target):
        raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created in this run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder of this run its final name; the name must be free."""
    fs, p = _fs_and_path(spark, source)
    to = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(to) or not fs.rename(p, to):
        raise FileExistsError(f"cannot rename {source} to {target}")

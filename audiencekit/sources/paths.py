"""Path checks through Hadoop's file system API, so any URI Spark reads works
(local paths, hdfs://, s3a://, ...), not only local files."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system that holds `path`, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder `path`, and those it lies in, where they do not exist."""
    fs, hpath = file_system(spark, path)
    fs.mkdirs(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a file (not a folder)."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def parent_and_name(path: str) -> tuple[str, str]:
    """Split a path or URI into its folder and last component."""
    trimmed = path.rstrip("/")
    cut = trimmed.rfind("/")
    return (trimmed[:cut] or "/", trimmed[cut + 1:]) if cut >= 0 else (".", trimmed)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in `folder`; none if it does not exist."""
    fs, hpath = file_system(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a short text file."""
    fs, hpath = file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Make a short text file, whole or not at all; False if there is one already."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, goal = file_system(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(goal.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.writeUTF(text)
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    # A rename without this option fails where the goal exists.
    no_options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(goal), no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        fs.delete(draft, False)
        return False
    return True

"""Direct file access from Spark tasks, in folders shared by all executors."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from riskloom.sources.folders import Folder


def create_shared_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its URI for use with ``open_uri``.

    The path is resolved through Hadoop, so mount tables and scheme-less paths behave as in Spark.
    """
    folder = Folder(spark, path)
    folder.create()
    return folder.resolved()


def open_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

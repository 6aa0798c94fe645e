"""Folders that Spark finished writing, found by their ``_SUCCESS`` marker.

Spark moves the files of a write into place one by one and adds the marker last, so a
folder without it may hold only a part of the rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def committed_values(spark: SparkSession, root: str, column: str) -> dict[int, str]:
    """Paths of the finished ``<column>=<number>`` folders under ``root``, by number.

    Only folder names are listed; no rows are read.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{column}=*/_SUCCESS")
    found = pattern.getFileSystem(conf).globStatus(pattern) or []
    folders = [status.getPath().getParent() for status in found]
    return {int(folder.getName().partition("=")[2]): folder.toString() for folder in folders}

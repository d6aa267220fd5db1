"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame

from carrel.session import scratch_path


def stored(df: DataFrame, label: str, scratch: Scratch | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the session's ``spark.checkpoint.dir`` and read it back.

    Later jobs read only the columns they need, and a lost executor costs no
    recomputation. The folder stays, because results are lazy, unless it is
    put into ``scratch``.
    """
    path = scratch_path(df.sparkSession, label)
    if scratch is not None:
        scratch.paths.append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mounted(folder: str) -> str:
    """The path under which workers open files in ``folder``, to map them into memory."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"files that tasks map into memory need a folder mounted on all workers, not {folder}")
    return url.path


class Scratch:
    """Tables that are removed at the end of a ``with`` block; nothing lazy may still need them."""

    def __init__(self) -> None:
        self.paths: list = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        for spark, path in self.paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

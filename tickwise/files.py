"""Small JSON files beside tables and checkpoints, on whatever file system holds them."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as an object of it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, folder: str) -> list[str]:
    fs, p = file_system(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(n for n in (st.getPath().getName() for st in fs.listStatus(p)) if n.endswith(".json") and n[0].isdigit())


def read_note(spark: SparkSession, folder: str):
    """The newest value written to ``folder`` by :func:`write_note`; None if there is none."""
    names = _versions(spark, folder)
    if not names:
        return None
    fs, p = file_system(spark, f"{folder}/{names[-1]}")
    stream = fs.open(p)
    try:
        return json.loads(bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode())
    finally:
        stream.close()


def write_note(spark: SparkSession, folder: str, value) -> None:
    """Write ``value`` as the folder's next version.

    The file appears under its name only once it is complete, so readers never
    see half of it; earlier versions stay.
    """
    names = _versions(spark, folder)
    number = int(names[-1].removesuffix(".json")) + 1 if names else 0
    fs, draft = file_system(spark, f"{folder}/_{uuid.uuid4().hex}")
    stream = fs.create(draft)
    try:
        stream.write(bytearray(json.dumps(value).encode()))
    finally:
        stream.close()
    if not fs.rename(draft, file_system(spark, f"{folder}/{number:010d}.json")[1]):
        raise OSError(f"could not write version {number} of {folder}")

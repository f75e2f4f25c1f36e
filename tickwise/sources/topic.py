"""Message topics as batch and streaming sources.

A topic is either a Kafka topic (``{"kafka.bootstrap.servers": ..., "topic": ...}``)
or a folder/glob of Parquet files holding message records
(key, value, topic, partition, offset, timestamp, timestampType), which is
how an archived topic or a test replay is stored.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.files import file_system, read_note, write_note
from tickwise.schemas import MESSAGE_SCHEMA
from tickwise.session import ensure_utc


def _is_kafka(source) -> bool:
    return isinstance(source, dict) and "kafka.bootstrap.servers" in source


def _kafka_offsets(topic: str, starting) -> str:
    if starting in ("earliest", "latest"):
        return starting
    return json.dumps({topic: {str(p): int(o) for p, o in starting.items()}})


def stream_path(path: str) -> str:
    """A path usable by the file stream source (a single file becomes a glob)."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return re.sub(r"(.)$", r"[\1]", path)
    return path


def start_position(spark: SparkSession, source, starting, checkpoint: str):
    """Where a stream with this checkpoint starts, fixed when it first starts.

    A file topic has no consumer groups, so 'latest' is turned into the offsets
    that follow the messages of that moment and kept beside the checkpoint; a
    restart goes on from there, whatever ``starting`` says by then.  Kafka's
    connector keeps its own offsets.
    """
    if _is_kafka(source):
        return starting
    folder = f"{checkpoint}/start_position"
    kept = read_note(spark, folder)
    if kept is None:
        fs, p = file_system(spark, checkpoint)
        if starting == "latest" and fs.exists(p) and len(fs.listStatus(p)):
            starting = "earliest"  # the stream ran before start positions were kept: leave out nothing
        offsets = starting
        if starting == "latest":
            ends = spark.read.schema(MESSAGE_SCHEMA).parquet(source).groupBy("partition").agg(F.max("offset"))
            offsets = {p: o + 1 for p, o in ends.collect()}
        kept = {"starting": starting if isinstance(starting, str) else "offsets",
                "offsets": [[int(p), int(o)] for p, o in offsets.items()] if isinstance(offsets, dict) else []}
        write_note(spark, folder, kept)
    if kept["starting"] == "earliest":
        return "earliest"
    return StartOffsets(kept["offsets"], new_partitions=kept["starting"] == "latest")


class StartOffsets(dict):
    """First offset of each partition; ``new_partitions``: whether unlisted partitions are read from their start."""

    def __init__(self, offsets, new_partitions: bool = False):
        super().__init__(offsets)
        self.new_partitions = new_partitions


def read_topic(spark: SparkSession, source, starting="earliest") -> DataFrame:
    """Batch read of a topic from ``starting`` offsets.

    ``starting`` is 'earliest' (every message), 'latest' (none of the
    existing messages) or a map partition -> first offset to read.
    """
    ensure_utc(spark)
    if _is_kafka(source):
        opts = {k: v for k, v in source.items() if k != "topic"}
        return (spark.read.format("kafka").options(**opts)
                .option("subscribe", source["topic"])
                .option("startingOffsets", _kafka_offsets(source["topic"], starting)).load())
    messages = spark.read.parquet(source) if isinstance(source, str) else source
    return from_offsets(messages, starting)


def from_offsets(messages: DataFrame, starting="earliest") -> DataFrame:
    """Messages at or after the start offset of their partition."""
    if starting == "earliest":
        return messages
    if starting == "latest":
        return messages.where(F.lit(False))
    new_partitions = getattr(starting, "new_partitions", False)
    if not isinstance(starting, dict) or not (starting or new_partitions):
        raise ValueError("starting must be 'earliest', 'latest' or a partition -> offset map")
    pairs = []
    for p, o in sorted(starting.items()):
        pairs += [F.lit(int(p)), F.lit(int(o))]
    start = F.create_map(*pairs)[F.col("partition")] if pairs else F.lit(None).cast("bigint")
    return messages.where(F.coalesce(F.col("offset") >= start, F.lit(new_partitions)))


def read_topic_stream(spark: SparkSession, source, starting: str = "earliest",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic (Kafka, or Parquet files of message records).

    ``starting`` is 'earliest', 'latest' (Kafka only; see :func:`start_position`)
    or a partition -> first offset map, which file topics apply as a filter on
    each micro-batch.
    """
    ensure_utc(spark)
    if _is_kafka(source):
        opts = {k: v for k, v in source.items() if k != "topic"}
        return (spark.readStream.format("kafka").options(**opts)
                .option("subscribe", source["topic"])
                .option("startingOffsets", _kafka_offsets(source["topic"], starting)).load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(stream_path(source))
    if isinstance(starting, dict):
        return from_offsets(stream, starting)
    if starting != "earliest":
        raise ValueError("a file topic stream starts at 'earliest' or at a partition -> offset map")
    return stream

"""Publishing keyed messages to a topic (Kafka, or Parquet message files)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.sinks.tables import leave_schema, rows_id


def publish(messages: DataFrame, target, topic: str, batch_id: int | None = None, run: str = "batch") -> None:
    """Write ``key``/``value`` rows to ``topic``.

    ``target`` is Kafka producer options (with ``kafka.bootstrap.servers``) or
    a folder of Parquet message files.  File targets are partitioned by
    ``run`` (a streaming query's id) and ``batch``, and a batch is replaced when
    its run writes it again, so replaying a micro-batch does not publish copies.
    Without ``batch_id`` the batch gets a number that follows from its messages,
    so other messages are added.
    """
    if isinstance(target, dict):
        messages.select("key", "value").write.format("kafka").options(**target).option("topic", topic).save()
        return
    out = messages.select("key", "value", F.lit(topic).alias("topic"),
                          F.lit(rows_id(messages.select("key", "value")) if batch_id is None else batch_id).cast("long").alias("batch"),
                          F.lit(run).alias("run"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run", "batch").parquet(target))
    leave_schema(out, target, ["run", "batch"])

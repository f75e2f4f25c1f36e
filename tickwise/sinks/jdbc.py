"""Candle table sink over JDBC: staged writes and a keyed merge.

Each micro-batch is written by the executors to a staging table named by
query and batch id (so a replayed batch reuses its own staging table), then
one statement on the driver merges it into the target by key, replacing
all other columns.  Empty batches are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(batch: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "overwrite", column_types: str | None = None) -> bool:
    """Write ``batch`` to ``table``; returns False (and writes nothing) for an empty batch.

    ``column_types`` (e.g. "symbol VARCHAR(64)") sets the types of columns
    the writer creates, so key columns are comparable with the target's.
    """
    if batch.isEmpty():
        return False
    writer = batch.write
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode=mode, properties=properties or {})
    return True


def merge_statement(target: str, staging: str, columns: list[str], keys: list[str], dialect: str = "standard") -> str:
    """The statement upserting ``staging`` into ``target`` by ``keys``.

    Column names are quoted as Spark's JDBC writer quotes them when it
    creates the staging table.
    """
    q = {c: f'"{c}"' for c in columns}
    others = [c for c in columns if c not in keys]
    cols = ", ".join(q[c] for c in columns)
    if dialect == "postgresql":
        updates = ", ".join(f"{q[c]} = EXCLUDED.{q[c]}" for c in others)
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                f"ON CONFLICT ({', '.join(q[k] for k in keys)}) DO UPDATE SET {updates}")
    on = " AND ".join(f"t.{q[k]} = s.{q[k]}" for k in keys)
    updates = ", ".join(f"{q[c]} = s.{q[c]}" for c in others)
    values = ", ".join(f"s.{q[c]}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        if k != "driver":
            props.setProperty(k, str(v))
    if properties and "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def upsert_jdbc(spark: SparkSession, batch: DataFrame, url: str, target: str, keys: list[str], batch_id: int,
                query_name: str = "candles", properties: dict | None = None, dialect: str = "standard",
                column_types: str | None = "symbol VARCHAR(64)") -> bool:
    """Stage the batch and merge it into ``target``; errors propagate so the
    micro-batch fails and is replayed.  Returns False for an empty batch."""
    staging = f"{target}_stage_{query_name}_{batch_id}"
    if not write_jdbc(batch, url, staging, properties, column_types=column_types):
        return False
    _execute(spark, url, properties or {}, [merge_statement(target, staging, batch.columns, keys, dialect)])
    _execute(spark, url, properties or {}, [f"DROP TABLE {staging}"])
    return True

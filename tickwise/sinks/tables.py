"""Time-partitioned Parquet tables with upsert, range replacement and retention.

A table is a Parquet dataset partitioned by the UTC time of one column, at
a grain of a day (``date=2026-03-02``) or an hour (``date=2026-03-02/hour=13``;
a finer grain keeps the rewrite of a frequent upsert small).  Changes
rewrite only the partitions they touch, with Spark's dynamic partition
overwrite.  Rows are first materialized as Parquet under
the session's checkpoint folder (see ``materialize``), so a partition is
never overwritten while the plan that rewrites it still reads it, and a
lost executor recomputes from the checkpoint rather than from a
half-rewritten table.

A partition that is removed as a whole (retention, or a replaced range that
ends up empty) is entered in a list beside the table, which every reader here
applies; writing rows to it takes it off the list.  Its files are only deleted
where this process created the table.  Other tables keep them, hidden, and the
caller gets the list of folders that may go.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.files import file_system as _fs
from tickwise.files import read_note, write_note
from tickwise.functions.timecols import as_utc, utc_date
from tickwise.session import run_dir

PARTITION = "date"
HOUR = "hour"
GRAINS = {"day": [PARTITION], "hour": [PARTITION, HOUR]}
_LENGTH = {"day": dt.timedelta(days=1), "hour": dt.timedelta(hours=1)}
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_REMOVED = "_removed_partitions"
_created_here: set[str] = set()


def _norm(path: str) -> str:
    return path.rstrip("/")


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def partition_columns(grain: str = "day") -> list[str]:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    return GRAINS[grain]


def _floor(t: dt.datetime, grain: str) -> dt.datetime:
    t = as_utc(t)
    return t.replace(minute=0, second=0, microsecond=0) if grain == "hour" else \
        t.replace(hour=0, minute=0, second=0, microsecond=0)


def _subdirs(fs, p, prefix):
    return [st.getPath() for st in fs.listStatus(p)
            if st.isDirectory() and st.getPath().getName().startswith(prefix + "=")
            and not st.getPath().getName().endswith(_NO_VALUE)]


def _removed(spark: SparkSession, path: str) -> set[dt.datetime]:
    """Start times of the partitions that the table no longer holds, though their files may be there."""
    return {dt.datetime.fromisoformat(t) for t in read_note(spark, f"{_norm(path)}/{_REMOVED}") or []}


def _set_removed(spark: SparkSession, path: str, starts: set[dt.datetime]) -> None:
    if starts != _removed(spark, path):
        write_note(spark, f"{_norm(path)}/{_REMOVED}", sorted(s.isoformat() for s in starts))


def list_partitions(spark: SparkSession, path: str, grain: str = "day") -> list[dt.datetime]:
    """Start times of the partitions that a table holds, from a directory listing (no data scan)."""
    return sorted(set(_folders(spark, path, grain)) - _removed(spark, path))


def _folders(spark: SparkSession, path: str, grain: str) -> list[dt.datetime]:
    if not table_exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    out = []
    for d in _subdirs(fs, p, PARTITION):
        day = dt.datetime.combine(dt.date.fromisoformat(d.getName().split("=", 1)[1]), dt.time(),
                                  dt.timezone.utc)
        if grain == "hour":
            out += [day + dt.timedelta(hours=int(h.getName().split("=", 1)[1])) for h in _subdirs(fs, d, HOUR)]
        else:
            out.append(day)
    return out


def _partition_path(path: str, start: dt.datetime, grain: str) -> str:
    base = f"{_norm(path)}/{PARTITION}={start.date().isoformat()}"
    return f"{base}/{HOUR}={start.hour}" if grain == "hour" else base


def _in_partitions(starts, grain: str):
    """Predicate on partition columns only, so the scan prunes to ``starts``."""
    by_day: dict[dt.date, set[int]] = {}
    for s in starts:
        by_day.setdefault(s.date(), set()).add(s.hour)
    cond = F.lit(False)
    for day, hours in sorted(by_day.items()):
        c = F.col(PARTITION) == F.lit(day)
        if grain == "hour":
            c = c & F.col(HOUR).isin(sorted(hours))
        cond = cond | c
    return cond


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read
    it back, cutting its lineage.

    Readers of the result scan a columnar copy (with pushdown) instead of
    recomputing the plan, and a lost executor re-reads the files rather than
    recomputing from sources that may since have been rewritten.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def with_written_position(df: DataFrame) -> DataFrame:
    """Add ``position``, a number that rises in the order in which Spark wrote the rows.

    Readers take large files first, so a sorted table does not come back
    sorted.  ``df`` comes straight from the reader, without joins; rows that come
    from no files are numbered as they are.
    """
    try:
        file = df.metadataColumn("_metadata")
        part = lambda pattern: F.regexp_extract(file["file_name"], pattern, 1).try_cast("long")
        # Task and file number of the name part-00012-...-c003, then the row; 2^23 tasks, 2^12 files of a task, 2^28 rows of a file.
        at = F.coalesce(part(r"^part-(\d+)"), F.lit(0)) * 2**40 + F.coalesce(part(r"-c(\d+)[.]"), F.lit(0)) * 2**28 + file["row_index"]
        return df.select(*[F.col(f"`{c}`") for c in df.columns], at.alias("position"))
    except AnalysisException:
        return df.select(*[F.col(f"`{c}`") for c in df.columns], F.monotonically_increasing_id().alias("position"))


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "table_change")


def with_partition(df: DataFrame, time_col: str, grain: str = "day") -> DataFrame:
    """Add the partition columns of ``grain`` for ``time_col``."""
    out = df.withColumn(PARTITION, utc_date(time_col))
    if grain == "hour":
        out = out.withColumn(HOUR, (F.floor(F.unix_micros(time_col) / F.lit(3_600_000_000)) % 24).cast("int"))
    partition_columns(grain)
    return out


def _starts(df: DataFrame, grain: str) -> list[dt.datetime]:
    cols = partition_columns(grain)
    out = []
    for r in df.select(*cols).where(F.col(PARTITION).isNotNull()).distinct().collect():
        start = dt.datetime.combine(r[0], dt.time(), dt.timezone.utc)
        out.append(start + dt.timedelta(hours=r[1]) if grain == "hour" else start)
    return sorted(out)


def leave_schema(df: DataFrame, path: str, columns: list[str]) -> None:
    """Give a partitioned table that was written from no rows a file without rows, so that it can be read."""
    fs, p = _fs(df.sparkSession, path)
    if not (fs.exists(p) and any(st.isDirectory() for st in fs.listStatus(p))):
        none = df.sparkSession.createDataFrame([], df.drop(*columns).schema)
        none.write.mode("overwrite").parquet("/".join([_norm(path), *[f"{c}={_NO_VALUE}" for c in columns]]))


def rows_id(rows: DataFrame) -> int:
    """A number that follows from the rows alone: equal for a replay, different for other rows."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")) % 2**62
    return int(rows.agg(F.coalesce(total, F.lit(0)).cast("long")).first()[0])


def _laid_out(df: DataFrame, cols: list[str], sort_cols: list | None) -> DataFrame:
    """Rows in ranges of partition and sort columns, one range per task.

    A partition is then written by few tasks however many there are, each file
    holds a narrow range of ``sort_cols`` that lookups can skip by its
    statistics, and a partition with much data is still written by several tasks.
    """
    order = [*cols, *(sort_cols or [])]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def create_table(df: DataFrame, path: str, time_col: str, sort_cols: list | None = None,
                 grain: str = "day") -> str:
    """Write ``df`` as a new table partitioned by the UTC time of ``time_col``.

    Rows are ranged and sorted by partition and ``sort_cols`` for lookups.
    """
    cols = partition_columns(grain)
    out = with_partition(df, time_col, grain) if not set(cols) <= set(df.columns) else df
    out = _laid_out(out, cols, sort_cols)
    out.write.mode("errorifexists").partitionBy(*cols).parquet(path)
    leave_schema(out, path, cols)
    _created_here.add(_norm(path))
    return path


def rebuild_table(df: DataFrame, path: str, time_col: str, sort_cols: list | None = None, grain: str = "day") -> None:
    """Write ``df`` as the table's whole content, in place of what an earlier run left."""
    if not table_exists(df.sparkSession, path):
        create_table(df, path, time_col, sort_cols, grain)
        return
    rows = _cut(with_partition(df, time_col, grain))
    before = set(list_partitions(df.sparkSession, path, grain))
    _overwrite_partitions(rows, path, sort_cols, grain)
    drop_partitions(df.sparkSession, path, sorted(before - set(_starts(rows, grain))), grain)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a stored table, without those of removed partitions."""
    rows = spark.read.parquet(path)
    removed = _removed(spark, path)
    if not removed:
        return rows
    grain = "hour" if HOUR in rows.columns else "day"
    held = list_partitions(spark, path, grain)
    if not held:
        return rows.where(F.lit(False))
    first, at = held[0], F.struct(*partition_columns(grain))
    start = F.struct(F.lit(first.date()), F.lit(first.hour)) if grain == "hour" else F.struct(F.lit(first.date()))
    live = (F.col(PARTITION) >= F.lit(first.date())) & (at >= start) & ~_in_partitions([s for s in removed if s > first], grain)
    return rows.where(live | F.col(PARTITION).isNull())


def read_range(spark: SparkSession, path: str, time_col: str, lo, hi, grain: str = "day") -> DataFrame:
    """Rows with lo <= time_col <= hi, read from the partitions of that range alone."""
    lo, hi = as_utc(lo), as_utc(hi)
    parts = [s for s in list_partitions(spark, path, grain) if s <= hi and s + _LENGTH[grain] > lo]
    rows = spark.read.parquet(path)  # ``parts`` leaves out removed partitions
    return rows.where((_in_partitions(parts, grain) if parts else F.lit(False)) & F.col(time_col).between(F.lit(lo), F.lit(hi)))


def _overwrite_partitions(df: DataFrame, path: str, sort_cols: list | None, grain: str) -> None:
    cols = partition_columns(grain)
    out = _laid_out(df, cols, sort_cols)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))
    removed = _removed(df.sparkSession, path)
    if removed:
        _set_removed(df.sparkSession, path, removed - set(_starts(df, grain)))


def drop_partitions(spark: SparkSession, path: str, starts: list[dt.datetime], grain: str = "day") -> list:
    """Remove whole partitions from a table.

    No reader sees them from then on.  Returns those whose files stay because
    another process created the table.
    """
    if not starts:
        return []
    _set_removed(spark, path, _removed(spark, path) | set(starts))
    if _norm(path) not in _created_here:
        return list(starts)
    for s in starts:
        fs, p = _fs(spark, _partition_path(path, s, grain))
        fs.delete(p, True)
    _set_removed(spark, path, _removed(spark, path) - set(starts))
    return []


def upsert(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], time_col: str,
           sort_cols: list | None = None, grain: str = "day") -> None:
    """Insert new keys and replace all other columns of existing keys.

    Only the partitions holding the batch's rows are read and rewritten.
    Replaying the same batch leaves the table unchanged.
    """
    batch = with_partition(batch, time_col, grain)
    starts = _starts(batch, grain)
    if not starts and table_exists(spark, path):
        return
    if table_exists(spark, path):
        existing = read_table(spark, path).where(_in_partitions(starts, grain))
        merged = existing.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        _overwrite_partitions(_cut(merged), path, sort_cols, grain)
    else:
        create_table(batch, path, time_col, sort_cols, grain)


def replace_range(spark: SparkSession, path: str, rows: DataFrame, time_col: str, lo, hi,
                  sort_cols: list | None = None, grain: str = "day") -> list:
    """Replace every row with lo <= time_col < hi by ``rows`` in that range.

    Only partitions overlapping [lo, hi) are read and rewritten; rows
    outside the range in those partitions are kept as they are.
    """
    lo, hi = as_utc(lo), as_utc(hi)
    length = _LENGTH[grain]
    parts = [s for s in list_partitions(spark, path, grain) if s < hi and s + length > lo]
    in_range = (F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi))
    new = with_partition(rows.where(in_range), time_col, grain)
    if parts:
        kept = spark.read.parquet(path).where(_in_partitions(parts, grain) & ~in_range)
        merged = _cut(kept.unionByName(new))
    else:
        merged = _cut(new)
    written = set(_starts(merged, grain))
    if not table_exists(spark, path):
        create_table(merged, path, time_col, sort_cols, grain)
    elif written:
        _overwrite_partitions(merged, path, sort_cols, grain)
    leftover = drop_partitions(spark, path, [s for s in parts if s not in written], grain)
    leave_schema(merged, path, partition_columns(grain))
    return leftover


def apply_retention(spark: SparkSession, path: str, time_col: str, now, keep: dt.timedelta,
                    sort_cols: list | None = None, grain: str = "day") -> list:
    """Keep rows with time_col >= now - keep.

    Wholly expired partitions are removed without being read; the boundary
    partition (holding the cutoff) is rewritten without its expired rows.
    Rows are never altered.  Returns the partitions whose files stay.
    """
    cutoff = as_utc(now) - keep
    schema_rows = spark.read.parquet(path).limit(0)
    length = _LENGTH[grain]
    parts = list_partitions(spark, path, grain)
    expired = [s for s in parts if s + length <= cutoff]
    leftover = []
    boundary = _floor(cutoff, grain)
    if boundary in parts and cutoff != boundary:
        kept = spark.read.parquet(path).where(_in_partitions([boundary], grain) & (F.col(time_col) >= F.lit(cutoff)))
        kept = _cut(kept)
        if kept.isEmpty():
            leftover += drop_partitions(spark, path, [boundary], grain)
        else:
            _overwrite_partitions(kept, path, sort_cols, grain)
    leftover += drop_partitions(spark, path, expired, grain)
    leave_schema(schema_rows, path, partition_columns(grain))
    return leftover


def write_quarantine(rows: DataFrame, path: str, time_col: str | None = None) -> None:
    """Write rejected rows (with their reason) to a quarantine table.

    Partitioned by date and by run, which follows from the rows: writing the
    same rejects again replaces them, and other rejects are added.
    """
    out = with_partition(rows, time_col) if time_col else rows.withColumn(PARTITION, F.lit(None).cast("date"))
    out = out.withColumn("run", F.lit(rows_id(rows)))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION, "run").parquet(path))
    leave_schema(out, path, [PARTITION, "run"])

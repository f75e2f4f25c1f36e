"""Decoding of trade messages.

One JSON pass per message: ``from_json`` with a corrupt-record column keeps
partial results (a quoted or non-numeric price is NULL, the other fields
survive).  Only rows flagged corrupt are re-checked for being a complete JSON
object, so the extra parse touches the dirty fraction alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.timecols import ts_from_ms
from tickwise.schemas import TRADE_COLUMNS, TRADE_FIELDS

_CORRUPT = "_corrupt"
# Text fields are parsed as VARIANT, so a JSON number or object given for them
# is recognised (and gives NULL) instead of being turned into its text.
_TEXT_FIELDS = {n for n, t in TRADE_FIELDS if isinstance(t, T.StringType)}
_PARSE_SCHEMA = T.StructType(
    [T.StructField(n, T.VariantType() if n in _TEXT_FIELDS else t) for n, t in TRADE_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)


# JSON whitespace, which may follow a complete value.
JSON_WHITESPACE = " \t\n\r"


def ends_with(text: Column, closer: str) -> Column:
    """Whether ``text`` ends with ``closer`` once trailing JSON whitespace is
    removed.  The JSON reader accepts text after a complete value; a complete
    object or array always ends with its closing bracket."""
    return F.coalesce(F.rtrim(text, F.lit(JSON_WHITESPACE)).endswith(closer), F.lit(False))


def _field(name: str) -> Column:
    value = F.col(f"_t.{name}")
    if name in _TEXT_FIELDS:
        return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))
    return value
REQUIRED = ["symbol", "trade_id", "price", "quantity", "trade_time"]


def _parsed(text: Column) -> Column:
    return F.from_json(text, _PARSE_SCHEMA, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "false"})


def decode_trades(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode ``value`` into the eight trade fields, ``event_ts``, ``malformed`` and ``valid``.

    A field that is missing, JSON null or of another JSON type is NULL; a
    value that is NULL or not a complete JSON object gives all eight NULL.
    Columns named in ``keep`` (default topic, partition, offset) are carried.
    """
    keep = ["topic", "partition", "offset"] if keep is None else keep
    text = F.col("value").cast("string")
    staged = messages.select(*keep, text.alias("_text")).select(*keep, "_text", _parsed(F.col("_text")).alias("_t"))
    malformed = (
        F.col("_text").isNull()
        | F.col("_t").isNull()
        | ~ends_with(F.col("_text"), "}")
        | F.when(F.col(f"_t.{_CORRUPT}").isNotNull(), F.json_object_keys("_text").isNull()).otherwise(F.lit(False))
    )
    staged = staged.select(*keep, "_t", malformed.alias("malformed"))
    fields = [F.when(~F.col("malformed"), _field(n)).alias(n) for n in TRADE_COLUMNS]
    decoded = staged.select(*keep, *fields, "malformed")
    valid = F.lit(True)
    for name in REQUIRED:
        valid = valid & F.col(name).isNotNull()
    return decoded.withColumn("event_ts", event_time("trade_time")).withColumn("valid", valid)


def event_time(ms_col: str) -> Column:
    """trade_time as a UTC timestamp; NULL for values no timestamp can hold."""
    return ts_from_ms(ms_col)


def reject_reason() -> Column:
    """First broken rule of a decoded trade, NULL for a valid one."""
    return (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("symbol").isNull(), "null_symbol")
        .when(F.col("trade_id").isNull(), "null_trade_id")
        .when(F.col("price").isNull(), "null_price")
        .when(F.col("quantity").isNull(), "null_quantity")
        .when(F.col("trade_time").isNull(), "null_trade_time")
    )


def valid_trades(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded trades that satisfy the stored trade's NOT NULL rules."""
    return decode_trades(messages, keep).where("valid")


def repaired_trades(messages: DataFrame) -> DataFrame:
    """Invalid trade messages that the message itself makes valid, as valid trades.

    A missing symbol becomes the message key, and a price or quantity given as
    text becomes its number, if it is plain digits with at most one point between them.
    """
    identity = ["topic", "partition", "offset"]
    d = decode_trades(messages, keep=[*identity, "key", "value"]).where(~F.col("valid") & ~F.col("malformed"))

    def number(field: str) -> Column:
        text = F.get_json_object(F.col("value").cast("string"), f"$.{field}")
        return F.coalesce(F.col(field), F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))).alias(field)

    fixed = {"symbol": F.coalesce(F.col("symbol"), F.col("key").cast("string")).alias("symbol"), "price": number("price"), "quantity": number("quantity")}
    rows = d.select(*identity, *[fixed.get(c, F.col(c)) for c in TRADE_COLUMNS], "event_ts")
    return rows.dropna(subset=REQUIRED)


def encode_json(df: DataFrame, columns: list[str], key: str | None = "symbol") -> DataFrame:
    """Keyed message rows: key = UTF-8 of ``key``, value = UTF-8 JSON of ``columns``."""
    value = F.encode(F.to_json(F.struct(*columns)), "UTF-8")
    key_col = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), value.alias("value"))

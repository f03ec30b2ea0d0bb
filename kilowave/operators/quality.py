"""Parsing, validation, quarantine and deduplication of Bronze readings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kilowave import contract as C
from kilowave.functions.time import utc_date

LATE_ARRIVAL = "LATE_ARRIVAL"
JSON_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
MARK_FIELD = C.READING_COLUMNS[0]


def is_blank(body: Column) -> Column:
    """NULL, empty or only white space."""
    return body.isNull() | body.rlike(r"^\s*$")


def marked_items(body: Column, kind: str) -> tuple[Column, Column]:
    """The list items that a body gives, read as ``kind`` (``string`` or a struct
    with the contract's first field), and whether it is exactly one JSON value.

    Spark's JSON reader ignores text after a complete value.  The body is
    therefore read as the first of two list items, and the second one is a mark
    made from the whole body: a body that ends the list itself, or adds items to
    it, cannot hold its own mark.
    """
    own = F.xxhash64(body).cast("string")
    before, after = ('\n,"', '"]') if kind == "string" else ('\n,{"%s":"' % MARK_FIELD, '"}]')
    items = F.from_json(F.concat(F.lit("["), body, F.lit(before), own, F.lit(after)), f"array<{kind}>", JSON_OPTIONS)
    second = F.try_element_at(items, F.lit(2))
    mark = second if kind == "string" else second[MARK_FIELD].cast("string")
    return items, F.coalesce((F.size(items) == 2) & (mark == own), F.lit(False))


def raw_fields(body: Column, names: Iterable[str] = C.READING_COLUMNS) -> Column:
    """The named fields of a body that is one JSON object, each as the JSON value
    it holds, else NULL.  Of a repeated name the last value counts."""
    fields = ",".join(f"{name}:variant" for name in dict.fromkeys([MARK_FIELD, *names]))
    items, alone = marked_items(body, f"struct<{fields}>")
    return F.when(alone, items[0])


def typed_field(value: Column, kind: T.DataType) -> Column:
    """A JSON value as ``kind``; NULL if it is of another JSON type."""
    found = F.schema_of_variant(value)
    if isinstance(kind, T.StringType):
        return F.when(found == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(kind, T.TimestampType):
        return F.when(found == "STRING", F.try_variant_get(value, "$", "string").try_cast("timestamp"))
    if isinstance(kind, T.DoubleType):
        # Lists and objects give no number anyway.
        return F.when(~found.isin("STRING", "BOOLEAN"), F.try_variant_get(value, "$", "double"))
    name = {"int": "BIGINT", "boolean": "BOOLEAN"}.get(kind.simpleString())
    is_kind = found == name if name else found.isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_kind, F.try_variant_get(value, "$", kind.simpleString()))


def parse_readings(bronze: DataFrame, keep: Iterable[str] = C.BRONZE_COLUMNS) -> DataFrame:
    """Bronze rows with the 31 reading fields parsed from ``raw_value``.

    ``keep`` names the Bronze columns carried along for lineage.  Fields are read
    by exact name; unknown ones are ignored; a field that is absent, null or of
    the wrong JSON type is NULL; ISO-8601 offsets are applied and zone-less text is
    UTC; NaN stays NaN.  A body that is not one complete JSON object gives NULLs.
    """
    keep = [c for c in keep if c in bronze.columns]
    fields = F.struct(*[typed_field(F.col(f"_raw.{name}"), kind).alias(name) for name, kind in C.READING_FIELDS])
    # A generator's columns are computed once; Spark would move later filters
    # into a plain projection and parse the body again for each of them.
    return (bronze.select(*keep, raw_fields(F.col("raw_value")).alias("_raw"))
            .select(*keep, fields.alias("_fields")).select(*keep, F.inline(F.array("_fields"))))


def rule_checks() -> list[tuple[str, Column]]:
    """The nine rules as (code, condition); a NULL condition does not fire."""
    c = F.col
    boundary = c("interval_start_utc") + F.expr(f"INTERVAL {C.INTERVAL_MINUTES} MINUTES")
    return [
        ("INVALID_JSON_OR_SCHEMA", is_blank(c("raw_value"))),
        ("UNSUPPORTED_SCHEMA_VERSION", c("schema_version") != C.SCHEMA_VERSION),
        ("MISSING_REQUIRED_FIELD",
         F.greatest(*[c(f).isNull() for f in C.RULE_REQUIRED])),
        ("UNSUPPORTED_EVENT_TYPE", c("event_type") != C.EVENT_TYPE),
        ("INVALID_INTERVAL_MINUTES", c("interval_minutes") != C.INTERVAL_MINUTES),
        ("INVALID_CONSUMPTION_OR_DEMAND",
         (c("consumption_kwh") < 0) | (c("consumption_kwh") > C.MAX_INTERVAL_KWH)
         | (c("demand_kw") < 0)),
        ("INVALID_POWER_FACTOR", (c("power_factor") < -1) | (c("power_factor") > 1)),
        ("INVALID_INTERVAL_BOUNDARY", c("interval_end_utc") != boundary),
        ("INVALID_QUALITY_CODE", ~c("quality_code").isin(*C.QUALITY_CODES)),
    ]


def validation_reason() -> Column:
    """Every failing code in rule order joined by ``'; '``; empty when valid."""
    parts = [F.when(cond, F.lit(code)) for code, cond in rule_checks()]
    return F.concat_ws("; ", *parts)


def validate_readings(parsed: DataFrame) -> DataFrame:
    """Add ``validation_reason`` to parsed Bronze rows."""
    return parsed.withColumn("validation_reason", validation_reason())


def late_reason(hours: int = C.LATE_AFTER_HOURS) -> Column:
    """``LATE_ARRIVAL`` for an otherwise valid reading older than ``hours``.

    Age is ingest time minus interval start; exactly ``hours`` is on time.
    """
    limit = hours * 3600 * 1_000_000
    age = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("interval_start_utc"))
    return F.when((F.col("validation_reason") == "") & (age > limit), F.lit(LATE_ARRIVAL))


def apply_late_rule(checked: DataFrame, hours: int = C.LATE_AFTER_HOURS) -> DataFrame:
    """Turn valid-but-late readings into ``LATE_ARRIVAL`` rejections."""
    return checked.withColumn("validation_reason",
                              F.coalesce(late_reason(hours), F.col("validation_reason")))


def check_bronze(bronze: DataFrame, late_after_hours: int | None = None) -> DataFrame:
    """Parse and validate Bronze; optionally quarantine late readings too."""
    checked = validate_readings(parse_readings(bronze))
    if late_after_hours is not None:
        checked = apply_late_rule(checked, late_after_hours)
    return checked


def quarantine_rows(checked: DataFrame, now: Column | None = None) -> DataFrame:
    """Failing rows with their raw text, reasons and quarantine time."""
    now = F.current_timestamp() if now is None else now
    return (checked.where(F.col("validation_reason") != "")
            .select("stream_partition", "stream_offset", "stream_key", "raw_value",
                    "validation_reason", now.alias("quarantined_at")))


def delivery_order() -> list[Column]:
    """Newest delivery first: ingest time, offset, then partition number."""
    return [F.col("ingested_at").desc(), F.col("stream_offset").desc(),
            F.col("stream_partition").cast("bigint").desc()]


def to_silver_columns(valid: DataFrame) -> DataFrame:
    """Flatten valid rows into Silver's columns with date and actual flag."""
    return valid.select(
        *C.READING_COLUMNS, *C.SILVER_LINEAGE,
        utc_date(F.col("interval_start_utc")).alias("reading_date"),
        (F.col("quality_code") == "ACTUAL").alias("is_actual"),
    )


def dedupe_events(rows: DataFrame, key: str = "event_id", first: Iterable[Column] = ()) -> DataFrame:
    """One row per event: the newest delivery wins (see ``delivery_order``);
    copies of one delivery are ordered by ``first``.

    The top-1-per-key filter plans as a window group limit, so each task
    keeps one row per key before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(*delivery_order(), *first)
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def silver_readings(checked: DataFrame) -> DataFrame:
    """Clean Silver readings from checked Bronze rows."""
    valid = checked.where(F.col("validation_reason") == "")
    return to_silver_columns(dedupe_events(valid))


def superseded_readings(checked: DataFrame) -> DataFrame:
    """Valid rows that lost deduplication, with the winning copy's position.

    ``changed`` tells a correction (different body) from an identical resend.
    """
    valid = checked.where(F.col("validation_reason") == "")
    w = Window.partitionBy("event_id").orderBy(*delivery_order())

    def first(c: str) -> Column:
        return F.first(c).over(w)

    ranked = valid.select(
        "stream_partition", "stream_offset", "event_id", "raw_value",
        F.row_number().over(w).alias("_rank"),
        first("stream_partition").alias("winner_partition"),
        first("stream_offset").alias("winner_offset"),
        first("raw_value").alias("_winner_value"),
    )
    return (ranked.where("_rank > 1")
            .select("stream_partition", "stream_offset", "event_id",
                    "winner_partition", "winner_offset",
                    (~F.col("raw_value").eqNullSafe(F.col("_winner_value"))).alias("changed")))


def bronze_reconciliation(checked: DataFrame) -> DataFrame:
    """Per Bronze partition: rows quarantined, superseded and kept in Silver.

    Every checked Bronze row gets exactly one fate in a single pass: failing
    rows are quarantined, and valid rows are ranked per event so the newest
    delivery is the Silver row and the others are superseded.  Counting per
    partition is then a partial aggregate.
    """
    valid = F.col("validation_reason") == ""
    # Failing rows each get a window of their own (their position), so the
    # many rejected messages of a noisy meter never pile into one task.
    key = F.struct(valid.alias("v"), F.when(valid, F.col("event_id")).alias("e"),
                   F.when(~valid, F.col("stream_partition")).alias("p"),
                   F.when(~valid, F.col("stream_offset")).alias("o"))
    w = Window.partitionBy(key).orderBy(*delivery_order())
    rank = F.when(valid, F.row_number().over(w))
    fates = checked.select("stream_partition", valid.alias("_valid"), rank.alias("_rank"))
    out = fates.groupBy("stream_partition").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count(F.when(~F.col("_valid"), 1)).alias("quarantined"),
        F.count(F.when(F.col("_valid") & (F.col("_rank") > 1), 1)).alias("superseded"),
        F.count(F.when(F.col("_valid") & (F.col("_rank") == 1), 1)).alias("silver_rows"),
    )
    return out.withColumn(
        "balanced",
        F.col("bronze_rows") == F.col("quarantined") + F.col("superseded") + F.col("silver_rows"))


def json_kind(body: Column) -> Column:
    """Type of a body that is exactly one JSON value, else NULL.

    Surrounding white space is allowed, and NaN and Infinity count as numbers.
    """
    first = F.substring(F.regexp_replace(body, r"^\s+", ""), 1, 1)
    kind = (F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))
    return F.when(~is_blank(body) & marked_items(body, "string")[1], kind)


def decode_payload(bronze: DataFrame) -> DataFrame:
    """Classify each body as one JSON value of a type, or keep it as text."""
    kind = json_kind(F.col("raw_value"))
    return bronze.select("stream_partition", "stream_offset",
                         kind.isNotNull().alias("is_json"), kind.alias("json_type"),
                         "raw_value")

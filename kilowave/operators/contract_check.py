"""Strict check of raw bodies against the full reading contract.

The nine pipeline rules are deliberately lenient.  This check follows the
contract's JSON schema: required fields, JSON types (null is never a declared
type), constants, enumerations, numeric bounds and date-time text.  Bodies are
parsed once into per-field variants so the JSON type of every value is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilowave import contract as C
from kilowave.operators.quality import raw_fields

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
_INTEGER_FIELDS = ("interval_minutes", "outage_minutes")
_CONSTANTS = dict(C.CONTRACT_CONSTANTS, interval_minutes=C.INTERVAL_MINUTES)


def _field_columns(name: str, v: Column) -> list[Column]:
    """Per-field facts computed once: JSON kind, text value, numeric value."""
    return [F.schema_of_variant(v).alias(f"{name}__k"),
            F.try_variant_get(v, "$", "string").alias(f"{name}__s"),
            F.try_variant_get(v, "$", "double").alias(f"{name}__d"),
            v.isNotNull().alias(f"{name}__p")]


def _field_violation(name: str, dtype: T.DataType) -> Column:
    """True when field ``name`` breaks the contract, from its facts."""
    kind, text, number = F.col(f"{name}__k"), F.col(f"{name}__s"), F.col(f"{name}__d")
    given = F.col(f"{name}__p")
    present = given & (kind != "VOID")
    is_null = given & (kind == "VOID")

    if isinstance(dtype, T.StringType) or isinstance(dtype, T.TimestampType):
        type_ok = kind == "STRING"
    elif isinstance(dtype, (T.DoubleType, T.IntegerType)):
        type_ok = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
        if name in _INTEGER_FIELDS:
            type_ok = type_ok & ~F.isnan(number) & (number == F.floor(number))
    elif isinstance(dtype, T.BooleanType):
        type_ok = kind == "BOOLEAN"
    else:
        items = F.from_json(text, "array<string>")
        type_ok = (kind.isin("ARRAY<STRING>", "ARRAY<VOID>")
                   & F.forall(items, lambda x: x.isNotNull()))

    value_bad = F.lit(False)
    if isinstance(dtype, T.TimestampType):
        parsed = text.try_cast("timestamp")
        value_bad = parsed.isNull() | ~text.rlike(_ISO_DATE_TIME)
    if name in _CONSTANTS:
        const = _CONSTANTS[name]
        value_bad = (number != const) if isinstance(const, int) else (text != const)
    if name in C.CONTRACT_ENUMS:
        value_bad = ~text.isin(*C.CONTRACT_ENUMS[name])
    if isinstance(dtype, (T.DoubleType, T.IntegerType)):
        low, high = C.CONTRACT_BOUNDS.get(name, (None, None))
        value_bad = value_bad | F.isnan(number)
        if low is not None:
            value_bad = value_bad | (number < low)
        if high is not None:
            value_bad = value_bad | (number > high)

    bad = is_null | (present & (~type_ok | F.coalesce(value_bad, F.lit(True))))
    if name in C.CONTRACT_REQUIRED:
        bad = bad | ~present
    return F.coalesce(bad, F.lit(True))


def validate_contract(bronze: DataFrame) -> DataFrame:
    """Per Bronze row: sorted names of the fields that break the contract
    (``$body`` alone when the body is not a JSON object) and whether there
    are none.

    The body is parsed once into per-field variants; each field's JSON kind
    and values are then projected once, so the checks reuse them instead of
    re-deriving them per rule.
    """
    parsed = bronze.select("stream_partition", "stream_offset", raw_fields(F.col("raw_value")).alias("_v"))
    facts = parsed.select("stream_partition", "stream_offset", F.col("_v").isNotNull().alias("_object"),
                          *[c for n in C.READING_COLUMNS
                            for c in _field_columns(n, F.col(f"_v.{n}"))])
    names = [F.when(_field_violation(n, t), F.lit(n)) for n, t in C.READING_FIELDS]
    per_field = F.array_sort(F.array_compact(F.array(*names)))
    violations = F.when(F.col("_object"), per_field).otherwise(F.array(F.lit("$body")))
    return (facts.select("stream_partition", "stream_offset", violations.alias("violations"))
            .select("stream_partition", "stream_offset",
                    (F.size("violations") == 0).alias("is_valid"), "violations"))

"""Deterministic event ids: RFC 4122 version-5 UUIDs built from Spark's sha1."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowave.functions.time import iso_utc_text


def uuid5_expr(namespace: str, name: Column) -> Column:
    """Name-based SHA-1 UUID of ``name`` (text, UTF-8) in ``namespace``.

    Hash the namespace bytes followed by the name bytes, keep the first 16
    bytes, then set the version nibble to 5 and the variant bits to 10.
    """
    ns_hex = uuid.UUID(namespace).hex
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(name, "UTF-8")))
    variant = F.lower(F.hex(
        F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-"),
        F.lit("5"), F.substring(digest, 14, 3), F.lit("-"),
        variant, F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12),
    )


def stable_event_id(meter_id, interval_start, namespace: str) -> Column:
    """Event id of a meter's reading for one interval.

    The name is ``meter_id|<start as yyyy-MM-ddTHH:mm:ss+00:00>``, so a resent
    reading keeps its id.  NULL meter or start gives NULL.
    """
    meter = F.col(meter_id) if isinstance(meter_id, str) else meter_id
    start = F.col(interval_start) if isinstance(interval_start, str) else interval_start
    name = F.concat(meter, F.lit("|"), iso_utc_text(start))
    return F.when(meter.isNotNull() & start.isNotNull(), uuid5_expr(namespace, name))

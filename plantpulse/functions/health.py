"""Decoding and checking JSON health-check records.

A health check is a JSON object with eight fields. A record is valid when its
value is exactly one JSON object (white space around it allowed) in which all
eight fields are present and non-null, the six text fields hold strings or
numbers, ``temperature`` holds a number, and ``lastStartedAt`` holds a wire
timestamp of the exact form (see :mod:`plantpulse.functions.times`). Extra
fields are ignored and no vocabulary is checked.

The value is parsed once with ``from_json`` into one VARIANT for each field; the
JSON type of each field is then read from its variant, which tells strings,
numbers, booleans, objects and nulls apart without a Python UDF. Of a repeated
field name the last value counts. The work is split into
five projections (parse, fields, types, verdict, typed fields) applied one after another by
:func:`plantpulse.operators.health.checked_records`; each stage refers to the
previous one's columns, so every expensive step runs once per record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantpulse.functions.times import WIRE_FORMAT, format_wire_timestamp, parse_wire_timestamp

#: The eight fields of a health check, in record order.
HEALTH_FIELDS = ("event", "factory", "serial", "type", "status",
                 "lastStartedAt", "temperature", "ipAddress")

#: Fields decoded as text; a JSON number there becomes its decimal text.
TEXT_FIELDS = ("event", "factory", "serial", "type", "status", "ipAddress")

#: Reasons a record is rejected, in the order they are tested.
REJECT_REASONS = ("empty", "not_object", "missing", "bad_type", "bad_time")

#: Typed health-check schema as Spark DDL.
HEALTH_DDL = ("event STRING, factory STRING, serial STRING, type STRING, status STRING, "
              "lastStartedAt TIMESTAMP, temperature FLOAT, ipAddress STRING")

_BLANK = r"^[ \t\r\n]*\z"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_number(json_type: Column) -> Column:
    return json_type.isin(*_NUMERIC_TYPES) | json_type.startswith("DECIMAL")


#: The eight fields as VARIANTs (names match case-sensitively).
FIELDS_STRUCT = "struct<" + ",".join(f"{f}:variant" for f in HEALTH_FIELDS) + ">"

#: Only what the JSON standard allows.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: What stands before the next number of a JSON text (whole strings are stepped over), and that number.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'


def parse_wrapped(value: Column | str) -> Column:
    """Parse a value wrapped in ``[`` and ``]`` into an array of :data:`FIELDS_STRUCT`.

    Spark's JSON readers stop after the first complete value and ignore what
    follows; inside the wrapper any trailing text becomes a parse error, and
    a value holding several comma-separated values gives more than one
    element. The one trailing text the wrapper cannot see starts with ``]``
    (it closes the wrapper early); :func:`closed_value` catches that case.
    Compute both once, in their own projection; :func:`object_fields`,
    :func:`field_types` and :func:`verdict` then work on the results in
    projections of their own, so that no stage is recomputed per use.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(F.concat(F.lit("["), v, F.lit("]")), f"array<{FIELDS_STRUCT}>", _STRICT)


def closed_value(value: Column | str) -> Column:
    """False when text follows the first JSON value and starts with ``]``.

    Wrapped as ``[<value>,0]``, a value followed by ``]...`` closes the array
    after one element instead of two. Values without any ``]`` cannot have
    such a tail, so only the few that contain one are counted again, with
    the light ``json_array_length`` instead of a full parse.
    """
    v = F.col(value) if isinstance(value, str) else value
    count = F.json_array_length(F.concat(F.lit("["), v, F.lit(",0]")))
    return F.when(v.contains("]"), F.coalesce(count == 2, F.lit(False))).otherwise(F.lit(True))


def object_fields(wrapped: Column | str, closed: Column | str = "_closed") -> list[Column]:
    """Stage 2: ``_doc`` (the fields, null unless the value is one JSON
    object) from :func:`parse_wrapped` and :func:`closed_value` output."""
    w = F.col(wrapped) if isinstance(wrapped, str) else wrapped
    c = F.col(closed) if isinstance(closed, str) else closed
    return [F.when((F.size(w) == 1) & c, F.get(w, F.lit(0))).alias("_doc")]


def field_types(doc: str = "_doc") -> list[Column]:
    """Stage 3: JSON type of each field (``_t_<field>``), the ``lastStartedAt``
    text when it is a JSON string (``text``) and the candidate typed values
    (``_v_<field>``)."""
    cols = [F.schema_of_variant(F.col(f"{doc}.{f}")).alias(f"_t_{f}") for f in HEALTH_FIELDS]
    is_text = F.schema_of_variant(F.col(f"{doc}.lastStartedAt")) == F.lit("STRING")
    text = F.when(is_text, F.variant_get(F.col(f"{doc}.lastStartedAt"), "$", "string"))
    cols.append(text.alias("text"))
    cols.append(parse_wire_timestamp(text).alias("_v_lastStartedAt"))
    cols.append(F.try_variant_get(F.col(f"{doc}.temperature"), "$", "float").alias("_v_temperature"))
    for f in TEXT_FIELDS:
        cols.append(F.try_variant_get(F.col(f"{doc}.{f}"), "$", "string").alias(f"_v_{f}"))
    cols.append(F.col(doc).isNotNull().alias("_object"))
    return cols


def verdict(value: str = "value") -> list[Column]:
    """Stage 4: ``reason``, null when valid, else the first failed check of
    :data:`REJECT_REASONS`; and ``_exact``, the text fields with numbers as
    they are written, null when no text field holds a number.

    JSON readers give numbers back in a form of their own (``1.50`` as
    ``1.5``), so the few values concerned are read again with all numbers in
    quotes.
    """
    v = F.col(value)
    t = {f: F.col(f"_t_{f}") for f in HEALTH_FIELDS}

    def all_of(conds):
        out = conds[0]
        for c in conds[1:]:
            out = out & c
        return out

    present = all_of([t[f].isNotNull() & (t[f] != F.lit("VOID")) for f in HEALTH_FIELDS])
    typed = all_of([_is_number(t["temperature"])] + [
        (t[f] == F.lit("STRING")) | _is_number(t[f]) for f in TEXT_FIELDS])
    reason = (F.when(v.isNull() | v.rlike(_BLANK), F.lit("empty"))
              .when(~F.col("_object"), F.lit("not_object"))
              .when(~present, F.lit("missing"))
              .when(~typed, F.lit("bad_type"))
              .when(F.col("_v_lastStartedAt").isNull(), F.lit("bad_time")))
    numbers = _is_number(t[TEXT_FIELDS[0]])
    for f in TEXT_FIELDS[1:]:
        numbers = numbers | _is_number(t[f])
    quoted = F.regexp_replace(v, _NEXT_NUMBER, '$1"$2"')
    texts = F.from_json(quoted, ", ".join(f"{f} STRING" for f in TEXT_FIELDS), _STRICT)
    return [reason.alias("reason"), F.when(numbers, texts).alias("_exact")]


def valid_fields() -> list[Column]:
    """Stage 5: the eight typed fields, filled only when ``reason`` is null."""
    valid = F.col("reason").isNull()
    return [F.when(valid, F.coalesce(f"_exact.{f}", f"_v_{f}") if f in TEXT_FIELDS else F.col(f"_v_{f}")).alias(f)
            for f in HEALTH_FIELDS]


def encode_health(cols: dict[str, Column] | None = None, zone: str = "UTC") -> Column:
    """JSON text of a typed health check, or null when any field is null.

    Strings are written verbatim, ``temperature`` as a JSON number and
    ``lastStartedAt`` in the wire format in ``zone``.
    """
    c = {f: F.col(f) for f in HEALTH_FIELDS}
    c.update(cols or {})
    complete = c[HEALTH_FIELDS[0]].isNotNull()
    for f in HEALTH_FIELDS[1:]:
        complete = complete & c[f].isNotNull()
    parts = [c[f].alias(f) for f in HEALTH_FIELDS if f != "lastStartedAt"]
    body = F.struct(*parts[:5], format_wire_timestamp(c["lastStartedAt"], zone).alias("lastStartedAt"),
                    *parts[5:])
    return F.when(complete, F.to_json(body))


__all__ = ["HEALTH_FIELDS", "TEXT_FIELDS", "REJECT_REASONS", "HEALTH_DDL", "WIRE_FORMAT",
           "FIELDS_STRUCT", "parse_wrapped", "closed_value", "object_fields", "field_types", "verdict", "valid_fields",
           "encode_health"]

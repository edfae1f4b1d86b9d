"""Small hand-made input tables with the declared extract schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from erp_marts.schemas import SCHEMAS
from erp_marts.sources.tables import Tables


def _coerce(value, dtype):
    name = dtype.typeName()
    if value is None:
        return None
    if name == "decimal" and not isinstance(value, Decimal):
        return Decimal(str(value))
    if name == "timestamp_ntz" and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if name == "timestamp_ntz" and isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if name == "array" and dtype.elementType.typeName() == "struct":
        return [tuple(_coerce(e[f.name], f.dataType) for f in dtype.elementType.fields) for e in value]
    return value


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows of table ``name``; columns left out are NULL."""
    schema = SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    if unknown:
        raise KeyError(f"{name} has no columns {sorted(unknown)}")
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A :class:`Tables` over hand-made rows; every other table is empty."""
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return Tables.from_frames(spark, **frames)


#: Code lists used by most hand-made cases (made up for the tests).
LOOKUPS = [
    {"kind": "object_type", "code": c, "name": n}
    for c, n in (("13", "Invoice"), ("14", "Credit"), ("16", "Return"), ("17", "Order"), ("112", "Draft"))
] + [
    {"kind": "warehouse", "code": "WH01", "name": "Main"},
    {"kind": "brand", "code": "-1", "name": "No brand"},
    {"kind": "brand", "code": "3", "name": "Brand three"},
    {"kind": "cost_type", "code": "FR", "name": "Freight"},
]

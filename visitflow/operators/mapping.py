"""Index mappings: declared field types, applied to a table.

A mapping is JSON of the form ``{type_name: {"properties": {field: {"type": t}}}}``.
Declared fields present in a table take the declared type; others pass
through. A field declared ``string`` that holds a list stays a list of text.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Mapping types and the Spark type each becomes.
MAPPING_TYPES = {
    "string": T.StringType(),
    "integer": T.IntegerType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}


@dataclass(frozen=True)
class IndexMapping:
    type_name: str
    fields: dict[str, dict]


def parse_mapping(text: str) -> IndexMapping:
    """Parse mapping JSON; its first key names the document type."""
    doc = json.loads(text)
    type_name = next(iter(doc))
    return IndexMapping(type_name, dict(doc[type_name].get("properties", {})))


def load_mapping(spark: SparkSession, mappings: DataFrame, type_name: str) -> IndexMapping:
    """Fetch one mapping (a few hundred bytes of settings) from a mappings table."""
    rows = mappings.where(F.col("type_name") == type_name).select("mapping").limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"mapping {type_name!r} not found exactly once")
    return parse_mapping(rows[0]["mapping"])


def _convert(col: Column, source: T.DataType, spec: dict) -> Column:
    kind = spec.get("type", "string")
    target = MAPPING_TYPES.get(kind)
    if target is None:
        raise ValueError(f"unsupported mapping type {kind!r}")
    if isinstance(source, T.ArrayType):
        return F.transform(col, lambda e: _convert(e, source.elementType, spec))
    if isinstance(target, T.DateType) and isinstance(source, T.StringType):
        fmt = spec.get("format")
        return F.try_to_date(col, fmt) if fmt else F.try_to_date(col)
    if isinstance(source, T.StringType) and not isinstance(target, T.StringType):
        return col.try_cast(target)
    return col.cast(target)


def conform_to_mapping(df: DataFrame, mapping: IndexMapping) -> DataFrame:
    """Cast the declared fields present in ``df``; leave the others unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    changes = {
        name: _convert(F.col(name), types[name], spec)
        for name, spec in mapping.fields.items()
        if name in types
    }
    return df.withColumns(changes) if changes else df

"""Tagged-value JSON documents, encoded and decoded by schema.

A document is ``{"fields": {name: tagged}}`` where each value names its type:
``booleanValue``, ``integerValue`` (a string), ``doubleValue``, ``stringValue``,
``timestampValue`` (UTC, whole seconds, literal 'Z'), ``mapValue`` (nested
``fields``), ``arrayValue`` (``values``) or ``nullValue``.  Dates travel as
'yyyy-MM-dd' strings.

Both directions are built from the Spark schema on the driver into one
column expression, so encoding and decoding run inside generated code.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_JSON = '{"nullValue":null}'
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _utc(ts: Column) -> Column:
    return F.to_utc_timestamp(ts, F.current_timezone())


def _tag(name: str, value: Column) -> Column:
    return F.to_json(F.struct(value.alias(name)))


def encode(c: Column, dtype: T.DataType) -> Column:
    """JSON text of one tagged value."""
    if isinstance(dtype, T.BooleanType):
        enc = _tag("booleanValue", c)
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        enc = _tag("integerValue", c.cast("string"))
    elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        enc = _tag("doubleValue", c)
    elif isinstance(dtype, T.StringType):
        enc = _tag("stringValue", c)
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        ts = _utc(c) if isinstance(dtype, T.TimestampType) else c
        enc = _tag("timestampValue", F.date_format(ts, TS_FORMAT))
    elif isinstance(dtype, T.DateType):
        enc = _tag("stringValue", F.date_format(c, "yyyy-MM-dd"))
    elif isinstance(dtype, T.StructType):
        enc = F.concat(F.lit('{"mapValue":'), fields_json(c, dtype), F.lit("}"))
    elif isinstance(dtype, T.ArrayType):
        items = F.transform(c, lambda x: encode(x, dtype.elementType))
        enc = F.concat(F.lit('{"arrayValue":{"values":['), F.array_join(items, ","), F.lit("]}}"))
    else:
        enc = _tag("stringValue", c.cast("string"))
    return F.when(c.isNull(), F.lit(NULL_JSON)).otherwise(enc)


def fields_json(c: Column, schema: T.StructType) -> Column:
    """``{"fields": {...}}`` of a struct, every field tagged (nulls as nullValue)."""
    parts = []
    for i, f in enumerate(schema.fields):
        prefix = ("," if i else "") + json.dumps(f.name) + ":"
        parts += [F.lit(prefix), encode(c[f.name], f.dataType)]
    return F.concat(F.lit('{"fields":{'), *parts, F.lit("}}"))


def encode_row(schema: T.StructType, columns: list[str]) -> Column:
    """Document JSON of the given top-level columns of a row."""
    fields = T.StructType([schema[c] for c in columns])
    return fields_json(F.struct(*[F.col(c) for c in columns]), fields)


def tagged_schema(dtype: T.DataType) -> T.DataType:
    """The JSON shape a tagged value of ``dtype`` is read with."""
    fields = [T.StructField("nullValue", T.StringType())]
    if isinstance(dtype, T.BooleanType):
        fields.append(T.StructField("booleanValue", T.BooleanType()))
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        fields.append(T.StructField("integerValue", T.StringType()))
    elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        fields.append(T.StructField("doubleValue", dtype))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        fields.append(T.StructField("timestampValue", T.StringType()))
    elif isinstance(dtype, T.StructType):
        fields.append(T.StructField("mapValue", document_schema(dtype)))
    elif isinstance(dtype, T.ArrayType):
        fields.append(T.StructField("arrayValue", T.StructType([
            T.StructField("values", T.ArrayType(tagged_schema(dtype.elementType)))])))
    else:
        fields.append(T.StructField("stringValue", T.StringType()))
    return T.StructType(fields)


def document_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("fields", T.StructType(
        [T.StructField(f.name, tagged_schema(f.dataType)) for f in schema.fields]))])


def decode(c: Column, dtype: T.DataType) -> Column:
    """Typed value of a parsed tagged value."""
    if isinstance(dtype, T.BooleanType):
        return c["booleanValue"]
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c["integerValue"].cast(dtype)
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return c["doubleValue"]
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(c["timestampValue"], "yyyy-MM-dd'T'HH:mm:ssXXX")
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(c["timestampValue"], F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    if isinstance(dtype, T.DateType):
        return F.to_date(c["stringValue"], "yyyy-MM-dd")
    if isinstance(dtype, T.StructType):
        inner = c["mapValue"]["fields"]
        return F.when(c["mapValue"].isNotNull(), F.struct(
            *[decode(inner[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c["arrayValue"]["values"], lambda x: decode(x, dtype.elementType))
    return c["stringValue"]


def decode_document(doc: Column, schema: T.StructType) -> Column:
    """Struct of typed fields from document JSON text."""
    parsed = F.from_json(doc, document_schema(schema))
    return F.struct(*[decode(parsed["fields"][f.name], f.dataType).alias(f.name) for f in schema.fields])

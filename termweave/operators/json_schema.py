"""Full-scan schema inference and parsing for JSON Lines.

Spark's built-in inference fails on field names that are duplicated or differ only in case, and drops empty
names and objects. Here each task emits the types it observes at each path, and an aggregation merges them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    inline,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

MAX_INTEGER_DIGITS = 38
# Path segment for any array element. Segments for field names are prefixed with a dot.
_ARRAY_ELEMENT = "[]"
_VALUE_SEPARATOR = re.compile(r"[ \t\r\n,:]*")
_LEAF_TYPE = "struct<path: string, type: string, text: string, number: double>"
_TYPE_NAMES = {
    LongType: "integer",
    DecimalType: "integer",
    DoubleType: "double",
    BooleanType: "boolean",
}


def _split_container(container: str) -> Iterator[str]:
    """Yield the raw text of a valid JSON array's elements, or of an object's alternating keys and values."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    pos = 1
    while (pos := _VALUE_SEPARATOR.match(container, pos).end()) < len(container) - 1:
        yield container[pos : (pos := decoder.raw_decode(container, pos)[1])]


def _decode_string(raw_json: str) -> str:
    """Decode a JSON string literal, replacing unpaired surrogates with a question mark."""
    return json.loads(raw_json).encode(errors="replace").decode()


def _parse_members(raw_json: str) -> dict[str, str]:
    parts = _split_container(raw_json)
    return {_decode_string(name): value for name, value in zip(parts, parts)}


def _iter_path_types(
    raw_json: str, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], str]]:
    json_type = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }.get(raw_json[0])
    if not json_type:
        digits = raw_json.lstrip("-")
        is_integer = digits.isdigit() and len(digits) <= MAX_INTEGER_DIGITS
        json_type = (
            "double"
            if not is_integer
            else "long" if abs(int(raw_json)) < 2**63 else "decimal"
        )
    yield path, json_type
    if json_type == "object":
        for name, value in _parse_members(raw_json).items():
            yield from _iter_path_types(value, (*path, f".{name}"))
    elif json_type == "array":
        for element in _split_container(raw_json):
            yield from _iter_path_types(element, (*path, _ARRAY_ELEMENT))


def _infer_struct_type(
    child_types: dict[str, DataType], used_names: Iterable[str] = ()
) -> StructType:
    """Build a struct, appending underscores to empty or colliding names, which must be unique ignoring case."""
    struct = StructType()
    used_names = {"", *used_names}
    for segment in sorted(child_types):
        name = segment[1:]
        while name.upper().lower() in used_names:
            name += "_"
        used_names.add(name.upper().lower())
        struct.add(name, child_types[segment], metadata={"json_name": segment[1:]})
    return struct


def _infer_data_type(
    json_types: set[str], child_types: dict[str, DataType]
) -> DataType:
    if json_types == {"object"}:
        # Parquet does not support empty structs.
        return (
            _infer_struct_type(child_types)
            if child_types
            else MapType(StringType(), StringType())
        )
    if json_types == {"array"}:
        return ArrayType(child_types.get(_ARRAY_ELEMENT, StringType()))
    if json_types and json_types <= {"long", "decimal", "double"}:
        integer_type = (
            DecimalType(MAX_INTEGER_DIGITS) if "decimal" in json_types else LongType()
        )
        return DoubleType() if "double" in json_types else integer_type
    return BooleanType() if json_types == {"boolean"} else StringType()


def infer_schema(
    lines: DataFrame, reserved: Iterable[str] = (), max_fields: int = 10_000
) -> StructType:
    """Infer a schema from all ``raw_line`` values (valid JSON objects), avoiding ``reserved`` column names.

    Ignoring nulls, fields containing only objects become structs and those containing only arrays become
    arrays. Integers of up to 38 digits stay exact, other numbers become doubles, and mixed types fall back
    to string. Duplicate keys use their last value. Raises ``ValueError`` if there are more than
    ``max_fields`` fields, which can happen when keys contain data.
    """

    def extract_path_types(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, json_types = zip(
                *{
                    pair
                    for line in batch["raw_line"].to_pylist()
                    for pair in _iter_path_types(line.strip())
                }
            )
            yield pa.record_batch(
                {"path": pa.array(paths, pa.list_(pa.string())), "kind": json_types}
            )

    path_types = (
        lines.select("raw_line")
        .mapInArrow(extract_path_types, "path array<string>, kind string")
        .where(size("path") > 0)
    )
    fields = (
        path_types.groupBy("path")
        .agg(collect_set("kind"))
        .limit(max_fields + 1)
        .collect()
    )
    if len(fields) > max_fields:
        raise ValueError(f"the documents have more than {max_fields} different fields")
    child_types: dict[tuple[str, ...], dict[str, DataType]] = {(): {}}
    for path, json_types in sorted(fields, key=lambda field: -len(field.path)):
        child_types.setdefault(tuple(path[:-1]), {})[path[-1]] = _infer_data_type(
            set(json_types) - {"null"}, child_types.get(tuple(path), {})
        )
    return _infer_struct_type(child_types[()], reserved)


def _parse_value(raw_json: str, data_type: DataType) -> object:
    if raw_json == "null":
        return None
    match data_type:
        case StructType():
            members = _parse_members(raw_json)
            values = (
                members.get(field.metadata["json_name"], "null") for field in data_type
            )
            return tuple(
                _parse_value(value, field.dataType)
                for value, field in zip(values, data_type)
            )
        case ArrayType():
            return [
                _parse_value(element, data_type.elementType)
                for element in _split_container(raw_json)
            ]
        case StringType():
            return _decode_string(raw_json) if raw_json[0] == '"' else raw_json
        case DoubleType():
            return float(raw_json)
        case DecimalType():
            return Decimal(raw_json)
    return json.loads(raw_json)


def parse_rows(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``raw_line`` with the parsed ``schema`` columns. Non-string values in string fields stay as raw JSON."""
    # The original JSON field names are stored as metadata, which does not survive the Arrow conversion.
    plain_schema = StructType.fromDDL(schema.toDDL()) if schema.fields else schema
    arrow_type = to_arrow_type(plain_schema)

    def parse_batch(raw_lines: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_value(line.strip(), schema) for line in raw_lines.to_pylist()],
            arrow_type,
        )

    passthrough = lines.drop("raw_line")
    if not schema.fields:
        return passthrough
    fields = (
        col("record")[field.name].alias(field.name, metadata=field.metadata)
        for field in schema
    )
    record = arrow_udf(parse_batch, plain_schema)("raw_line").cast(schema)
    return lines.withColumn("record", record).select(*passthrough.columns, *fields)


def _collect_leaves(value: Column, data_type: DataType, path: Column) -> Column:
    empty_array = array().cast(f"array<{_LEAF_TYPE}>")
    match data_type:
        case StructType():
            segments = (
                (
                    field,
                    field.metadata["json_name"].replace("~", "~0").replace("/", "~1"),
                )
                for field in data_type
            )
            paths = (
                (field, concat(path, lit(f"/{segment}"))) for field, segment in segments
            )
            child_leaves = (
                _collect_leaves(value[field.name], field.dataType, child_path)
                for field, child_path in paths
            )
            return concat(empty_array, *child_leaves)
        case ArrayType(elementType=element_type):
            child_leaves = transform(
                value,
                lambda element, i: _collect_leaves(
                    element, element_type, concat_ws("/", path, i)
                ),
            )
            return coalesce(flatten(child_leaves), empty_array)
        case MapType():
            return empty_array
    is_double = isinstance(data_type, DoubleType)
    text, number = (lit(None), value) if is_double else (value, lit(None))
    type_name = lit(_TYPE_NAMES.get(type(data_type), "string"))
    leaf = F.struct(path, type_name, text, number).cast(_LEAF_TYPE)
    return when(value.isNotNull(), array(leaf)).otherwise(empty_array)


def explode_leaf_values(df: DataFrame) -> DataFrame:
    """Explode :func:`parse_rows` output to one row per non-null scalar, with its JSON Pointer as ``field_path``."""
    inferred_schema = StructType(
        [field for field in df.schema if "json_name" in field.metadata]
    )
    passthrough_cols = [
        name for name in df.columns if name not in inferred_schema.names
    ]
    leaves = inline(_collect_leaves(col("row"), inferred_schema, lit("")))
    exploded = df.select(*passthrough_cols, F.struct("*").alias("row")).select(
        *passthrough_cols, leaves
    )
    return exploded.toDF(
        *passthrough_cols, "field_path", "column_type", "text_value", "double_value"
    )

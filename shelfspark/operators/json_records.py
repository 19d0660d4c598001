"""Fault-tolerant JSON Lines parsing. A malformed line cannot fail the job or affect other lines."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    bool_or,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    get,
    inline,
    json_object_keys,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from shelfspark.errors import InputError
from shelfspark.schemas import TEXT

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_OF_LINE_MARKER = "<end of the delivered line>"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_OR_NUMBER = rf'(?s)"({_STRING_BODY})"?|(?<![\d.])({_NUMBER})(?=\s*+[,}}\]])'
_TAGGED_STRING_OR_NUMBER = rf'(?s)("):({_STRING_BODY}")|"([^"]*):"'
# Maps the first character of a tagged value to its JSON type.
_JSON_TYPE_BY_PREFIX = {
    ":": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse non-blank lines into the fields of ``schema``, flagging valid JSON objects with ``is_object``.

    Missing fields are null and unknown fields are ignored. Non-string values in string fields are read as
    their JSON text; non-array values in array fields become null.
    """
    record = _parse_single_object([f":{name}" for name in schema.names])
    # The generator blocks predicate pushdown, which would re-parse the line for each downstream filter.
    records = lines.filter(col("line").rlike(r"\S")).select(
        "line_id", "file_name", "line", explode_outer(record).alias("record")
    )
    return records.select(
        "line_id",
        "file_name",
        "line",
        col("record").isNotNull().alias("is_object"),
        *(_decode_tagged_field(field) for field in schema),
    )


def _tag_scalars(line_column: str) -> Column:
    """Tag JSON scalars by type, rewriting strings like ``"a"`` to ``":a"`` and numbers like ``1e3`` to ``"1e3:"``.

    When parsing values as strings, Spark can't distinguish an array from a string with the same text, and it
    reformats numbers. The tags preserve both the type and the original number format.
    """
    return regexp_replace(line_column, _STRING_OR_NUMBER, '"$2:$1"')


def _decode_tagged_field(field: StructField) -> Column:
    tagged = col("record")[f":{field.name}"]
    untagged_json = regexp_replace(tagged, _TAGGED_STRING_OR_NUMBER, "$1$2$3")
    if isinstance(field.dataType, ArrayType):
        return when(
            tagged.startswith("["), from_json(untagged_json, field.dataType)
        ).alias(field.name)
    string = substr(tagged, lit(2))
    number = substring_index(tagged, ":", 1)
    return (
        when(tagged.startswith(":"), string)
        .when(tagged.endswith(":"), number)
        .otherwise(untagged_json)
        .alias(field.name)
    )


def require_fields(lines: DataFrame, fields: Sequence[str], delivery_name: str) -> None:
    """Raise ``InputError`` if any of ``fields`` is missing from every JSON object, e.g. after an upstream rename."""
    object_keys = lines.select(json_object_keys("line").alias("fields")).dropna()
    presence_checks = {name: array_contains("fields", name) for name in fields}
    # For a valid delivery, this check short-circuits within the first few lines.
    if not object_keys.filter(array_min(array(*presence_checks.values()))).isEmpty():
        return
    field_presence = object_keys.agg(
        *(
            bool_or(is_present).alias(name)
            for name, is_present in presence_checks.items()
        )
    ).first()
    missing_fields = [name for name in fields if field_presence[name] is False]
    if missing_fields:
        raise InputError(
            f"No line of {delivery_name} has the field {', '.join(missing_fields)}."
        )


def count_json_field_types(
    lines: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Count JSON objects per top-level field and type. Absent ``required_fields`` are reported as 'missing'."""
    objects = lines.select(explode(_parse_single_object()).alias("object")).dropna()
    # Most lines in a delivery share a schema, so count by schema before exploding into fields.
    schema_counts = objects.groupBy(
        map_keys("object").alias("fields"),
        transform(map_values("object"), _infer_json_type).alias("types"),
    ).count()
    schema_counts = schema_counts.withColumn(
        "fields", transform("fields", lambda name: substr(name, lit(2)))
    )
    field_names = col("fields")

    def make_entry(field: Column, json_type: Column) -> Column:
        return struct(field.alias("field"), json_type.alias("json_type"))

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(field_names, index + 2, size(field_names)), entry.field
        )

    present_entries = F.filter(
        zip_with(field_names, "types", make_entry), is_last_occurrence
    )
    missing_entries = transform(
        array_except(lit(list(required_fields)), field_names),
        lambda name: make_entry(name, lit("missing")),
    )
    return (
        schema_counts.select(inline(concat(present_entries, missing_entries)), "count")
        .groupBy("field", "json_type")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("required", col("field").isin(*required_fields))
    )


def _infer_json_type(value: Column) -> Column:
    json_type = when(value.isNull(), "null")
    for prefix, type_name in _JSON_TYPE_BY_PREFIX.items():
        json_type = json_type.when(value.startswith(prefix), type_name)
    return json_type.otherwise("number")


def _parse_single_object(fields: Sequence[str] | None = None) -> Column:
    """Tag and parse ``line`` into a single-element array, or null if it is not exactly one JSON object.

    The element is a struct of ``fields`` as strings or, if ``fields`` is omitted, a string map of all fields.
    ``from_json`` ignores content after the first value, so the line is wrapped in an array ending with a sentinel.
    """
    record_type = (
        StructType([StructField(name, TEXT) for name in (*fields, _END_OF_LINE_MARKER)])
        if fields
        else MapType(TEXT, TEXT)
    )
    envelope_schema = (
        StructType().add("values", ArrayType(record_type)).add("error", TEXT)
    )
    envelope_json = concat(
        lit('{"values":['),
        _tag_scalars("line"),
        lit(f',{json.dumps({_END_OF_LINE_MARKER: ""})}]}}'),
    )
    parsed = from_json(
        envelope_json,
        envelope_schema,
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "error"},
    )

    def is_well_formed(envelope: Column) -> Column:
        return (
            envelope.error.isNull()
            & (size(envelope["values"]) == 2)
            & get(envelope["values"], 1)[_END_OF_LINE_MARKER].isNotNull()
        )

    return F.slice(get(F.filter(array(parsed), is_well_formed), 0)["values"], 1, 1)

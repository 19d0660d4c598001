"""CSV import and export: comma-separated, with a header, double quotes for quoting and backslash as escape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructField

_CSV_OPTIONS = {
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MALFORMED = "malformed"

_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
# Records are delimited by unquoted line feeds, and fields by unquoted commas.
_RECORD = rf'(?s)(?:[^"\n]++|{_QUOTED}|")++'
_FIELD = rf"(?s)({_QUOTED}|[^,]*+),"
_QUOTING = r'\\(["\\])|"'


def write_csv(df: DataFrame, path: str, max_records_per_file: int = 500_000) -> None:
    """Write ``df`` to a CSV directory, overwriting any previous export. Arrays are serialized as '[0.25, 1.5]'.

    Multiline CSV files are not splittable across tasks, so the number of records per file is capped.
    """
    string_df = df.select(*(df[name].cast("string") for name in df.columns))
    string_df.write.mode("overwrite").options(
        header=True,
        lineSep="\n",
        maxRecordsPerFile=max_records_per_file,
        **_CSV_OPTIONS,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, fields: tuple[str, ...]) -> DataFrame:
    """Read well-formed records from the '.csv' files under ``path``, as ``file_name`` plus string fields."""
    records = (
        spark.read.schema(", ".join(f"{name} string" for name in (*fields, _MALFORMED)))
        .options(
            header=True,
            multiLine=True,
            columnNameOfCorruptRecord=_MALFORMED,
            **_CSV_OPTIONS,
        )
        .options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        .csv(path)
    )
    # Prevent column pruning by downstream selects: Spark only validates the field count when it parses every column.
    full_record = explode(array(struct(*fields, _MALFORMED))).alias("record")
    return (
        records.select(col("_metadata.file_path").alias("file_name"), full_record)
        .filter(col("record")[_MALFORMED].isNull())
        .select("file_name", *(f"record.{name}" for name in fields))
    )


def write_and_reload_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with ``write_csv`` and read it back with its original column types."""
    write_csv(df, path)

    def restore_type(field: StructField) -> Column:
        column = col(field.name)
        is_array = isinstance(field.dataType, ArrayType)
        return (
            from_json(column, field.dataType)
            if is_array
            else column.cast(field.dataType)
        ).alias(field.name)

    return read_csv(df.sparkSession, path, tuple(df.columns)).select(
        *map(restore_type, df.schema)
    )


def parse_csv_archive(files: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Parse CSV files archived in a (file_name, content) table, with the same output as ``read_csv``.

    Parsing uses regular expressions because ``from_csv`` silently truncates a record at the character U+FFFF.
    """
    records = files.filter(col("file_name").endswith(".csv")).select(
        "file_name",
        posexplode(regexp_extract_all("content", lit(_RECORD), 0)).alias(
            "place", "text"
        ),
    )
    values = regexp_extract_all(concat("text", lit(",")), lit(_FIELD))
    valid_records = (
        records.filter(col("place") > 0)
        .withColumn("values", values)
        .filter(size("values") == len(fields))
    )

    def unquote(value: Column) -> Column:
        text = when(
            value.startswith('"'), regexp_replace(value, _QUOTING, "$1")
        ).otherwise(value)
        return when(~value.isin("", '""'), text)

    return valid_records.select(
        "file_name",
        *(unquote(col("values")[i]).alias(name) for i, name in enumerate(fields)),
    )

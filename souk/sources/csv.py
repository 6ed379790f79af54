"""Reading CSV exports: encoding detection, dialect, missing tokens and typing.

The exports are comma-separated files with a header, fields quoted with
double quotes (a quote inside is doubled) and line breaks allowed inside
quotes. Each file is read in three Spark steps:

1. **Encoding.** ``spark.read.text`` keeps the raw bytes of each line, so
   ``is_valid_utf8`` sees invalid sequences; a file with any invalid byte
   is decoded whole as ISO-8859-1 (Latin-1), never line by line. The files
   of a folder are judged one by one.
2. **Parsing.** Every field is read as text in multi-line mode (a quoted
   record may span lines; such a file is one split), then fields equal to
   a missing-value token become NULL.
3. **Typing.** One aggregate over the whole file decides each column's
   type: bigint when every value is a 64-bit integer, else double when
   every value is a decimal or exponent number, else boolean when every
   value is True or False, else string. A column without any value is
   double. Callers that know the schema pass it and skip this step.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# Field texts read as missing values (the defaults of the pandas CSV reader).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Texts read as booleans.
TRUE_TOKENS = ("True", "TRUE", "true")
FALSE_TOKENS = ("False", "FALSE", "false")

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def file_encodings(spark: SparkSession, path: str) -> DataFrame:
    """Per file under ``path``: file_path and the encoding to decode it with."""
    lines = spark.read.text(path)
    return lines.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.when(F.bool_and(F.is_valid_utf8("value")) == F.lit(False), F.lit(LATIN1)).otherwise(F.lit(UTF8)).alias("encoding")
    )


def detect_encoding(spark: SparkSession, path: str) -> str:
    """UTF-8 when every file under ``path`` is valid UTF-8, else ISO-8859-1."""
    verdicts = file_encodings(spark, path).agg(F.max(F.col("encoding") == F.lit(LATIN1)).alias("latin1")).first()
    return LATIN1 if verdicts and verdicts["latin1"] else UTF8


def _paths_by_encoding(spark: SparkSession, path: str) -> dict[str, str | list[str]]:
    """What to read with each encoding: ``path`` itself, or lists of files where they differ.

    The driver holds the names of the files, as it does for any Spark read.
    """
    files = file_encodings(spark, path).groupBy("encoding").agg(F.collect_list("file_path").alias("paths"))
    found = {r["encoding"]: r["paths"] for r in files.collect()}
    if len(found) < 2:
        return {encoding: path for encoding in found or [UTF8]}
    # File names come URL-encoded.
    return {encoding: [unquote(p) for p in paths] for encoding, paths in found.items()}


def _read_detected(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """:func:`read_raw_text` with the encoding that each file has."""
    parts = [read_raw_text(spark, files, encoding, columns) for encoding, files in _paths_by_encoding(spark, path).items()]
    return reduce(DataFrame.unionByName, parts)


def read_raw_text(
    spark: SparkSession, path: str | list[str], encoding: str = UTF8, columns: Sequence[str] | None = None
) -> DataFrame:
    """Every field as text, with missing-value tokens turned into NULL."""
    reader = spark.read.options(**READ_OPTIONS).option("encoding", encoding)
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    raw = reader.csv(path)
    return raw.select([null_tokens_to_null(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def null_tokens_to_null(text: Column) -> Column:
    return F.when(~text.isin(*NULL_TOKENS), text)


def inferred_types(raw: DataFrame) -> dict[str, str]:
    """Column name to 'bigint', 'double', 'boolean' or 'string', from one pass over ``raw``."""
    if not raw.columns:
        return {}
    checks = []
    for i, name in enumerate(raw.columns):
        value = F.col(f"`{name}`")
        absent = value.isNull()
        checks += [
            F.bool_and(absent | (value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull())).alias(f"int{i}"),
            F.bool_and(absent | value.rlike(DECIMAL_PATTERN)).alias(f"num{i}"),
            F.bool_and(absent | value.isin(*TRUE_TOKENS, *FALSE_TOKENS)).alias(f"bool{i}"),
            F.bool_or(~absent).alias(f"any{i}"),
        ]
    # One row of flags per column: bounded by the width of the file.
    flags = raw.agg(*checks).first()
    types = {}
    for i, name in enumerate(raw.columns):
        if not flags[f"any{i}"]:
            types[name] = "double"
        elif flags[f"int{i}"]:
            types[name] = "bigint"
        elif flags[f"num{i}"]:
            types[name] = "double"
        elif flags[f"bool{i}"]:
            types[name] = "boolean"
        else:
            types[name] = "string"
    return types


def typed_column(name: str, data_type: str) -> Column:
    value = F.col(f"`{name}`")
    if data_type == "boolean":
        return F.when(value.isin(*TRUE_TOKENS), F.lit(True)).when(value.isin(*FALSE_TOKENS), F.lit(False)).alias(name)
    if data_type == "string":
        return value.alias(name)
    return value.try_cast(data_type).alias(name)


def apply_types(raw: DataFrame, types: dict[str, str]) -> DataFrame:
    return raw.select([typed_column(c, types.get(c, "string")) for c in raw.columns])


def read_csv_export(
    spark: SparkSession,
    path: str,
    encoding: str | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read one CSV export (a file, or a folder of files) into a typed table.

    ``encoding`` defaults to detection for each file; ``schema`` (names and types)
    defaults to inference over the whole file.
    """
    def read(columns: Sequence[str] | None = None) -> DataFrame:
        return read_raw_text(spark, path, encoding, columns) if encoding else _read_detected(spark, path, columns)

    if schema is None:
        raw = read()
        return apply_types(raw, inferred_types(raw))
    struct = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    raw = read([f.name for f in struct.fields])
    return raw.select([typed_column(f.name, f.dataType.simpleString()) for f in struct.fields])


def infer_csv_types(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Inferred type of every column of several CSV exports.

    Columns: table_name, position, column_name, data_type.
    """
    rows = []
    for table_name, path in paths.items():
        raw = _read_detected(spark, path)
        types = inferred_types(raw)
        rows += [(table_name, i, c, types[c]) for i, c in enumerate(raw.columns)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def write_csv_export(
    df: DataFrame,
    path: str,
    encoding: str = UTF8,
    single_file: bool = False,
    sort_by: Sequence[Column | str] = (),
) -> None:
    """Write ``df`` as CSV with a header, doubled quotes and white space kept.

    ``single_file`` gathers the rows into one part file, sorted by
    ``sort_by``; use it only for small results such as the metric tables.
    The folder at ``path`` is replaced.
    """
    data = df.repartition(1).sortWithinPartitions(*sort_by) if single_file else df
    data.write.mode("overwrite").options(**WRITE_OPTIONS).option("encoding", encoding).csv(path)

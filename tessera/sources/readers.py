"""Readers for landed tables and files, always with a declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tessera.sources.schemas import TABLES
from tessera.sources.sinks import EXACT_CSV

# Characters Spark writes as %XX (two upper-case hex digits) when it puts a partition value into a folder name:
# the control characters U+0001 to U+001F and U+007F, and " # % ' * / : = ? \ { [ ] ^
_ESCAPED_IN_FOLDER_NAMES = {chr(c) for c in range(0x01, 0x20)} | {chr(0x7F)} | set("\"#%'*/:=?\\{[]^")
# Folder name Spark uses for a NULL or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _escape_folder_name(text: str) -> str:
    return "".join(f"%{ord(c):02X}" if c in _ESCAPED_IN_FOLDER_NAMES else c for c in text)


def partition_folder(column: str, value: object) -> str:
    """The ``column=value`` folder name under which ``partitionBy(column)`` stores rows holding ``value``."""
    text = "" if value is None else str(value)
    return f"{_escape_folder_name(column)}={_escape_folder_name(text) if text else NULL_PARTITION}"


def empty_table(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """A table with ``schema`` and no rows, planned in the JVM alone.

    An empty frame built from a Python list would start Python worker processes on its first action, which is
    seconds of start-up for nothing.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_partition(spark: SparkSession, root: str, schema: T.StructType, column: str, value: object) -> DataFrame:
    """Rows of a ``partitionBy(column)`` Parquet store whose ``column`` equals ``value``, listing one folder.

    Filtering a read of the whole store prunes files only after every partition folder has been listed, which
    grows with the number of distinct values. This opens the value's own folder (with the store as base path,
    so the partition column keeps its value), and nothing else. A value with no folder has no rows; NULL equals
    nothing.
    """
    if value is None:
        return empty_table(spark, schema)
    path = f"{root.rstrip('/')}/{partition_folder(column, value)}"
    try:
        rows = spark.read.schema(schema).option("basePath", root).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return empty_table(spark, schema)
    return rows.where(F.col(column) == F.lit(value)).select(*schema.fieldNames())


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the landed Parquet tables under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder; filters and projections reach the scan."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


# Spark reads a quoted empty cell as NULL too, unless NULL is written as something that no cell holds.
_NO_TEXT = "\0"


def scan_csv_text(
    spark: SparkSession, path: str, columns: Sequence[str], null_tokens: Iterable[str] = (), multi_line: bool = False
) -> DataFrame:
    """A headed CSV file with every cell as the text it holds.

    An empty cell is NULL and a quoted empty one the empty text; cells equal to one of ``null_tokens`` become NULL too.
    Only files whose quoted cells hold line breaks need ``multi_line``, which reads each file in one task.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in columns])
    raw = spark.read.schema(schema).options(**EXACT_CSV, nullValue=_NO_TEXT, multiLine=multi_line).csv(path)
    tokens = list(null_tokens)
    if not tokens:
        return raw
    return raw.select(*[F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in columns])


def converted(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Text cells as their declared types; a cell that does not convert is NULL."""
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def converts(schema: T.StructType) -> Column:
    """Whether every cell of a text row has a value of its declared type."""
    good = [F.col(f.name).isNull() | F.col(f.name).try_cast(f.dataType).isNotNull() for f in schema.fields]
    return reduce(and_, good)


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType, corrupt_column: str | None = None) -> DataFrame:
    """Read JSON Lines documents with a declared schema.

    With ``corrupt_column`` set, a line that does not parse keeps its text in that column instead of failing
    the read, so callers can route it to a rejects output.
    """
    reader = spark.read.schema(schema)
    if corrupt_column is not None:
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType(), True)])
        reader = spark.read.schema(schema).option("mode", "PERMISSIVE").option(
            "columnNameOfCorruptRecord", corrupt_column
        )
    return reader.json(path)


def scan_keyed_json(spark: SparkSession, path: str, value_type: T.DataType) -> DataFrame:
    """Read whole-file JSON objects whose keys are data (``{"name": [...], ...}``) as (key, value) rows.

    A whole-file document cannot be split, so parallelism comes from the number of files; flatten once to Parquet
    when the documents are large.
    """
    docs = spark.read.text(path, wholetext=True)
    parsed = docs.select(F.from_json("value", T.MapType(T.StringType(), value_type)).alias("doc"))
    return parsed.select(F.explode("doc").alias("key", "value"))


def _decoded(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_named_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Whole files ending in ``suffix`` as rows of ``name`` (as ``write_named_files`` was given it) and ``value``."""
    files = spark.read.option("pathGlobFilter", f"*{suffix}").text(folder, wholetext=True)
    listed = _decoded(F.col("_metadata.file_name"))
    return files.select(_decoded(F.substr(listed, F.lit(1), F.length(listed) - len(suffix))).alias("name"), "value")

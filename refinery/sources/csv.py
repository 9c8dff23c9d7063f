"""CSV sources.

Raw extracts are read under a declared all-text schema, so malformed values
reach bronze instead of failing the load.  Columns bind by position, whatever
the header says; empty fields (quoted or not) are NULL; nothing is trimmed;
short records are NULL-padded and extra fields dropped (Spark's PERMISSIVE
mode).  Fields follow RFC 4180: a field holding a comma or quote is enclosed
in double quotes, with inner quotes doubled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Reader options for raw extracts: header skipped, no trimming, RFC 4180 quoting.
RAW_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
}

# A line is a record unless it is empty or only white space (Java ``trim`` rule).
RECORD_LINE = r"[^\x00-\x20]"


def text_schema(fields: Sequence[str]) -> StructType:
    """All-string, all-nullable schema in the given column order."""
    return StructType([StructField(f, StringType(), True) for f in fields])


def read_raw_csv(spark: SparkSession, path: str | Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Read CSV files with a header line under an all-text schema bound by position."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.options(**RAW_CSV_OPTIONS).schema(text_schema(fields)).csv(paths)


def _files_by_header(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """The files under ``paths``, in one list for each distinct header line."""
    lines = spark.read.text(list(paths)).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at")
    )
    # A file's first block lies in one partition, where ids rise in line order.
    headers = (
        lines.where((F.col("file_block_start") == 0) & F.col("value").rlike(RECORD_LINE))
        .groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
        .groupBy("header").agg(F.array_sort(F.collect_list("file_path")).alias("files"))
    )
    return [[re.sub(r"([\\*?{}\[\]])", r"\\\1", unquote(f)) for f in r.files] for r in headers.orderBy("header").collect()]


def _common_type(types: set[str]) -> str:
    """The type that holds all of the inferred ones, text if there is none."""
    numbers = ["int", "bigint", "double"]
    return types.copy().pop() if len(types) == 1 else max(types, key=numbers.index) if types <= set(numbers) else "string"


def read_inferred_csv(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Exploratory read: column names from the header, types inferred from the data.

    Every file is read by its own header, so files may order their columns
    differently; names are matched without regard to case, and a column that
    a file lacks is NULL there.  A column with mixed content stays text.
    Inference reads the files up front and lists them on the driver, so use it
    to look at a new extract, never for loads."""
    paths = [path] if isinstance(path, str) else list(path)
    reader = lambda: spark.read.options(header="true", sep=sep, quote='"', escape='"')
    found = [(files, reader().option("inferSchema", "true").csv(files).schema) for files in _files_by_header(spark, paths)]
    types: dict[str, set[str]] = {}
    for _, schema in found:
        for column in schema:
            types.setdefault(column.name.lower(), set()).add(column.dataType.simpleString())
    frames = [
        reader().schema(", ".join(f"`{c.replace('`', '``')}` {_common_type(types[c.lower()])}" for c in schema.names)).csv(files)
        for files, schema in found
    ]
    if not frames:
        return spark.createDataFrame([], StructType([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def parse_csv_lines(line: Column, fields: Sequence[str]) -> Column:
    """Parse one CSV record held in a string column into a struct of text fields,
    with the same rules as :func:`read_raw_csv`."""
    opts = {k: v for k, v in RAW_CSV_OPTIONS.items() if k not in ("header", "multiLine")}
    ddl = ", ".join(f"`{f}` string" for f in fields)
    return F.from_csv(line, ddl, opts)


def count_fields(line: Column) -> Column:
    """Number of fields in a CSV line: commas outside double quotes plus one.
    An unclosed quote runs to the end of the line."""
    outside = F.regexp_replace(line, r'"[^"]*("|$)', "")
    return (F.length(outside) - F.length(F.regexp_replace(outside, ",", "")) + 1).cast("int")

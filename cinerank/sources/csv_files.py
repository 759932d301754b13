"""Reading CSV files whose columns are found by header name.

Each file is read by its own header, so files of one folder may order their
columns differently or carry columns of their own.  Quotes inside quoted fields
are doubled; backslashes, line breaks and leading or trailing spaces are text.
An empty field is null and a quoted empty field is empty text.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from cinerank._shipping import ship_by_value

ship_by_value(__name__)

_NOTHING = "\x00"  # stands for an unquoted empty field, so that quoted ones differ from it


def _first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each file, whose rows come one after the other."""
    last = None
    for batch in batches:
        files = batch.column(0)
        before = pa.concat_arrays([pa.nulls(1, files.type) if last is None else last, files])[: len(files)]
        yield batch.filter(pc.fill_null(pc.not_equal(files, before), True))
        last = files[-1:] if len(files) else last


def headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files at `path` by their header line."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), "value")
    first = lines.where("at = 0").select("file", F.col("value").alias("header")).mapInArrow(_first_lines, "file string, header string")
    found: dict[str, list[str]] = {}
    for row in first.collect():  # one row for each file, as in Spark's own file listing
        found.setdefault(row.header.removeprefix("\ufeff"), []).append(row.file)
    return found


def read_text(spark: SparkSession, path: str, names: list[str], line_breaks: bool = True) -> DataFrame:
    """The named columns as text.  Raises ValueError when a header lacks one of them.

    `line_breaks` allows them inside quoted fields, for which a file is read by one
    task; without them large files are split.
    """
    rows = None
    for header, files in sorted(headers(spark, path).items()):
        columns = next(csv.reader([header]), [])
        if missing := [name for name in names if name not in columns]:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        places = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(columns))])
        part = (spark.read.schema(places)
                .csv(files, header=True, quote='"', escape='"', multiLine=line_breaks, nullValue=_NOTHING, emptyValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
                .select(*(F.col(f"c{columns.index(name)}").alias(name) for name in names)))
        rows = part if rows is None else rows.unionByName(part)
    return rows if rows is not None else spark.createDataFrame([], T.StructType([T.StructField(name, T.StringType()) for name in names]))


def typed(field: T.StructField, name: str | None = None) -> Column:
    """A text column as the field's type; text that does not fit it is null."""
    return F.col(name or field.name).try_cast(field.dataType).alias(field.name)


def read(spark: SparkSession, path: str, schema: T.StructType, names: dict[str, str] | None = None,
         line_breaks: bool = True) -> DataFrame:
    """The schema's columns.  `names` gives header names that differ from the schema's."""
    names = {field.name: (names or {}).get(field.name, field.name) for field in schema}
    rows = read_text(spark, path, list(names.values()), line_breaks)
    return rows.select(*(typed(field, names[field.name]) for field in schema))

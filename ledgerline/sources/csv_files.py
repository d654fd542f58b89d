"""Typed tables from CSV files whose columns may differ in order.

Files may be of any size: they are read in splits, so a field may hold commas
and quotes but no line break.  Each file starts with a header line.  Files
with equal headers are read together, and all columns bind by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.trip_csv import CSV_OPTIONS

BAD_LINE = CSV_OPTIONS["columnNameOfCorruptRecord"]


def file_headers(spark: SparkSession, path: str, names: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Files below ``path`` by their header, which holds at least ``names``.

    One pass over the text finds them; only file names reach the driver.  A
    file without such a header is an error.
    """
    fields = F.split(F.translate("value", '"\r﻿', ""), ",")
    missing = F.array_except(F.array(*[F.lit(n) for n in names]), fields)
    found = (spark.read.text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.when(F.size(missing) == 0, fields).alias("header"))
             .distinct().collect())
    with_header = {r.file: tuple(r.header) for r in found if r.header}
    without = sorted({r.file for r in found} - with_header.keys())
    if without:
        raise ValueError(f"{len(without)} files lack a header with {', '.join(names)}: {without[:3]}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in with_header.items():
        groups.setdefault(header, []).append(file)
    return groups


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all CSV files below ``path`` with the columns of ``schema``.

    The column ``bad`` holds the text of a line that has a wrong number of
    fields or a value of another type, else null.  Other columns of the files
    are left out.  Empty unquoted fields are null, quoted ones empty text.
    """
    kinds = {f.name: f.dataType for f in schema.fields}
    wanted = [*schema.names, BAD_LINE]
    table = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BAD_LINE, T.StringType())]))
    for header, files in file_headers(spark, path, schema.names).items():
        layout = T.StructType([T.StructField(n, kinds.get(n, T.StringType())) for n in (*header, BAD_LINE)])
        rows = spark.read.schema(layout).options(header=True, **CSV_OPTIONS).csv(path)
        table = table.unionByName(rows.where(F.col("_metadata.file_path").isin(files)).select(*wanted))
    return table

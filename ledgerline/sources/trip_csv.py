"""Trip CSV exports held as lines: parsing, header binding and typing.

An export arrives as a table of lines ``(file_name, line_no, line)``, one
row per physical line; ``csv_files`` reads exports straight from disk.
Each file's first line is a header naming the eleven trip columns, in an
order that may differ between files, so fields bind by header name.

Parsing rules: one trailing carriage return is dropped; blank lines and
later copies of the header are skipped; fields split on commas; a field
that starts with a double quote runs to its closing quote, a doubled quote
inside standing for one; an empty unquoted field is null (an empty quoted
field is the empty string).

Everything is a Spark expression: the CSV reader's parser cuts the fields and a
join with the per-file header rows binds them.
A hot file is no problem: lines are never grouped by file, and the header
table has one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import TRIP_COLUMNS

# Eleven text fields and the whole line where their number differs.
FIELDS_SCHEMA = ", ".join([f"c{i} string" for i in range(len(TRIP_COLUMNS))] + ["bad string"])
# An empty quoted field stays an empty string and an empty unquoted one becomes
# null, for which the parser wants a text that no export holds.
CSV_OPTIONS = {"quote": '"', "escape": '"', "emptyValue": "", "nullValue": "\u0001",
               "columnNameOfCorruptRecord": "bad", "mode": "PERMISSIVE"}

# Export files whose headers are sent to all tasks; more are joined in a shuffle.
BROADCAST_FILES = 100_000
SPREAD = 64

INT_COLUMNS = ("start_terminal", "end_terminal", "bike_number")
INTEGER_TEXT = r"^-?[0-9]+\z"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """The eleven field values of a CSV line (already without its CR), or null
    when it has more or fewer."""
    row = F.from_csv(line, F.lit(FIELDS_SCHEMA), CSV_OPTIONS)
    values = F.array(*[row.getField(f"c{i}") for i in range(len(TRIP_COLUMNS))])
    return F.when(row.getField("bad").isNull(), values)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields and their file's header fields.

    Columns: file_name, line_no, line (as given), fields, header.
    Blank lines and repeated header lines are dropped here.
    """
    x = lines.select("file_name", "line_no", "line", strip_cr(F.col("line")).alias("text"))
    headers = x.where(F.col("line_no") == 1).select(
        "file_name", F.col("text").alias("header_text"),
        split_fields(F.col("text")).alias("header"))
    data = x.where((F.col("line_no") > 1) & (F.trim(F.col("text")) != ""))
    if headers.limit(BROADCAST_FILES + 1).count() <= BROADCAST_FILES:
        data = data.join(F.broadcast(headers), "file_name")
    else:
        # One file may hold a large share of all lines, so each is spread.
        copies = headers.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        data = data.withColumn("spread", F.pmod(F.col("line_no"), F.lit(SPREAD)).cast("int"))
        data = data.join(copies, ["file_name", "spread"])
    # Generated columns keep later filters from parsing the line again.
    parsed = F.inline(F.array(F.struct(split_fields(F.col("text")).alias("fields"))))
    return data.where(F.col("text") != F.col("header_text")).select("file_name", "line_no", "line", parsed, "header")


def field(name: str) -> Column:
    """Text of column ``name`` bound through the file's header."""
    return F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)


def has_eleven(fields: Column | None = None) -> Column:
    fields = F.col("fields") if fields is None else fields
    return fields.isNotNull()


def trip_csv_scan(lines: DataFrame) -> DataFrame:
    """Data lines with exactly eleven fields as text, bound by header name."""
    p = parse_lines(lines).where(has_eleven())
    return p.select("file_name", "line_no", *[field(c).alias(c) for c in TRIP_COLUMNS])


def _whole(text: Column, kind: str) -> Column:
    """Integer value of an optional minus sign and digits, null when the
    text has another shape or the value does not fit ``kind``."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(kind))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every data line with typed trip columns and a validity reason.

    ``reason`` is null for a valid line, else one of 'field_count',
    'bad_duration', 'bad_start_terminal', 'bad_end_terminal',
    'bad_bike_number'.
    """
    p = parse_lines(lines)
    cols = {c: field(c) for c in TRIP_COLUMNS}
    typed = {c: cols[c] for c in TRIP_COLUMNS}
    typed["duration"] = _whole(cols["duration"], "long")
    for c in INT_COLUMNS:
        typed[c] = _whole(cols[c], "int")
    reason = F.when(~has_eleven(), F.lit("field_count")).when(
        typed["duration"].isNull(), F.lit("bad_duration"))
    for c in INT_COLUMNS:
        reason = reason.when(cols[c].isNotNull() & typed[c].isNull(), F.lit(f"bad_{c}"))
    return p.select("file_name", "line_no", "line",
                    *[typed[c].alias(c) for c in TRIP_COLUMNS], reason.alias("reason"))


def trip_typed_scan(lines: DataFrame) -> DataFrame:
    """Valid data lines bound to the trip record with typed numbers."""
    t = typed_lines(lines).where(F.col("reason").isNull())
    return t.select("file_name", "line_no", *TRIP_COLUMNS)


def export_rows(typed: DataFrame, factor: int = 2) -> DataFrame:
    """Valid typed lines as export rows: duration multiplied by ``factor``
    (an overflow makes the line invalid), columns in export order.  Adds
    ``reason`` 'duration_overflow' for lines that overflow."""
    scaled = F.try_multiply(F.col("duration"), F.lit(int(factor)).cast("long"))
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(
        scaled.isNull(), F.lit("duration_overflow"))
    return typed.withColumn("duration", scaled).withColumn("reason", reason)

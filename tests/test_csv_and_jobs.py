"""Trip CSV export parsing (checked against a plain Python parser written
here from the parsing rules), the batch jobs and catalogue validation."""

from __future__ import annotations

import os
import tempfile

import duckdb

from conftest import assert_same, duck, duck_rows, rows_of
from ledgerline.functions.systems import system_name
from ledgerline.operators import backtest_sql, specs
from ledgerline.plans import jobs
from ledgerline.sources import trip_csv
from ledgerline.sources.tables import (
    EXPORT_ORDER, QUOTES_SCHEMA, TRIP_COLUMNS, TRIP_LINES_SCHEMA, read_system_specs,
    read_trip_lines, table_path)

INT64 = (-(2 ** 63), 2 ** 63 - 1)
INT32 = (-(2 ** 31), 2 ** 31 - 1)


def split_line(text):
    """Fields of one line by the export rules, without regular expressions."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j
            if i < n and text[i] != ",":
                rest = text.find(",", i)
                i = n if rest < 0 else rest
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            value = text[i:j]
            fields.append(value if value != "" else None)
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def whole(text, bounds):
    if text is None:
        return None, True
    body = text[1:] if text.startswith("-") else text
    if not body.isdigit() or not body.isascii():
        return None, False
    v = int(text)
    return (v, True) if bounds[0] <= v <= bounds[1] else (None, False)


def brute_force(lines):
    """(scan rows, typed rows, etl rows) by the rules, from (file, no, line)."""
    files = {}
    for f, no, line in lines:
        files.setdefault(f, []).append((no, line))
    scan, typed, etl = [], [], []
    for f, rows in files.items():
        rows.sort()
        texts = {no: (line[:-1] if line.endswith("\r") else line) for no, line in rows}
        if 1 not in texts:
            continue
        header_text = texts[1]
        header = split_line(header_text)
        for no, _ in rows:
            text = texts[no]
            if no == 1 or text.strip() == "" or text == header_text:
                continue
            fields = split_line(text)
            if len(fields) != 11:
                continue
            rec = {c: (fields[header.index(c)] if c in header else None) for c in TRIP_COLUMNS}
            scan.append((f, no, *[rec[c] for c in TRIP_COLUMNS]))
            dur, ok = whole(rec["duration"], INT64)
            ok = ok and dur is not None
            ints = {}
            for c in ("start_terminal", "end_terminal", "bike_number"):
                ints[c], good = whole(rec[c], INT32)
                ok = ok and good
            if not ok:
                continue
            rec.update(ints, duration=dur)
            typed.append((f, no, *[rec[c] for c in TRIP_COLUMNS]))
            if INT64[0] <= 2 * dur <= INT64[1]:
                rec["duration"] = 2 * dur
                etl.append(tuple(rec[c] for c in EXPORT_ORDER))
    return sorted(scan, key=repr), sorted(typed, key=repr), sorted(etl, key=repr)


# Made up for the test: odd export lines (quoting, CR endings, bad values).
ODD_LINES = [
    ("a.csv", 1, "trip_id,duration,start_date,start_station,start_terminal,end_date,"
                 "end_station,end_terminal,bike_number,subscriber_type,zip_code\r"),
    ("a.csv", 2, '1,60,9/1/2025 0:05,"Gate ""B"", East",5,9/1/2025 0:06,X,6,7,Customer,94107\r'),
    ("a.csv", 3, ""),
    ("a.csv", 4, "trip_id,duration,start_date,start_station,start_terminal,end_date,"
                 "end_station,end_terminal,bike_number,subscriber_type,zip_code"),
    ("a.csv", 5, "2,n/a,9/1/2025 0:05,S,5,9/1/2025 0:06,X,6,7,Customer,94107"),
    ("a.csv", 6, "3,12.5,9/1/2025 0:05,S,5,9/1/2025 0:06,X,6,7,Customer,94107"),
    ("a.csv", 7, '4,"1,234",9/1/2025 0:05,S,5,9/1/2025 0:06,X,6,7,Customer,94107'),
    ("a.csv", 8, "5,-30,9/1/2025 0:05,S,,9/1/2025 0:06,X,6,,,"),
    ("a.csv", 9, "6,70,9/1/2025 0:05,S,99999999999,9/1/2025 0:06,X,6,7,Customer,94107"),
    ("a.csv", 10, '7,80,9/1/2025 0:05,"trunc'),
    ("a.csv", 11, "8,9223372036854775807,9/1/2025 0:05,S,5,9/1/2025 0:06,X,6,7,Customer,1"),
    ("a.csv", 12, '9,90,9/1/2025 0:05,"",5,9/1/2025 0:06,X,6,7,Customer,94107'),
    ("b.csv", 1, "zip_code,subscriber_type,bike_number,end_terminal,end_station,end_date,"
                 "start_terminal,start_station,start_date,duration,trip_id"),
    ("b.csv", 2, "94110,Subscriber,3,4,Y,9/2/2025 1:00,2,Z,9/2/2025 0:50,600,10"),
    ("b.csv", 3, "94110,Subscriber,3,4,Y,9/2/2025 1:00,2,Z,9/2/2025 0:50,600,10"),
]


def _check(spark, lines_df, raw):
    scan, typed, etl = brute_force(raw)
    assert rows_of(trip_csv.trip_csv_scan(lines_df), ["file_name", "line_no", *TRIP_COLUMNS]) == scan
    assert rows_of(trip_csv.trip_typed_scan(lines_df), ["file_name", "line_no", *TRIP_COLUMNS]) == typed
    out = tempfile.mkdtemp(prefix="etl-")
    written = jobs.trip_etl_job(lines_df, f"{out}/rows", f"{out}/bad")
    assert rows_of(written, list(EXPORT_ORDER)) == etl
    return written, spark.read.parquet(f"{out}/bad")


def test_odd_export_lines(spark):
    df = spark.createDataFrame(ODD_LINES, TRIP_LINES_SCHEMA)
    written, bad = _check(spark, df, ODD_LINES)
    assert written.count() == 5
    assert {r.line_no: r.reason for r in bad.collect()} == {
        5: "bad_duration", 6: "bad_duration", 7: "bad_duration", 9: "bad_start_terminal",
        10: "field_count", 11: "duration_overflow"}
    first = [r for r in written.collect() if r.trip_id == "1"][0]
    assert first.start_station == 'Gate "B", East' and first.duration == 120
    assert [r.start_station for r in written.collect() if r.trip_id == "9"] == [""]


def test_export_lines_match_python_parser(spark, sf001):
    raw = [tuple(r) for r in duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{table_path(sf001, 'trip_lines')}'").fetchall()]
    _check(spark, read_trip_lines(spark, sf001), raw)


def test_backtest_job_rejects_and_replaces(spark):
    out = tempfile.mkdtemp(prefix="bt-job-")
    src = os.path.join(out, "quotes.parquet")
    rows = [("A", i, 10.0 + (i % 3), 0) for i in range(1, 40)]
    rows += [("A", 5, 10.0 + (5 % 3), 0),           # exact copy: kept once
             ("B", 1, 1.0, 0), ("B", 1, 2.0, 0),     # conflicting pair: rejected
             ("B", 2, 3.0, 0), (None, 3, 1.0, 0), ("C", None, 1.0, 0)]
    spark.createDataFrame(rows, QUOTES_SCHEMA).write.parquet(src)
    first = jobs.backtest_job(spark, src, f"{out}/stats", f"{out}/rejected").count()
    second = jobs.backtest_job(spark, src, f"{out}/stats", f"{out}/rejected")
    assert first == second.count() == 2 * 144
    rejected = spark.read.parquet(f"{out}/rejected")
    assert sorted(r.reason for r in rejected.collect()) == [
        "conflicting_repeat", "conflicting_repeat", "null_key", "null_key"]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW quotes AS SELECT * FROM '{src}' WHERE symbol IS NOT NULL "
                "AND increment IS NOT NULL AND NOT (symbol = 'B' AND increment = 1)")
    assert_same(rows_of(second), duck_rows(con, backtest_sql.BACKTEST_ALL_SQL))


def test_spec_validation_matches_rules(spark, sf001):
    got = {r.spec_id: r for r in specs.validate_specs(read_system_specs(spark, sf001)).collect()}
    raw = duck(sf001).execute("SELECT spec_id, team_a, team_b FROM system_specs").fetchall()
    first = {}
    expect = {}
    for spec_id, a, b in sorted(raw):
        a, b = a or [], b or []
        if not a and not b:
            reason = "empty"
        elif any(x is None for x in a + b):
            reason = "null_length"
        elif any(x not in range(2, 21, 2) for x in a + b):
            reason = "bad_length"
        else:
            reason = None
        name = system_name(a, b) if reason is None else None
        if name is not None:
            first.setdefault(name, spec_id)
        expect[spec_id] = (reason is None, reason, name)
    for spec_id, (valid, reason, name) in expect.items():
        r = got[spec_id]
        assert (r.valid, r.reason, r.system) == (valid, reason, name)
        dup = first.get(name) if name is not None else None
        assert r.duplicate_of == (dup if dup is not None and dup != spec_id else None)

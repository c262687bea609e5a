"""The per-file-header CSV reader against Python's csv module on awkward files."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from salesframe.functions.cells import MISSING_TOKENS
from salesframe.operators.ingest import prepare_csv_rows
from salesframe.sources import csv_files
from salesframe.sources.csv_files import csv_records, csv_tables, read_sales_csv

# Invented export files: aliases differ per file; quotes, a line break inside
# a quoted field, short and long rows, empty lines, tokens, a byte-order mark
# and a header-only file.
FILES = {
    "a.csv": '﻿id,Order Date,Region,Qty,Price,Cost\n'
             '1,2024-01-05,East,2,10,6\n'
             '2,1/20/2024,"West, Coast",1,50,55\n'
             '\n'
             '3,not-a-date,"He said ""hi""",x,25\n'
             '4,2024-03-02,N/A,4,25,20,extra\n'
             '5,2024-04-01,"two\nlines",1,1,1\n',
    "b.csv": 'Date,date,Profit,profit,Quantity,Unit Price,Sales_Column\n'
             '2024-02-01,ignored,1,2,3,4,5\n'
             ',,NA,,1,2,\n',
    "c.csv": 'Year,Month,Day,Region,Sum of Quantity,Sum of UnitPrice,total sales (SUMX)\n'
             '2024, Feb ,29,East,2,3,7\n'
             '2023,February,29,West,1,1,1\n',
    "d.csv": 'Order Date,Region,Qty\n',
    # stray quotes inside plain fields, a carriage return and a line break in quotes, and a
    # long run of doubled quotes
    "e.csv": 'id,Region,Qty\n'
             '1,2" pipe,3\n'
             '2,"a ""b"" c",4\n'
             '3,x"y"z,5\r\n'
             '4,"one\r\ntwo, ""three""\nfour",6\n'
             '6,"",8\n'
             '7," edge ", 9 \n'
             '8,"' + '""' * 10_000 + '",10\n'
             '9,last",11\n'
             + "".join(f'{k},5" pipe,{k}\n' for k in range(10, 60)),
}


def write_files(folder):
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def expected_cells():
    out = []
    for name, text in FILES.items():
        records = list(csv.reader(io.StringIO(text, newline="")))
        header = [h.lstrip("﻿") for h in records[0]]
        for no, rec in enumerate(records[1:], start=2):
            if not rec:
                continue
            for i, col in enumerate(header):
                v = rec[i] if i < len(rec) else None
                out.append((name, no, i + 1, col, None if v in MISSING_TOKENS else v))
    return sorted(out, key=str)


def test_cells_match_python_csv(spark, workdir):
    write_files(workdir)
    cells = read_sales_csv(spark, workdir)
    got = sorted(((os.path.basename(r.file_path), r.line_no, r.column_index, r.column_name, r.value)
                  for r in cells.collect()), key=str)
    assert got == expected_cells()


def test_record_numbers_across_runs_and_splits(spark, workdir, monkeypatch):
    write_files(workdir)
    monkeypatch.setattr(csv_files, "RUN_LINES", 3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        cells = read_sales_csv(spark, workdir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(((os.path.basename(r.file_path), *r[1:]) for r in cells), key=str) == expected_cells()


def test_a_field_that_is_never_closed_is_named(spark, workdir, monkeypatch):
    # a file broken on purpose
    with open(f"{workdir}/broken.csv", "w") as f:
        f.write("id,name\n1,x\n2,\"never closed\n" + "3,y\n" * 50)
    assert csv_records(spark, workdir).count() == 3
    monkeypatch.setattr(csv_files, "MOST_RECORD_LINES", 20)
    with pytest.raises(Exception, match="broken.csv: the quoted field that opens in line 3 is never closed"):
        csv_records(spark, workdir).count()


def test_ordinary_records_are_read_once_and_not_shuffled(spark, workdir):
    write_files(workdir)
    plan = csv_records(spark, workdir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 6 and plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan


def test_conformed_rows_per_file(spark, workdir):
    write_files(workdir)
    headers, rows = csv_tables(spark, workdir)
    prepared = prepare_csv_rows(headers, rows).withColumn("file", F.regexp_extract("file_path", r"([a-z])\.csv$", 1))
    got = {(r.file, r.line_no): r for r in prepared.collect()}
    assert got[("a", 2)].sales == 20 and got[("a", 2)].profit == 8
    assert got[("a", 3)].region == "West, Coast" and got[("a", 3)].order_date.month == 1
    assert got[("a", 5)].quantity is None and got[("a", 5)].region == 'He said "hi"'
    assert got[("a", 6)].region is None and got[("a", 6)].profit == 20
    assert got[("a", 7)].region == "two\nlines"
    assert got[("b", 2)].profit == 2 and got[("b", 2)].sales == 5 and got[("b", 2)].line_sales == 5
    assert got[("c", 2)].order_date.day == 29 and got[("c", 2)].sales == 7 and got[("c", 2)].line_sales == 6
    assert got[("c", 3)].order_date is None
    assert not any(k[0] == "d" for k in got)

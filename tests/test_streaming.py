"""Streams resume after a stop without losing or doubling rows."""

import os


from fixtures import DIRTY_ROWS
from salesframe.streaming.ingest import (
    committed_attempts,
    read_batches,
    start_csv_file_ingest,
    start_text_export_ingest,
    write_attempt,
)
from salesframe.streaming.totals import read_latest, start_feed_kpis

TEXT_SCHEMA = ("line_id bigint, export_file string, exported_at timestamp, ingested_at timestamp, order_date string, "
               "year string, quarter string, region string, category string, payment_mode string, customer string, "
               "qty string, price string, cost string, notes string")


def text_rows(spark, start, n, repeat_last=False):
    rows = []
    for i in range(start, start + n):
        d = DIRTY_ROWS[i % len(DIRTY_ROWS)]
        rows.append((i, "f.csv", None, None, d[1], d[2], d[3], d[4], d[5], d[6], d[7], d[8], d[9], d[10], None))
    if repeat_last:
        rows.append(rows[-1])
    return spark.createDataFrame(rows, TEXT_SCHEMA)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_text_ingest_resumes_without_loss_or_doubling(spark, workdir):
    landing, table, ck = (os.path.join(workdir, n) for n in ("landing", "table", "ck"))
    schema = text_rows(spark, 0, 1).schema
    text_rows(spark, 0, 5).write.parquet(os.path.join(landing, "b1"))
    run(start_text_export_ingest(spark, landing + "/*", table, ck, schema))
    text_rows(spark, 5, 4, repeat_last=True).write.parquet(os.path.join(landing, "b2"))
    run(start_text_export_ingest(spark, landing + "/*", table, ck, schema))
    run(start_text_export_ingest(spark, landing + "/*", table, ck, schema))
    out = spark.read.parquet(table)
    assert out.count() == 10
    assert out.groupBy("line_id").count().where("count > 1").count() == 1


def test_feed_kpis_count_redelivered_lines_once(spark, workdir):
    schema = ("receipt_line_id bigint, received_at timestamp, order_date timestamp, year int, quarter string, "
              "region string, category string, payment_mode string, customer_name string, quantity bigint, "
              "unit_price double, cost_price double, revenue double, total_profit double")
    line = lambda i, rev: (i, None, None, 2024, "Q1", "East", "Toys", "Card", "x", 1, 2.0, 1.0, rev, 1.0)
    landing, table, ck = (os.path.join(workdir, n) for n in ("landing", "table", "ck"))
    spark.createDataFrame([line(1, 10.0), line(2, None)], schema).write.parquet(os.path.join(landing, "b1"))
    run(start_feed_kpis(spark, landing + "/*", table, ck, spark.createDataFrame([], schema).schema))
    spark.createDataFrame([line(1, 10.0), line(3, 5.0)], schema).write.parquet(os.path.join(landing, "b2"))
    run(start_feed_kpis(spark, landing + "/*", table, ck, spark.createDataFrame([], schema).schema))
    k = read_latest(spark, table).first()
    assert (k.total_sales, k.total_profit, k.avg_sales, k.total_quantity) == (15.0, 3.0, 7.5, 3.0)


def test_csv_files_are_ingested_once(spark, workdir):
    landing, table, ck = (os.path.join(workdir, n) for n in ("landing", "table", "ck"))
    os.makedirs(landing)
    with open(os.path.join(landing, "one.csv"), "w") as f:
        f.write("Order Date,Region,Qty,Price\n2024-01-01,East,1,2\n2024-01-02,West,2,2\n")
    run(start_csv_file_ingest(spark, landing, table, ck))
    with open(os.path.join(landing, "two.csv"), "w") as f:
        f.write("Date,region,Quantity,Unit Price,Sales\n1/3/2024,North,1,1,9\n")
    run(start_csv_file_ingest(spark, landing, table, ck))
    run(start_csv_file_ingest(spark, landing, table, ck))
    out = read_batches(spark, table)
    assert out.count() == 3
    assert sorted(r.sales for r in out.collect()) == [2.0, 4.0, 9.0]


def test_replayed_batch_ignores_a_cut_off_attempt(spark, workdir):
    table = os.path.join(workdir, "table")
    rows = spark.range(3)
    write_attempt(rows, table, 0)
    write_attempt(rows, table, 1)
    (cut_off,) = [f for f in committed_attempts(spark, table, 1).values()]
    # as a stop between moving the files and marking them complete leaves it
    os.remove(os.path.join(cut_off.removeprefix("file:"), "_SUCCESS"))
    assert committed_attempts(spark, table, 1) == {} and read_batches(spark, table).count() == 3
    write_attempt(rows, table, 1)
    assert read_batches(spark, table).count() == 6 and read_latest(spark, table).count() == 3


def test_many_small_files_make_one_batch_when_limited_by_bytes(spark, workdir):
    landing, table, ck = (os.path.join(workdir, n) for n in ("landing", "table", "ck"))
    os.makedirs(landing)
    for i in range(9):
        with open(os.path.join(landing, f"{i}.csv"), "w") as f:
            f.write("Region,Qty,Price\nEast,2,1.5\n")
    run(start_csv_file_ingest(spark, landing, table, ck, max_bytes_per_batch=1 << 20))
    assert len(committed_attempts(spark, table)) == 1 and read_batches(spark, table).count() == 9

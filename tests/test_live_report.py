"""The live report equals the report of the newest line versions, however the lines arrive."""

import os
import random
from datetime import datetime, timedelta

import pytest

from salesframe.operators.prepare import prepare_text_export
from salesframe.operators.quality import keep_latest
from salesframe.operators.reports import sales_report
from salesframe.streaming import live_report
from salesframe.streaming.ingest import committed_attempts
from salesframe.streaming.totals import read_latest
from test_streaming import TEXT_SCHEMA, run


def made_up_lines(count):
    """Lines with later corrections, copies and older versions that land late, all made up for the test."""
    rng = random.Random(6)
    rows = []
    for i in range(count):
        for version in range(rng.choice([1, 1, 2, 4])):
            row = (i, "f.csv", datetime(2024, 1, 1) + timedelta(days=version), None, rng.choice(["2024-01-05", "2/3/2024", "bad", None]),
                   "2024", rng.choice(["Qtr 1", None]), rng.choice(["East", "West", "NA"]), rng.choice(["Toys", "Books"]), None, None,
                   rng.choice(["1", "2.5", "x"]), rng.choice(["0.1", "19.99", "1e9"]), "3", None)
            rows += [row] * rng.choice([1, 1, 2])
    # the only line of its region moves to another one
    rows += [(count, "f.csv", datetime(2024, 1, d), None, None, None, None, region, "Toys", None, None, "1", "1", "1", None)
             for d, region in ((1, "Gone"), (2, "East"))]
    rng.shuffle(rows)
    return rows


def comparable(report):
    digits = lambda x: None if x is None else round(x, 4)
    return sorted((tuple(map(str, r[:5])), tuple(map(digits, r[5:]))) for r in report.collect())


@pytest.mark.parametrize("slices, full_every", [(1, 16), (5, 2)])
def test_any_batches_and_stops_give_the_same_report(spark, workdir, monkeypatch, slices, full_every):
    monkeypatch.setattr(live_report, "FULL_EVERY", full_every)
    landing, table, ck = (os.path.join(workdir, n) for n in ("landing", "table", "ck"))
    rows = made_up_lines(120)
    for k in range(slices):
        part = spark.createDataFrame(rows[k::slices], TEXT_SCHEMA)
        part.coalesce(1).write.parquet(f"{landing}/b{k}")
        run(live_report.start_live_report(spark, f"{landing}/*", table, ck, part.schema))
    everything = keep_latest(prepare_text_export(spark.createDataFrame(rows, TEXT_SCHEMA)))
    assert comparable(read_latest(spark, f"{table}/report")) == comparable(sales_report(everything))


def test_a_batch_that_was_cut_off_starts_again(spark, workdir):
    batches = [prepare_text_export(spark.createDataFrame(made_up_lines(30)[k::2], TEXT_SCHEMA)) for k in (0, 1)]
    for k, batch in enumerate(batches):
        live_report.apply_batch(batch, k, workdir)
    wanted = comparable(read_latest(spark, f"{workdir}/report"))
    live_report.apply_batch(batches[1], 1, workdir)  # a replay of a stored batch
    assert len(committed_attempts(spark, f"{workdir}/changes")) == 2
    (report,) = committed_attempts(spark, f"{workdir}/report", 1).values()
    os.remove(os.path.join(report.removeprefix("file:"), "_SUCCESS"))  # as a stop leaves it
    live_report.apply_batch(batches[1], 1, workdir)
    assert comparable(read_latest(spark, f"{workdir}/report")) == wanted


def test_order_of_stored_totals_leaves_no_trace(spark):
    amounts = ["0.1", "0.2", "0.3"]
    reports = []
    for order in (amounts, amounts[::-1]):
        rows = [("East", "Toys", None, f"Q{a[-1]}", 1, a) for a in order]
        totals = spark.createDataFrame(rows, "region string, category string, month date, quarter string, sales_n long, amount string")
        totals = totals.coalesce(1).select("*", *[totals.amount.cast(live_report.AMOUNT).alias(m) for m in live_report.MEASURES])
        reports.append(sorted(map(str, live_report.report_of(totals).collect())))
    assert reports[0] == reports[1] and "total_sales=0.6," in reports[0][-1]

"""Imputation, winsorising, reconciliation, publishing and streaming on rows built here.

All values are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from souk.operators import quality
from souk.plans import publish
from souk.sources import csv
from souk.streaming import ingest
from souk.streaming import metrics as stream_metrics


def test_impute_follows_the_advice(spark):
    rows = [(0, "a", 1.0, 1), (1, "b", 2.0, 2), (2, "b", 3.0, 3), (3, None, 10.0, 4), (4, "a", None, 5), (5, "c", float("nan"), 6)]
    df = spark.createDataFrame(rows, "index bigint, s string, x double, k bigint")
    filled = {r["index"]: r for r in quality.impute_missing(df, "t").collect()}
    # 'a' and 'b' tie twice each; the smaller text wins.
    assert filled[3].s == "a"
    # x: 1, 2, 3, 10 -> one outlier of four (25%), so the median 2.5 fills both gaps.
    assert (filled[4].x, filled[5].x) == (2.5, 2.5)
    assert filled[0].x == 1.0
    assert quality.impute_missing(df, "t").dtypes == df.dtypes


def test_impute_mean_and_all_missing(spark):
    df = spark.createDataFrame([(0, 1.0, None), (1, 2.0, None), (2, None, None)], "index bigint, x double, y double")
    filled = {r["index"]: r for r in quality.impute_missing(df, "t").collect()}
    assert filled[2].x == 1.5
    assert all(filled[i].y is None for i in range(3))


def test_winsorize_clips_to_fences(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])] + [(5, None)], "index bigint, x double")
    clipped = {r["index"]: r.x for r in quality.winsorize_outliers(df).collect()}
    # q1 = 2, q3 = 4, fences -1 and 7.
    assert clipped == {0: 1.0, 1: 2.0, 2: 3.0, 3: 4.0, 4: 7.0, 5: None}


def test_reconcile_counts_multisets(spark):
    expected = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k bigint, v string")
    written = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "k bigint, v string")
    r = quality.reconcile(expected, written).first()
    assert (r.n_expected, r.n_written, r.n_missing, r.n_extra) == (4, 4, 2, 2)
    same = quality.reconcile(expected, expected).first()
    assert (same.n_missing, same.n_extra) == (0, 0)


def test_reconcile_shuffles_only_rows_that_may_differ(spark, capsys):
    rows = spark.range(5000).selectExpr("id % 4000 AS k", "IF(id % 3 = 0, NULL, CAST(id % 4000 AS string)) AS v", "CAST(NULL AS string) AS w")
    same = quality.reconcile(rows, rows.repartition(3))
    same.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert tuple(same.first()) == (5000, 5000, 0, 0)
    # One value stands in the wrong column, and one row comes twice.
    wrong = rows.selectExpr("k", "IF(k = 7, NULL, v) AS v", "IF(k = 7, v, w) AS w").union(rows.where("k = 3999"))
    assert tuple(quality.reconcile(rows, wrong).first()) == (5000, 5001, 2, 3)


def test_publish_twice_keeps_one_copy_and_skips_empty(spark):
    database = "souk_publish_test"
    result = spark.createDataFrame([(1, "x"), (2, "y")], "k bigint, v string")
    empty = result.limit(0)
    first = {r.table_name: (r.n_rows, r.status) for r in publish.publish_tables(spark, {"Top-Items": result}, database).collect()}
    publish.publish_tables(spark, {"Top-Items": result, "Nothing": empty}, database)
    assert first == {"top_items": (2, "published")}
    assert spark.read.table(f"{database}.top_items").count() == 2
    assert not spark.catalog.tableExists(f"{database}.nothing")
    check = publish.reconcile_tables(spark, {"Top-Items": result}, database).first()
    assert (check.n_missing, check.n_extra) == (0, 0)


def test_metric_files_replace_and_skip(spark):
    out = tempfile.mkdtemp(prefix="souk-out-", dir="/tmp")
    monthly = spark.createDataFrame([("2021-02", 2.5), ("2021-01", 1.0 / 3)], "year_month string, revenue double")
    report = publish.write_metric_csvs(spark, {"monthly_revenue": monthly, "reviews_monthly": monthly.limit(0)}, out)
    assert {r.table_name: r.written for r in report.collect()} == {"monthly_revenue": True, "reviews_monthly": False}
    publish.write_metric_csvs(spark, {"monthly_revenue": monthly}, out)
    back = csv.read_csv_export(spark, os.path.join(out, "monthly_revenue.csv"))
    assert [tuple(r) for r in back.collect()] == [("2021-01", 1.0 / 3), ("2021-02", 2.5)]
    assert not os.path.exists(os.path.join(out, "reviews_monthly.csv"))


def test_streaming_metric_survives_a_restart(spark):
    base = tempfile.mkdtemp(prefix="souk-stream-", dir="/tmp")
    source, checkpoint = os.path.join(base, "arriving"), os.path.join(base, "checkpoint")
    schema = "review_score bigint, review_creation_date string"
    batches = [
        [(5, "2021-03-01"), (4, "2021-03-02")],
        [(1, "2021-01-05"), (None, "2021-01-05")],  # late rows of an older month
        [(3, "2021-03-09"), (2, "bad date")],
    ]
    table = "souk_stream_test_reviews"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(source, f"batch{i}"))
        stream = stream_metrics.stream_table(spark, os.path.join(source, "*"), spark.createDataFrame([], schema).schema)
        query = stream_metrics.start_result_stream(stream_metrics.review_score_by_month(stream), table, checkpoint)
        stream_metrics.run_to_completion(query)
    spark.catalog.refreshTable(table)
    got = {r.year_month: r.avg_review_score for r in spark.read.table(table).collect()}
    assert got == {"2021-01": 1.0, "2021-03": 4.0}


def test_item_ingest_lands_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="souk-ingest-", dir="/tmp")
    landing, table, checkpoint = (os.path.join(base, p) for p in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    header = "index,order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    files = [
        header + "0,o1,1,p1,s1,2021-01-01 10:00:00,10.5,NaN\n1,o1,2,p2,s1,N/A,3,0\n",
        header + "2,o2,1,p1,s2,2021-02-30 00:00:00,,1.25\n",
    ]
    for i, text in enumerate(files):
        with open(os.path.join(landing, f"items_{i}.csv"), "w", encoding="utf-8") as handle:
            handle.write(text)
        stream_metrics.run_to_completion(ingest.start_item_ingest(spark, landing, table, checkpoint))
    stream_metrics.run_to_completion(ingest.start_item_ingest(spark, landing, table, checkpoint))
    landed = ingest.landed_items(spark, table).orderBy("index").collect()
    assert [r["index"] for r in landed] == [0, 1, 2]
    assert landed[0].freight_value is None and landed[0].price == 10.5
    assert landed[1].shipping_limit_date is None and landed[2].shipping_limit_date is None
    landed_types = [(f.name, f.dataType) for f in ingest.landed_items(spark, table).schema]
    assert landed_types == [(f.name, f.dataType) for f in ingest.ITEM_FILE_SCHEMA]


def test_item_revenue_stream_joins_each_batch_and_survives_restarts(spark):
    base = tempfile.mkdtemp(prefix="souk-revenue-", dir="/tmp")
    source, checkpoint = os.path.join(base, "arriving"), os.path.join(base, "checkpoint")
    item_schema = "index bigint, order_id string, product_id string, price double, freight_value double"
    orders = spark.createDataFrame(
        [
            (0, "o1", "delivered", "2021-03-01 10:00:00"),
            (1, "o2", "delivered", "2021-01-05 10:00:00"),
            (2, "o2", "canceled", "2021-01-05 10:00:00"),  # re-exported order: its items count twice
        ],
        "index bigint, order_id string, order_status string, order_purchase_timestamp string",
    )
    products = spark.createDataFrame([(0, "p1", "a")], "index bigint, product_id string, product_category_name string")
    translation = spark.createDataFrame([(0, "a", "A")], "index bigint, product_category_name string, product_category_name_english string")
    batches = [
        [(0, "o1", "p1", 10.0, 1.0)],
        [(1, "o2", "p1", 5.0, 0.0), (2, "gone", "p1", 7.0, None)],  # a late month and an orphan item
        [],
    ]
    table = "souk_stream_test_revenue"
    for i, rows in enumerate(batches):
        if rows:
            spark.createDataFrame(rows, item_schema).write.parquet(os.path.join(source, f"batch{i}"))
        stream = stream_metrics.stream_table(spark, os.path.join(source, "*"), spark.createDataFrame([], item_schema).schema)
        query = stream_metrics.start_revenue_stream(stream, orders, products, translation, "month", table, checkpoint)
        stream_metrics.run_to_completion(query)
    spark.catalog.refreshTable(table)
    got = {r.year_month: r.revenue for r in spark.read.table(table).collect()}
    assert got == {"2021-01": 10.0, "2021-03": 11.0}


def test_quarantine_is_replaced_even_when_empty(spark):
    rejects = spark.createDataFrame([(1, "o1", True, False)], "index bigint, order_id string, price_missing boolean, freight_missing boolean")
    first = publish.write_quarantine(spark, rejects, "amount_rejects", "souk_quarantine_test")
    assert first.count() == 1
    second = publish.write_quarantine(spark, rejects.limit(0), "amount_rejects", "souk_quarantine_test")
    assert second.count() == 0
    assert spark.catalog.tableExists("souk_quarantine_test.quarantine_amount_rejects")

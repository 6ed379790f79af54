"""The whole batch run over a folder of small CSV exports written here.

Every row below is made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from souk.plans import run, transform
from souk.sources.extract import extract_sources
from souk.tables import MissingTablesError

EXPORTS = {
    "customers.csv": "index,customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
    "0,c1,u1,1000,são paulo,SP\n1,c2,u2,2000,rio,RJ\n2,c3,u3,,nowhere,\n",
    "sellers.csv": "index,seller_id,seller_zip_code_prefix,seller_city,seller_state\n0,s1,1000,são paulo,SP\n",
    "products.csv": "index,product_id,product_category_name,product_weight_g\n0,p1,cama,100\n1,p2,mesa,\n2,p3,,5\n",
    "orders.csv": "index,order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
    "order_delivered_customer_date\n"
    "0,o1,c1,delivered,2021-01-10 10:00:00,2021-01-10 11:00:00,2021-01-12 09:00:00\n"
    "1,o2,c2,canceled,2021-02-01 00:00:00,,\n"
    "2,o3,c3,delivered,N/A,,2021-03-01 00:00:00\n",
    "order_items.csv": "index,order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    "0,o1,1,p1,s1,2021-01-11 00:00:00,10.5,1.5\n1,o1,2,p2,s1,2021-01-11 00:00:00,NaN,2\n"
    "2,o2,1,p1,s1,2021-02-02 00:00:00,5,0\n3,o9,1,p3,s1,,7,1\n",
    "order_reviews.csv": "index,review_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp\n"
    '0,r1,o1,5,,"great, ""really""\nthanks",2021-01-13 00:00:00,2021-01-14 10:00:00\n'
    "1,r2,o2,2,,,2021-02-03 00:00:00,\n",
    "geoloc.csv": "index,geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n"
    "0,1000,-23.5,-46.6,sao paulo,SP\n1,1000,-23.6,-46.7,são paulo,SP\n",
    "translation.csv": "index,product_category_name,product_category_name_english\n0,cama,bed\n1,cama,bed\n",
}


def _export_folder(skip=()):
    folder = tempfile.mkdtemp(prefix="souk-exports-", dir="/tmp")
    for name, text in EXPORTS.items():
        if name not in skip:
            with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
                handle.write(text)
    return folder


def test_batch_run_end_to_end_and_rerun(spark):
    tables, manifest = extract_sources(spark, _export_folder())
    statuses = {r.table_name: r.status for r in manifest.collect()}
    assert statuses["order_pymts"] == "missing" and statuses["orders"] == "loaded"
    out = tempfile.mkdtemp(prefix="souk-out-", dir="/tmp")
    first = {r.table_name: tuple(r)[1:] for r in run.etl_run(spark, tables, out, "souk_pipeline_test").collect()}
    second = {r.table_name: tuple(r)[1:] for r in run.etl_run(spark, tables, out, "souk_pipeline_test").collect()}
    assert first == second
    assert first["fact_order_items"] == (4, False, True)
    assert first["dim_customers"] == (4, False, True)
    assert first["monthly_revenue"] == (2, True, True)
    assert first["top_categories"] == (2, True, True)
    assert spark.read.table("souk_pipeline_test.fact_order_items").count() == 4
    revenue = {r.year_month: r.revenue for r in spark.read.table("souk_pipeline_test.monthly_revenue").collect()}
    assert revenue == {"2021-01": 14.0, "2021-02": 5.0}
    top = [(r.product_category, r.revenue) for r in spark.read.table("souk_pipeline_test.top_categories").collect()]
    assert sorted(top) == [("bed", 17.0), ("mesa", 2.0)]
    assert os.path.isdir(os.path.join(out, "monthly_revenue.csv"))
    assert spark.read.parquet(os.path.join(out, run.PROFILE_FOLDER)).count() > 0


def test_missing_required_tables_are_all_named(spark):
    tables, _ = extract_sources(spark, _export_folder(skip=("orders.csv", "sellers.csv")))
    with pytest.raises(MissingTablesError) as error:
        transform.etl_transform(tables)
    assert error.value.missing == ["order_headers", "sellers"]


def test_transform_summary_counts(spark):
    tables, _ = extract_sources(spark, _export_folder(skip=("translation.csv", "geoloc.csv")))
    results, summary = transform.etl_transform(tables)
    counts = {r.table_name: r.n_rows for r in summary.collect()}
    assert counts["fact_order_items"] == 4 and counts["dim_customers"] == 3
    assert {r.category for r in results["fact_order_items"].collect()} == {"UNKNOWN"}


def test_command_line_run_over_parquet_exports(spark, small_dir, capsys):
    out = tempfile.mkdtemp(prefix="souk-cli-", dir="/tmp")
    run.main(["--data-dir", small_dir, "--out", out, "--database", "souk_cli_test", "--format", "parquet"])
    printed = capsys.readouterr().out
    for name in transform.RESULT_NAMES:
        assert name in printed
    assert spark.catalog.tableExists("souk_cli_test.fact_order_items")
    assert os.path.isdir(os.path.join(out, "monthly_revenue.csv"))

"""CSV reading, encoding detection, type inference and extraction on files written here.

The file contents are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from souk.sources import csv, extract


def _write(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    with open(path, "wb") as handle:
        handle.write(text.encode(encoding))
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="souk-csv-", dir="/tmp")


def test_quoted_lines_quotes_and_tokens(spark, folder):
    text = 'id,msg,n\n1,"he said ""hi"",\r\nthen left ",NA\n2,  spaced  ,null\n3,,7\n4\n'
    df = csv.read_csv_export(spark, _write(folder, "m.csv", text))
    assert df.dtypes == [("id", "bigint"), ("msg", "string"), ("n", "bigint")]
    rows = [tuple(r) for r in df.orderBy("id").collect()]
    assert rows == [(1, 'he said "hi",\r\nthen left ', None), (2, "  spaced  ", None), (3, None, 7), (4, None, None)]


def test_latin1_file_is_decoded_whole(spark, folder):
    path = _write(folder, "c.csv", "id,city\n1,são\n2,plain\n", "latin-1")
    assert csv.detect_encoding(spark, path) == csv.LATIN1
    assert [r.city for r in csv.read_csv_export(spark, path).orderBy("id").collect()] == ["são", "plain"]
    utf8 = _write(folder, "u.csv", "id,city\n1,são\n2,plain\n")
    assert csv.detect_encoding(spark, utf8) == csv.UTF8
    assert [tuple(r) for r in csv.read_csv_export(spark, utf8).collect()] == [tuple(r) for r in csv.read_csv_export(spark, path).collect()]


def test_each_file_of_a_folder_has_its_own_encoding(spark, folder):
    _write(folder, "part 1.csv", "id,city\n1,são\n", "latin-1")
    _write(folder, "part 2.csv", "id,city\n2,são\n")
    for df in (csv.read_csv_export(spark, folder), csv.read_csv_export(spark, folder, schema="id bigint, city string")):
        assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, "são"), (2, "são")]


def test_type_inference_over_the_whole_file(spark, folder):
    text = "a,b,c,d,e,f\n1,1.5,True,x,,99999999999999999999\n2,2,False,3,NA,1\n-3,1e3,TRUE,y,,2\n"
    types = csv.inferred_types(csv.read_raw_text(spark, _write(folder, "t.csv", text)))
    assert types == {"a": "bigint", "b": "double", "c": "boolean", "d": "string", "e": "double", "f": "double"}


def test_declared_schema_skips_inference(spark, folder):
    path = _write(folder, "s.csv", "a,b\n1,x\n2,NaN\n")
    df = csv.read_csv_export(spark, path, schema="a double, b string")
    assert df.dtypes == [("a", "double"), ("b", "string")]
    assert [tuple(r) for r in df.collect()] == [(1.0, "x"), (2.0, None)]


def test_extract_reports_missing_and_loaded(spark, folder):
    _write(folder, "orders.csv", "index,order_id\n0,a\n1,b\n")
    _write(folder, "translation.csv", "index,product_category_name,product_category_name_english\n0,x,X\n")
    tables, manifest = extract.extract_sources(spark, folder)
    report = {r.table_name: (r.status, r.n_rows, r.n_cols) for r in manifest.collect()}
    assert report["orders"] == ("loaded", 2, 2)
    assert report["translation"] == ("loaded", 1, 3)
    assert report["customers"] == ("missing", None, None)
    assert set(tables) == {"order_headers", "category_translation"}


def test_extract_reports_a_file_without_header_as_unreadable(spark, folder):
    _write(folder, "orders.csv", "index,order_id\n0,a\n")
    _write(folder, "sellers.csv", "")
    tables, manifest = extract.extract_sources(spark, folder)
    report = {r.table_name: r.status for r in manifest.collect()}
    assert report["sellers"] == "unreadable" and report["orders"] == "loaded"
    assert "sellers" not in tables


def test_extract_fails_when_nothing_loads(spark, folder):
    with pytest.raises(extract.NoSourcesError):
        extract.extract_sources(spark, folder)


def test_validation_names_every_missing_table(spark):
    df = spark.createDataFrame([(1, "a")], "index bigint, order_id string")
    with pytest.raises(KeyError) as error:
        extract.validate_sources({"order_headers": df}, spark)
    for name in ("order_items", "products", "customers", "sellers"):
        assert name in str(error.value)


def test_validation_lists_missing_columns(spark):
    plain = spark.createDataFrame([(1, "a")], "index bigint, order_id string")
    tables = {name: plain for name in ("order_headers", "order_items", "products", "customers", "sellers")}
    rows = {r.table_name: (r.required, r.present, r.missing_columns) for r in extract.validate_sources(tables, spark).collect()}
    assert rows["order_items"] == (True, True, ["freight_value", "price", "product_id"])
    assert rows["geoloc"] == (False, False, ["geolocation_zip_code_prefix"])
    assert rows["sellers"] == (True, True, [])

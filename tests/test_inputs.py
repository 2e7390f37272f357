"""Tests for parsing, column name cleaning and schema validation. Malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from staffspan.functions.dates import parse_date
from staffspan.functions.text import csv_fields, legal_name, legal_name_of
from staffspan.sources import schemas
from staffspan.sources.deliveries import (
    find_files_with_header_collisions,
    parse_delivered_rows,
)
from staffspan.sources.inputs import read_extract, read_tracker_sheet
from staffspan.sources.schemas import SchemaError, clean_column_names, conform_to_schema
from tests.checks import collect_sorted_rows
from tests.samples import make_delivery, make_extract_df, make_df, txn


def evaluate_expression(spark, expression, texts):
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    return dict(df.select("text", expression).collect())


def test_parse_date_accepts_only_valid_month_day_year_strings(spark):
    valid_dates = {
        "1/5/2024": date(2024, 1, 5),
        "01/05/2024": date(2024, 1, 5),
        "2/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date.min,
        "12/31/9999": date.max,
    }
    out_of_range = [
        "2/29/2023",
        "4/31/2024",
        "13/1/2024",
        "0/1/2024",
        "1/0/2024",
        "1/1/0000",
    ]
    malformed = [
        "2024-01-05",
        "1/5/24",
        "001/5/2024",
        "1/5/20245",
        "1/5/2024 0:00",
        "١/٥/٢٠٢٤",
    ]
    padded_or_empty = [" 1/5/2024", "1/5/2024 ", "1/5/2024\n", "", None]
    expected = valid_dates | dict.fromkeys(
        [*out_of_range, *malformed, *padded_or_empty]
    )
    assert evaluate_expression(spark, parse_date("text"), expected) == expected


def test_column_name_cleaning_matches_in_python_and_spark(spark):
    expected = {
        " Class (Code);": "Class_Code",
        "\xa0{City}\u3000": "City",
        "=No\ttes\n": "Notes",
        "( a )": "_a_",
        "Appt/Type, é.": "Appt/Type,_é.",
        "a\xa0b": "a\xa0b",
        "();": "",
    }
    assert {raw_name: legal_name(raw_name) for raw_name in expected} == expected
    assert (
        evaluate_expression(spark, legal_name_of(F.col("text")), expected) == expected
    )


def test_csv_fields_preserves_quoted_commas(spark):
    expected = {
        "a,b": ["a", "b"],
        '"a,b",c': ["a,b", "c"],
        ',"",': ["", "", ""],
        ' a ,","': [" a ", ","],
        "x" * 50_000: ["x" * 50_000],
    }
    assert evaluate_expression(spark, csv_fields(F.col("text")), expected) == expected


def test_column_name_collision_reports_both_names(spark):
    with pytest.raises(SchemaError, match=r"'a b', 'A_B'"):
        clean_column_names(spark.sql("SELECT 1 AS `a b`, 2 AS A_B"))


def test_all_schema_errors_are_reported_together(spark):
    invalid_df = (
        make_extract_df(spark, []).drop("pay_status").withColumn("eff_seq", F.lit(1.5))
    )
    with pytest.raises(
        SchemaError, match="pay_status is missing; eff_seq is double, not int"
    ):
        conform_to_schema(invalid_df, schemas.EXTRACT_SCHEMA)


@pytest.mark.parametrize(
    "pulled", ["9/16/2024", "2024-09-16", datetime(2024, 9, 16, 12)]
)
def test_source_types_are_converted(spark, pulled):
    source_columns = {
        "eff_seq": F.lit("10"),
        "eff_date": F.lit(date(2024, 1, 5)),
        "data_update_date": F.lit(pulled),
    }
    raw_df = make_extract_df(spark, [txn(None)]).withColumns(source_columns)
    converted_df = conform_to_schema(raw_df, schemas.EXTRACT_SCHEMA)
    assert collect_sorted_rows(converted_df, *source_columns) == [
        (10, "1/5/2024", date(2024, 9, 16))
    ]


def test_reads_catalog_table_with_column_mapping_and_hashed_ids(spark):
    rows = [txn("1/5/2024"), txn("1/5/2024"), txn("1/5/2024", position_no=11)]
    raw_df = (
        make_extract_df(spark, rows)
        .drop("txn_id")
        .withColumnRenamed("person_id", "Employee (ID)")
    )
    raw_df.createOrReplaceTempView("raw_pull")
    extract = read_extract(
        spark, "raw_pull", {"person_id": "employee (id)"}, hash_ids=True
    )
    assert collect_sorted_rows(extract, "person_id") == [(1,)] * 3
    assert len(set(collect_sorted_rows(extract, "txn_id"))) == 2


def test_tracker_sheet_is_read_with_normalized_headers(spark, tmp_path):
    path = tmp_path / "tracker.csv"
    path.write_bytes(
        '\ufeffPN ID, Position (Ref) ,No. of desks\r\nT1,"",2\r\nT2,007\r\n'.encode()
    )
    tracker = read_tracker_sheet(spark, str(path))
    assert tracker.columns == ["pn_id", "position_ref", "No._of_desks"]
    assert collect_sorted_rows(tracker) == [("T1", None, "2"), ("T2", "007", None)]


def test_duplicate_header_name_raises_schema_error(spark, tmp_path):
    path = tmp_path / "tracker.csv"
    path.write_text("pn_id,position_ref,notes,Notes\nT1,1,a,b\n")
    with pytest.raises(SchemaError, match="collide"):
        read_tracker_sheet(spark, str(path))


def test_each_delivered_file_is_parsed_with_its_own_header(spark):
    files = [
        make_delivery(1, '\ufeff\r\nPN ID,=Notes\r\nT1,"a, b",surplus\r\n\r\nT2\r\n'),
        make_delivery(2, 'Other,{notes},pn_id\nx,"",T3'),
        make_delivery(3, "pn_id,notes,PN ID\nT4,a,T5"),
        make_delivery(4, "pn_id\nT6", kind="positions"),
        make_delivery(5, None),
    ]
    deliveries = make_df(spark, schemas.DELIVERIES_SCHEMA, files)
    parsed_df = parse_delivered_rows(
        deliveries, "tracker", ["pn_id", "notes", "job_title"]
    )
    assert collect_sorted_rows(parsed_df, "file_id", "pn_id", "notes", "job_title") == [
        (1, "T1", "a, b", None),
        (1, "T2", None, None),
        (2, "T3", None, None),
    ]
    rejected_files = find_files_with_header_collisions(deliveries, "tracker")
    assert collect_sorted_rows(rejected_files, "file_id", "raw_names") == [
        (3, ["pn_id", "PN ID"])
    ]

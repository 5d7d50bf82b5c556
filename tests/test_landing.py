"""Long and wide landing files: parsing, loads, uploads and audit on hand-built lines (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F
from pricetide.sources import landing as ld

CATALOG_ROWS = [
    ("invented_goods", "All items", "invented_goods_index", "LONG.GOODS", "WIDE.GOODS"),
    ("education", "Education", "invented_education_index", "LONG.BOOKS", "WIDE.CP10"),
    ("medical_care", "Medical care", "invented_medical_care_index", "LONG.MEND", "WIDE.CP06"),
]
CATALOG_DDL = "category string, label string, normalized_series string, bls_series_id string, imf_series_id string"

BLS = [
    "series_id        \tyear\tperiod\t       value\tfootnote_codes\r",
    "LONG.GOODS      \t2024\tM01\t     100.000\t\r",
    "LONG.GOODS      \t2024\tM02\t     101.500\t\r",
    "LONG.GOODS      \t2024\tM03\t     -\t\r",
    "LONG.GOODS      \t2024\tM13\t     100.750\t\r",
    "LONG.MEND      \t2024\tM01\t     550.250\t\r",
    "UNMAPPED001      \t2024\tM01\t     99.000\t\r",
    "UNMAPPED001      \t2024\tM13\t     99.000\t\r",
]
IMF = [
    "﻿SERIES_CODE,NOTE,2024,2024-Q1,2024-M01,2024-M02,2024-M03",
    'WIDE.GOODS,"all items, monthly",9,9,140.25,,141.123456',
    "WIDE.CP06,health,,,120,121,122",
    "XXX.CPI._T.IX.M,unmapped,,,1,2,3",
    "WIDE.GOODS,repeat,,,140.5,,",
]
IMF_2025 = ["SERIES_CODE,NOTE,2025-M02,2025-M01", "WIDE.CP06,x, ,7"]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _catalog(spark):
    return spark.createDataFrame(CATALOG_ROWS, CATALOG_DDL)


def test_source_detect_names(spark):
    names = {"cu.data.IMF.csv": "bls", "x_IMF.csv": "imf", "imf.csv": None, "x_IMF.CSV": None, "cu.data.0": "bls"}
    df = spark.createDataFrame([(n, 1, dt.datetime(2024, 1, 1), None) for n in names], "file_name string, byte_size long, landed_at timestamp, chosen_category string")
    assert {r.file_name: r.source for r in ld.detect_sources(df).collect()} == names


def _landing(spark, rows):
    return spark.createDataFrame(
        [(n, 1, dt.datetime(2024, 1, 1, 0, i), c) for i, (n, c) in enumerate(rows)],
        "file_name string, byte_size long, landed_at timestamp, chosen_category string",
    )


def test_long_quoted_notes_and_an_empty_first_cell(spark):
    note = 'said "" often, ' * 12_000
    rows = spark.createDataFrame([(f'a,"{note}",1.5',), (",a,b",), ("",), ("a,,",)], "line string")
    cells = [r.c for r in rows.select(ld.split_csv(F.col("line")).alias("c")).collect()]
    assert cells == [["a", note.replace('""', '"'), "1.5"], ["", "a", "b"], [""], ["a", "", ""]]


def test_long_files_are_listed_in_read_order(spark):
    lines = _lines(spark, {"cu.data.b": BLS[:3], "cu.data.B": BLS[:1], "x_IMF.csv": IMF, "readme.txt": ["free text"]})
    rows = ld.long_file_scan(lines).orderBy("read_order").collect()
    assert [tuple(r) for r in rows] == [("cu.data.B", 1, 0), ("cu.data.b", 2, 2)]


def test_wide_lines_of_one_part_are_dealt_to_many_tasks(spark):
    rows = ld.wide_rows(_lines(spark, {"a_IMF.csv": IMF}).coalesce(1))
    assert "REPARTITION_BY_COL" in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.line_no for r in rows.collect()) == [2, 3, 4, 5]

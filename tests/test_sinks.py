"""CSV and labelled-text outputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T
from flightops.sinks.text import read_lines, write_labelled_text
from tests.compare import assert_same_rows

SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType()),
        T.StructField("airport_name", T.StringType()),
        T.StructField("unflown_distance", T.DoubleType()),
        T.StructField("unflown_pct", T.DoubleType()),
    ]
)

# Made-up names exercising quoting, separators, spaces and accents.
ROWS = [
    (1, 'Say "Hi", Field', 0.1 + 0.2, float("inf")),
    (2, None, 35315.100000000006, 12.5),
    (3, "Trailing space ", -0.0, 0.0),
    (4, " Ébepen\\Aérodrome, l'Est", 1e-300, 1e300),
]


def test_labelled_lines(spark, scratch):
    schema = "origin_city string, flights bigint, share_pct double, minutes double"
    df = spark.createDataFrame([("O'Hare \\ Ç", 26821, 1.0428, 9.07), (None, 5, 2.0, None)], schema)
    path = os.path.join(scratch, "text")
    write_labelled_text(df, path, {"share_pct": 4})
    lines = sorted(r.line for r in read_lines(spark, path).collect())
    assert lines == [
        "Row(origin_city='O\\'Hare \\\\ Ç', flights=26821, share_pct=Decimal('1.0428'), minutes=9.07)",
        "Row(origin_city=None, flights=5, share_pct=Decimal('2.0000'), minutes=None)",
    ]
    with pytest.raises(Exception):
        write_labelled_text(df, path, {"share_pct": 4})


def test_csv_rows_equal_report(spark, scratch):
    from flightops.plans import book, reports
    from tests.edge_star import edge_star

    report = reports.worst_airport_by_year_month(edge_star(spark))
    back = book.csv_round_trip(spark, report, os.path.join(scratch, "report"))
    assert_same_rows(back.collect(), report.collect())

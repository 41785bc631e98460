"""Readers with declared schemas, table registration and output folders."""

from __future__ import annotations

import os

from flightops.schemas import TABLES
from flightops.sources.files import read_table, register_tables
from flightops.workspace import OUTPUT_DIR_KEY, new_folder
from tests.conftest import folder


def test_tables_read_with_their_declared_schemas(spark):
    for name, schema in TABLES.items():
        df = read_table(spark, folder("sf0.001"), name)
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema], name


def test_registered_tables_answer_sql(spark):
    register_tables({"airports": read_table(spark, folder("sf0.001"), "airports")})
    assert spark.sql("SELECT COUNT(DISTINCT airport_id) FROM airports").first()[0] == spark.table("airports").count()


def test_new_folders_go_under_the_output_setting(spark, scratch):
    spark.conf.set(OUTPUT_DIR_KEY, scratch)
    try:
        a, b = new_folder(spark, "report"), new_folder(spark, "report")
    finally:
        spark.conf.unset(OUTPUT_DIR_KEY)
    assert a != b
    assert a.startswith(os.path.join(scratch, "flightops", "report-"))
    assert not os.path.exists(a)

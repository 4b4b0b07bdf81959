"""Keyword file selection, role binding helpers and the dashboard sort."""

import os

import pytest
from pyspark.sql import types as T
from filmlens.operators.schema import (
    CATALOG_ROLES,
    CURATED_SCHEMA,
    bind_columns,
    bind_roles,
    fill_missing_columns,
)
from filmlens.sources.csv_io import list_files_by_keyword, scan_by_keyword


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_keyword_scan_reads_matching_files_only(spark, scratch):
    _write(os.path.join(scratch, "a", "TMDB_export.csv"), "title,budget\nX,1000\n")
    _write(os.path.join(scratch, "a", "b", "millions_part2.csv"), "title,budget\nY,2000\n")
    _write(os.path.join(scratch, "scratch_notes.csv"), "title,budget\nZ,3000\n")
    _write(os.path.join(scratch, "tmdb_readme.txt"), "not a table\n")
    names = sorted(r.file_name for r in list_files_by_keyword(spark, scratch, ["tmdb", "MILLION"]).collect())
    assert names == ["TMDB_export.csv", "millions_part2.csv"]
    df = scan_by_keyword(spark, scratch, ["tmdb", "million"])
    assert sorted(r.title for r in df.collect()) == ["X", "Y"]
    with pytest.raises(FileNotFoundError):
        scan_by_keyword(spark, scratch, ["letterboxd"])


def test_roles_bind_by_alias_order_and_fall_back(spark):
    df = spark.createDataFrame([("h", "n", "2001", "5")], "Headline string, NAME string, Release string, BUDGET string")
    roles = bind_roles(df, CATALOG_ROLES)
    assert roles == {"title": "NAME", "date": "Release", "budget": "BUDGET", "revenue": None, "genres": None}
    only = spark.createDataFrame([("h",)], "Headline string")
    assert bind_roles(only, CATALOG_ROLES)["title"] == "Headline"
    bound = bind_columns(df, CATALOG_ROLES, {"budget": T.LongType()})
    assert bound.columns == ["title", "date", "budget", "revenue", "genres"]
    assert tuple(bound.first()) == ("n", "2001", 5, None, None)


def test_fill_missing_columns_adds_typed_nulls(spark):
    df = spark.createDataFrame([("t", 4.0)], "title string, rating double")
    out = fill_missing_columns(df, CURATED_SCHEMA)
    assert dict(out.dtypes) == {"title": "string", "rating": "double", "genres": "string", "budget": "bigint",
                                "revenue": "bigint"}


def test_single_file_write(spark, scratch):
    from filmlens.sources.csv_io import scan_csv, write_csv

    df = spark.range(50).selectExpr("cast(id as string) as id", "concat('t', id) as title").repartition(4)
    out = os.path.join(scratch, "one")
    write_csv(df, out, single_file=True)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    assert scan_csv(spark, out).count() == 50

"""A hand-written pair of exports with a known curated answer, end to end
from CSV files to the curated table, plus header and column variants."""

import os

import pytest
from pyspark.sql import functions as F

from filmlens.plans.curate import curate, prepare, run_curation_job, stage_counts
from filmlens.plans import queries as q
from filmlens.plans.explore import explore
from filmlens.operators.exploration import summary_metrics, rating_bounds
from filmlens.sources.csv_io import scan_csv, write_csv

# Invented exports: remakes, amounts below the floor, a quoted title, a
# non-Latin title that only shares the empty key, an out-of-range rating.
CATALOG_CSV = """id,title,genres,release_date,budget,revenue
1,Harbor Lights,Action|Adventure,1999-03-31,63000000.0,463517383
2,Harbor Lights,Drama,2019-05-01,5000000,9000000
3,Café Noir,Comedy|Romance,15/06/2001,10000000,3000000000
4,Iron-Moth,Science Fiction|Action,2002,1000,1000
5,Tiny,Drama,2003-01-01,999.9,5000
6,Junk,Drama,2004-01-01,n/a,5000
7,No Year,Drama,,5000,5000
8,"The ""Big"" Day",,2005-07-07,2000,8000
9,千と千尋,Animation,2001-07-20,19000000,274925095
10,Overrated,Horror,2006-01-01,5000,5000
11,Star-Crossed,Drama,2007-01-01,5000,5000
"""

RATINGS_CSV = """id,name,date,rating
1,HARBOR LIGHTS!,1999,4.2
2,Harbor Lights,2019,2.5
3,Café Noir,2001,"3,5"
4,IronMoth,2002,0
5,Tiny,2003,3
6,Junk,2004,3
7,No Year,,3
8,The Big Day,2005,5
9,기생충,2001,3.5
10,Overrated,2006,7.5
11,Star Crossed,2007,3
"""

EXPECTED = {
    ("Harbor Lights", "Action, Adventure", 4.2, 63000000, 463517383),
    ("Café Noir", "Comedy, Romance", 3.5, 10000000, 3000000000),
    ("Iron-Moth", "Science Fiction, Action", 0.0, 1000, 1000),
    ("The 'Big' Day", None, 5.0, 2000, 8000),
    ("千と千尋", "Animation", 3.5, 19000000, 274925095),
}


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def golden(spark, scratch):
    cat = scan_csv(spark, _write(scratch, "catalog.csv", CATALOG_CSV))
    rat = scan_csv(spark, _write(scratch, "ratings.csv", RATINGS_CSV))
    return cat, rat


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_golden_curation(golden):
    cat, rat = golden
    curated = curate(cat, rat)
    assert curated.columns == ["title", "genres", "rating", "budget", "revenue"]
    assert rows(curated) == EXPECTED


def test_golden_metrics(golden):
    curated = curate(*golden)
    m = summary_metrics(curated).first()
    assert m.n_films == 5 and round(m.avg_rating, 2) == 3.24 and m.avg_revenue == 747690295
    assert tuple(rating_bounds(curated).first()) == (0.0, 5.0)


def test_golden_stage_counts(golden):
    counts = {r.stage: r.n_rows for r in stage_counts(prepare(*golden)).collect()}
    assert counts == {"catalog_rows": 11, "ratings_rows": 11, "catalog_floored": 9, "joined": 7, "rated": 6,
                      "curated": 5}


def test_job_writes_csv_and_reports(golden, spark, scratch):
    out = os.path.join(scratch, "out")
    _, counts = run_curation_job(prepare(*golden), out)
    assert counts["curated"] == 5 and counts["joined"] == 7
    run_curation_job(prepare(*golden), out)  # a rerun replaces the output
    back = scan_csv(spark, out)
    assert back.count() == 5
    assert {r.title for r in back.collect()} == {e[0] for e in EXPECTED}


def test_curation_from_a_folder_of_exports(spark, scratch):
    # Made-up files: two catalogs with other headers, one of them quoted over two lines, and files that take no part.
    lines = CATALOG_CSV.splitlines()
    for place in ("a b/c", "d"):
        os.makedirs(os.path.join(scratch, place))
    _write(scratch, "a b/c/tmdb [new] part.CSV", "\n".join(lines[:5]) + "\n")
    others = [r.split(",") for r in lines[5:] if '"' not in r] + [["8", '"The ""Big"" Day"', "", "2005-07-07", "2000", "8000"]]
    _write(scratch, "d/Millions.csv", "Movie,Revenue,BUDGET,genres,Released,Note\n" + "".join(
        f'{t},{v},{b},{g},{d},"one\ntwo"\n' for _, t, g, d, b, v in others))
    _write(scratch, "tmdb.txt", "title\nx\n")
    _write(scratch, "tmdb-empty.csv", "")
    with pytest.raises(FileNotFoundError):
        q.curate_export_folder(spark, scratch)
    _write(scratch, "Letterboxd.csv", RATINGS_CSV)
    _write(scratch, "scores.csv", RATINGS_CSV.replace("4.2", "5"))
    assert rows(q.curate_export_folder(spark, scratch)) == EXPECTED


def test_renamed_headers(golden):
    cat, rat = golden
    cat2 = cat.select(F.col("title").alias("Headline"), "genres", F.col("release_date").alias("Released"),
                      F.col("budget").alias("Budget"), F.col("revenue").alias("REVENUE"))
    rat2 = rat.select(F.col("name").alias("Film"), F.col("date").alias("Year"), F.col("rating").alias("Score"))
    assert rows(curate(cat2, rat2)) == EXPECTED


def test_title_only_when_a_side_has_no_date(golden):
    cat, rat = golden
    got = {r.title for r in curate(cat, rat.drop("date")).collect()}
    assert "No Year" in got


def test_missing_genres_gives_null_genres(golden):
    cat, rat = golden
    got = rows(curate(cat.drop("genres"), rat))
    assert got == {(t, None, r, b, v) for t, g, r, b, v in EXPECTED}


@pytest.mark.parametrize("side,column", [("catalog", "budget"), ("catalog", "revenue"), ("ratings", "rating")])
def test_missing_measure_gives_empty_table(golden, side, column):
    cat, rat = golden
    cat = cat.drop(column) if side == "catalog" else cat
    rat = rat.drop(column) if side == "ratings" else rat
    out = curate(cat, rat)
    assert out.count() == 0
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "string", "double", "bigint", "bigint"]


def test_job_counts_rows_when_nothing_can_be_curated(spark, data_dir, scratch):
    catalog, ratings = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("film_catalog", "film_ratings"))
    table, counts = run_curation_job(prepare(catalog.drop("budget"), ratings), os.path.join(scratch, "out"))
    assert table.count() == 0
    assert counts == {"catalog_rows": catalog.count(), "ratings_rows": ratings.count(), "catalog_floored": 0,
                      "joined": 0, "rated": 0, "curated": 0}


def test_typed_amounts_and_dates(golden, spark):
    cat, rat = golden
    typed = cat.select("title", "genres", F.col("release_date").try_cast("date").alias("release_date"),
                       F.col("budget").try_cast("double").alias("budget"),
                       F.col("revenue").try_cast("double").alias("revenue"))
    got = {r.title for r in curate(typed, rat).collect()}
    # Only ISO dates parse as dates, so '15/06/2001' and '2002' lose their year.
    assert {"Harbor Lights", "千と千尋"} <= got and "Tiny" not in got


def test_explore_genre_selection(golden):
    curated = curate(*golden)
    assert {r.title for r in explore(curated, genres=["Fiction"]).collect()} == {"Iron-Moth"}
    assert explore(curated, genres=["Fiction"], exact=True).count() == 0
    assert explore(curated, genres=[]).count() == 5
    vocab = ["Action", "Adventure", "Animation", "Comedy", "Romance", "Science Fiction"]
    assert explore(curated, genres=vocab).count() == 4
    assert explore(curated, rating_range=(1.0, 2.0)).count() == 0


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up values with quotes, commas, line breaks and edge spaces.
    data = [("1", 'say "hi", ok', "line one\nline two", "  padded  "), ("2", "", None, "\\back\\")]
    df = spark.createDataFrame(data, "id string, a string, b string, c string")
    path = os.path.join(scratch, "rt")
    write_csv(df, path)
    back = {tuple(r) for r in scan_csv(spark, path).collect()}
    assert back == {("1", 'say "hi", ok', "line one\nline two", "  padded  "), ("2", None, None, "\\back\\")}

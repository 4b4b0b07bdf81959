"""Named queries over a folder of export tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``film_catalog``, ``film_ratings``, ``film_scores``, ``box_office``,
``view_requests``) and returns a lazy DataFrame.  Jobs with side effects
(CSV writes, streams) write under the session's shared working folder, see
:func:`filmlens.sources.tables.shared_dir`, or under ``filmlens.output.dir``
when that session setting is given.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.operators.cleaning import clean_catalog as _clean_catalog
from filmlens.operators.cleaning import clean_ratings as _clean_ratings
from filmlens.operators.exploration import (
    genre_vocabulary,
    preview,
    rating_bounds,
    rating_distribution,
    summary_metrics,
    top_by_revenue,
)
from filmlens.operators.linking import filter_financials, link_title, link_title_year as _link_title_year
from filmlens.operators.linking import fanout_by_key
from filmlens.operators.schema import CURATED_COLUMNS, cast_measures
from filmlens.plans import bind, curate as cur, explore as exp, history, merge, review
from filmlens.sources.csv_io import keyword_condition, scan_csv, scan_exports, write_csv
from filmlens.sources.tables import (
    BOX_OFFICE,
    CATALOG,
    RATINGS,
    REQUESTS,
    SCORES,
    fresh_dir,
    materialize,
    qualified_path,
    read_table,
    shared_dir,
    table_path,
)
from filmlens.streaming import curation as curation_stream
from filmlens.streaming import requests as request_stream

# Keywords that mark the export files of each side, matched in lower case.
CATALOG_KEYWORDS = ("tmdb", "million")
RATINGS_KEYWORDS = ("letterboxd",)
# The dashboard's sample view: ratings 2.0 to 4.5 in the Action or Fiction genres.
EXPLORE_RANGE = (2.0, 4.5)
EXPLORE_GENRES = ("Action", "Fiction")


def output_dir(spark: SparkSession) -> str:
    """Where jobs keep their named outputs: ``filmlens.output.dir`` if set,
    else ``<shared folder>/filmlens-output``."""
    configured = spark.conf.get("filmlens.output.dir", None)
    return configured.rstrip("/") if configured else os.path.join(shared_dir(spark), "filmlens-output")


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, CATALOG), read_table(spark, root, RATINGS)


def _inputs(spark: SparkSession, root: str, **options) -> cur.CurationInputs:
    catalog, ratings = _tables(spark, root)
    return cur.prepare(catalog, ratings, **options)


def curated_table(spark: SparkSession, root: str) -> DataFrame:
    """The curated table of the folder's catalog and ratings exports."""
    return cur.curate_inputs(_inputs(spark, root, match="title_year"))


# Cleaning and matching ------------------------------------------------------------


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog row with its matching key, year, genres and amounts."""
    return _clean_catalog(read_table(spark, root, CATALOG)).select(
        "id", "title", "title_key", "year", "genres", "budget", "revenue"
    )


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every ratings row with its matching key, year and validated rating."""
    return _clean_ratings(read_table(spark, root, RATINGS), title_as="name").select(
        "id", "name", "title_key", "year", "rating"
    )


def catalog_financial_floor(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows whose budget and revenue both reach the 1000 floor."""
    return filter_financials(clean_catalog(spark, root))


def link_title_year(spark: SparkSession, root: str) -> DataFrame:
    """Every floored catalog row paired with every ratings row of equal title
    key and year."""
    inputs = _inputs(spark, root, match="title_year")
    return _link_title_year(inputs.floored(), inputs.ratings)


def link_title_only(spark: SparkSession, root: str) -> DataFrame:
    """Every floored catalog row paired with every ratings row of equal title
    key, whatever their years."""
    inputs = _inputs(spark, root, match="title")
    return link_title(inputs.floored(), inputs.ratings)


def rated_links(spark: SparkSession, root: str) -> DataFrame:
    """Title-and-year pairs with a valid rating, as curated candidates."""
    return cur.rated_links(_inputs(spark, root, match="title_year"))


def link_fanout_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Rows and pairs per (title key, year) met on both sides."""
    inputs = _inputs(spark, root, match="title_year")
    return fanout_by_key(inputs.floored(), inputs.ratings).select(
        "title_key", "year", "catalog_rows", "ratings_rows", "pairs"
    )


def title_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Title keys carried by two or more differently spelled titles."""
    cat = clean_catalog(spark, root).where(F.col("title").isNotNull())
    return (
        cat.groupBy("title_key")
        .agg(F.countDistinct("title").alias("n_titles"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_titles") >= 2)
    )


# Reading and binding sources ------------------------------------------------------


def _csv_round_trip(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(spark, label)
    write_csv(df, path)
    return scan_csv(spark, path)


def scan_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """The catalog export written as quoted CSV and read back as text."""
    return _csv_round_trip(spark, read_table(spark, root, CATALOG), "catalog-csv")


def scan_ratings_csv(spark: SparkSession, root: str) -> DataFrame:
    """The ratings export written as quoted CSV and read back as text."""
    return _csv_round_trip(spark, read_table(spark, root, RATINGS), "ratings-csv")


def bind_catalog_sources(spark: SparkSession, root: str) -> DataFrame:
    """Both catalog exports bound by column role to one cleaned schema."""
    return bind.catalog_sources({CATALOG: read_table(spark, root, CATALOG), BOX_OFFICE: read_table(spark, root, BOX_OFFICE)})


def bind_rating_sources(spark: SparkSession, root: str) -> DataFrame:
    """Both ratings exports bound by column role to one cleaned schema."""
    return bind.rating_sources({RATINGS: read_table(spark, root, RATINGS), SCORES: read_table(spark, root, SCORES)})


def select_sources_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Export files feeding each side, found by keyword, with row counts.
    Fails when a side has no matching file."""
    catalog, ratings = _tables(spark, root)
    parts = []
    for role, df, words in (("catalog", catalog, CATALOG_KEYWORDS), ("ratings", ratings, RATINGS_KEYWORDS)):
        files = df.where(keyword_condition("source_file", words)).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        if files.isEmpty():
            raise FileNotFoundError(f"no {role} export file name contains any of {words}")
        parts.append(files.select(F.lit(role).alias("role"), "source_file", "n_rows"))
    return parts[0].unionByName(parts[1])


# Curation -------------------------------------------------------------------------


def _run_curation(spark: SparkSession, inputs: cur.CurationInputs, name: str) -> DataFrame:
    table, _ = cur.run_curation_job(inputs, os.path.join(output_dir(spark), name))
    return table


def curate_films(spark: SparkSession, root: str) -> DataFrame:
    """The curation job: writes the curated table as a CSV folder under the
    output folder (``curated_films``), logs the stage counts and returns the
    curated table."""
    return _run_curation(spark, _inputs(spark, root), "curated_films")


def curate_films_by_source_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Curation restricted to rows from files named with the side's keywords;
    fails when a side keeps no row."""
    catalog, ratings = _tables(spark, root)
    catalog = catalog.where(keyword_condition("source_file", CATALOG_KEYWORDS))
    ratings = ratings.where(keyword_condition("source_file", RATINGS_KEYWORDS))
    for side, df in (("catalog", catalog), ("ratings", ratings)):
        if df.isEmpty():
            raise FileNotFoundError(f"no {side} rows come from a file named with the {side} keywords")
    inputs = cur.prepare(catalog, ratings)
    return _run_curation(spark, inputs, "curated_films_by_keyword")


def curate_films_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Curation over both catalog exports and both ratings exports."""
    catalog = bind_catalog_sources(spark, root)
    ratings = bind_rating_sources(spark, root)
    inputs = cur.from_cleaned(catalog, ratings, on_year=True)
    return _run_curation(spark, inputs, "curated_films_all_sources")


def curate_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The curation job over a folder tree of CSV exports: finds each side's files
    by the keywords in their names, at any depth, and fails when a side has none.
    Otherwise like :func:`curate_films`; writes ``curated_export_folder``."""
    catalogs, ratings = (scan_exports(spark, folder, words) for words in (CATALOG_KEYWORDS, RATINGS_KEYWORDS))
    return _run_curation(spark, cur.prepare_exports(catalogs, ratings), "curated_export_folder")


def curate_films_title_only(spark: SparkSession, root: str) -> DataFrame:
    """Curation matching on the title key alone."""
    inputs = _inputs(spark, root, match="title")
    return _run_curation(spark, inputs, "curated_films_title_only")


def curate_films_without_empty_keys(spark: SparkSession, root: str) -> DataFrame:
    """Curation that refuses matches on the empty title key."""
    return cur.curate_inputs(_inputs(spark, root, match="title_year", drop_empty=True))


def curate_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each stage of the curation job."""
    return cur.stage_counts(_inputs(spark, root, match="title_year"))


def curate_dedupe_losses(spark: SparkSession, root: str) -> DataFrame:
    """Raw titles whose several rated matches collapse to one curated row."""
    return cur.dedupe_losses(_inputs(spark, root, match="title_year"))


def curated_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The curated table written as CSV and read back with numeric measures."""
    back = _csv_round_trip(spark, curated_table(spark, root).select(*CURATED_COLUMNS), "curated-csv")
    return cast_measures(back).select(*CURATED_COLUMNS)


def _written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """``table`` written as Parquet under the output folder, in place of the
    previous one, and read from there."""
    path = os.path.join(output_dir(spark), name)
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def _merged_records(spark: SparkSession, root: str) -> DataFrame:
    exports = (CATALOG, BOX_OFFICE, RATINGS, SCORES)
    return merge.merge_records(bind_catalog_sources(spark, root), bind_rating_sources(spark, root), exports)


def merge_film_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per film from all four exports, so that what one lacks comes
    from another; written to ``merged_films``."""
    return _written(spark, _merged_records(spark, root), "merged_films")


def curated_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each curated film as the export files were delivered one
    after another; written to ``curated_history``."""
    catalog, ratings = _tables(spark, root)
    versions = history.curated_history(_clean_catalog(catalog, keep=("source_file",)), _clean_ratings(ratings, keep=("source_file",)).drop("title"))
    return _written(spark, versions, "curated_history")


# Exploration ----------------------------------------------------------------------


def curated_rating_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest curated rating (0 and 5 for an empty table)."""
    return rating_bounds(curated_table(spark, root))


def curated_genre_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct genre tokens of the curated table."""
    return genre_vocabulary(curated_table(spark, root))


def _default_view(spark: SparkSession, root: str) -> DataFrame:
    return exp.default_view(curated_table(spark, root))


def dashboard_default_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Film count, mean rating and mean revenue of the first view."""
    return summary_metrics(_default_view(spark, root))


def dashboard_default_preview(spark: SparkSession, root: str) -> DataFrame:
    """First 200 rows of the first view by rating, highest first."""
    return preview(_default_view(spark, root), by="rating", ascending=False)


def dashboard_default_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Films per exact rating value in the first view."""
    return rating_distribution(_default_view(spark, root))


def dashboard_default_top_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-revenue films of the first view."""
    return top_by_revenue(_default_view(spark, root))


def explore_view(spark: SparkSession, root: str) -> DataFrame:
    """Curated films rated 2.0 to 4.5 in the Action or Fiction genres."""
    return exp.explore(curated_table(spark, root), EXPLORE_RANGE, EXPLORE_GENRES)


def explore_view_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Film count, mean rating and mean revenue of that view."""
    return summary_metrics(explore_view(spark, root))


def metrics_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean rating and mean revenue per genre of the vocabulary."""
    return exp.metrics_per_genre(materialize(spark, curated_table(spark, root)))


def rating_distribution_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Films per exact rating value within each genre."""
    return exp.rating_distribution_per_genre(materialize(spark, curated_table(spark, root)))


def top_revenue_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-revenue films within each genre."""
    return exp.top_revenue_per_genre(materialize(spark, curated_table(spark, root)))


# Dashboard filter requests ----------------------------------------------------------


def _requests(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The requests and the curated table, materialized once because every
    request answer reads it several times."""
    return read_table(spark, root, REQUESTS), materialize(spark, curated_table(spark, root))


# Streams -----------------------------------------------------------------------------


def _stream_folder(spark: SparkSession, name: str, root: str) -> str:
    """A stable folder per stream and input folder, so a rerun resumes."""
    tag = hashlib.sha1(qualified_path(spark, root).encode()).hexdigest()[:10]
    return os.path.join(output_dir(spark), f"{name}-{tag}")


def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table as a stream of its files, whether it is one file or a folder
    of part files.  Written as a pattern, the path may name either."""
    path = table_path(root, name)
    return spark.readStream.schema(read_table(spark, root, name).schema).parquet(f"{path[:-1]}[{path[-1]}]")


def curate_films_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the curated table current while ratings rows stream in; process
    what has arrived, then return the table as of the last batch."""
    folder = _stream_folder(spark, "curate_films_stream", root)
    query = curation_stream.start_curation_stream(read_table(spark, root, CATALOG), _stream_of(spark, root, RATINGS), folder)
    query.awaitTermination()
    return curation_stream.current_curated(spark, folder)


def request_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Answer filter requests as they stream in, each request id once;
    process what has arrived, then return every answer written so far."""
    folder = _stream_folder(spark, "request_metrics_stream", root)
    query = request_stream.start_request_stream(curated_table(spark, root), _stream_of(spark, root, REQUESTS), folder)
    query.awaitTermination()
    return request_stream.answers(spark, folder)


# Audits ------------------------------------------------------------------------------


def curated_title_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Curated titles shared by several raw catalog titles once pairs of
    backslashes are deleted and double quotes turned into single quotes: one
    row per (title, raw_title), with n_raw_titles behind that title."""
    inputs = _inputs(spark, root, match="title_year")
    raw = cur.curate_raw_titles(inputs)
    per_title = raw.groupBy("title").agg(F.count(F.lit(1)).alias("n_raw_titles")).where(F.col("n_raw_titles") >= 2)
    return raw.join(per_title, "title").select("title", "raw_title", "n_raw_titles")


def rating_source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per (title key, year) rated in both ratings exports: rows and mean
    rating in each, and the absolute difference of the means, to tell
    whether the second export can stand in for the first."""
    bound = bind_rating_sources(spark, root).where(
        F.col("rating").isNotNull() & F.col("title_key").isNotNull() & F.col("year").isNotNull()
    )
    per_side = bound.groupBy("title_key", "year").agg(
        F.count(F.when(F.col("source") == RATINGS, 1)).alias("ratings_rows"),
        F.avg(F.when(F.col("source") == RATINGS, F.col("rating"))).alias("ratings_mean"),
        F.count(F.when(F.col("source") == SCORES, 1)).alias("scores_rows"),
        F.avg(F.when(F.col("source") == SCORES, F.col("rating"))).alias("scores_mean"),
    )
    both = per_side.where((F.col("ratings_rows") > 0) & (F.col("scores_rows") > 0))
    return both.withColumn("abs_diff", F.abs(F.col("ratings_mean") - F.col("scores_mean")))


def missed_links(spark: SparkSession, root: str) -> DataFrame:
    """Ratings that probably belong to films without a rated match: the same
    title but for accents, punctuation and spacing, at most a year apart."""
    catalog = clean_catalog(spark, root).withColumnRenamed("id", "catalog_id")
    return review.missed_links(catalog, clean_ratings(spark, root).withColumnRenamed("id", "rating_id"))


def revenue_surprises(spark: SparkSession, root: str) -> DataFrame:
    """How much more or less each curated film earned than films of its budget
    and rating do."""
    return review.revenue_surprises(materialize(spark, curated_table(spark, root)))


def catalog_row_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For every catalog row, whether it reaches the curated table or why not."""
    inputs = _inputs(spark, root, match="title_year")
    return review.row_outcomes(_clean_catalog(read_table(spark, root, CATALOG), keep=("id", "source_file")), inputs)


def second_exports_changes(spark: SparkSession, root: str) -> DataFrame:
    """Films that the second catalog and ratings exports add to the curated table
    or change in it."""
    return review.source_changes(bind_catalog_sources(spark, root), bind_rating_sources(spark, root), CATALOG, RATINGS)


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing, rejected and usable values per export file and field."""
    return review.cleaning_report(*_tables(spark, root))


def curate_floor_choices(spark: SparkSession, root: str) -> DataFrame:
    """What other budget and revenue floors would do to the curated table."""
    return review.floor_choices(_inputs(spark, root, match="title_year"))


def genre_trends(spark: SparkSession, root: str) -> DataFrame:
    """Share of films, return on budget and rating of each genre by release year,
    over the merged records of all exports."""
    return merge.genre_trends(_merged_records(spark, root))

"""The curation job: two raw exports -> one curated film table.

Plan, per side, in one lazy DataFrame:

* bind the export's columns by role and clean them (one projection);
* catalog: keep rows whose budget and revenue reach the floors;
* ratings: aggregate per match key (title key and year, or title key alone)
  into the best valid rating and the row counts.  A catalog row's candidates
  differ only in their rating, so only the best one can win;
* join the floored catalog rows to that per-key table (many-to-one: the hot
  empty key is one row on the ratings side), drop keys without a rating;
* keep one row per raw title by a total survivor order
  (:data:`~filmlens.operators.dedupe.SURVIVOR_ORDER`), then clean the title.

Shuffles: the ratings aggregation (map-side combined), the join on the key
and the per-title deduplication (with a partial per-task limit).  AQE picks a
broadcast join when the per-key table turns out small, and splits skewed key
partitions otherwise.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from filmlens.functions.cleaning import sanitize_title
from filmlens.operators.cleaning import clean_catalog, clean_ratings, has_date_column
from filmlens.operators.dedupe import dedupe_titles
from filmlens.operators.linking import (
    drop_empty_keys,
    filter_rated,
    link_pairs,
    match_keys,
    reaches_floors,
)
from filmlens.operators.schema import CURATED_COLUMNS, project_curated
from filmlens.sources.csv_io import write_csv
from filmlens.sources.tables import materialize

log = logging.getLogger(__name__)

STAGES = ("catalog_rows", "ratings_rows", "catalog_floored", "joined", "rated", "curated")


@dataclass(frozen=True)
class CurationInputs:
    """Cleaned sides of a curation run and the match it uses."""

    catalog: DataFrame  # catalog_id?, title, title_key, year, genres, budget, revenue
    ratings: DataFrame  # rating_id?, title_key, year, rating
    on_year: bool
    drop_empty_keys: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        return match_keys(self.on_year)

    def wanted(self) -> Column:
        """Whether a catalog row may take part in the match."""
        return reaches_floors() & (F.col("title_key") != "") if self.drop_empty_keys else reaches_floors()

    def floored(self) -> DataFrame:
        return self.catalog.where(self.wanted())

    def matchable_ratings(self) -> DataFrame:
        return drop_empty_keys(self.ratings) if self.drop_empty_keys else self.ratings


def prepare(
    catalog_raw: DataFrame,
    ratings_raw: DataFrame,
    match: str = "auto",
    drop_empty: bool = False,
) -> CurationInputs:
    """Clean both raw exports and decide the match.

    ``match`` is ``"title_year"``, ``"title"`` or ``"auto"``: match on the
    year only when both exports have a date column."""
    catalog = clean_catalog(catalog_raw).withColumnRenamed("id", "catalog_id")
    ratings = clean_ratings(ratings_raw).drop("title").withColumnRenamed("id", "rating_id")
    if match == "auto":
        on_year = has_date_column(catalog_raw, "catalog") and has_date_column(ratings_raw, "ratings")
    elif match in ("title_year", "title"):
        on_year = match == "title_year"
    else:
        raise ValueError(f"unknown match {match!r}")
    if not on_year:
        log.warning("matching catalog and ratings rows on the title key alone")
    return CurationInputs(catalog, ratings, on_year, drop_empty)


def prepare_exports(catalogs: Sequence[DataFrame], ratings: Sequence[DataFrame]) -> CurationInputs:
    """Clean several raw exports of each side, whatever their headers, and decide
    the match as :func:`prepare` does: on the year too when both sides have an
    export with a date column.  Rows of exports without one then match nothing."""
    sides = (clean_catalog(c, keep=()) for c in catalogs), (clean_ratings(r, keep=()) for r in ratings)
    catalog, rating = (reduce(DataFrame.unionByName, side) for side in sides)
    on_year = any(has_date_column(c, "catalog") for c in catalogs) and any(has_date_column(r, "ratings") for r in ratings)
    return CurationInputs(catalog, rating, on_year)


def from_cleaned(catalog: DataFrame, ratings: DataFrame, on_year: bool = True, drop_empty: bool = False) -> CurationInputs:
    """Curation inputs from already cleaned (and possibly bound) tables."""
    return CurationInputs(catalog, ratings, on_year, drop_empty)


def ratings_per_key(inputs: CurationInputs, rated_only: bool = False) -> DataFrame:
    """Per match key: the best valid rating, rated rows and all rows.  With
    ``rated_only`` unrated rows are dropped before the shuffle (the row
    counts then cover rated rows only)."""
    keys = inputs.keys
    r = inputs.matchable_ratings()
    if rated_only:
        r = filter_rated(r)
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (
        r.where(cond)
        .groupBy(*keys)
        .agg(
            F.max("rating").alias("best_rating"),
            F.count("rating").alias("n_rated"),
            F.count(F.lit(1)).alias("n_ratings"),
        )
    )


def matched_catalog(inputs: CurationInputs, rated_only: bool = False) -> DataFrame:
    """Floored catalog rows joined to their key's rating summary."""
    return inputs.floored().join(ratings_per_key(inputs, rated_only), list(inputs.keys), "inner")


def _curate_from_matches(matched: DataFrame) -> DataFrame:
    cands = filter_rated(matched.withColumnRenamed("best_rating", "rating"))
    survivors = dedupe_titles(cands.select("title", "genres", "rating", "budget", "revenue"), ["title"])
    return project_curated(survivors.withColumn("title", sanitize_title("title")))


def curate_inputs(inputs: CurationInputs) -> DataFrame:
    """The curated table: one row per distinct raw catalog title with a rated
    match.  Columns title, genres, rating, budget, revenue."""
    return _curate_from_matches(matched_catalog(inputs, rated_only=True))


def curate_raw_titles(inputs: CurationInputs) -> DataFrame:
    """(title, raw_title) for every curated row: the output title next to
    the raw catalog title it was cleaned from."""
    cands = filter_rated(matched_catalog(inputs, rated_only=True).withColumnRenamed("best_rating", "rating"))
    survivors = dedupe_titles(cands.select("title", "genres", "rating", "budget", "revenue"), ["title"])
    return survivors.select(sanitize_title("title").alias("title"), F.col("title").alias("raw_title"))


def curate(
    catalog_raw: DataFrame,
    ratings_raw: DataFrame,
    match: str = "auto",
    drop_empty: bool = False,
) -> DataFrame:
    """Raw catalog and ratings exports -> curated table (lazy; no action)."""
    return curate_inputs(prepare(catalog_raw, ratings_raw, match, drop_empty))


def rated_links(inputs: CurationInputs) -> DataFrame:
    """Every rated match pair, shaped as a curated candidate:
    catalog_id, rating_id, title (raw), genres, rating, budget, revenue."""
    cat = inputs.floored().select("catalog_id", "title", "genres", "budget", "revenue", *inputs.keys)
    rat = filter_rated(inputs.matchable_ratings()).select("rating_id", "rating", *inputs.keys)
    return link_pairs(cat, rat, inputs.keys).select(
        "catalog_id", "rating_id", "title", "genres", "rating", "budget", "revenue"
    )


def stage_counts(inputs: CurationInputs) -> DataFrame:
    """Row counts per stage (stage, n_rows).  Each side is counted in one pass
    and the last three stages share one match: matches are summed per raw
    title from the counts of its keys, so no pair is built to count them."""
    every = F.count(F.lit(1))
    per_title = matched_catalog(inputs).groupBy("title").agg(F.sum("n_ratings").alias("joined"), F.sum("n_rated").alias("rated"))
    totals = (
        inputs.catalog.agg(every.alias("catalog_rows"), F.count_if(inputs.wanted()).alias("catalog_floored")),
        inputs.ratings.agg(every.alias("ratings_rows")),
        per_title.agg(F.sum("joined").alias("joined"), F.sum("rated").alias("rated"), F.count_if(F.col("rated") > 0).alias("curated")),
    )
    parts = [
        t.select(F.inline(F.array(*[F.struct(F.lit(c).alias("stage"), F.coalesce(c, F.lit(0)).alias("n_rows")) for c in t.columns])))
        for t in totals
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dedupe_losses(inputs: CurationInputs) -> DataFrame:
    """Raw titles with at least two rated candidates: n_candidates (pairs,
    repeats counted), n_catalog_ids and n_years among them.  Built from the
    per-key rated counts, not from the pairs."""
    matched = matched_catalog(inputs, rated_only=True)
    return (
        matched.groupBy("title")
        .agg(
            F.sum("n_rated").cast("bigint").alias("n_candidates"),
            F.countDistinct("catalog_id").alias("n_catalog_ids"),
            F.countDistinct("year").alias("n_years"),
        )
        .where(F.col("n_candidates") >= 2)
    )


def _observed(*observations: Observation) -> dict[str, int] | None:
    """The counts gathered by all ``observations``, or None if one has none:
    when the optimiser proves a stage empty it removes the stage's inputs, and
    with them their observations."""
    counts: dict[str, int] = {}
    for observation in observations:
        try:
            counts |= observation.get
        except Py4JJavaError:
            return None
    return counts if counts.keys() >= set(STAGES) else None


def run_curation_job(inputs: CurationInputs, output_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Compute the curated table once, into a Parquet copy in the shared
    working folder, and write that as a CSV folder with a header (replacing
    the previous output).  Returns the copy, which unlike CSV keeps NULL apart
    from empty text, and the row count of every stage, gathered by
    observations while it was computed, or by :func:`stage_counts` where
    nothing could reach the table."""
    sides, rating_side, floor, links, final = (Observation(n) for n in ("catalog_side", "ratings_side", "floored", "links", "curated"))
    every = F.count(F.lit(1))
    catalog = inputs.catalog.observe(sides, every.alias("catalog_rows"))
    ratings = inputs.ratings.observe(rating_side, every.alias("ratings_rows"))
    observed = CurationInputs(catalog, ratings, inputs.on_year, inputs.drop_empty_keys)
    floored = observed.floored().observe(floor, every.alias("catalog_floored"))
    matched = floored.join(ratings_per_key(observed), list(observed.keys), "inner").observe(
        links,
        F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("joined"),
        F.coalesce(F.sum("n_rated"), F.lit(0)).alias("rated"),
    )
    curated = _curate_from_matches(matched).observe(final, every.alias("curated"))
    table = materialize(curated.sparkSession, curated.select(*CURATED_COLUMNS), "curated")
    write_csv(table, output_path)
    counts = _observed(sides, rating_side, floor, links, final)
    if counts is None:
        counts = {r.stage: r.n_rows for r in stage_counts(inputs).collect()}
    for stage in STAGES:
        log.info("stage %s: %d rows", stage, counts[stage])
    return table, counts

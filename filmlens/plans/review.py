"""Reports that explain a curated table and the exports behind it.

* :func:`missed_links`: ratings that belong to an unmatched film but for accents,
  punctuation, spacing or one year;
* :func:`row_outcomes`: the step at which each catalog row drops out;
* :func:`source_changes`: what further exports change in the curated table;
* :func:`floor_choices`: what other budget and revenue floors would leave;
* :func:`cleaning_report`: how many values of each field are usable;
* :func:`revenue_surprises`: films that earned more or less than expected.

No report builds the pairs of a match to judge a row: ratings are summed per
match key first, and titles keep one survivor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlens.functions.loose_titles import with_loose_titles
from filmlens.operators.cleaning import clean_catalog, clean_ratings
from filmlens.operators.dedupe import dedupe_titles, ranked_values, survivor_rank
from filmlens.operators.linking import YEAR_KEYS, filter_rated, join_in_blocks, reaches_floors
from filmlens.operators.regression import fitted_values
from filmlens.plans.curate import CurationInputs, ratings_per_key

VALUES = ("genres", "rating", "budget", "revenue")
SPACE_ONLY = r"(?U)^\s*\z"


def missed_links(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Likely ratings of films that title key and year leave without one.

    ``catalog`` (catalog_id, title, title_key, year, budget, revenue) and
    ``ratings`` (rating_id, name, title_key, year, rating) are cleaned exports.
    Films that reach the floors and have no rated match, matches on the empty
    key aside, are paired with every rated row of the same loose title
    (:func:`~filmlens.functions.loose_titles.with_loose_titles`) at most a year
    away.  Equal rows count once.  A film is looked up under three years, so the
    band needs no join on an inequality."""
    rated = filter_rated(ratings).where("year IS NOT NULL")
    matched = rated.where("title_key <> ''").select(*YEAR_KEYS).distinct()
    films = catalog.where(reaches_floors()).where("title IS NOT NULL AND year IS NOT NULL")
    opened = films.join(matched, list(YEAR_KEYS), "left_anti").select("catalog_id", "title", F.col("year").alias("catalog_year")).distinct()
    around = F.explode(F.sequence(F.col("catalog_year") - 1, F.col("catalog_year") + 1))
    left = with_loose_titles(opened, "title").where("loose_title <> ''").withColumn("ratings_year", around)
    names = rated.select("rating_id", "name", F.col("year").alias("ratings_year"), "rating").distinct()
    right = with_loose_titles(names, "name").where("loose_title <> ''")
    pairs = join_in_blocks(left, right, ["loose_title", "ratings_year"])
    return pairs.select("catalog_id", "title", "catalog_year", "rating_id", "name", "ratings_year", "rating")


def row_outcomes(catalog: DataFrame, inputs: CurationInputs) -> DataFrame:
    """(id, title, source_file, outcome) for every row of ``catalog``, which is
    cleaned with these columns kept; ``inputs`` holds the ratings it is matched
    with on title key and year.  The outcome is 'curated', or the first step that
    stops the row: 'no_amount', 'below_floor', 'no_key', 'unmatched_title',
    'other_year', 'unrated' or 'displaced' (by another candidate for its title).

    Only rows that can match are joined.  A row's best rating stands for all its
    candidates, since a lower one never survives before it."""
    early = (
        F.when(F.col("budget").isNull() | F.col("revenue").isNull(), "no_amount")
        .when(~reaches_floors(), "below_floor")
        .when(F.col("title_key").isNull() | F.col("year").isNull(), "no_key")
    )
    judged = catalog.withColumn("outcome", early)
    shown = ("id", "title", "source_file", "outcome")
    titles = inputs.ratings.where("title_key IS NOT NULL").select("title_key", F.lit(True).alias("title_known")).distinct()
    per_key = ratings_per_key(inputs).select(*YEAR_KEYS, F.lit(True).alias("year_known"), F.col("best_rating").alias("rating"))
    open_rows = judged.where("outcome IS NULL").drop("outcome")
    matched = open_rows.join(per_key, list(YEAR_KEYS), "left").join(titles, "title_key", "left")
    kept = dedupe_titles(filter_rated(matched).select("title", *VALUES)).select(F.col("title").alias("kept_title"), F.struct(*VALUES).alias("kept"))
    late = (
        F.when(F.col("title_known").isNull(), "unmatched_title")
        .when(F.col("year_known").isNull(), "other_year")
        .when(F.col("rating").isNull(), "unrated")
        .when(F.struct(*VALUES).eqNullSafe(F.col("kept")), "curated")
        .otherwise("displaced")
    )
    traced = matched.join(kept, F.col("title") == F.col("kept_title"), "left").withColumn("outcome", late)
    return judged.where("outcome IS NOT NULL").select(*shown).unionByName(traced.select(*shown))


def source_changes(catalog: DataFrame, ratings: DataFrame, main_catalog: str, main_ratings: str) -> DataFrame:
    """What the other exports change in the table curated from the two main ones.

    Both inputs are bound exports with a ``source`` column.  One row per raw
    title that only all exports together give ('added') or whose genres, rating,
    budget or revenue they change ('changed'), with the old and new values.

    Both tables come from one match: each key keeps its best rating among all
    ratings and among the main ones, and each title the survivor of either."""
    best = filter_rated(ratings).where("title_key IS NOT NULL AND year IS NOT NULL").groupBy(*YEAR_KEYS).agg(
        F.max("rating").alias("best_new"), F.max(F.when(F.col("source") == main_ratings, F.col("rating"))).alias("best_old")
    )
    matched = catalog.where(reaches_floors()).join(best, list(YEAR_KEYS))
    old = matched.where((F.col("source") == main_catalog) & F.col("best_old").isNotNull())
    columns = ("title", "genres", "budget", "revenue")
    candidates = matched.select(*columns, F.col("best_new").alias("best"), F.lit(False).alias("old")).unionByName(
        old.select(*columns, F.col("best_old").alias("best"), F.lit(True).alias("old"))
    )
    titles = candidates.groupBy("title").agg(
        F.min(F.when(F.col("old"), survivor_rank("best"))).alias("o"), F.min(F.when(~F.col("old"), survivor_rank("best"))).alias("n")
    )
    changed = titles.where(~F.col("o").eqNullSafe(F.col("n")))

    old_values, new_values = ranked_values("o"), ranked_values("n")
    return changed.select(
        "title",
        F.when(F.col("o").isNull(), "added").otherwise("changed").alias("change"),
        *[values[c].alias(f"{name}_{c}") for c in VALUES for name, values in (("old", old_values), ("new", new_values))],
    )


#: Floors for budget and revenue that :func:`floor_choices` compares.
FLOORS = (0, 1_000, 100_000, 1_000_000, 10_000_000)


def floor_choices(inputs: CurationInputs, floors: Sequence[int] = FLOORS) -> DataFrame:
    """What each pair of a budget and a revenue floor would leave of the curated
    table: min_budget, min_revenue, n_films, avg_rating and avg_revenue
    (truncated; means are null without films).

    One aggregation finds each title's survivor under every budget floor.  As the
    highest revenue survives, a revenue floor only decides whether it stays."""
    priced = inputs.catalog.where(F.col("budget").isNotNull() & F.col("revenue").isNotNull())
    matched = priced.join(ratings_per_key(inputs, rated_only=True), list(inputs.keys))
    survivors = matched.groupBy("title").agg(
        *[F.min(F.when(F.col("budget") >= floor, survivor_rank("best_rating"))).alias(f"s{i}") for i, floor in enumerate(floors)]
    )
    totals, rows = [], []
    for i, min_budget in enumerate(floors):
        kept = ranked_values(f"s{i}")
        for j, min_revenue in enumerate(floors):
            stays, name = kept["revenue"] >= min_revenue, f"{i}_{j}"
            totals += [
                F.count_if(stays).alias(f"n{name}"),
                F.avg(F.when(stays, kept["rating"])).alias(f"r{name}"),
                F.sum(F.when(stays, kept["revenue"].cast("decimal(38,0)"))).alias(f"v{name}"),
            ]
            mean = F.when(F.col(f"n{name}") > 0, F.expr(f"v{name} div n{name}"))
            rows.append(F.struct(
                F.lit(min_budget).cast("bigint").alias("min_budget"), F.lit(min_revenue).cast("bigint").alias("min_revenue"),
                F.col(f"n{name}").alias("n_films"), F.col(f"r{name}").alias("avg_rating"), mean.alias("avg_revenue"),
            ))
    return survivors.agg(*totals).select(F.inline(F.array(*rows)))


def _field_counts(side: str, cleaned: DataFrame, fields: dict[str, tuple[str, Column]]) -> DataFrame:
    """(side, source_file, field, n_rows, n_missing, n_rejected, n_usable), all
    fields in one pass.  ``fields`` names the column of the given text and the
    condition that cleaning kept its value."""
    counts = [F.count(F.lit(1)).alias("n_rows")]
    for name, (given, usable) in fields.items():
        text = F.col(given).cast("string")
        missing = text.isNull() | text.rlike(SPACE_ONLY)
        counts += [F.count_if(missing).alias(f"{name}_missing"), F.count_if(~missing & F.coalesce(usable, F.lit(False))).alias(f"{name}_usable")]
    per_file = cleaned.groupBy("source_file").agg(*counts)
    rows = [
        F.struct(
            F.lit(name).alias("field"), "n_rows", F.col(f"{name}_missing").alias("n_missing"),
            (F.col("n_rows") - F.col(f"{name}_missing") - F.col(f"{name}_usable")).alias("n_rejected"), F.col(f"{name}_usable").alias("n_usable"),
        )
        for name in fields
    ]
    return per_file.select(F.lit(side).alias("side"), "source_file", F.inline(F.array(*rows)))


def cleaning_report(catalog_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Per export file and field: rows, values that are missing (null, empty or
    only white space), rejected by cleaning, and usable.  Floors play no part.
    The exports have the columns title, release_date, budget and revenue, and
    name, date and rating, next to source_file."""
    title = F.col("title_key") != ""
    given = [F.col(c).alias(f"given_{c}") for c in ("release_date", "budget", "revenue")]
    catalog = clean_catalog(catalog_raw.select("*", *given), keep=("source_file", *(f"given_{c}" for c in ("release_date", "budget", "revenue"))))
    ratings = clean_ratings(ratings_raw.select("*", F.col("date").alias("given_date"), F.col("rating").alias("given_rating")), keep=("source_file", "given_date", "given_rating"))
    catalog_fields = {
        "title": ("title", title),
        "year": ("given_release_date", F.col("year").isNotNull()),
        "budget": ("given_budget", F.col("budget").isNotNull()),
        "revenue": ("given_revenue", F.col("revenue").isNotNull()),
    }
    rating_fields = {
        "title": ("title", title),
        "year": ("given_date", F.col("year").isNotNull()),
        "rating": ("given_rating", F.col("rating").isNotNull()),
    }
    return _field_counts("catalog", catalog, catalog_fields).unionByName(_field_counts("ratings", ratings, rating_fields))


def revenue_surprises(curated: DataFrame) -> DataFrame:
    """title, rating, budget, revenue, expected_revenue and ratio (revenue by
    expected revenue) for every row of a curated table.  What a film is expected
    to earn follows from its budget and rating by least squares over the whole
    table, in logarithms of the amounts."""
    fitted = fitted_values(curated, F.ln("revenue"), F.ln("budget"), F.col("rating"))
    expected = F.exp(fitted) if fitted is not None else F.lit(None).cast("double")
    shown = curated.select("title", "rating", "budget", "revenue", expected.alias("expected_revenue"))
    return shown.withColumn("ratio", F.col("revenue") / F.col("expected_revenue"))

"""Laws the queries must obey whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from filmlens.functions import title_key
from filmlens.plans import curate as cur
from filmlens.plans import queries as q
from filmlens.sources.tables import CATALOG, RATINGS, read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_curation_ignores_partitioning(spark, odd):
    cat, rat = read_table(spark, odd, CATALOG), read_table(spark, odd, RATINGS)
    base = _set(cur.curate(cat, rat))
    shuffled = _set(cur.curate(cat.repartition(7, "title").orderBy(F.rand(3)), rat.repartition(5).orderBy(F.rand(4))))
    assert base == shuffled


def test_curated_guarantees(spark, odd):
    c = q.curated_table(spark, odd)
    bad = c.where(
        F.col("rating").isNull() | ~F.col("rating").between(0, 5) | (F.col("budget") < 1000) | (F.col("revenue") < 1000)
        | F.col("budget").isNull() | F.col("revenue").isNull() | F.col("title").isNull()
    )
    assert bad.count() == 0


def test_stage_laws(spark, odd):
    s = {r.stage: r.n_rows for r in q.curate_stage_counts(spark, odd).collect()}
    assert s["catalog_floored"] <= s["catalog_rows"] and s["rated"] <= s["joined"] and s["curated"] <= s["rated"]
    assert s["joined"] == q.link_title_year(spark, odd).count()
    fan = q.link_fanout_by_key(spark, odd).agg(F.sum("pairs")).first()[0]
    assert fan == s["joined"]


def test_dedupe_losses_account_for_candidates(spark, odd):
    losses = q.curate_dedupe_losses(spark, odd).agg(F.sum(F.col("n_candidates") - 1)).first()[0] or 0
    s = {r.stage: r.n_rows for r in q.curate_stage_counts(spark, odd).collect()}
    assert s["rated"] - losses == s["curated"]


def test_without_empty_keys_is_a_subset(spark, odd):
    a = set(_set(q.curate_films_without_empty_keys(spark, odd)))
    full = q.curate_films(spark, odd)
    assert a <= set(_set(full))


def test_keys_are_fixed_points(spark, odd):
    c = q.clean_catalog(spark, odd)
    assert c.where(title_key("title_key") != F.col("title_key")).count() == 0


def test_csv_round_trips(spark, odd):
    original = read_table(spark, odd, CATALOG)
    back = q.scan_catalog_csv(spark, odd)
    assert back.columns == original.columns
    as_text = original.select([F.when(F.col(c).cast("string") != "", F.col(c).cast("string")).alias(c) for c in original.columns])
    assert _set(back.fillna("\0")) == _set(as_text.fillna("\0"))
    curated = q.curated_table(spark, odd)
    rt = q.curated_csv_round_trip(spark, odd)
    expect = curated.select(F.when(F.col("title") != "", F.col("title")).alias("title"),
                            F.when(F.col("genres") != "", F.col("genres")).alias("genres"),
                            "rating", F.col("budget").cast("double"), F.col("revenue").cast("double"))
    assert _set(rt.fillna("\0")) == _set(expect.fillna("\0"))


def test_bound_sources_cover_every_row(spark, odd):
    b = q.bind_catalog_sources(spark, odd)
    counts = {r.source: r["count"] for r in b.groupBy("source").count().collect()}
    assert counts == {"film_catalog": read_table(spark, odd, "film_catalog").count(),
                      "box_office": read_table(spark, odd, "box_office").count()}
    typed = b.where("source = 'box_office'")
    raw = read_table(spark, odd, "box_office")
    expect = raw.select(F.when(~F.isnan("Budget") & (F.col("Budget") >= 0), F.col("Budget").try_cast("bigint")).alias("b"))
    assert sorted(r[0] for r in typed.select("budget").collect() if r[0] is not None) == sorted(
        r[0] for r in expect.collect() if r[0] is not None)


def test_all_sources_curation_contains_single_source(spark, odd):
    both = set(_set(q.curate_films_all_sources(spark, odd)))
    assert both
    titles = {r[0] for r in both}
    single = {r[0] for r in _set(q.curate_films(spark, odd))}
    assert single <= titles


def test_keyword_selection_fails_without_match(spark, odd, scratch):
    df = read_table(spark, odd, CATALOG).withColumn("source_file", F.lit("scratch_notes.csv"))
    path = os.path.join(scratch, "t")
    os.makedirs(path)
    df.write.parquet(os.path.join(path, "film_catalog.parquet"))
    read_table(spark, odd, RATINGS).write.parquet(os.path.join(path, "film_ratings.parquet"))
    with pytest.raises(FileNotFoundError):
        q.select_sources_by_keyword(spark, path)
    with pytest.raises(FileNotFoundError):
        q.curate_films_by_source_keyword(spark, path)


def test_title_repeats_by_brute_force(spark, odd):
    from filmlens.plans import curate as cur

    inputs = cur.prepare(read_table(spark, odd, CATALOG), read_table(spark, odd, RATINGS))
    raw = [r.raw_title for r in cur.curate_raw_titles(inputs).collect()]
    clean = {}
    for t in raw:
        clean.setdefault(t.replace("\\\\", "").replace('"', "'"), []).append(t)
    expect = sorted((k, t, len(v)) for k, v in clean.items() if len(v) >= 2 for t in v)
    assert _set(q.curated_title_repeats(spark, odd)) == expect
    assert len(raw) == q.curated_table(spark, odd).count()


def test_rating_source_agreement_by_brute_force(spark, odd):
    rows = q.bind_rating_sources(spark, odd).collect()
    groups = {}
    for r in rows:
        if r.rating is None or r.title_key is None or r.year is None:
            continue
        groups.setdefault((r.title_key, r.year), {"film_ratings": [], "film_scores": []})[r.source].append(r.rating)
    expect = {}
    for k, g in groups.items():
        if g["film_ratings"] and g["film_scores"]:
            a = sum(g["film_ratings"]) / len(g["film_ratings"])
            b = sum(g["film_scores"]) / len(g["film_scores"])
            expect[k] = (len(g["film_ratings"]), round(a, 9), len(g["film_scores"]), round(b, 9), round(abs(a - b), 9))
    got = {(r.title_key, r.year): (r.ratings_rows, round(r.ratings_mean, 9), r.scores_rows, round(r.scores_mean, 9),
                                   round(r.abs_diff, 9)) for r in q.rating_source_agreement(spark, odd).collect()}
    assert got == expect and got


def test_curation_fails_without_an_input(spark, odd, scratch):
    path = os.path.join(scratch, "only_catalog")
    os.makedirs(path)
    read_table(spark, odd, CATALOG).write.parquet(os.path.join(path, "film_catalog.parquet"))
    with pytest.raises(Exception, match="(?i)path"):
        q.curate_films(spark, path)


def test_job_observations_equal_stage_counts(spark, odd, scratch):
    inputs = cur.prepare(read_table(spark, odd, CATALOG), read_table(spark, odd, RATINGS))
    _, observed = cur.run_curation_job(inputs, os.path.join(scratch, "curated"))
    counted = {r.stage: r.n_rows for r in cur.stage_counts(inputs).collect()}
    assert observed == counted

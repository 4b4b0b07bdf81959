"""Reports on the curation against plain-Python versions over given tables."""

import collections
import math
import os
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlens.operators.cleaning import clean_catalog, clean_ratings
from filmlens.operators.regression import coefficients
from filmlens.plans import queries as q
from filmlens.plans.review import revenue_surprises

FOLDERS = ("odd", "sf0.001", "sf0.01")


@pytest.fixture(scope="module", params=FOLDERS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def tables(spark, root):
    """The cleaned exports, which have tests of their own."""
    return q.clean_catalog(spark, root).collect(), q.clean_ratings(spark, root).collect()


def _floored(row):
    return row.budget is not None and row.revenue is not None and row.budget >= 1000 and row.revenue >= 1000


def _bag(rows):
    return collections.Counter(map(str, map(tuple, rows)))


def _loose(text):
    apart = unicodedata.normalize("NFD", text.lower())
    return "".join(c for c in apart if unicodedata.category(c).startswith("L") or unicodedata.category(c) == "Nd")


def test_missed_links(spark, root, tables):
    catalog, ratings = tables
    rated = [r for r in ratings if r.rating is not None and r.year is not None]
    matched = {(r.title_key, r.year) for r in rated if r.title_key}
    by_title = collections.defaultdict(set)
    for r in rated:
        if r.name is not None:
            by_title[_loose(r.name)].add((r.id, r.name, r.year, r.rating))
    by_title.pop("", None)
    expected = {
        (c.id, c.title, c.year, *r)
        for c in catalog
        if _floored(c) and c.title is not None and c.year is not None and (c.title_key, c.year) not in matched
        for r in by_title.get(_loose(c.title), ())
        if abs(r[2] - c.year) <= 1
    }
    assert _bag(q.missed_links(spark, root).collect()) == _bag(expected)


def test_loose_titles_of_made_up_rows(spark):
    from filmlens.functions.loose_titles import with_loose_titles

    titles = ["Amélie 2", "AMELIE-2", "千と 千尋!", "İstanbul ΣΑΣ", "한국", unicodedata.normalize("NFD", "한국"), "½ ² ٣", "", "!", None]
    found = with_loose_titles(spark.createDataFrame([(t, 1) for t in titles * 2], "t string, n int"), "t").collect()
    assert collections.Counter((r.t, r.loose_title) for r in found) == collections.Counter({(t, _loose(t)): 2 for t in titles[:-1]})


def _candidates(catalog, ratings):
    """Each catalog row's rated candidates, in the order in which they survive."""
    best = collections.defaultdict(list)
    for r in ratings:
        if r.rating is not None:
            best[r.title_key, r.year].append(r.rating)
    for c in catalog:
        if _floored(c) and c.title_key is not None and c.year is not None:
            for rating in best.get((c.title_key, c.year), ()):
                yield c.title, (-c.revenue, -c.budget, -rating, c.genres is None, c.genres or "")


def _survivors(catalog, ratings):
    kept = {}
    for title, rank in _candidates(catalog, ratings):
        kept[title] = min(rank, kept.get(title, rank))
    return kept


def test_row_outcomes(spark, root, tables):
    catalog, ratings = tables
    kept = _survivors(catalog, ratings)
    titles, years, rated = set(), set(), collections.defaultdict(set)
    for r in ratings:
        titles.add(r.title_key)
        years.add((r.title_key, r.year))
        if r.rating is not None:
            rated[r.title_key, r.year].add(r.rating)

    def outcome(c):
        if c.budget is None or c.revenue is None:
            return "no_amount"
        if not _floored(c):
            return "below_floor"
        if c.title_key is None or c.year is None:
            return "no_key"
        if c.title_key not in titles:
            return "unmatched_title"
        if (c.title_key, c.year) not in years:
            return "other_year"
        own = {(-c.revenue, -c.budget, -r, c.genres is None, c.genres or "") for r in rated[c.title_key, c.year]}
        return "unrated" if not own else "curated" if kept[c.title] in own else "displaced"

    found = q.catalog_row_outcomes(spark, root)
    assert found.columns == ["id", "title", "source_file", "outcome"]
    rows = found.collect()
    assert collections.Counter((r.id, r.title, r.outcome) for r in rows) == collections.Counter((c.id, c.title, outcome(c)) for c in catalog)
    files = spark.read.parquet(f"{root}/film_catalog.parquet").select("id", "title", "source_file").collect()
    assert _bag(r[:3] for r in map(tuple, rows)) == _bag(files)
    assert len({r.title for r in rows if r.outcome == "curated"}) == q.curated_table(spark, root).count()


def test_second_exports_changes(spark, root, tables):
    old = _survivors(*tables)
    new = _survivors(q.bind_catalog_sources(spark, root).collect(), q.bind_rating_sources(spark, root).collect())
    expected = []
    for title, n in new.items():
        o = old.get(title)
        if o != n:
            pairs = [((None if o is None or o[3] else o[4]), None if n[3] else n[4])]
            pairs += [(None if o is None else -o[k], -n[k]) for k in (2, 1, 0)]
            expected.append((title, "added" if o is None else "changed", *(v for pair in pairs for v in pair)))
    found = q.second_exports_changes(spark, root)
    assert found.columns[2:] == [f"{side}_{c}" for c in ("genres", "rating", "budget", "revenue") for side in ("old", "new")]
    assert _bag(found.collect()) == _bag(expected) and expected


def test_floor_choices(spark, root, tables):
    catalog, ratings = tables
    rated = collections.defaultdict(list)
    for r in ratings:
        if r.rating is not None:
            rated[r.title_key, r.year].append(r.rating)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in q.curate_floor_choices(spark, root).collect()}
    floors = (0, 1000, 100_000, 1_000_000, 10_000_000)
    assert len(found) == 25
    for low in floors:
        for least in floors:
            kept = {}
            for c in catalog:
                if None not in (c.title_key, c.year, c.budget, c.revenue) and c.budget >= low and c.revenue >= least:
                    for rating in rated[c.title_key, c.year]:
                        rank = (c.revenue, c.budget, rating)
                        kept[c.title] = max(rank, kept.get(c.title, rank))
            n, mean_rating, mean_revenue = found[low, least]
            assert n == len(kept)
            if n:
                assert mean_revenue == sum(k[0] for k in kept.values()) // n
                assert mean_rating == pytest.approx(sum(k[2] for k in kept.values()) / n)
            else:
                assert mean_rating is None and mean_revenue is None


@pytest.mark.parametrize("files", [None, 7])
def test_curated_history(spark, root, scratch, files):
    for name in ("film_catalog", "film_ratings"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if files:  # Dealt to more files than there are, so that films have several versions.
            table = table.withColumn("source_file", F.concat(F.lit("a"), F.pmod(F.hash("id"), F.lit(files))))
        table.write.parquet(f"{scratch}/{name}.parquet")
    catalog, ratings = (spark.read.parquet(f"{scratch}/{name}.parquet") for name in ("film_catalog", "film_ratings"))
    cleaned = clean_catalog(catalog, keep=("source_file",)).collect(), clean_ratings(ratings, keep=("source_file",)).collect()
    deliveries = sorted({r.source_file for side in cleaned for r in side}, key=lambda name: name.encode())
    expected, current = [], {}
    for delivery in deliveries:
        done = [[r for r in side if r.source_file.encode() <= delivery.encode()] for side in cleaned]
        for title, rank in _survivors(*done).items():
            if current.get(title, (None,))[0] != rank:
                if title in current:
                    expected.append((title, *current[title], delivery))
                current[title] = (rank, delivery)
    expected += [(title, *version, None) for title, version in current.items()]
    flat = [(t, None if k[3] else k[4], -k[2], -k[1], -k[0], since, until) for t, k, since, until in expected]
    found = q.curated_history(spark, scratch)
    assert found.columns == ["title", "genres", "rating", "budget", "revenue", "valid_from", "replaced_by"]
    assert _bag(found.collect()) == _bag(flat)
    # The smallest folder has too few films for a second version.
    assert not files or any(f[-1] for f in flat) or len(flat) < 100


def _merged(spark, root):
    exports = ("film_catalog", "box_office", "film_ratings", "film_scores")
    films = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in q.bind_catalog_sources(spark, root).collect() + q.bind_rating_sources(spark, root).collect():
        if r.title_key and r.year is not None:
            films[r.title_key, r.year][r.source].append(r.asDict())
    merged = {}
    for key, found in films.items():
        rows = [found[e] for e in exports if e in found]
        titles = collections.Counter(r["title"] for r in rows[0])
        names = ({g.strip() for r in part for g in (r.get("genres") or "").split(",")} - {""} for part in rows)

        def greatest(field, least):
            values = ([r[field] for r in part if r.get(field) is not None and r[field] >= least] for part in rows)
            return next((max(v) for v in values if v), None)

        merged[key] = (min(titles, key=lambda t: (-titles[t], t)), sorted(next((n for n in names if n), ())), greatest("rating", 0),
                       greatest("budget", 1000), greatest("revenue", 1000), [e for e in exports if e in found])
    return merged


def test_merged_records_and_trends(spark, root):
    merged = _merged(spark, root)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in q.merge_film_records(spark, root).collect()}
    assert found == merged
    known = [(year, *m) for (_, year), m in merged.items() if None not in m[2:5]]
    expected = {}
    for genre, year in {(g, k[0]) for k in known for g in k[2]}:
        own = [k for k in known if genre in k[2] and year - 4 <= k[0] <= year]
        n = sum(k[0] == year for k in own)
        expected[genre, year] = (n, n / sum(k[0] == year for k in known), float(np.median([k[5] / k[4] for k in own])), float(np.mean([k[3] for k in own])))
    trends = {(r.genre, r.year): tuple(r)[2:] for r in q.genre_trends(spark, root).collect()}
    assert trends.keys() == expected.keys()
    assert all(trends[k] == pytest.approx(expected[k]) for k in expected)


def test_cleaning_report(spark, root, tables):
    expected = collections.defaultdict(lambda: [0, 0, 0, 0])
    raw = [spark.read.parquet(f"{root}/{t}.parquet").collect() for t in ("film_catalog", "film_ratings")]
    fields = (("catalog", {"title": "title", "year": "release_date", "budget": "budget", "revenue": "revenue"}),
              ("ratings", {"title": "name", "year": "date", "rating": "rating"}))
    for (side, names), given, cleaned in zip(fields, raw, tables):
        # Rows of the same given values are cleaned alike, whatever their order.
        by_id = {(r.id, getattr(r, names["title"])): r for r in cleaned}
        assert len(given) == len(cleaned)
        for r in given:
            for field, column in names.items():
                counts = expected[side, r.source_file, field]
                counts[0] += 1
                text = getattr(r, column)
                if text is None or not text.strip():
                    counts[1] += 1
                elif field == "title":
                    counts[2 + bool(by_id[r.id, text].title_key)] += 1
                else:
                    counts[2 + _usable(field, text)] += 1
    found = {tuple(r)[:3]: list(tuple(r)[3:]) for r in q.cleaning_report(spark, root).collect()}
    assert found == dict(expected)


def _usable(field, text):
    if field == "year":
        return re.search("[0-9]{4}", text) is not None
    if field == "rating":
        number = re.fullmatch(r" *([0-9]+([.][0-9]+)?) *", text.replace(",", "."))
        return number is not None and float(number[1]) <= 5
    number = re.fullmatch(r"([0-9]+)([.][0-9]+)?", text)
    return number is not None and int(number[1]) < 2**63


def test_revenue_surprises(spark, root):
    rows = q.revenue_surprises(spark, root).collect()
    x = np.array([[1, math.log(r.budget), r.rating] for r in rows])
    y = np.log([r.revenue for r in rows])
    fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(np.log([r.expected_revenue for r in rows]), fitted, atol=1e-8)
    assert abs(np.mean(np.log([r.ratio for r in rows]))) < 1e-9 and len(rows) == q.curated_table(spark, root).count()


@pytest.mark.parametrize("films", [
    [],
    [(3.0, 5000, 9000)],
    [(3.0, 5000, 9000), (4.0, 7000, 1000)],
    [(3.3, 5000 + 7 * i, 1000 + i * i) for i in range(30)],
    [(i / 10, 5000, 1000 + i * i) for i in range(30)],
    [(3.3, 5000, 1000 + i * i) for i in range(30)],
    [(math.log(1000.0 * (i + 1)), 1000 * (i + 1), 1000 + i * i) for i in range(30)],
])
def test_surprises_without_unique_coefficients(spark, films):
    # Made-up tables: too few rows, and measures that do not vary or go together.
    curated = spark.createDataFrame([("t", *f) for f in films], "title string, rating double, budget bigint, revenue bigint")
    rows = revenue_surprises(curated.repartition(3)).collect()
    assert len(rows) == len(films)
    if films:
        x = np.array([[1, math.log(r.budget), r.rating] for r in rows])
        fitted = x @ np.linalg.lstsq(x, np.log([r.revenue for r in rows]), rcond=1e-10)[0]
        assert np.allclose(np.log([r.expected_revenue for r in rows]), fitted, atol=1e-7)


def test_coefficients_of_a_plane():
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=50), rng.normal(size=50) + 4
    y = 2 + 3 * a - b
    cov = np.cov([a, b, y], bias=True)
    moments = {"mean_a": a.mean(), "mean_b": b.mean(), "mean_y": y.mean(), "aa": cov[0, 0], "bb": cov[1, 1], "ab": cov[0, 1], "ay": cov[0, 2], "by": cov[1, 2]}
    assert coefficients(moments) == pytest.approx((2, 3, -1))

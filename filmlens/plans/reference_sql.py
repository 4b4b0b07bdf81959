"""Plain-SQL statements of what several named queries return.

Each constant is one DuckDB statement over the export tables registered as
views under their own names (``film_catalog``, ``film_ratings``,
``view_requests`` ...).  They restate the rules row by row, without the
Spark plan's aggregation shortcuts, and serve as an independent check of the
queries in :mod:`filmlens.plans.queries`.
"""

from __future__ import annotations

# Cleaned catalog rows: key, year, genres and amounts as text rules.
_CLEAN_CATALOG = r"""
  SELECT id, title,
         trim(regexp_replace(lower(title), '[^a-z0-9 ]', '', 'g'), ' ') AS title_key,
         TRY_CAST(nullif(regexp_extract(release_date, '([0-9]{4})', 1), '') AS INTEGER) AS year,
         replace(genres, '|', ', ') AS genres,
         TRY_CAST(nullif(regexp_extract(budget, '^([0-9]+)(?:[.][0-9]+)?\z', 1), '') AS BIGINT) AS budget,
         TRY_CAST(nullif(regexp_extract(revenue, '^([0-9]+)(?:[.][0-9]+)?\z', 1), '') AS BIGINT) AS revenue,
         source_file
  FROM film_catalog
"""

# Cleaned ratings rows: key, year and a rating on the 0 to 5 scale.
_CLEAN_RATINGS = r"""
  SELECT id, name,
         trim(regexp_replace(lower(name), '[^a-z0-9 ]', '', 'g'), ' ') AS title_key,
         TRY_CAST(nullif(regexp_extract(date, '([0-9]{4})', 1), '') AS INTEGER) AS year,
         CASE WHEN r BETWEEN 0 AND 5 THEN r END AS rating,
         source_file
  FROM (SELECT *, TRY_CAST(nullif(regexp_extract(trim(replace(rating, ',', '.'), ' '),
                                                 '^([0-9]+(?:[.][0-9]+)?)\z', 1), '') AS DOUBLE) AS r
        FROM film_ratings)
"""

_CURATION_CTES = (
    "WITH cat AS (" + _CLEAN_CATALOG + "),\n"
    "rat AS (" + _CLEAN_RATINGS + "),\n"
    "floored AS (SELECT * FROM cat WHERE budget >= 1000 AND revenue >= 1000)"
)

# Survivor per raw title and the output title clean-up.
_CURATE_FROM_CANDIDATES = r"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title
                               ORDER BY revenue DESC, budget DESC, rating DESC, genres ASC NULLS LAST) AS rn
  FROM cand)
SELECT replace(replace(title, '\\', ''), '"', '''') AS title, genres, rating, budget, revenue
FROM ranked WHERE rn = 1
"""

CLEAN_CATALOG_SQL = (
    "SELECT id, title, title_key, year, genres, budget, revenue FROM (" + _CLEAN_CATALOG + ")"
)

CLEAN_RATINGS_SQL = "SELECT id, name, title_key, year, rating FROM (" + _CLEAN_RATINGS + ")"

CATALOG_FINANCIAL_FLOOR_SQL = (
    "SELECT id, title, title_key, year, genres, budget, revenue FROM (" + _CLEAN_CATALOG + ")"
    " WHERE budget >= 1000 AND revenue >= 1000"
)

LINK_TITLE_YEAR_SQL = _CURATION_CTES + """
SELECT f.id AS catalog_id, r.id AS rating_id, f.title_key, f.year, r.rating
FROM floored f JOIN rat r ON f.title_key = r.title_key AND f.year = r.year
"""

LINK_TITLE_ONLY_SQL = _CURATION_CTES + """
SELECT f.id AS catalog_id, r.id AS rating_id, f.title_key, f.year AS catalog_year, r.year AS ratings_year, r.rating
FROM floored f JOIN rat r ON f.title_key = r.title_key
"""

RATED_LINKS_SQL = _CURATION_CTES + """
SELECT f.id AS catalog_id, r.id AS rating_id, f.title, f.genres, r.rating, f.budget, f.revenue
FROM floored f JOIN rat r ON f.title_key = r.title_key AND f.year = r.year
WHERE r.rating IS NOT NULL
"""

CURATED_FILMS_SQL = _CURATION_CTES + """,
cand AS (
  SELECT f.title, f.genres, r.rating, f.budget, f.revenue
  FROM floored f JOIN rat r ON f.title_key = r.title_key AND f.year = r.year
  WHERE r.rating IS NOT NULL),
""" + _CURATE_FROM_CANDIDATES

CURATED_FILMS_TITLE_ONLY_SQL = _CURATION_CTES + """,
cand AS (
  SELECT f.title, f.genres, r.rating, f.budget, f.revenue
  FROM floored f JOIN rat r ON f.title_key = r.title_key
  WHERE r.rating IS NOT NULL),
""" + _CURATE_FROM_CANDIDATES

CURATED_FILMS_WITHOUT_EMPTY_KEYS_SQL = _CURATION_CTES + """,
cand AS (
  SELECT f.title, f.genres, r.rating, f.budget, f.revenue
  FROM floored f JOIN rat r ON f.title_key = r.title_key AND f.year = r.year
  WHERE r.rating IS NOT NULL AND f.title_key <> ''),
""" + _CURATE_FROM_CANDIDATES

CURATED_FILMS_BY_SOURCE_KEYWORD_SQL = _CURATION_CTES + """,
cand AS (
  SELECT f.title, f.genres, r.rating, f.budget, f.revenue
  FROM floored f JOIN rat r ON f.title_key = r.title_key AND f.year = r.year
  WHERE r.rating IS NOT NULL
    AND (contains(lower(f.source_file), 'tmdb') OR contains(lower(f.source_file), 'million'))
    AND contains(lower(r.source_file), 'letterboxd')),
""" + _CURATE_FROM_CANDIDATES

CURATE_DEDUPE_LOSSES_SQL = _CURATION_CTES + """
SELECT f.title, CAST(count(*) AS BIGINT) AS n_candidates,
       CAST(count(DISTINCT f.id) AS BIGINT) AS n_catalog_ids,
       CAST(count(DISTINCT f.year) AS BIGINT) AS n_years
FROM floored f JOIN rat r ON f.title_key = r.title_key AND f.year = r.year
WHERE r.rating IS NOT NULL
GROUP BY f.title HAVING count(*) >= 2
"""

LINK_FANOUT_BY_KEY_SQL = _CURATION_CTES + """,
c AS (SELECT title_key, year, count(*) AS catalog_rows FROM floored
      WHERE title_key IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
r AS (SELECT title_key, year, count(*) AS ratings_rows FROM rat
      WHERE title_key IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
SELECT title_key, year, CAST(catalog_rows AS BIGINT) AS catalog_rows, CAST(ratings_rows AS BIGINT) AS ratings_rows,
       CAST(catalog_rows * ratings_rows AS BIGINT) AS pairs
FROM c JOIN r USING (title_key, year)
"""

TITLE_KEY_COLLISIONS_SQL = """
SELECT title_key, CAST(count(DISTINCT title) AS BIGINT) AS n_titles, CAST(count(*) AS BIGINT) AS n_rows
FROM (""" + _CLEAN_CATALOG + """) WHERE title IS NOT NULL
GROUP BY title_key HAVING count(DISTINCT title) >= 2
"""

SELECT_SOURCES_BY_KEYWORD_SQL = """
SELECT 'catalog' AS role, source_file, CAST(count(*) AS BIGINT) AS n_rows FROM film_catalog
WHERE contains(lower(source_file), 'tmdb') OR contains(lower(source_file), 'million') GROUP BY source_file
UNION ALL
SELECT 'ratings', source_file, count(*) FROM film_ratings
WHERE contains(lower(source_file), 'letterboxd') GROUP BY source_file
"""

def _with_curated(body: str) -> str:
    """Statement over the curated table (CTE ``curated``) plus ``body``."""
    return "WITH " + _CURATED_INNER + body


# Nested form: the curation CTEs followed by a final ``curated`` CTE.
_CURATED_INNER = (
    "cat AS (" + _CLEAN_CATALOG + "),\n"
    "rat AS (" + _CLEAN_RATINGS + "),\n"
    "floored AS (SELECT * FROM cat WHERE budget >= 1000 AND revenue >= 1000),\n"
    "cand AS (SELECT f.title, f.genres, r.rating, f.budget, f.revenue\n"
    "         FROM floored f JOIN rat r ON f.title_key = r.title_key AND f.year = r.year\n"
    "         WHERE r.rating IS NOT NULL),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY revenue DESC, budget DESC,\n"
    "                                         rating DESC, genres ASC NULLS LAST) AS rn FROM cand),\n"
    "curated AS MATERIALIZED (SELECT replace(replace(title, '\\\\', ''), '\"', '''') AS title, genres, rating, budget, revenue\n"
    "            FROM ranked WHERE rn = 1),\n"
    # Genre tokens: split at ',', strip Unicode white space, drop empty pieces.
    "tokens AS MATERIALIZED (SELECT DISTINCT t AS genre FROM (\n"
    "    SELECT regexp_replace(unnest(string_split(genres, ',')),\n"
    "                          '^[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+|[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+$', '', 'g') AS t\n"
    "    FROM curated WHERE genres IS NOT NULL) WHERE t <> '')"
)

# Whole-word test of genre ``g`` (a column) in ``genres``.
_WORD_MATCH = (
    "regexp_matches(genres, '(^|[^\\pL\\pN_])' || regexp_escape({g}) || '([^\\pL\\pN_]|$)')"
)

CURATE_STAGE_COUNTS_SQL = _with_curated(""",
joined AS (SELECT f.title FROM floored f JOIN rat r ON f.title_key = r.title_key AND f.year = r.year)
SELECT 'catalog_rows' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM cat
UNION ALL SELECT 'ratings_rows', count(*) FROM rat
UNION ALL SELECT 'catalog_floored', count(*) FROM floored
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'rated', count(*) FROM cand
UNION ALL SELECT 'curated', count(*) FROM curated
""")

CURATED_RATING_BOUNDS_SQL = _with_curated("""
SELECT coalesce(min(rating), 0.0) AS min_rating, coalesce(max(rating), 5.0) AS max_rating FROM curated
""")

CURATED_GENRE_VOCABULARY_SQL = _with_curated("""
SELECT genre FROM tokens ORDER BY genre
""")

_DEFAULT_VIEW = """,
bounds AS (SELECT min(rating) AS lo, max(rating) AS hi FROM curated),
texts AS MATERIALIZED (SELECT DISTINCT genres FROM curated WHERE genres IS NOT NULL),
gm AS MATERIALIZED (SELECT texts.genres, t.genre FROM texts, tokens t WHERE """ + _WORD_MATCH.format(g="t.genre").replace("(genres,", "(texts.genres,") + """),
view AS MATERIALIZED (SELECT c.* FROM curated c, bounds b
         WHERE c.rating BETWEEN b.lo AND b.hi
           AND c.genres IN (SELECT genres FROM gm))
"""

_METRICS = """
SELECT n_films, avg_rating, avg_revenue,
       CASE WHEN n_films = 0 THEN 'N/A' ELSE printf('%.2f', avg_rating) END AS avg_rating_text,
       CASE WHEN n_films = 0 THEN 'N/A' ELSE format('{:,}', avg_revenue) END AS avg_revenue_text
FROM (SELECT CAST(count(*) AS BIGINT) AS n_films, avg(rating) AS avg_rating,
             CAST(trunc(sum(CAST(revenue AS HUGEINT)) / count(revenue)) AS BIGINT) AS avg_revenue
      FROM view)
"""

DASHBOARD_DEFAULT_METRICS_SQL = _with_curated(_DEFAULT_VIEW + _METRICS)

DASHBOARD_DEFAULT_RATING_DISTRIBUTION_SQL = _with_curated(_DEFAULT_VIEW + """
SELECT rating, CAST(count(*) AS BIGINT) AS n_films FROM view GROUP BY rating
""")

DASHBOARD_DEFAULT_TOP_REVENUE_SQL = _with_curated(_DEFAULT_VIEW + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, title ASC, rating DESC, genres ASC NULLS LAST, budget DESC) AS INTEGER)
         AS position, title, revenue, rating
FROM view WHERE revenue IS NOT NULL
ORDER BY revenue DESC, title ASC, rating DESC, genres ASC NULLS LAST, budget DESC LIMIT 10
""")

DASHBOARD_DEFAULT_PREVIEW_SQL = _with_curated(_DEFAULT_VIEW + """
SELECT CAST(row_number() OVER (ORDER BY rating DESC, title ASC, genres ASC NULLS LAST, budget DESC, revenue DESC) AS INTEGER)
         AS position, title, genres, rating, budget, revenue
FROM view
ORDER BY rating DESC, title ASC, genres ASC NULLS LAST, budget DESC, revenue DESC LIMIT 200
""")

_EXPLORE_VIEW = """,
view AS MATERIALIZED (SELECT * FROM curated
         WHERE rating BETWEEN 2.0 AND 4.5
           AND (""" + _WORD_MATCH.format(g="'Action'") + " OR " + _WORD_MATCH.format(g="'Fiction'") + """))
"""

EXPLORE_VIEW_SQL = _with_curated(_EXPLORE_VIEW + "SELECT * FROM view")

EXPLORE_VIEW_METRICS_SQL = _with_curated(_EXPLORE_VIEW + _METRICS)

CURATED_SORTED_SQL = _with_curated("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, title ASC, rating DESC, genres ASC NULLS LAST,
                                        budget DESC) AS BIGINT) AS position,
       title, genres, rating, budget, revenue
FROM curated
""")

_GENRE_ROWS = """,
texts AS MATERIALIZED (SELECT DISTINCT genres FROM curated WHERE genres IS NOT NULL),
gm AS MATERIALIZED (SELECT texts.genres, t.genre FROM texts, tokens t WHERE """ + _WORD_MATCH.format(g="t.genre").replace("(genres,", "(texts.genres,") + """),
gr AS MATERIALIZED (SELECT gm.genre, c.* FROM gm JOIN curated c ON c.genres = gm.genres)
"""

METRICS_PER_GENRE_SQL = _with_curated(_GENRE_ROWS + """
SELECT genre, CAST(count(*) AS BIGINT) AS n_films, avg(rating) AS avg_rating,
       CAST(trunc(sum(CAST(revenue AS HUGEINT)) / count(revenue)) AS BIGINT) AS avg_revenue
FROM gr GROUP BY genre
""")

RATING_DISTRIBUTION_PER_GENRE_SQL = _with_curated(_GENRE_ROWS + """
SELECT genre, rating, CAST(count(*) AS BIGINT) AS n_films FROM gr GROUP BY genre, rating
""")

TOP_REVENUE_PER_GENRE_SQL = _with_curated(_GENRE_ROWS + """
SELECT genre, position, title, revenue, rating FROM (
  SELECT genre, title, revenue, rating,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY revenue DESC, title ASC, rating DESC,
                                 genres ASC NULLS LAST, budget DESC) AS INTEGER) AS position
  FROM gr WHERE revenue IS NOT NULL)
WHERE position <= 10
""")

# Requests: one per request_id; NULL ends mean the table's own range.
_REQUEST_VIEW = """,
bounds AS (SELECT min(rating) AS lo, max(rating) AS hi FROM curated),
req AS MATERIALIZED (SELECT DISTINCT ON (request_id) request_id,
               CASE WHEN rating_lo IS NULL OR rating_hi IS NULL THEN b.lo ELSE rating_lo END AS lo,
               CASE WHEN rating_lo IS NULL OR rating_hi IS NULL THEN b.hi ELSE rating_hi END AS hi,
               genres AS wanted, coalesce(exact, false) AS exact,
               coalesce(sort_by, 'rating') AS sort_by, ascending
        FROM view_requests, bounds b),
wanted AS MATERIALIZED (SELECT DISTINCT g FROM (SELECT unnest(wanted) AS g FROM req) WHERE g IS NOT NULL),
texts AS MATERIALIZED (SELECT DISTINCT genres FROM curated WHERE genres IS NOT NULL),
word_gm AS MATERIALIZED (SELECT texts.genres, w.g FROM texts, wanted w WHERE """ + _WORD_MATCH.format(g="w.g").replace("(genres,", "(texts.genres,") + """),
token_gm AS MATERIALIZED (SELECT DISTINCT genres, g FROM (
    SELECT genres, regexp_replace(unnest(string_split(genres, ',')),
                   '^[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+|[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+$', '', 'g') AS g
    FROM texts) WHERE g <> ''),
req_texts AS MATERIALIZED (SELECT DISTINCT q.request_id, m.genres
              FROM (SELECT request_id, exact, unnest(wanted) AS g FROM req) q
              JOIN (SELECT genres, g, false AS exact FROM word_gm UNION ALL SELECT genres, g, true FROM token_gm) m
                ON q.g = m.g AND q.exact = m.exact),
rv AS MATERIALIZED (SELECT q.request_id, q.sort_by, q.ascending, c.*
       FROM req q JOIN curated c ON c.rating BETWEEN q.lo AND q.hi
       WHERE q.wanted IS NULL OR len(q.wanted) = 0
          OR EXISTS (SELECT 1 FROM req_texts t WHERE t.request_id = q.request_id AND t.genres = c.genres))
"""

REQUEST_VIEW_ROWS_SQL = _with_curated(_REQUEST_VIEW + """
SELECT request_id, title, genres, rating, budget, revenue FROM rv
""")

REQUEST_METRICS_SQL = _with_curated(_REQUEST_VIEW + """
SELECT request_id, n_films, avg_rating, avg_revenue,
       CASE WHEN n_films = 0 THEN 'N/A' ELSE printf('%.2f', avg_rating) END AS avg_rating_text,
       CASE WHEN n_films = 0 THEN 'N/A' ELSE format('{:,}', avg_revenue) END AS avg_revenue_text
FROM (SELECT q.request_id, CAST(count(rv.request_id) AS BIGINT) AS n_films, avg(rv.rating) AS avg_rating,
             CAST(trunc(sum(CAST(rv.revenue AS HUGEINT)) / nullif(count(rv.revenue), 0)) AS BIGINT) AS avg_revenue
      FROM req q LEFT JOIN rv ON q.request_id = rv.request_id
      GROUP BY q.request_id)
""")

REQUEST_RATING_DISTRIBUTION_SQL = _with_curated(_REQUEST_VIEW + """
SELECT request_id, rating, CAST(count(*) AS BIGINT) AS n_films FROM rv GROUP BY request_id, rating
""")

REQUEST_TOP_REVENUE_SQL = _with_curated(_REQUEST_VIEW + """
SELECT request_id, position, title, revenue, rating FROM (
  SELECT request_id, title, revenue, rating,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY revenue DESC, title ASC, rating DESC,
                                 genres ASC NULLS LAST, budget DESC) AS INTEGER) AS position
  FROM rv WHERE revenue IS NOT NULL)
WHERE position <= 10
""")

REQUEST_PREVIEW_SQL = _with_curated(_REQUEST_VIEW + """
SELECT request_id, position, title, genres, rating, budget, revenue FROM (
  SELECT *, CAST(row_number() OVER (
           PARTITION BY request_id
           ORDER BY CASE WHEN sort_by = 'rating' THEN CASE WHEN ascending THEN rating ELSE -rating END END ASC NULLS LAST,
                    CASE WHEN sort_by = 'revenue' THEN CASE WHEN ascending THEN revenue ELSE -revenue END
                         WHEN sort_by = 'budget' THEN CASE WHEN ascending THEN budget ELSE -budget END END ASC NULLS LAST,
                    title ASC, genres ASC NULLS LAST, rating DESC, budget DESC, revenue DESC) AS INTEGER) AS position
  FROM rv)
WHERE position <= 200
""")

# Query name -> statement, for every query that has one.
REFERENCE_SQL = {
    "clean_catalog": CLEAN_CATALOG_SQL,
    "clean_ratings": CLEAN_RATINGS_SQL,
    "catalog_financial_floor": CATALOG_FINANCIAL_FLOOR_SQL,
    "link_title_year": LINK_TITLE_YEAR_SQL,
    "link_title_only": LINK_TITLE_ONLY_SQL,
    "rated_links": RATED_LINKS_SQL,
    "curate_films": CURATED_FILMS_SQL,
    "curate_films_title_only": CURATED_FILMS_TITLE_ONLY_SQL,
    "curate_films_without_empty_keys": CURATED_FILMS_WITHOUT_EMPTY_KEYS_SQL,
    "curate_films_by_source_keyword": CURATED_FILMS_BY_SOURCE_KEYWORD_SQL,
    "curate_stage_counts": CURATE_STAGE_COUNTS_SQL,
    "curate_dedupe_losses": CURATE_DEDUPE_LOSSES_SQL,
    "link_fanout_by_key": LINK_FANOUT_BY_KEY_SQL,
    "title_key_collisions": TITLE_KEY_COLLISIONS_SQL,
    "select_sources_by_keyword": SELECT_SOURCES_BY_KEYWORD_SQL,
    "curated_rating_bounds": CURATED_RATING_BOUNDS_SQL,
    "curated_genre_vocabulary": CURATED_GENRE_VOCABULARY_SQL,
    "dashboard_default_metrics": DASHBOARD_DEFAULT_METRICS_SQL,
    "dashboard_default_rating_distribution": DASHBOARD_DEFAULT_RATING_DISTRIBUTION_SQL,
    "dashboard_default_top_revenue": DASHBOARD_DEFAULT_TOP_REVENUE_SQL,
    "dashboard_default_preview": DASHBOARD_DEFAULT_PREVIEW_SQL,
    "explore_view": EXPLORE_VIEW_SQL,
    "explore_view_metrics": EXPLORE_VIEW_METRICS_SQL,
    "metrics_per_genre": METRICS_PER_GENRE_SQL,
    "rating_distribution_per_genre": RATING_DISTRIBUTION_PER_GENRE_SQL,
    "top_revenue_per_genre": TOP_REVENUE_PER_GENRE_SQL,
}


# Both catalog exports bound to one schema: text rules for film_catalog,
# typed rules for box_office (date -> year, doubles truncated toward zero).
_KEY = "trim(regexp_replace(lower({c}), '[^a-z0-9 ]', '', 'g'), ' ')"
_TEXT_AMOUNT = r"TRY_CAST(nullif(regexp_extract({c}, '^([0-9]+)(?:[.][0-9]+)?\z', 1), '') AS BIGINT)"
_DOUBLE_AMOUNT = "CASE WHEN NOT isnan({c}) AND {c} >= 0 THEN TRY_CAST(trunc({c}) AS BIGINT) END"
_TEXT_YEAR = "TRY_CAST(nullif(regexp_extract({c}, '([0-9]{{4}})', 1), '') AS INTEGER)"
_TEXT_RATING = (
    "CASE WHEN TRY_CAST(nullif(regexp_extract(trim(replace({c}, ',', '.'), ' '), '^([0-9]+(?:[.][0-9]+)?)\\z', 1), '')"
    " AS DOUBLE) BETWEEN 0 AND 5 THEN TRY_CAST(nullif(regexp_extract(trim(replace({c}, ',', '.'), ' '),"
    " '^([0-9]+(?:[.][0-9]+)?)\\z', 1), '') AS DOUBLE) END"
)

BIND_CATALOG_SOURCES_SQL = (
    "SELECT 'film_catalog' AS source, title, " + _KEY.format(c="title") + " AS title_key, "
    + _TEXT_YEAR.format(c="release_date") + " AS year, replace(genres, '|', ', ') AS genres, "
    + _TEXT_AMOUNT.format(c="budget") + " AS budget, " + _TEXT_AMOUNT.format(c="revenue") + " AS revenue "
    "FROM film_catalog UNION ALL "
    "SELECT 'box_office', movie, " + _KEY.format(c="movie") + ", CAST(year(released) AS INTEGER), "
    "replace(genres, '|', ', '), " + _DOUBLE_AMOUNT.format(c="Budget") + ", " + _DOUBLE_AMOUNT.format(c="Revenue")
    + " FROM box_office"
)

BIND_RATING_SOURCES_SQL = (
    "SELECT 'film_ratings' AS source, name AS title, " + _KEY.format(c="name") + " AS title_key, "
    + _TEXT_YEAR.format(c="date") + " AS year, " + _TEXT_RATING.format(c="rating") + " AS rating "
    "FROM film_ratings UNION ALL "
    "SELECT 'film_scores', film, " + _KEY.format(c="film") + ", CAST(year AS INTEGER), "
    + _TEXT_RATING.format(c="score") + " FROM film_scores"
)

CURATED_FILMS_ALL_SOURCES_SQL = (
    "WITH cat AS (" + BIND_CATALOG_SOURCES_SQL + "),\n"
    "rat AS (" + BIND_RATING_SOURCES_SQL + "),\n"
    "floored AS (SELECT * FROM cat WHERE budget >= 1000 AND revenue >= 1000),\n"
    "cand AS (SELECT f.title, f.genres, r.rating, f.budget, f.revenue\n"
    "         FROM floored f JOIN rat r ON f.title_key = r.title_key AND f.year = r.year\n"
    "         WHERE r.rating IS NOT NULL),\n" + _CURATE_FROM_CANDIDATES
)

REFERENCE_SQL.update(
    {
        "bind_catalog_sources": BIND_CATALOG_SOURCES_SQL,
        "bind_rating_sources": BIND_RATING_SOURCES_SQL,
        "curate_films_all_sources": CURATED_FILMS_ALL_SOURCES_SQL,
    }
)

"""The curated table kept current while ratings rows arrive as a stream.

The catalog is a static table; ratings rows arrive in any order and batch
sizes.  Ratings only ever add candidates, and a title's survivor is the
maximum of its candidates under a total order, so the table after a batch is
the survivor of (table before the batch) and (the batch's own survivors).

When the stream starts, the catalog is cleaned and written once, dealt by match
key.  Each micro-batch then:

1. cleans the new ratings rows and reduces them to the best rating per match
   key (one row per key, however hot);
2. joins them to the part of the catalog that their keys lie in, keeping one
   candidate per title;
3. merges those with the buckets of the table that hold their titles, and
   replaces only these (:class:`~filmlens.streaming.buckets.BucketTable`).

A batch replayed after a failure starts from the commit below it, or is skipped
if it was committed itself: a restart neither loses nor repeats rows.  Progress
through the source is kept in the query's checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmlens.functions.cleaning import sanitize_title
from filmlens.operators.cleaning import clean_catalog, clean_ratings
from filmlens.operators.dedupe import dedupe_titles
from filmlens.operators.linking import YEAR_KEYS, filter_financials, filter_rated
from filmlens.operators.schema import CURATED_COLUMNS
from filmlens.sources.tables import WorkTables
from filmlens.streaming.buckets import BucketTable

log = logging.getLogger(__name__)

STATE = "raw_title string, genres string, rating double, budget bigint, revenue bigint"
#: Buckets of the table and parts of the catalog.  A table keeps its number.
BUCKETS = 64
#: Tasks that write a part of the catalog, which a hot key may fill alone.
PART_TASKS = 4


def curation_table(spark: SparkSession, folder: str) -> BucketTable:
    """One row per raw title, in buckets of titles."""
    return BucketTable(spark, folder, STATE)


def current_curated(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table (title, genres, rating, budget, revenue) as of the
    newest committed batch; empty before the first one.  Its files stay until
    the second batch after it."""
    table = curation_table(spark, folder)
    state = table.read(table.versions(max(table.commits(), default=None)))
    return state.select(sanitize_title("raw_title").alias("title"), *CURATED_COLUMNS[1:])


def _dealt(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def floored_catalog(catalog_raw: DataFrame) -> DataFrame:
    """Catalog rows that pass the floors, with their match keys and ``part``,
    which equal keys share."""
    cleaned = filter_financials(clean_catalog(catalog_raw, keep=())).where("title_key IS NOT NULL AND year IS NOT NULL")
    return cleaned.select("title", *YEAR_KEYS, "genres", "budget", "revenue", _dealt(*YEAR_KEYS).alias("part"))


def batch_survivors(floored: DataFrame, ratings_batch: DataFrame, work: WorkTables) -> DataFrame:
    """One candidate per raw title from one batch of raw ratings rows, with the
    ``bucket`` of the title.  Reads only the parts of ``floored`` in which the
    batch has keys."""
    rated = filter_rated(clean_ratings(ratings_batch, keep=())).where("title_key IS NOT NULL AND year IS NOT NULL")
    best = work.write(rated.groupBy(*YEAR_KEYS).agg(F.max("rating").alias("rating")).withColumn("part", _dealt(*YEAR_KEYS)))
    parts = [r.part for r in best.select("part").distinct().collect()]
    candidates = floored.where(F.col("part").isin(parts)).join(best, [*YEAR_KEYS, "part"])
    survivors = dedupe_titles(candidates.select(F.col("title").alias("raw_title"), *CURATED_COLUMNS[1:]), ["raw_title"])
    return work.write(survivors.withColumn("bucket", _dealt("raw_title")))


def merge_ratings_batch(floored: DataFrame, batch: DataFrame, batch_id: int, table: BucketTable) -> None:
    """Fold one batch of raw ratings rows into the table.  A batch that was
    committed before changes nothing."""
    commits = table.commits()
    if batch_id in commits:
        return
    with WorkTables(batch.sparkSession, "ratings-batch") as work:
        new = batch_survivors(floored, batch, work)
        buckets = [r.bucket for r in new.select("bucket").distinct().collect()]
        before = table.read(table.versions(max((c for c in commits if c < batch_id), default=None)), buckets)
        merged = dedupe_titles(new.drop("bucket").unionByName(before), ["raw_title"])
        table.replace(merged.withColumn("bucket", _dealt("raw_title")), buckets, batch_id)
    log.info("curation stream: batch %d committed, %d buckets changed", batch_id, len(buckets))


def start_curation_stream(
    catalog_raw: DataFrame,
    ratings_stream: DataFrame,
    folder: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the table in ``folder`` current from ``ratings_stream``.

    ``available_now`` processes what has arrived and stops; otherwise the
    query runs until stopped.  The checkpoint lives in ``<folder>/checkpoint``."""
    spark = ratings_stream.sparkSession
    dealt = floored_catalog(catalog_raw).repartition("part", F.pmod(F.hash("title", "budget"), F.lit(PART_TASKS)))
    dealt.write.mode("overwrite").partitionBy("part").parquet(f"{folder}/catalog")
    floored = spark.read.schema(dealt.schema).parquet(f"{folder}/catalog")
    table = curation_table(spark, folder)
    writer = ratings_stream.writeStream.foreachBatch(lambda batch, batch_id: merge_ratings_batch(floored, batch, batch_id, table))
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

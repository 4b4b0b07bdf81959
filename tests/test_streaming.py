"""Streams resumed across runs give the batch answers, each once."""

import os

from pyspark.sql import functions as F

from filmlens.plans import curate as cur
from filmlens.sources.tables import CATALOG, RATINGS, read_table
from filmlens.streaming.curation import current_curated, start_curation_stream
from filmlens.streaming.requests import answers, start_request_stream


def _set(df):
    """Rows as a sorted list; means are compared to 9 decimals because the
    summation order differs between batch and stream."""
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).parquet(folder)


def test_curation_stream_resumes(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    catalog, ratings = read_table(spark, root, CATALOG), read_table(spark, root, RATINGS)
    incoming = os.path.join(scratch, "incoming")
    out = os.path.join(scratch, "state")
    parts = ratings.withColumn("__part", F.abs(F.hash("id")) % 3)
    parts.where("__part = 0").drop("__part").write.parquet(os.path.join(incoming, "p0"))
    stream = _stream(spark, ratings.schema, os.path.join(incoming, "*"))
    start_curation_stream(catalog, stream, out).awaitTermination()
    first = _set(current_curated(spark, out))
    assert first == _set(cur.curate(catalog, parts.where("__part = 0").drop("__part")))
    for p in (1, 2):
        parts.where(f"__part = {p}").drop("__part").write.parquet(os.path.join(incoming, f"p{p}"))
    start_curation_stream(catalog, _stream(spark, ratings.schema, os.path.join(incoming, "*")), out).awaitTermination()
    assert _set(current_curated(spark, out)) == _set(cur.curate(catalog, ratings))
    start_curation_stream(catalog, _stream(spark, ratings.schema, os.path.join(incoming, "*")), out).awaitTermination()
    assert _set(current_curated(spark, out)) == _set(cur.curate(catalog, ratings))


def test_replayed_batch_gives_the_same_table(spark, data_dir, scratch):
    from filmlens.streaming.curation import curation_table, floored_catalog, merge_ratings_batch

    root = os.path.join(data_dir, "odd")
    catalog, ratings = read_table(spark, root, CATALOG), read_table(spark, root, RATINGS)
    floored = floored_catalog(catalog)
    out = os.path.join(scratch, "replay")
    halves = ratings.withColumn("__h", F.abs(F.hash("id")) % 2)
    first, second = (halves.where(f"__h = {h}").drop("__h") for h in (0, 1))
    merge_ratings_batch(floored, first, 0, curation_table(spark, out))
    merge_ratings_batch(floored, second, 1, curation_table(spark, out))
    once = _set(current_curated(spark, out))
    # A failure after the write but before the source offsets were recorded
    # replays batch 1; the table must not change.
    merge_ratings_batch(floored, second, 1, curation_table(spark, out))
    assert _set(current_curated(spark, out)) == once == _set(cur.curate(catalog, ratings))


def test_batches_replace_only_their_buckets(spark, data_dir, scratch):
    from filmlens.streaming.curation import BUCKETS, curation_table, floored_catalog, merge_ratings_batch

    root = os.path.join(data_dir, "sf0.01")
    catalog, ratings = read_table(spark, root, CATALOG), read_table(spark, root, RATINGS)
    floored, table = floored_catalog(catalog), curation_table(spark, os.path.join(scratch, "table"))
    # The first batch brings nearly all rows, the others a few each.
    batch = F.when(F.abs(F.hash("id")) % 200 < 5, F.abs(F.hash("id")) % 200).otherwise(0)
    for n in range(5):
        merge_ratings_batch(floored, ratings.where(batch == n), n, table)
    changed = [{b for b, v in table.versions(n).items() if v == n} for n in table.commits()]
    assert table.commits() == [3, 4] and all(len(c) < BUCKETS / 2 for c in changed)
    assert _set(current_curated(spark, table.folder)) == _set(cur.curate(catalog, ratings))
    kept = {(v, b) for n in (3, 4) for b, v in table.versions(n).items()}
    found = {(int(v[8:]), int(b[7:])) for v in os.listdir(f"{table.folder}/state") for b in os.listdir(f"{table.folder}/state/{v}") if b.startswith("bucket=")}
    assert found == kept

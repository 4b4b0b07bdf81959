"""The two streaming queries read whole tables, however these are stored."""

import collections
import os

import pytest

from filmlens.plans import queries as q
from filmlens.sources.tables import table_path


def _bag(df):
    return collections.Counter(map(str, df.collect()))


@pytest.mark.parametrize("stream, batch, table", [
    (q.curate_films_stream, q.curated_table, "film_ratings"),
])
def test_stream_equals_batch_for_files_and_folders(spark, data_dir, scratch, stream, batch, table):
    source = os.path.join(data_dir, "sf0.001")
    assert _bag(stream(spark, source)) == _bag(batch(spark, source))
    for name in ("film_catalog", "film_ratings", "view_requests"):
        whole = spark.read.parquet(table_path(source, name))
        if name == table:
            first, second = whole.randomSplit([0.5, 0.5], seed=1)
            first.repartition(3).write.parquet(table_path(scratch, name))
        else:
            whole.write.parquet(table_path(scratch, name))
    assert _bag(stream(spark, scratch)) == _bag(batch(spark, scratch))
    second.write.mode("append").parquet(table_path(scratch, table))
    assert _bag(stream(spark, scratch)) == _bag(batch(spark, scratch))

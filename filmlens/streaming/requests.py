"""Dashboard filter requests answered as they arrive.

Requests arrive in ``received_at`` order, some up to two days after they were
made and some more than once.  Every request id is answered exactly once:

* within a micro-batch, repeats collapse to one row per ``request_id``;
* across batches, ids already answered by an earlier batch are removed with
  an anti-join against the answers, so no lateness bound (and no watermark that
  could drop a late request) is needed.

Answers lie in ranges of request ids.  A batch reads only the ranges that its
own ids fall in: few, as ids rise with time.  Nor does it read the curated
table, which is summed per genres text and rating once, when the stream starts.

The anti-join only looks at batches below the current one, and a batch replaces
what an earlier attempt at it wrote: a restart neither loses nor repeats
answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmlens.plans.requests import metrics_from_sums, rating_sums
from filmlens.sources.tables import WorkTables, path_exists

#: Request ids answered in one folder.
ID_RANGE = 10_000
ANSWERS = "request_id bigint, n_films bigint, avg_rating double, avg_revenue bigint, avg_rating_text string, avg_revenue_text string"
ANSWER_COLUMNS = tuple(c.split()[0] for c in ANSWERS.split(", "))


def answers(spark: SparkSession, folder: str) -> DataFrame:
    """All answers written so far (request_id plus the metric columns)."""
    if path_exists(spark, f"{folder}/answers"):
        return spark.read.parquet(f"{folder}/answers").select(*ANSWER_COLUMNS)
    return spark.createDataFrame([], ANSWERS)


def _answered_before(spark: SparkSession, folder: str, ranges: list[int], batch_id: int) -> DataFrame | None:
    """Ids in ``ranges`` that batches below ``batch_id`` answered."""
    paths = [p for p in (f"{folder}/answers/ids={r}" for r in ranges) if path_exists(spark, p)]
    if not paths:
        return None
    done = spark.read.option("basePath", f"{folder}/answers").parquet(*paths)
    return done.where(F.col("batch_id") < batch_id).select("request_id")


def answer_batch(sums: DataFrame, batch: DataFrame, batch_id: int, folder: str) -> None:
    """Answer the requests of one batch that no earlier one answered."""
    spark = batch.sparkSession
    id_range = F.expr(f"request_id div {ID_RANGE}")
    with WorkTables(spark, "request-batch") as work:
        new = work.write(batch.dropDuplicates(["request_id"]))
        ranges = [r[0] for r in new.select(id_range).distinct().collect()]
        done = _answered_before(spark, folder, ranges, batch_id)
        if done is not None:
            new = new.join(done, "request_id", "left_anti")
        found = metrics_from_sums(new, sums, work).select("*", id_range.alias("ids"), F.lit(batch_id).alias("batch_id"))
        writer = found.repartition("ids").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("ids", "batch_id").parquet(f"{folder}/answers")


def start_request_stream(
    curated: DataFrame,
    requests_stream: DataFrame,
    folder: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start answering ``requests_stream`` against ``curated``; answers go to
    ``<folder>/answers``, progress to ``<folder>/checkpoint``."""
    spark = requests_stream.sparkSession
    rating_sums(curated).write.mode("overwrite").parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")
    writer = requests_stream.writeStream.foreachBatch(lambda batch, batch_id: answer_batch(sums, batch, batch_id, folder))
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

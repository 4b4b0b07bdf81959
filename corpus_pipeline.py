"""Prepares a corpus for model training, stage by stage.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last one adds the shard of each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm import queries as q
from filmlens.llm.decontamination import benchmark_matches
from filmlens.llm.language import language_of
from filmlens.llm.near_duplicates import keep_one_of_each
from filmlens.llm.shipping import prepare_session
from filmlens.sources.tables import WorkTables, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters and those far from every language.  If no
    document names its language, all with letters stay."""
    prepare_session(spark)
    return docs.where(~language_of(F.col("text"), q.learn_languages(docs))["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of copies."""
    prepare_session(spark)
    return keep_one_of_each(docs, WorkTables(spark, "near-duplicates"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents of which a twentieth or more are benchmark passages."""
    prepare_session(spark)
    return docs.where(~benchmark_matches(F.col("text"), read_table(spark, root, "benchmark"))["contaminated"])


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats documents so that the domains reach their target shares."""
    return q.mixed_documents(docs, read_table(spark, root, "labels"), WorkTables(spark, "mixture"))


def place_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds the slot and the shard of each document."""
    return q.shard_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
    ("sharding", place_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` of the folder ``root``.  Each result is
    written as Parquet and read again; a table goes once the next one exists."""
    work = WorkTables(spark, "corpus")
    docs, before = read_table(spark, root, "documents"), []
    for _, stage in STAGES:
        docs = work.write(stage(spark, docs, root))
        work.drop(*before)
        before = [docs]
    return docs

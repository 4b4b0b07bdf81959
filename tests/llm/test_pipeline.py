"""The stages of the corpus pipeline on small tables made up here."""

import collections
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents without language labels, with repeated ids, copies, null and
    empty texts, and one that holds a benchmark passage."""
    rng = random.Random(1)

    def prose(n=60):
        return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))

    a, b, item = prose(), prose(), prose(20)
    texts = [(2, a), (5, a), (5, b), (6, a + " end"), (7, None), (8, ""), (9, prose() + " " + item), (10, "1 2 3"), (None, prose()), (11, prose(9000))]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in texts], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q", item), ("r", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(2, 1, 0), (5, 0, 0), (9, 1, 1), (11, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def _ids(docs):
    return collections.Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.keep_known_languages(spark, docs, folder)
    assert _ids(kept) == {2: 1, 5: 2, 6: 1, 9: 1, None: 1, 11: 1}
    kept = pipeline.drop_near_duplicates(spark, docs, folder)
    assert _ids(kept) == {2: 1, 5: 1, 7: 1, 8: 1, 9: 1, 10: 1, None: 1, 11: 1} and kept.columns == docs.columns
    assert _ids(pipeline.drop_contaminated(spark, docs, folder)) == _ids(docs) - collections.Counter([9])
    assert _ids(pipeline.mix_domains(spark, docs, folder)).keys() == _ids(docs).keys()
    assert _ids(pipeline.place_documents(spark, docs, folder)) == _ids(docs)


def test_all_stages_and_empty_tables(spark, folder):
    assert set(_ids(pipeline.run(spark, folder))) == {2, 5, None, 11}
    empty = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for name, stage in pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0, name


def test_one_text_stays_of_a_linked_group_with_one_id(spark, folder):
    words = [f"w{i}" for i in range(60)]
    rows = [(5, " ".join(words)), (5, " ".join(words[1:])), (5, "other text"), (5, "other text"), (6, " ".join(words[:-1]))]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in rows], SCHEMA)
    kept = [r.text for r in pipeline.drop_near_duplicates(spark, docs, folder).collect()]
    assert kept.count("other text") == 2 and len(kept) == 3

"""Named corpus queries over a folder of Parquet tables.

Each function takes the session and the folder that holds ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.decontamination import benchmark_matches
from filmlens.llm.language import LanguageModel, fit_languages, language_of
from filmlens.llm.licenses import license_matches
from filmlens.llm.line_runs import without_repeated_lines
from filmlens.llm.mixing import copies, document_key, fit_domains, fit_rates, score_documents
from filmlens.llm.near_duplicates import near_duplicates
from filmlens.llm.personal_data import KINDS as PERSONAL_KINDS
from filmlens.llm.personal_data import fit_tagger, personal_spans
from filmlens.llm.search import search
from filmlens.llm.secrets import KINDS as SECRET_KINDS
from filmlens.llm.secrets import count_by_kind, secret_spans, span_text
from filmlens.llm.sharding import place_on_shards
from filmlens.llm.shipping import prepare_session
from filmlens.llm.url_filter import judge_urls
from filmlens.llm.whitening import whitened_components
from filmlens.sources.tables import WorkTables, read_table

#: Shares of the tokens wanted from good, rough and toxic prose.
TARGETS = {"good": 0.8, "rough": 0.15, "toxic": 0.05}
#: Hosts and starts of paths that are known to be wanted or not.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _documents(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "documents")


# Mixing and sharding -------------------------------------------------------------


def fit_mixture(docs: DataFrame, labels: DataFrame, work: WorkTables, least: float) -> tuple[DataFrame, Column]:
    """Domain probabilities of all documents and the rates that reach TARGETS.
    A labelled document is toxic prose, or else good or rough by its quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "rough")
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id")
    prior, evidence = fit_domains(labelled)
    scored = work.write(score_documents(docs, prior, evidence))
    rate, _ = fit_rates(scored, list(prior), TARGETS, least)
    return scored, rate


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to draw each document so that the tokens of good, rough and
    toxic prose have their target shares: doc_id, source, tokens, the
    probability of each domain (p0, p1, ... in alphabetical order) and rate."""
    docs = _documents(spark, root)
    scored, rate = fit_mixture(docs, read_table(spark, root, "labels"), WorkTables(spark, "mixture"), least=0.0)
    rated = scored.withColumn("rate", rate).drop("rows")
    return docs.select("doc_id", "source", document_key().alias("node")).join(rated, "node").drop("node")


def mixed_documents(docs: DataFrame, labels: DataFrame, work: WorkTables) -> DataFrame:
    """``docs`` with documents repeated as their rates say.  None is dropped:
    every rate is 1 or more, so scarce domains grow instead."""
    scored, rate = fit_mixture(docs, labels, work, least=1.0)
    times = scored.select("node", copies(rate, F.col("node")).alias("times"))
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    joined = docs.alias("d").join(times.alias("t"), F.xxhash64("d.doc_id", "d.text") == F.col("t.node"))
    return joined.select(*columns, F.explode(F.sequence(F.lit(1), F.col("t.times"))).alias("__copy")).drop("__copy")


def shard_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the shard of each; those without doc_id go by their text."""
    return place_on_shards(docs, F.coalesce(F.col("doc_id").cast("string"), F.col("text")), SHARDS)


def documents_on_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the slot and the shard that hold them."""
    return shard_documents(_documents(spark, root))


# Languages ------------------------------------------------------------------------


def _held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def learn_languages(docs: DataFrame) -> LanguageModel | None:
    """Fit on labelled documents; a third stays held out to measure accuracy."""
    return fit_languages(docs.where(~_held_out()).select("text", "lang"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document: doc_id, held_out (not learned from),
    lang_pred (``und`` without letters), score (0 to 1) and rejected."""
    docs = _documents(spark, root)
    found = docs.select("doc_id", _held_out().alias("held_out"), language_of(F.col("text"), learn_languages(docs)).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.rejected")


# Copies and benchmark passages ------------------------------------------------------


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles or
    more: doc_id, n_shingles and component_id, the group's smallest doc_id."""
    return near_duplicates(_documents(spark, root), WorkTables(spark, "near-duplicates"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: doc_id, n_words, n_hit (words
    inside passages), n_items and items_sha256 (of the item ids found),
    contaminated, and the longest match with its place and item."""
    matches = benchmark_matches(F.col("text"), read_table(spark, root, "benchmark"))
    return _documents(spark, root).select("doc_id", matches.alias("m")).select(
        "doc_id",
        "m.n_words",
        "m.n_hit",
        F.size("m.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"),
        "m.contaminated",
        "m.longest",
        "m.longest_start",
        "m.longest_item",
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages of 50 words or more that an earlier
    document, or an earlier part of the same one, has too, wherever in a line
    they begin and end."""
    return without_repeated_lines(_documents(spark, root), WorkTables(spark, "line-runs"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like every fiftieth one (doc_id divisible by
    50), by BM25 over its whole text: query_id, rank, doc_id and score."""
    docs = _documents(spark, root)
    return search(docs, docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text"))


# Pages and sensitive text -------------------------------------------------------------


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block each page by its address: page_id, host,
    path, the rule that fits, verdict and the trees' probability to block."""
    prepare_session(spark)
    return judge_urls(read_table(spark, root, "pages"), "page_id", URL_RULES)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, which counts as a repository of its
    source: doc_id, the number of spans from each pattern, a hash of those
    spans, all spans, and how many of them look live."""
    found = secret_spans(_documents(spark, root), "doc_id", "source", WorkTables(spark, "secrets"))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        *count_by_kind(F.col("spans"), SECRET_KINDS[:3]),
        F.sha2(span_text(base, SECRET_KINDS), 256).alias("base_sha256"),
        span_text(F.col("spans"), SECRET_KINDS).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"),
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document:
    doc_id, the number of spans from each pattern, a hash of those spans, and
    all spans with those that the tagger adds.  The tagger learns from the
    patterns' spans."""
    docs = _documents(spark, root)
    base = personal_spans(F.col("text"), None)
    tagger = fit_tagger(docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text", base.alias("spans")))
    found = docs.select("doc_id", base.alias("base"), personal_spans(F.col("text"), tagger).alias("spans"))
    return found.select(
        "doc_id",
        *count_by_kind(F.col("base"), PERSONAL_KINDS),
        F.sha2(span_text(F.col("base"), PERSONAL_KINDS), 256).alias("base_sha256"),
        span_text(F.col("spans"), PERSONAL_KINDS).alias("spans"),
    )


# Embeddings and licences ----------------------------------------------------------------


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings along the 16 directions of largest variance, scaled to unit
    variance: a row for each vec_id and component, with the share of the variance
    that the component explains."""
    prepare_session(spark)
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return whitened_components(vectors, "embedding", WorkTables(spark, "whitening"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document: doc_id, n_words, n_base (places of
    licence phrases), first_word and last_word (the first and the last of them),
    base_labels, labels (with those of whole notices) and score."""
    found = _documents(spark, root).select("doc_id", license_matches(F.col("text")).alias("m")).select("doc_id", "m.*")

    def names(*spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{s}.label") for s in spans]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        names("phrases").alias("base_labels"),
        names("phrases", "notices").alias("labels"),
        "score",
    )

"""Rates for documents that bring a corpus to target shares of its domains.

A naive Bayes classifier, learned from a labelled table, gives every document
a probability for each domain, so a document counts towards several domains at
once.  Projected-gradient least squares then finds a rate for each document
such that the expected tokens of each domain match the targets.  Everything
runs as Spark expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed words told apart by the classifier.
BUCKETS = 16_384
#: Labelled documents that the classifier is fitted on at most, about.
SAMPLE_ROWS = 20_000
#: A word's count in a domain is compared with its expected count, both raised by this.
SMOOTHING = 10.0
#: Fit until every domain is within this share of all tokens, or for this many steps.
TOLERANCE = 1e-3
#: With a least rate, tokens wanted beyond the fewest that fit, so that rates can move.
ROOM = 1.1
STEPS = 30


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def fit_domains(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[dict[str, float], DataFrame]:
    """Learn domains from ``labelled`` (text, domain), or from about
    ``sample_rows`` of its rows, picked by a hash of the text: the share of
    each domain and a table (bucket, w0, w1, ...) of the evidence that a word
    gives for each domain, in the order of the shares.  Rows without text or
    domain are ignored; without any row there is one domain named ``all``."""
    labelled = labelled.where("domain is not null and text is not null")
    sizes = dict(sorted(labelled.groupBy("domain").count().collect())) or {"all": 1}  # a row for each domain
    total = sum(sizes.values())
    share = int(min(1, sample_rows / total) * 1_000_000)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
    words = sample.select("domain", F.explode(F.split("text", r"\s+")).alias("word")).where("word <> ''")
    counts = words.groupBy(_bucket(F.col("word")).alias("bucket")).agg(
        *[F.count(F.when(F.col("domain") == d, 1)).cast("double").alias(f"n{i}") for i, d in enumerate(sizes)]
    )
    columns = [F.col(f"n{i}") for i in range(len(sizes))]
    sums = [x or 0.0 for x in counts.agg(*map(F.sum, columns)).first()]
    usual = sum(columns, F.lit(0.0)) / F.lit(max(sum(sums), 1.0))
    evidence = [F.log((n + SMOOTHING) / (usual * F.lit(s) + SMOOTHING)).alias(f"w{i}") for i, (n, s) in enumerate(zip(columns, sums))]
    return {d: n / total for d, n in sizes.items()}, counts.select("bucket", *evidence)


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Equal for repeated rows only."""
    return F.xxhash64(id_column, text_column)


def _weights(evidence: DataFrame, domains: int) -> list[Column]:
    """For each domain its evidence as one constant array over all BUCKETS."""
    table = np.zeros((domains, BUCKETS))
    for bucket, *weights in evidence.select("bucket", *[f"w{i}" for i in range(domains)]).collect():  # a row a bucket at most
        table[:, bucket] = weights
    return [F.split(F.lit(",".join(map(repr, row.tolist()))), ",").cast("array<double>") for row in table]


def _evidence(buckets: Column, weights: Column) -> Column:
    return F.aggregate(buckets, F.lit(0.0), lambda total, bucket: total + F.get(weights, bucket))


def score_documents(docs: DataFrame, prior: dict[str, float], evidence: DataFrame) -> DataFrame:
    """For each different row of ``docs`` (doc_id, text): its document_key as
    ``node``, how many ``rows`` it has, its ``tokens`` and the probability of
    each domain, p0, p1, ..., adding up to 1.

    The evidence of a text is divided by the square root of its length, as its
    words are far from independent; a text without words gets the prior."""
    weights = _weights(evidence, len(prior))
    words = F.filter(F.split("text", r"\s+"), lambda w: w != "")

    def summed(buckets: Column) -> Column:
        """Number of words and evidence of one text, from its words' buckets."""
        sums = [_evidence(buckets, w).alias(f"w{i}") for i, w in enumerate(weights)]
        return F.struct(F.size(buckets).alias("tokens"), *sums)

    # An array of one, so that words are hashed once for all domains.
    buckets = F.array(F.transform(F.coalesce(words, F.array().cast("array<string>")), _bucket))
    texts = docs.select(document_key().alias("node"), F.get(F.transform(buckets, summed), F.lit(0)).alias("sums"))
    sums = texts.groupBy("node").agg(F.count(F.lit(1)).alias("rows"), F.first("sums").alias("sums")).select("node", "rows", "sums.*")
    scaled = F.sqrt(F.greatest(F.col("tokens"), F.lit(1)))
    scores = [F.lit(float(np.log(p))) + F.col(f"w{i}") / scaled for i, p in enumerate(prior.values())]
    named = sums.select("node", "rows", F.col("tokens").cast("bigint").alias("tokens"), *[s.alias(f"s{i}") for i, s in enumerate(scores)])
    odds = [sum((F.exp(F.col(f"s{j}") - F.col(f"s{i}")) for j in range(len(prior))), F.lit(0.0)) for i in range(len(prior))]
    return named.select("node", "rows", "tokens", *[(1 / o).alias(f"p{i}") for i, o in enumerate(odds)])


def fit_rates(scored: DataFrame, domains: list[str], targets: dict[str, float], least: float = 0.0) -> tuple[Column, dict]:
    """Rates of at least ``least`` for the documents of ``scored``, as an
    expression of its columns p0, p1, ..., with a report of the fit.

    ``targets`` gives each domain's share of the tokens wanted; domains
    without one get 0.  The total is the corpus's own, or with ``least`` above
    0 a little more than what leaves no domain to shrink below it.  Minimises the
    squared distance between expected and wanted tokens of the domains, scaled
    by the covariance of what documents hold, in which a full gradient step
    never overshoots.  Each step is one aggregation over the corpus; a rate
    follows from the posterior and the steps so far, so none is stored."""
    k = len(domains)
    share = [F.col(f"p{i}") for i in range(k)]
    tokens = F.col("tokens") * F.col("rows")
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    moments = [*share, *(share[i] * share[j] for i, j in pairs)]
    start = scored.agg(*[F.coalesce(F.sum(tokens * m), F.lit(0.0)) for m in moments]).first()
    held = np.array(start[:k], float)
    metric = np.zeros((k, k))
    for (i, j), value in zip(pairs, start[k:]):
        metric[i, j] = metric[j, i] = value
    scale = np.linalg.pinv(metric, rcond=1e-9, hermitian=True)
    wanted = np.array([targets.get(d, 0.0) for d in domains])
    wanted = wanted / wanted.sum() if wanted.sum() > 0 else np.full(k, 1 / k)
    total = held.sum()
    if least > 0:
        total = max([total, *(ROOM * least * h / w for h, w in zip(held, wanted) if w > 0)])
    rate, reached, steps = F.lit(1.0), held, 0
    while steps < STEPS and np.abs(reached - wanted * total).max() > TOLERANCE * max(total, 1):
        step = scale @ (reached - wanted * total)
        change = sum((share[i] * F.lit(float(step[i])) for i in range(k)), F.lit(0.0))
        rate = F.greatest(F.lit(float(least)), rate - change)
        sums = scored.agg(*[F.coalesce(F.sum(rate * tokens * s), F.lit(0.0)) for s in share]).first()
        before, reached, steps = reached, np.array(sums, float), steps + 1
        if np.abs(reached - before).max() <= 0.1 * TOLERANCE * max(total, 1):
            break
    report = {"steps": steps, "wanted": dict(zip(domains, wanted * total)), "reached": dict(zip(domains, reached))}
    return rate, report


def copies(rate: Column, node: Column) -> Column:
    """How often a document with this rate appears: the rate rounded up or
    down by a hash of its key, so that the mean is the rate."""
    dice = F.pmod(F.xxhash64(F.lit("copies"), node), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return F.floor(rate + dice).cast("int")

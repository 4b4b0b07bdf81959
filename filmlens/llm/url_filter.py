"""Allow or block web pages by their address.

Rules decide where they fit.  Gradient-boosted trees on lexical features of
the address, trained on the addresses that rules label, decide the rest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Labelled addresses that the trees are trained on at most, about.
SAMPLE_ROWS = 20_000
TREES, DEPTH, RATE, BINS = 40, 3, 0.3, 32


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end,
    with A-Z as a-z; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (host and start of path) that fits a host or
    one of its subdomains; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical_features(urls: list[str | None], suffixes: dict[str, tuple[float, float]]) -> np.ndarray:
    """Length, depth, digit ratio, entropy, parameters, host labels, hyphens
    and the frequency and blocked share of the host's suffix in training."""
    rows = np.zeros((len(urls), 9))
    for row, url in zip(rows, urls):
        url = url or ""
        host, _, rest = url.partition("://")[2].partition("/")
        path = re.split("[?#]", rest)[0]
        counts = np.unique(np.frombuffer(url.encode(), np.uint8), return_counts=True)[1]
        share = counts / max(counts.sum(), 1)
        digits = sum(map(url.count, "0123456789"))
        known = suffixes.get(suffix_of(url), (0.0, 0.5))
        row[:] = len(url), path.count("/"), digits / max(len(url), 1), -(share * np.log2(share)).sum(), url.count("="), host.count("."), url.count("-"), *known
    return rows


def suffix_of(url: str | None) -> str:
    host = re.split("[/?#]", (url or "").partition("://")[2])[0]
    return host.lower().rpartition(".")[2]


@dataclass
class UrlModel:
    suffixes: dict[str, tuple[float, float]]
    start: float
    #: Of each tree, in heap order: feature, threshold and leaf values.
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """That an address is to be blocked."""
        score = np.full(len(features), self.start)
        for tree in self.trees:
            score += tree[2][_leaves(features, *tree[:2])]
        return 1 / (1 + np.exp(-score))


def _leaves(features: np.ndarray, split: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    node = np.zeros(len(features), np.int64)
    for _ in range(DEPTH):
        node = 2 * node + 1 + (features[np.arange(len(features)), split[node]] > threshold[node])
    return node - len(split)


def train_urls(urls: list[str | None], blocked: np.ndarray) -> UrlModel:
    """Trees for the logistic loss; each split has the largest gain over the
    quantiles of a feature.  Without any address all are allowed."""
    names = np.array([suffix_of(u) for u in urls], object)
    suffixes = {}
    for name in set(names):
        hit = blocked[names == name]
        suffixes[name] = (len(hit) / len(names), (hit.sum() + 1) / (len(hit) + 2))
    model = UrlModel(suffixes, float(np.log((blocked.sum() + 0.5) / ((1 - blocked).sum() + 1))), [])
    if not len(urls):
        return model
    features = lexical_features(urls, suffixes)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in features.T]
    score = np.full(len(urls), model.start)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = blocked - p, p * (1 - p)
        split, threshold = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf)
        members = {0: np.arange(len(urls))}
        for node in range(2**DEPTH - 1):
            rows, best = members.pop(node), 1e-6
            g, h = gradient[rows], weight[rows]
            for feature, points in enumerate(cuts):
                right = features[rows, feature][None] > points[:, None]
                gr, hr = right @ g, right @ h
                gl, hl = g.sum() - gr, h.sum() - hr
                gain = gr**2 / (hr + 1) + gl**2 / (hl + 1) - g.sum() ** 2 / (h.sum() + 1)
                if len(points) and gain.max() > best:
                    best, split[node], threshold[node] = gain.max(), feature, points[gain.argmax()]
            over = features[rows, split[node]] > threshold[node]
            members[2 * node + 1], members[2 * node + 2] = rows[~over], rows[over]
        values = np.array([gradient[members[n]].sum() / (weight[members[n]].sum() + 1) for n in sorted(members)])
        model.trees.append((split, threshold, RATE * values))
        score += model.trees[-1][2][_leaves(features, split, threshold)]
    return model


def judge_urls(pages: DataFrame, key: str, rules: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per row of ``pages`` (``key``, url): the key, host, path, the longest
    rule that fits (null if none), verdict (``allow`` or ``block``, the
    rule's or else the trees') and blocked, the trees' probability.

    ``rules`` gives each rule's verdict.  A null address has an empty host and
    path, and the trees judge it as an empty one."""
    url = F.col("url")
    parts = pages.select(key, "url", host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.where("rule is not null")
    share = min(1.0, sample_rows / max(labelled.count(), 1))
    picked = F.pmod(F.xxhash64(key, "url"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = labelled.where(picked).select("url", "rule").collect()
    model = train_urls([r.url for r in sample], np.array([rules[r.rule] == "block" for r in sample], float))

    @arrow_udf("double")
    def blocked(urls: pa.Array) -> pa.Array:
        return pa.array(model.probability(lexical_features(urls.to_pylist(), model.suffixes)))

    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    judged = ruled.withColumn("blocked", blocked(url))
    own = F.when(F.col("blocked") > 0.5, "block").otherwise("allow")
    return judged.select(key, "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], own).alias("verdict"), "blocked")

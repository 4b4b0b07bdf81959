"""Credentials left in documents.

Patterns find candidates; the whole corpus then tells how many repositories
and owners share each value.  A value that many owners have was copied from an
example; one that stays with a single owner looks live.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filmlens.llm.mixing import document_key
from filmlens.sources.tables import WorkTables

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Other long words that may be keys, if they mix digits and letters without order.
OTHER = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
OTHER_BITS = 3.5
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "owned")
#: A value that this many owners have is an example.
EXAMPLE_OWNERS = 3

FOUND = "array<struct<start: bigint, kind: int, stop: bigint, value: string>>"


def entropy(word: str) -> float:
    """Bits per character."""
    return -sum(n / len(word) * math.log2(n / len(word)) for n in Counter(word).values())


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of each candidate, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    if re.search("[0-9]", text):
        base = list(found)
        for m in OTHER.finditer(text):
            word = m[0]
            if re.search("[0-9]", word) and re.search("[A-Za-z]", word) and entropy(word) >= OTHER_BITS:
                if all(stop <= m.start() or start >= m.end() for start, _, stop, _ in base):
                    found.append((m.start(), 3, m.end(), word))
    return sorted(found)


def _found(text: Column) -> Column:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("stop", pa.int64()), ("value", pa.string())]))

    @arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        names = ("start", "kind", "stop", "value")
        return pa.array([[dict(zip(names, c)) for c in candidates(t.as_py() or "")] for t in texts], kind)

    return find(text)


def secret_spans(docs: DataFrame, repository: str, owner: str, work: WorkTables) -> DataFrame:
    """Per row of ``docs`` (doc_id, text and the two named columns): doc_id
    and spans, an array of (start, kind, stop, value, repositories, owners,
    live), ordered by start and kind.  Places count characters, ends are
    exclusive.  Spans of the first three KINDS are always listed, others only
    if they look live.  A null text has no spans; a null owner counts as one
    owner."""
    rows = docs.select(document_key().alias("node"), "doc_id", F.col(repository).cast("string").alias("repository"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), _found(F.col("text")).alias("found"))
    rows = work.write(rows)
    spans = rows.where(F.size("found") > 0).dropDuplicates(["node"]).select("node", "repository", "owner", F.inline("found")).withColumn("hash", F.sha2("value", 256))
    # Distinct repositories first, so that a value copied everywhere is one row a repository.
    homes = spans.groupBy("hash", "owner", "repository").agg(F.count("start").alias("n"))
    owners = homes.groupBy("hash", "owner").agg(F.count("n").alias("repositories"))
    shared = owners.groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("owner").alias("owners"))
    judged = spans.join(shared, "hash").withColumn("live", F.col("owners") < EXAMPLE_OWNERS)
    kept = judged.where((F.col("kind") < 3) | F.col("live")).groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "stop", "value", "repositories", "owners", "live"))).alias("spans")
    )
    joined = rows.select("node", "doc_id").join(kept, "node", "left")
    none = F.array().cast(kept.schema["spans"].dataType)
    return joined.select("doc_id", F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def count_by_kind(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Columns n_<kind> with the number of spans of each kind."""
    numbers = F.transform(spans, lambda s: s["kind"])
    return [(F.size(numbers) - F.size(F.array_remove(numbers, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(kinds)]

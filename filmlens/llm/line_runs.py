"""Passages that repeat across a corpus.

A passage is a stretch of MIN_WORDS words of one document, wherever in its
lines it begins and ends; white space between words does not count.  Every
word that lies in a passage which also occurs earlier is deleted, so the first
copy of each passage stays.  Passages that overlap their first copy, as in a
repeated phrase, do not count as later ones.

Comparing the passages from every word on would take a row for each word of
the corpus.  So each passage is named by its anchor: of all stretches of a
third of its length in it, the one with the smallest hash.  Equal passages have
equal anchors, and neighbours mostly share one.  Passages in a row with the same
anchor make a run, and runs are narrowed down twice, without losing a passage:

1. A run whose anchor occurs nowhere else holds no repeated passage.
2. A run whose words occurred before as a whole holds repeated passages only.

Only what is left, about one copy of the edges of each repeated text, is
compared word by word.  Words are compared by hashes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from filmlens.llm.batches import text_blocks
from filmlens.llm.mixing import document_key
from filmlens.llm.words import BLOCK, WHITESPACE, Stretches, word_hashes
from filmlens.sources.tables import WorkTables

MIN_WORDS = 50
#: Rows of one key that a single task may join; those of commoner keys are spread.
COMMON = 10_000
_WORD = re.compile(r"\s*\S+\s*", re.ASCII)
_SPACE = " \t\n\x0b\f\r"


def _each(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers in a row from each ``first`` on."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


def _anchors(stretches: Stretches, n_words: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the anchor that begins at each word, and for each passage of
    ``min_words`` words where its own anchor begins: the first of those with the
    smallest upper half of the hash."""
    size = max(min_words // 3, 1)
    at = np.arange(n_words - size + 1)
    hashes = stretches.hashes(at, at + size)
    least, width, wanted = (hashes >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), 1, min_words - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return hashes, (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _runs(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the runs of documents (node, doc_id, text): the numbers of the
    first words of their passages from ``start`` up to ``stop``, and hashes of
    the anchor and of all words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=BLOCK):
            words, at = word_hashes(block.column("text"), WHITESPACE, cased=True)
            count = np.maximum(np.diff(at) - min_words + 1, 0)
            if not count.any():
                continue
            stretches = Stretches(words)
            hashes, anchors = _anchors(stretches, len(words), min_words)
            passages = _each(at[:-1], count)
            anchor = anchors[passages]
            first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
            start, stop = passages[first], passages[np.append(first[1:], len(passages)) - 1] + 1
            doc = np.repeat(np.arange(len(count)), count)[first]
            same = stretches.hashes(start, stop + min_words - 1)
            columns = [(start - at[doc]).astype(np.int32), (stop - at[doc]).astype(np.int32), hashes[anchor[first]].view(np.int64), same.view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [block.column(c).take(pa.array(doc)) for c in ("node", "doc_id")] + [pa.array(c) for c in columns],
                ["node", "doc_id", "start", "stop", "anchor", "same"],
            )

    return find


def _passages(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the single passages of the runs ``starts`` and ``stops`` of
    documents (node, doc_id, text), each with a hash of its words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=BLOCK):
            words, at = word_hashes(block.column("text"), WHITESPACE, cased=True)
            runs = block.column("runs")
            doc = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False))
            start, stop = (runs.flatten().field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("start", "stop"))
            starts, doc = _each(start, stop - start), np.repeat(doc, stop - start)
            same = Stretches(words).hashes(at[doc] + starts, at[doc] + starts + min_words)
            yield pa.RecordBatch.from_arrays(
                [block.column(c).take(pa.array(doc)) for c in ("node", "doc_id")] + [pa.array(starts.astype(np.int32)), pa.array(same.view(np.int64))],
                ["node", "doc_id", "start", "same"],
            )

    return find


def _with_first(rows: DataFrame, key: str, min_words: int, work: WorkTables) -> DataFrame:
    """``rows`` (node, doc_id, start, same) that share ``key``, with ``mixed``,
    whether those of the key differ in ``same``, and ``later``: whether the
    first of them lies in another document or ends before.  In a text that
    repeats a short phrase, passages overlap their own first copy, which stays."""
    place = F.min(F.struct("doc_id", "node", "start"))
    differ = F.min("same") != F.max("same")
    groups = rows.groupBy(F.col(key).alias("key")).agg(F.count("start").alias("n"), F.struct(place.alias("at"), differ.alias("mixed")).alias("first"))
    first = work.write(groups.where("n > 1"))
    # These are few, so they reach all tasks, and their rows need not meet in one.
    common = work.write(first.where(F.col("n") > COMMON).select(F.col("key").alias(key), F.col("first").alias("known")))
    near = rows.join(common, key, "left").withColumn("to", F.when(F.col("known").isNull(), F.col(key)).otherwise(F.xxhash64("node", "start")))
    joined = near.join(first, F.col("to") == F.col("key"), "left").withColumn("first", F.coalesce("known", "first")).where("first is not null")
    apart = (F.col("node") != F.col("first.at.node")) | (F.col("start") >= F.col("first.at.start") + min_words)
    found = work.write(joined.select(*rows.columns, "first.mixed", apart.alias("later")))
    work.drop(first, common)
    return found


def repeated_passages(docs: DataFrame, work: WorkTables, min_words: int = MIN_WORDS) -> DataFrame:
    """The words of ``docs`` (doc_id, text) in passages of ``min_words`` words
    that occur earlier, as (node, gone): the document_key and stretches of
    words, numbered from 0, from ``start`` up to ``stop``.  They are in no order
    and may overlap.  Earlier means in a document with a smaller doc_id (null
    first), or further up in the same one."""
    keyed = docs.select(document_key().alias("node"), "doc_id", "text")
    doc_id = f"node bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, start int"
    runs = work.write(keyed.mapInArrow(_runs(min_words), f"{doc_id}, stop int, anchor bigint, same bigint"))
    anchored = _with_first(runs, "anchor", min_words, work)
    whole = _with_first(anchored.where("mixed").drop("mixed", "later"), "same", min_words, work)
    settled = anchored.where("later and not mixed").unionByName(whole.where("later"))
    # Of runs with an anchor in common, one copy of each stays to be compared word by word, and so do those that overlap their own first copy.
    left = work.write(
        anchored.where("mixed").join(whole.where("later"), ["node", "start"], "left_anti")
        .groupBy("node").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))
    )
    single = work.write(keyed.join(left.hint("shuffle_hash"), "node").mapInArrow(_passages(min_words), f"{doc_id}, same bigint"))
    passages = _with_first(single, "same", min_words, work)
    last = settled.select("node", "start", F.col("stop") - 1).union(passages.where("later").select("node", "start", "start"))
    stretch = F.struct("start", (F.col("last") + min_words).alias("stop"))
    found = work.write(last.toDF("node", "start", "last").groupBy("node").agg(F.collect_list(stretch).alias("gone")))
    work.drop(runs, anchored, whole, left, single, passages)
    return found


def _without(text: str, gone: list[tuple[int, int]]) -> str:
    """``text`` without the stretches of words ``gone``.  What is left of
    different lines stays on different lines."""
    # Each word has the white space behind it, the first one also that before it.
    words = _WORD.findall(text)
    left, end, before = [], 0, 0
    for start, stop in [*sorted(gone), (len(words), len(words))]:
        if start > end:
            if left and "\n" not in left[-1] and "\n" in "".join(words[before:end]):
                left.append("\n")
            left += words[end:start]
            before = start
        end = max(end, stop)
    kept = "".join(left).rstrip(_SPACE)
    return kept and kept + text[len(text.rstrip(_SPACE)) :]


@arrow_udf(T.StructType().add("text", "string").add("lines_removed", "long"))
def _cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts without the words ``gone``, and how many lines fewer they have."""
    starts, stops = (gone.flatten().field(c).to_pylist() for c in ("start", "stop"))
    kept, removed, at = [], [], 0
    for text, size in zip(texts, gone.value_lengths().to_pylist()):
        if size is None:
            kept.append(None)
            removed.append(0)
            continue
        old = text.as_py()
        new = _without(old, list(zip(starts[at : at + size], stops[at : at + size])))
        kept.append(new)
        removed.append(old.count("\n") + 1 - (new.count("\n") + 1 if new else 0))
        at += size
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int64())], ["text", "lines_removed"])


def without_repeated_lines(docs: DataFrame, work: WorkTables, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with its text freed of repeated passages and a new column
    ``lines_removed``, the number of lines of which nothing is left.  Texts
    without repeated passages, null and empty ones included, stay as they are;
    a text may become empty."""
    # Both sides are dealt by document at any size.  Hashing the short side spares sorting the texts.
    gone = repeated_passages(docs, work, min_words).hint("shuffle_hash")
    columns = [F.col(f"d.`{c}`") for c in docs.columns if c not in ("text", "lines_removed")]
    joined = docs.alias("d").join(gone.alias("g"), F.xxhash64("d.doc_id", "d.text") == F.col("g.node"), "left")
    found = F.col("g.gone").isNotNull()
    cut = _cut(F.when(found, F.col("d.text")), F.col("g.gone"))
    return joined.select(
        *columns,
        F.when(found, cut["text"]).otherwise(F.col("d.text")).alias("text"),
        F.coalesce(cut["lines_removed"], F.lit(0)).alias("lines_removed"),
    )

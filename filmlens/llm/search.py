"""Exact BM25 search for many query texts over a corpus.

The queries are indexed, and every task scores its documents against all of them
at once.  Words that many queries hold are multiplied as a matrix; of the others
only the queries that hold them are visited.  Each block of documents has its
words' highest scores (block-max); it is scored only if their sum can still reach
the best ``k`` documents of a query.  A task returns these for each query.  Word
statistics cover the whole corpus, so the tasks' results merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.llm.batches import text_blocks
from filmlens.llm.words import PUNCTUATION, word_hashes
from filmlens.sources.tables import WorkTables

K1, B = 1.2, 0.75
#: Characters of query text searched for in one pass over the corpus.
QUERY_CHARS = 24_000_000
#: Documents that share a block's maxima.
BLOCK_DOCS = 64
#: Words in more than this share of the queries are multiplied as a matrix.
COMMON = 0.06
#: Scores, and words shared by a document and a query, held at a time, about.
CELLS = 4_000_000


@dataclass
class Queries:
    ids: np.ndarray
    words: np.ndarray  # sorted, distinct
    holders: np.ndarray  # places in ids of the queries that hold each word, by word
    first: np.ndarray  # for each word where its holders begin, with the total at the end


def _read_queries(rows: list[tuple[int, str]]) -> Queries:
    hashes, at = word_hashes(pa.array([text for _, text in rows], pa.string()), PUNCTUATION)
    words, place = np.unique(hashes, return_inverse=True)
    pairs = np.unique(place * len(rows) + np.repeat(np.arange(len(rows)), np.diff(at)))
    first = np.searchsorted(pairs, np.arange(len(words) + 1) * len(rows))
    return Queries(np.array([i for i, _ in rows], np.int64), words, (pairs % len(rows)).astype(np.int32), first)


def _postings(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the known words: document, word and count, by document; and all lengths."""
    hashes, at = word_hashes(texts, PUNCTUATION)
    place = np.searchsorted(words, hashes)
    known = np.append(words, np.uint64(0))[place] == hashes if len(words) else np.zeros(len(hashes), bool)
    known &= place < len(words)
    docs = np.repeat(np.arange(len(texts)), np.diff(at))[known]
    pairs, counts = np.unique(docs * len(words) + place[known], return_counts=True)
    return pairs // max(len(words), 1), pairs % max(len(words), 1), counts, np.diff(at)


class BestDocuments:
    """The best ``k`` documents of each query among all that were added: those
    with the highest scores, equal ones by the smaller id (null first)."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.floor = np.zeros(queries)  # the k-th best score of each query so far
        self.held = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool), np.zeros(0, np.int64))
        self.new: list[tuple] = []

    def add(self, scores: np.ndarray, ids: np.ndarray, known: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each query."""
        least = np.maximum(self.floor, 1e-9) - 1e-9
        hits = scores > least
        many = np.flatnonzero(hits.sum(axis=0) > 2 * self.k)
        if len(many):
            least[many] = np.maximum(least[many], np.partition(scores[:, many], -self.k, axis=0)[-self.k] - 1e-9)
            hits[:, many] = scores[:, many] > least[many]
        doc, query = np.nonzero(hits)
        # Rounded, so that the order of summing does not decide between ties.
        self.new.append((query, np.round(scores[doc, query], 9), known[doc], ids[doc]))
        if sum(len(part[0]) for part in self.new) >= len(self.floor):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Query, score, whether the id is known, and id of the best ones, in order."""
        query, score, known, ids = map(np.concatenate, zip(self.held, *self.new))
        order = np.lexsort((ids, known, -score, query))
        order = order[score[order] > 0]
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.floor[query[last]] = score[order][last]
        order = order[rank < self.k]
        self.held, self.new = (query[rank < self.k], score[order], known[order], ids[order]), []
        return self.held


class Scorer:
    """Sums the impacts of words for all queries at once."""

    def __init__(self, queries: Queries):
        self.queries, self.width, self.holders = queries, len(queries.ids), np.diff(queries.first)
        common = np.flatnonzero(self.holders > COMMON * self.width)
        self.column = np.full(len(self.holders), -1)
        self.column[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), self.width))
        for row, w in enumerate(common):
            self.matrix[row, queries.holders[queries.first[w] : queries.first[w + 1]]] = 1
        self.visits = np.where(self.column < 0, self.holders, 0)

    def sums(self, row: np.ndarray, word: np.ndarray, impact: np.ndarray, rows: int) -> np.ndarray:
        """For each of ``rows`` rows and each query the impacts of the words that both hold."""
        dense = self.column[word] >= 0
        left = np.zeros((rows, len(self.matrix)))
        left[row[dense], self.column[word[dense]]] = impact[dense]
        row, word, impact = row[~dense], word[~dense], impact[~dense]
        n, first = self.visits[word], self.queries.first[word]
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        rare = np.bincount(np.repeat(row * self.width, n) + self.queries.holders[at], np.repeat(impact, n), rows * self.width)
        return left @ self.matrix + rare.reshape(rows, self.width)

    def score(self, postings: tuple, idf: np.ndarray, mean: float, floor: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The number of a first document, and the scores of it and the next ones
        (a row each) for every query.  Blocks that cannot reach the ``floor`` of
        any query are left out."""
        doc, word, count, lengths = postings
        impact = idf[word] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[doc] / mean))
        load = np.cumsum(np.bincount(doc, self.visits[word], len(lengths)) + self.width)
        start = 0
        while start < len(lengths):
            stop = max(start + 1, int(np.searchsorted(load, (load[start - 1] if start else 0) + CELLS, "right")))
            own = slice(*np.searchsorted(doc, (start, stop)))
            d, w, x = doc[own] - start, word[own], impact[own]
            if floor.any():
                bounds = self._bounds(d // BLOCK_DOCS, w, x, -(-(stop - start) // BLOCK_DOCS))
                hopeful = (bounds > 0) & (bounds * (1 + 1e-9) + 1e-9 >= floor)
                kept = hopeful.any(axis=1)[d // BLOCK_DOCS]
                d, w, x = d[kept], w[kept], x[kept]
            if len(d):
                yield start, self.sums(d, w, x, stop - start)
            start = stop

    def _bounds(self, block: np.ndarray, word: np.ndarray, impact: np.ndarray, blocks: int) -> np.ndarray:
        """What the documents of each block score at most: the sums of its words' highest impacts."""
        order = np.argsort(block * len(self.holders) + word, kind="stable")
        block, word = block[order], word[order]
        first = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (word[1:] != word[:-1]))[: len(order)])
        highest = np.maximum.reduceat(impact[order], first) if len(first) else impact
        return self.sums(block[first], word[first], highest, blocks)


def best_of_partition(batches: Iterator[pa.RecordBatch], queries: Queries, idf: np.ndarray, mean: float, k: int) -> Iterator[pa.RecordBatch]:
    """A row for each query that finds any of the documents (doc_id, text):
    query_id and the best ``k``, as pairs of the negative score and doc_id."""
    best, scorer = BestDocuments(len(queries.ids), k), Scorer(queries)
    for block in text_blocks(batches):
        # Documents of like length share a block, so that its maxima fit them.
        block = block.take(pc.sort_indices(pc.binary_length(block.column("text"))))
        ids, known = block.column("doc_id").fill_null(0).to_numpy(), block.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        for start, scores in scorer.score(_postings(block.column("text"), queries.words), idf, mean, best.floor):
            rows = slice(start, start + len(scores))
            best.add(scores, ids[rows], known[rows])
    query, score, known, ids = best.settle()
    found, first = np.unique(query, return_index=True)
    pairs = pa.StructArray.from_arrays([pa.array(-score), pa.array(ids, mask=~known)], ["below", "doc_id"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(query)), pa.int32()), pairs)
    yield pa.RecordBatch.from_arrays([pa.array(queries.ids[found]), lists], ["query_id", "best"])


def _search_pass(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Behind the words' documents come the number of all documents and of all their words.
        sums = np.zeros(len(queries.words) + 2, np.int64)
        for block in text_blocks(batches):
            _, word, _, lengths = _postings(block.column("text"), queries.words)
            sums += np.bincount(word, minlength=len(sums))
            sums[-2:] += len(lengths), lengths.sum()
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], ["word", "n"])

    sums = np.zeros(len(queries.words) + 2)
    for word, n in docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).toLocalIterator():
        sums[word] = n
    n, total = sums[:-2], sums[-2]
    idf, mean = np.log(1 + (total - n + 0.5) / (n + 0.5)), max(sums[-1] / max(total, 1), 1e-9)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return best_of_partition(batches, queries, idf, mean, k)

    found = docs.select("doc_id", "text").mapInArrow(search, "query_id bigint, best array<struct<below: double, doc_id: bigint>>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best"))


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each row of
    ``queries`` (query_id, text; ids bigint): query_id, rank, doc_id and score.
    Of several texts with one id the first in order counts.

    All words of a query count, once each.  Equal scores go by the smaller
    doc_id.  Documents without any of its words are no result, so a query
    without words has none; repeated documents are results of their own."""
    work = WorkTables(docs.sparkSession, "search")
    passes, rows, size = [], [], 0
    for row in queries.where("text is not null").groupBy("query_id").agg(F.min("text").alias("text")).toLocalIterator():
        rows.append(tuple(row))
        size += len(row.text)
        if size >= QUERY_CHARS:
            # Written, so that only one pass's queries are held at a time.
            passes.append(work.write(_search_pass(docs, _read_queries(rows), k)))
            rows, size = [], 0
    if rows or not passes:
        passes.append(work.write(_search_pass(docs, _read_queries(rows or [(0, "")]), k)))
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    ranked = found.select("query_id", F.posexplode("best").alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "found.doc_id", (-F.col("found.below")).alias("score"))

"""Language identification by nearest centroid.

A text is a vector of hashed letter trigrams, weighted by TF-IDF and scaled
to length 1.  Each language has several centroids, found by clustering its
labelled texts.  The nearest centroid by cosine names the language, and texts
too far from it are rejected.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filmlens.llm.batches import text_blocks, text_slices
from filmlens.llm.words import text_bytes

log = logging.getLogger(__name__)

#: Hashed trigrams told apart.
BUCKETS = 4096
#: Labelled texts that the centroids are fitted on at most, over all languages.
SAMPLE_ROWS = 6000
CENTROIDS = 4
#: A text is rejected below this share of the similarity that all but one in
#: a hundred labelled texts of its size reach.
REJECTION = 0.5
#: Texts turned into vectors at a time.
ROWS = 1000

_spaces = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte trigrams, a row for each lower-case text.  What
    is neither a letter nor beyond ASCII counts as space; runs of spaces
    count for nothing."""
    data, at = text_bytes(texts)
    codes = _spaces[data[at[0] : at[-1]]]
    at = at - at[0]
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    if len(codes) < 3:
        return counts
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    hashed = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    buckets = (hashed >> np.uint32(20)).astype(np.int64)
    good = (b != 32) | ((a != 32) & (c != 32))
    for row, (start, stop) in enumerate(zip(at[:-1], at[1:])):
        if stop - start > 2:
            counts[row] = np.bincount(buckets[start : stop - 2][good[start : stop - 2]], minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    centroid_language: np.ndarray
    #: Least similarity by log2 of the number of trigrams.
    floor: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts, dtype=np.float32)
        weighted *= self.idf
        weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
        return weighted

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, cosine of the nearest centroid and rejection."""
        cosines = self.vectors(counts) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(counts)), nearest], 0, 1)
        return self.centroid_language[nearest], score, score < self.floor[size_class(counts)]


def size_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(counts.sum(axis=1, dtype=np.float64) + 1).astype(np.int64), 15)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from far-apart first centroids."""
    mean = vectors.mean(axis=0)
    chosen = [int((vectors @ mean).argmax())]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on ``labelled`` (text, lang), or on a sample of about
    ``sample_rows`` of them, shared out evenly among languages.  Rows without
    text or language are ignored; None if no row is left."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}  # a row for each language
    if not sizes:
        return None
    share = sample_rows / len(sizes)
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1, share / n) * 1_000_000))])
    # Copies of a text are chosen together, so they count once.
    chosen = labelled.where(place < limits[F.col("lang")]).select("lang", "text").distinct()
    sample = chosen.select("lang", F.lower("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            for start in range(0, block.num_rows, ROWS):
                part = block.slice(start, ROWS)
                counts = np.minimum(trigram_counts(part.column("text")), 65535).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([c.tobytes() for c in counts])], ["lang", "counts"])

    rows = sample.mapInArrow(count, "lang string, counts binary").toArrow().combine_chunks()
    if not rows.num_rows:
        return fit_languages(labelled, sample_rows * 10)
    names = np.array(rows["lang"].to_pylist())
    data = rows["counts"].chunk(0).cast(pa.large_binary()).buffers()[2]
    counts = np.frombuffer(data, np.uint16, len(names) * BUCKETS).reshape(-1, BUCKETS)
    languages = sorted(set(names))
    held = sum((counts[start : start + ROWS] > 0).sum(axis=0) for start in range(0, len(counts), ROWS))
    idf = np.log((1 + len(counts)) / (1 + held)).astype(np.float32) + np.float32(0.1)
    model = LanguageModel(languages, idf, np.zeros((0, BUCKETS), np.float32), np.zeros(0, np.int64), np.zeros(16))
    found = [cluster(model.vectors(counts[names == lang]), CENTROIDS) for lang in languages]
    model.centroids = np.concatenate(found)
    model.centroid_language = np.repeat(np.arange(len(languages)), [len(c) for c in found])
    parts = [counts[start : start + ROWS] for start in range(0, len(counts), ROWS)]
    score, sizes_of = np.concatenate([model.predict(p)[1] for p in parts]), np.concatenate([size_class(p) for p in parts])
    for size in range(16):
        near = score[np.abs(sizes_of - size) <= 1]
        model.floor[size] = REJECTION * np.quantile(near, 0.01) if len(near) >= 50 else 0
    return model


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct for each text: lang (``und`` if the text is null or has no
    letter, or nothing was learned), score (cosine, 0 to 1) and rejected (no
    letter, or too far from every centroid; without a model only the former)."""

    @arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores, rejected = [], [], []
        for part in text_slices(texts):
            for start in range(0, len(part), ROWS):
                lang, score, far = model.predict(trigram_counts(part.slice(start, ROWS)))
                langs += [model.languages[x] for x in lang]
                scores.append(score)
                rejected.append(far)
        columns = [pa.array(langs, pa.string())] + [pa.array(np.concatenate(x)) for x in ([s.astype(np.float64) for s in scores], rejected)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), (~has_letter).alias("rejected"))
    if model is None:
        log.warning("no language was learned, so none is told apart")
        return unknown
    return F.when(has_letter, predict(F.lower(F.coalesce(text, F.lit(""))))).otherwise(unknown)

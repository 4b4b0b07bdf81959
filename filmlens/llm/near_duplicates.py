"""Documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  The join is exact and never lists all pairs of a group:

1. Each document gets a fixed order of its shingles, those frequent in the
   corpus last.  By the prefix principle, linked documents share several of
   their first shingles, so documents without enough shared ones drop out.
   Exact copies are represented by one document from here on.
2. Documents that share a first shingle meet in a tile.  Bitmaps hashed from
   their shingle sets bound the overlap from above; documents that the bound
   cannot separate join one group.
3. The sorted shingle arrays of each group are intersected, in tiles of
   bounded size, until all of its links are known or follow from others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlens.llm.batches import group_bounds, text_blocks, whole_groups
from filmlens.llm.components import connected_components
from filmlens.llm.words import mix, shingle_sets
from filmlens.sources.tables import WorkTables

#: Bits of a shingle's hash that name its bucket in the table of frequencies.
FREQUENCY_BITS = 20
#: Documents compared by bitmap in one tile; larger lists become one group unseen.
LIST_ROWS = 20_000
#: Bits of the bitmaps compared in an exact tile at most.
WIDEST_BITMAP = 1 << 13
#: Shingles of the documents that meet in one exact tile, for each of its two sides.
TILE_SHINGLES = 1_000_000


def _least_overlap(n: np.ndarray | int, percent: int):
    """Shingles that a set of n shares with any set it links with, at least."""
    return (percent * n + 99) // 100


def _frequent_buckets(docs: DataFrame, words: int) -> np.ndarray:
    """For each bucket of shingle hashes the rough size (log 2) of its count
    where a partition sees it well above the mean, else 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for block in text_blocks(batches):
            sets = [np.zeros(0, np.uint64), *shingle_sets(block.column("text"), words)]
            buckets = (np.concatenate(sets) >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)
            counts += np.bincount(buckets, minlength=len(counts))
        often = np.flatnonzero(counts > 8 + 8 * counts.mean())
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(counts[often])], ["bucket", "n"])

    seen = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = np.zeros(1 << FREQUENCY_BITS, np.uint8)
    for bucket, n in seen.collect():  # one row a bucket at most
        table[bucket] = int(n).bit_length()
    return table


def bitmap(shingles: np.ndarray, width: int) -> np.ndarray:
    """A bit for each bucket of hashes, set if it holds an odd number of
    shingles, so that two bitmaps differ in no more bits than their sets."""
    return np.packbits(np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width).astype(np.uint8) & 1)


def _signatures(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per row: n shingles, a hash of the whole set, its bitmap and its first
    shingles in the corpus-wide order."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sizes, sets, bitmaps, prefixes = [], [], [], []
            for s in shingle_sets(block.column("text"), words):
                n = len(s)
                sizes.append(n)
                sets.append(int(mix(np.bitwise_xor.reduce(mix(s + np.uint64(n)), keepdims=True)).view(np.int64)[0]) if n else 0)
                bitmaps.append(bitmap(s, max(64, 1 << (2 * n).bit_length())).tobytes())
                weight = frequent[(s >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
                first = n - _least_overlap(n, percent) + 1 + n // 20 if n else 0
                prefixes.append((s[np.argsort(weight, kind="stable")] if weight.any() else s)[:first].view(np.int64))
            lengths = np.cumsum([0, *map(len, prefixes)])
            lists = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(prefixes)))
            yield pa.RecordBatch.from_arrays(
                [block.column("node"), block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(bitmaps, pa.binary()), lists],
                ["node", "doc_id", "n", "same", "bitmap", "first"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"node bigint, doc_id {kind}, n bigint, same bigint, bitmap binary, first array<bigint>"
    return docs.select("node", "doc_id", "text").mapInArrow(sign, schema)


def near_bitmaps(n: np.ndarray, bitmaps: list[bytes]) -> list[tuple[int, int]]:
    """Links (a, b) that put all sets which may reach a similarity of 0.8 in
    one group, for sets in ascending order of size.

    Linked sets differ in at most a quarter of either's shingles, and bitmaps
    differ in no more bits than the sets in shingles.  The smallest set left
    leads those that differ from it by less than a quarter, so their partners
    differ from it by less than a quarter of both sizes; most pairs are never
    looked at.  Wider bitmaps are folded to the leader's width."""
    widths = np.array([len(b) for b in bitmaps])
    folded = {}
    for width in set(widths.tolist()):
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        folded[width] = np.zeros((len(n), width // 8), np.uint64)
        for i in rows:
            folded[width][i] = np.bitwise_xor.reduce(np.frombuffer(bitmaps[i], np.uint64).reshape(-1, width // 8), axis=0)
    found, left = [], np.arange(len(n))
    while len(left) > 1:
        lead = left[0]
        near = left[1 : np.searchsorted(3 * n[left], 5 * n[lead], "right")]
        bits = folded[int(widths[lead])]
        apart = np.maximum(np.bitwise_count(bits[near] ^ bits[lead]).sum(axis=1, dtype=np.int64), n[near] - n[lead])
        found += [(lead, x) for x in near[4 * apart <= n[lead] + n[near]]]
        led = np.zeros(len(n), bool)
        led[near[4 * apart <= n[lead]]] = led[lead] = True
        left = left[~led[left]]
    return found


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each document to the smallest one of its group, over all tiles
    of a partition: one a document at most, however many tiles it is in."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = above
        return node

    for table in whole_groups(batches, "shingle"):
        nodes, n = table["node"].to_pylist(), table["n"].to_numpy()
        bitmaps = table["bitmap"].to_pylist()
        at = group_bounds(table["shingle"].to_numpy())
        for s, e in zip(at[:-1], at[1:]):
            for a, b in near_bitmaps(n[s:e], bitmaps[s:e]):
                one, other = root(nodes[s + a]), root(nodes[s + b])
                parent[max(one, other)] = min(one, other)
    links = [(node, root(node)) for node in list(parent)]
    a, b = np.array([x for x in links if x[0] != x[1]], np.int64).reshape(-1, 2).T
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def exact_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the group that links put it in, which is
    the place of one of its members.  Takes one set at a time, intersects it
    with those of other groups that size and bitmap cannot rule out, and stops
    once the sets not yet taken are all connected."""
    group, left = np.arange(len(sets)), np.arange(len(sets))
    n = np.array([len(s) for s in sets])
    width = min(WIDEST_BITMAP, 1 << (2 * int(n.max())).bit_length())
    bitmaps = np.stack([bitmap(s, max(64, width)) for s in sets]).view(np.uint64)
    while len(left):
        ids, counts = np.unique(group[left], return_counts=True)
        if len(ids) == 1:
            break
        one = left[0] if len(left) == len(sets) else left[np.argmin(counts[np.searchsorted(ids, group[left])])]
        left = left[left != one]
        near = left[(group[left] != group[one]) & (100 * np.minimum(n[left], n[one]) >= percent * np.maximum(n[left], n[one]))]
        # Sets that differ in d shingles share (n + m - d) / 2.
        apart = np.bitwise_count(bitmaps[near] ^ bitmaps[one]).sum(axis=1, dtype=np.int64)
        near = near[(100 + percent) * apart <= (100 - percent) * (n[near] + n[one])]
        if len(near):
            values, at = np.concatenate([sets[i] for i in near]), np.concatenate(([0], np.cumsum(n[near])[:-1]))
            places = np.minimum(np.searchsorted(sets[one], values), n[one] - 1)
            overlap = np.add.reduceat(sets[one][places] == values, at, dtype=np.int64)
            linked = near[100 * overlap >= percent * (n[near] + n[one] - overlap)]
            group[np.isin(group, group[linked])] = group[one]
    return group


def _exact_links(words: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            at = group_bounds(table["tile"].to_numpy())
            for s, e in zip(at[:-1], at[1:]):
                rows = table.slice(s, e - s)
                nodes = rows["node"].to_numpy()
                sets = [x for chunk in rows["text"].chunks for x in shingle_sets(chunk, words)]
                roots = nodes[exact_groups(sets, percent)]
                far = roots != nodes
                yield pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(roots[far])], ["a", "b"])

    return verify


def _groups_to_verify(signatures: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    """Groups of distinct shingle sets that hold every link, as (node, root)."""
    one_each = signatures.where("n > 0").groupBy("same").agg(F.min("node").alias("node"))
    # Repeated rows would cancel each other in the lists' XOR.
    distinct = signatures.join(one_each.select("node"), "node", "left_semi").dropDuplicates(["node"])
    together = F.count("node").over(Window.partitionBy("shingle"))
    firsts = distinct.select("node", "n", F.explode("first").alias("shingle"))
    shared = work.write(firsts.withColumn("together", together).where("together > 1").drop("together"))
    least = 1 + F.floor(F.floor((percent * F.col("n") + 99) / 100) / 20)
    busy = shared.groupBy("node", "n").agg(F.count("shingle").alias("k")).where(F.col("k") >= least)
    shared_by_busy = work.write(shared.join(busy.select("node"), "node", "left_semi"))
    lists = shared_by_busy.groupBy("shingle").agg(
        F.count("node").alias("rows"), F.min("node").alias("hub"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    # Shingles with the same documents need one look only.
    tiles = lists.where("rows > 1").groupBy("rows", "hub", "members").agg(F.min("shingle").alias("shingle"))
    listed = shared_by_busy.join(tiles, "shingle")
    hubs = listed.where(F.col("rows") > LIST_ROWS).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    compared = (
        listed.where(F.col("rows") <= LIST_ROWS)
        .select("shingle", "node", "n")
        .join(signatures.select("node", "bitmap").join(busy.select("node"), "node", "left_semi").dropDuplicates(["node"]), "node")
        .repartition("shingle")
        .sortWithinPartitions("shingle", "n")
        .mapInArrow(_candidate_links, "a bigint, b bigint")
    )
    groups = connected_components(hubs.union(compared), work)
    work.drop(shared, shared_by_busy)
    return groups


def near_duplicates(docs: DataFrame, work: WorkTables, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored): doc_id,
    n_shingles and component_id, the smallest doc_id that links reach.

    A text is lower-cased (A-Z) and split at white space; its set holds its
    distinct runs of ``words`` words, or the whole text as one run if it has
    fewer.  Two rows link when their sets' Jaccard similarity is at least
    ``percent`` hundredths (80 at least).  Null and empty texts have no
    shingles and link with nothing; rows without doc_id give no component its
    name.  Repeated rows are copies like any others."""
    return _linked_rows(docs, work, words, percent).select("doc_id", "n_shingles", "component_id")


def _linked_rows(docs: DataFrame, work: WorkTables, words: int, percent: int) -> DataFrame:
    """The rows of :func:`near_duplicates` with node, their document_key, and
    root, which equals that of all rows that links reach (null without shingles)."""
    if percent < 80:
        raise ValueError("the bitmap bound holds for a similarity of 80 percent or more")
    docs = docs.select(F.xxhash64("doc_id", "text").alias("node"), "doc_id", "text")
    signatures = work.write(_signatures(docs, words, percent, _frequent_buckets(docs, words)))
    groups = work.write(_groups_to_verify(signatures, percent, work))

    sizes = signatures.select("node", "n").dropDuplicates(["node"])
    members = groups.join(sizes, "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    tiles = (
        members.join(blocks, "root")
        .select("node", "root", block.alias("own"), met.alias("other"))
        .select("node", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    )
    links = (
        docs.select("node", "text")
        .join(tiles, "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_exact_links(words, percent), "a bigint, b bigint")
    )
    linked = connected_components(links, work)

    classes = signatures.where("n > 0").groupBy("same").agg(F.min("node").alias("node"), F.min("doc_id").alias("least_id"))
    rooted = classes.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(names, "root").select("same", "component_id", "root")
    shown = ("node", "doc_id", F.col("n").alias("n_shingles"))
    some = signatures.where("n > 0").join(named, "same").select(*shown, "component_id", "root")
    none = signatures.where("n = 0").select(*shown, F.col("doc_id").alias("component_id"), F.lit(None).cast("bigint").alias("root"))
    return some.union(none)


def keep_one_of_each(docs: DataFrame, work: WorkTables, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group that :func:`near_duplicates`
    links: the one with the smallest doc_id, and of several with that id one
    text.  Texts that no link reaches stay, even if their doc_id is repeated, and
    so do rows without doc_id and repeated rows of a document that stays."""
    found = _linked_rows(docs, work, words, percent).where("root IS NOT NULL AND doc_id IS NOT NULL").select("root", "doc_id", "node")
    linked = work.write(found)
    groups = linked.groupBy("root").agg(F.min(F.struct("doc_id", "node")).alias("kept"), F.max("node").alias("last"), F.min("node").alias("first"))
    several = groups.where("first <> last").select("root", "kept.node").withColumnRenamed("node", "kept")
    gone = linked.join(several, "root").where("node <> kept").select(F.col("node").alias("__gone")).distinct()
    return docs.join(gone, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("__gone"), "left_anti")

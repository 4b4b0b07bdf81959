"""The prefix trie of a corpus of conversations.

Conversations that begin with the same turns share the nodes of those turns.  A
conversation is the path of its turn ids.  Paths lie in containers under trie
heads: at first all in one, under the root.  A container of more than
CONTAINER_PATHS paths bursts: what its paths share becomes a chain of nodes, and
each next turn id below gets a container of its own.  The containers that
remain fit one task each, which sorts the paths and sweeps them into nodes.
Sums then pass from the containers up the burst chains, level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlens.llm.batches import whole_groups
from filmlens.sources.tables import WorkTables

CONTAINER_PATHS = 5_000
#: Ids of equal conversations are joined to texts by ranges of this width.
ID_RANGE = 10_000
#: Bytes of a turn id.
TURN = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = "conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
NODE_COLUMNS = tuple(c.split()[0] for c in NODE.split(", "))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): the turn ids of each conversation in one binary
    value, and the characters of each turn."""
    text = F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.md5(F.coalesce("role", F.lit(""))), text)).alias("id"), F.length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.id", "")).alias("path"), F.col("t.size").alias("sizes"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path, from rows in order of path and id range: the
    number of its conversations, their smallest id and the hash of all ids."""
    path = sizes = digest = None
    n = conv = 0
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["path"] == path:
                n, conv = n + row["n"], min(conv, row["conv"])
                digest.update(b"," + row["ids"].encode())
                continue
            if digest:
                done.append((path, sizes, n, conv, digest.hexdigest()))
            path, sizes, n, conv, digest = row["path"], row["sizes"], row["n"], row["conv"], hashlib.sha256(row["ids"].encode())
        yield _path_batch(done)
    if digest:
        yield _path_batch([(path, sizes, n, conv, digest.hexdigest())])


def _path_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"path": pa.binary(), "sizes": pa.list_(pa.int32()), "n": pa.int64(), "conv": pa.int64(), "ends": pa.string()}
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """(path, sizes, n, conv, ends) for each distinct path.  Ids are sorted and
    joined by range first, so that one task only has to pass over the texts."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    ranges = paths.groupBy("path", F.expr(f"conv_id div {ID_RANGE}").alias("range")).agg(
        F.first("sizes").alias("sizes"), F.count("conv_id").alias("n"), F.min("conv_id").alias("conv"), ids.alias("ids")
    )
    ordered = ranges.repartition("path").sortWithinPartitions("path", "range")
    return ordered.mapInArrow(_join_ids, "path binary, sizes array<int>, n bigint, conv bigint, ends string")


def _first_turns(path: Column | str, turns: Column) -> Column:
    return F.substring(path, F.lit(1), turns * TURN)


def _shared_turns() -> Column:
    """Turns that the paths ``low`` and ``high``, equal up to ``depth``, share."""
    most = (F.least(F.length("low"), F.length("high")) / TURN).cast("int")

    def differ(k: Column) -> Column:
        return F.substring("low", (k - 1) * TURN + 1, F.lit(TURN)) != F.substring("high", (k - 1) * TURN + 1, F.lit(TURN))

    first = F.array_position(F.transform(F.sequence(F.col("depth") + 1, most), differ), True)
    return F.when(most == F.col("depth"), most).when(first == 0, most).otherwise(F.col("depth") + first - 1).cast("int")


def _burst(paths: DataFrame, work: WorkTables, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """All paths with their containers, and the containers burst at each level.

    A container has a head (the turns that its paths begin with), its depth,
    the level at which its parent burst (-1 for the first one) and closing,
    whether it holds the conversations that end at the burst node itself."""
    waiting = paths.withColumns({"depth": F.lit(0), "level": F.lit(-1), "closing": F.lit(False)})
    waiting = waiting.withColumn("head", _first_turns("path", F.col("depth")))
    settled, bursts = [], []
    while True:
        sizes = F.count("n").alias("paths"), F.min("path").alias("low"), F.max("path").alias("high"), F.first("sizes").alias("sizes")
        full = waiting.groupBy("head", "depth").agg(*sizes).where((F.col("paths") > limit) & (F.col("low") != F.col("high")))
        shared = full.withColumn("shared", _shared_turns())
        own = F.when(F.col("depth") == 0, F.concat(F.array(F.lit(0)), F.slice("sizes", F.lit(1), F.col("shared"))))
        own = own.otherwise(F.slice("sizes", F.greatest("depth", F.lit(1)), F.col("shared") - F.col("depth") + 1))
        burst = work.write(shared.select("head", "depth", "shared", _first_turns("low", F.col("shared")).alias("node"), own.alias("sizes")))
        if burst.isEmpty():
            settled.append(waiting)
            return reduce(DataFrame.unionByName, settled), bursts
        settled.append(waiting.join(burst, "head", "left_anti"))
        closing = F.length("path") == F.col("shared") * TURN
        depth = F.when(closing, F.col("shared")).otherwise(F.col("shared") + 1)
        moved = waiting.drop("depth", "level", "closing").join(burst.select("head", "shared"), "head").select(
            *paths.columns, depth.alias("depth"), F.lit(len(bursts)).alias("level"), closing.alias("closing"), _first_turns("path", depth).alias("head")
        )
        waiting = work.write(moved)
        bursts.append(burst)


class _Sweep:
    """Nodes of one container, from its paths in order.  An open edge is a run of
    nodes without branches: [top depth, bottom depth, characters up to each
    depth, conversations, smallest id, leaves, children, saved, ends, rows of the
    children]."""

    def __init__(self) -> None:
        self.columns: dict[str, list] = {name: [] for name in NODE_COLUMNS}
        self.edges: list[list] = []

    def path(self, shared: int, sizes: np.ndarray, n: int, conv: int, ends: str) -> None:
        """The next path, which shares ``shared`` turns with the last one."""
        self.close(shared)
        if self.edges and self.edges[-1][1] > shared:
            # The new path leaves this edge midway: what lies below is complete.
            edge = self.edges[-1]
            below = [shared + 1, *edge[1:]]
            edge[1], edge[5:] = shared, [0, 0, 0, NO_ENDS, []]
            edge[3] = 0
            self._emit(below, edge)
        above = [0, *np.cumsum(sizes).tolist()]
        top = shared + 1 if self.edges else shared
        self.edges.append([top, len(sizes), above, n, conv, 0, 0, 0, ends, []])

    def close(self, shared: int) -> None:
        """Complete the edges that begin below the first ``shared`` turns."""
        while self.edges and self.edges[-1][0] > shared:
            edge = self.edges.pop()
            self._emit(edge, self.edges[-1] if self.edges else None)

    def _emit(self, edge: list, parent: list | None) -> None:
        top, bottom, above, n, conv, leaves, children, saved, ends, rows = edge
        out, count = self.columns, bottom - top + 1
        leaves = leaves or 1
        row = len(out["depth"])
        # From the bottom up.  The root, at depth 0, has no text.
        totals = [saved + (n - 1) * (above[bottom] - above[max(d - 1, 0)]) for d in range(bottom, top - 1, -1)]
        out["conv_id"] += [conv] * count
        out["depth"] += range(bottom, top - 1, -1)
        out["parent_conv_id"] += [*[conv] * (count - 1), None]
        out["n_convs"] += [n] * count
        out["n_children"] += [children, *[1] * (count - 1)]
        out["n_leaves"] += [leaves] * count
        out["saved_tokens"] += totals
        out["ends_sha256"] += [ends, *[NO_ENDS] * (count - 1)]
        for child in rows:
            out["parent_conv_id"][child] = conv
        if parent is not None:
            parent[3] += n
            parent[4] = min(parent[4], conv)
            parent[5] += leaves
            parent[6] += 1
            parent[7] += totals[-1]
            parent[9].append(row + count - 1)


def _shared_length(a: bytes, b: bytes) -> int:
    """Turns at the start that two paths share."""
    n = min(len(a), len(b))
    apart = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return (int(apart[0]) if len(apart) else n) // TURN


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each container.  The last one, its head, has no parent_conv_id
    yet, but names the burst node above it."""
    containers = (groupby(table.to_pylist(), itemgetter("head")) for table in whole_groups(batches, "head"))
    for _, rows in chain.from_iterable(containers):
        first, sweep, before = None, _Sweep(), None
        for row in rows:
            first = first or row
            shared = first["depth"] if before is None else _shared_length(before, row["path"])
            sweep.path(shared, np.array(row["sizes"], np.int64), row["n"], row["conv"], row["ends"])
            before = row["path"]
        sweep.close(-1)
        count = len(sweep.columns["depth"])
        above = first["path"][: TURN * (first["depth"] - (not first["closing"]))] if first["level"] >= 0 else None
        fixed = {"above": pa.array([None] * (count - 1) + [above], pa.binary()), "level": pa.array([first["level"]] * count, pa.int32()),
                 "closing": pa.array([first["closing"]] * count)}
        kinds = {name: pa.string() if name == "ends_sha256" else pa.int32() if name == "depth" else pa.int64() for name in NODE_COLUMNS}
        yield pa.RecordBatch.from_pydict({**{name: pa.array(sweep.columns[name], kind) for name, kind in kinds.items()}, **fixed})


def _chain(burst: DataFrame, totals: DataFrame, level: int) -> DataFrame:
    """The nodes of burst containers, from what lies below them."""
    each = burst.join(totals, burst["node"] == totals["above"]).select("*", F.posexplode("sizes").alias("at", "size"))
    below = Window.partitionBy("node").orderBy(F.desc("at"))
    depth, bottom = F.col("depth") + F.col("at"), F.col("depth") + F.col("at") == F.col("shared")
    # A turn is saved once for each conversation but the first; the root has none.
    saved = F.col("saved") + (F.col("n_convs") - 1) * F.sum("size").over(below)
    return each.select(
        "conv_id",
        depth.alias("depth"),
        F.when(F.col("at") > 0, F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(bottom, F.col("children")).otherwise(1).alias("n_children"),
        "n_leaves",
        saved.alias("saved_tokens"),
        F.when(bottom, F.coalesce("ends", F.lit(NO_ENDS))).otherwise(NO_ENDS).alias("ends_sha256"),
        F.when((F.col("at") == 0) & (F.col("depth") > 0), _first_turns("node", F.col("depth") - 1)).alias("above"),
        F.lit(level - 1).alias("level"),
        F.lit(False).alias("closing"),
    )


def conversation_trie(turns: DataFrame, work: WorkTables, conversations: DataFrame | None = None, limit: int = CONTAINER_PATHS) -> DataFrame:
    """One row for each node of the prefix trie of ``turns`` (conv_id, turn,
    role, text), from the root without text: conv_id (the smallest of the
    conversations that begin with its turns), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (nodes without children in its subtree),
    saved_tokens (characters that need not be kept or computed again below and at
    the node, as its conversations share them) and ends_sha256 (of the ids of the
    conversations that end there, in order and comma-joined).

    Turns are ordered by number, null first; those with the same number by a hash
    of role and text.  Null roles and texts count as empty, rows without conv_id
    are left out, and an empty table has no nodes.  ``conversations`` (conv_id)
    adds conversations without turns, which end at the root."""
    paths = work.write(_distinct_paths(_paths(turns, conversations)))
    contained, bursts = _burst(paths, work, limit)
    columns = ["head", "depth", "level", "closing", *paths.columns]
    dealt = contained.select(*columns).repartition("head").sortWithinPartitions("path")
    nodes = work.write(dealt.mapInArrow(_sweep_containers, f"{NODE}, above binary, level int, closing boolean"))
    done, burst_nodes = [nodes.where("above IS NULL")], None
    for level in reversed(range(len(bursts))):
        heads = nodes.where((F.col("level") == level) & F.col("above").isNotNull())
        if burst_nodes is not None:
            heads = heads.unionByName(burst_nodes.where("above IS NOT NULL"))
            done.append(burst_nodes.where("above IS NULL"))
        inner = ~F.col("closing")
        totals = heads.groupBy("above").agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.count_if(inner).alias("children"),
            F.sum(F.when(inner, F.col("n_leaves"))).alias("n_leaves"),
            F.sum(F.when(inner, F.col("saved_tokens"))).alias("saved"),
            F.max(F.when(F.col("closing"), F.col("ends_sha256"))).alias("ends"),
        )
        parents = totals.select("above", F.col("conv_id").alias("parent"))
        done.append(heads.where(inner).join(parents, "above").withColumn("parent_conv_id", F.col("parent")).drop("parent"))
        burst_nodes = work.write(_chain(bursts[level], totals, level))
    if burst_nodes is not None:
        done.append(burst_nodes)
    return reduce(DataFrame.unionByName, [d.select(*NODE_COLUMNS) for d in done])

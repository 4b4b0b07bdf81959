"""The prefix trie of conversations against a plain-Python one."""

import collections
import hashlib
import random

import pytest

from filmlens.llm.conversation_trie import conversation_trie
from filmlens.llm.shipping import prepare_session
from filmlens.sources.tables import WorkTables

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(conversations):
    """All nodes of ``conversations`` (id: list of (role, text))."""
    members, ends, children = collections.defaultdict(set), collections.defaultdict(list), collections.Counter()
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = collections.Counter(), collections.Counter()
    for path, found in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(found) - 1) * len(path[-1][1]) if path else 0
            leaves[path[:depth]] += not children[path]
    return collections.Counter(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items())


@pytest.mark.parametrize("limit", [1, 7, 5000])
def test_trie_equals_a_plain_one(spark, limit):
    prepare_session(spark)
    rng = random.Random(limit)
    # Made-up chats: half of them begin alike, a third are the same, some have no turn.
    shared = [("user", "héllo"), ("assistant", "yes 🙂"), ("user", "go on")]
    chats = {}
    for i in range(-20, 160):
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "bb", "ccc"])) for _ in range(rng.randrange(5))]
        chats[i * 997] = shared if i % 3 == 0 else shared + own if i % 3 == 1 else own
    rows = [(c, k if k else None, role or None, text or None, "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    found = conversation_trie(turns, WorkTables(spark, "t"), ids, limit)
    assert collections.Counter(map(tuple, found.collect())) == plain_trie(chats)


def test_one_long_conversation_and_none(spark):
    prepare_session(spark)
    chats = {1: [("user", f"t{i}") for i in range(3000)], 2: [("user", f"t{i}") for i in range(2000)], 3: [("user", "t0"), ("user", "end")]}
    turns = spark.createDataFrame([(c, k, r, t, "x") for c, turns in chats.items() for k, (r, t) in enumerate(turns)], SCHEMA)
    for limit in (1, 5000):
        found = conversation_trie(turns, WorkTables(spark, "t"), limit=limit).collect()
        by_depth = {(r.conv_id, r.depth): r for r in found}
        assert len(found) == 3002
        assert (by_depth[1, 0].n_leaves, by_depth[1, 1].n_children, by_depth[3, 2].parent_conv_id) == (2, 2, 1)
        assert by_depth[1, 1].saved_tokens == 2 * 2 + sum(len(f"t{i}") for i in range(1, 2000))
        assert by_depth[1, 2000].ends_sha256 == hashlib.sha256(b"2").hexdigest()
    assert conversation_trie(turns.where("false"), WorkTables(spark, "t")).count() == 0

"""Corpus operators against plain-Python versions, on small rows made up here."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filmlens.llm import line_runs
from filmlens.llm.decontamination import benchmark_matches
from filmlens.llm.language import fit_languages, language_of
from filmlens.llm.line_runs import without_repeated_lines
from filmlens.llm.mixing import fit_domains, fit_rates, score_documents
from filmlens.llm.near_duplicates import near_duplicates
from filmlens.llm.personal_data import PATTERNS, base_spans, is_valid, sample_windows
from filmlens.llm.search import Scorer, _postings, _read_queries, best_of_partition, search
from filmlens.llm.secrets import secret_spans
from filmlens.llm.sharding import fill_slots, place_on_shards
from filmlens.llm.shipping import prepare_session
from filmlens.llm.url_filter import judge_urls
from filmlens.sources.tables import WorkTables

SCHEMA = "doc_id bigint, text string, source string, node string"


@pytest.fixture(scope="module")
def ready(spark):
    prepare_session(spark)
    return spark


def _words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, null, empty and long ones, and
    an extra column whose name the operators use inside."""
    rng, texts = random.Random(5), [None, "", "  ", "one", "One", "two words", "x " * 3000]
    for _ in range(12):
        words = _words(rng, 60)
        texts.append(" ".join(words))
        for changes in (0, 1, 2, 4):
            near = list(words)
            for _ in range(changes):
                near[rng.randrange(60)] = "other"
            texts.append(" ".join(near))
    return [(i, t, f"s{i % 4}", "clash") for i, t in enumerate(texts)]


def test_near_duplicates_equal_all_pairs(ready, rows):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, other = sorted((root[a], root[b]))
                root = {k: one if v == other else v for k, v in root.items()}
    found = near_duplicates(ready.createDataFrame(rows, SCHEMA), WorkTables(ready, "t"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates(ready.createDataFrame([], SCHEMA), WorkTables(ready, "t")).count() == 0


def test_repeated_rows_keep_their_links(ready):
    # Each text links with itself less its last and less its first word, which do not link with each other.
    rows = []
    for k in range(80):
        words = [f"t{k}x{i}" for i in range(9)]
        rows += [(3 * k + i, " ".join(part)) for i, part in enumerate((words, words[:-1], words[1:]))]
    docs = ready.createDataFrame(rows * 2, "doc_id long, text string")
    got = near_duplicates(docs, WorkTables(ready, "t")).collect()
    assert len(got) == 480 and all(r.component_id == r.doc_id - r.doc_id % 3 for r in got)


def test_benchmark_matches_cover_whole_windows(ready):
    item = " ".join(f"b{i}" for i in range(20))
    docs = [(1, f"x {item.upper()} y"), (2, " ".join(item.split()[:12])), (3, None), (4, "say Short Item now")]
    bench = ready.createDataFrame([("7", item), ("8", "short item"), ("9", None)], "item_id string, text string")
    found = ready.createDataFrame(docs, "doc_id long, text string").select("doc_id", benchmark_matches(F.col("text"), bench, 10).alias("m"))
    got = {r.doc_id: (r.m.n_words, r.m.n_hit, r.m["items"], r.m.contaminated) for r in found.collect()}
    assert got == {1: (22, 20, ["7"], True), 2: (12, 0, [], False), 3: (0, 0, [], False), 4: (4, 2, ["8"], True)}


def test_languages_are_told_apart(ready):
    rng = random.Random(2)
    parts = {"aa": ["tha", "ing", "wher"], "bb": ["sch", "keit", "ung"]}
    data = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30)), lang) for i in range(80) for lang in parts]
    docs = ready.createDataFrame([*data, (900, None, "aa"), (901, "123 !", "bb")], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 40"))
    got = docs.where("doc_id >= 40").select("lang", language_of(F.col("text"), model).alias("p")).collect()
    assert [r.p.lang for r in got if r.p.lang != "und"] == [r.lang for r in got if r.p.lang != "und"]
    assert sum(r.p.lang == "und" for r in got) == 2
    assert fit_languages(docs.where("false")) is None
    unlearned = docs.where("doc_id >= 900 OR doc_id = 1").select("text", language_of(F.col("text"), None).alias("p")).collect()
    assert {r.p.rejected for r in unlearned if r.text and "1" not in r.text} == {False}
    assert all(r.p.lang == "und" for r in unlearned) and sum(r.p.rejected for r in unlearned) == 2


def test_only_the_first_copy_of_a_run_stays(ready):
    run = "\n".join(" ".join(f"r{i}{j}" for j in range(20)) for i in range(3))
    docs = ready.createDataFrame([(1, f"a\n{run}\nb", "s", "n"), (2, f"c\n{run}", "s", "n"), (3, run.split("\n")[0], "s", "n"), (4, None, "s", "n")], SCHEMA)
    got = {r.doc_id: (r.text, r.lines_removed) for r in without_repeated_lines(docs, WorkTables(ready, "t")).collect()}
    assert got == {1: (f"a\n{run}\nb", 0), 2: ("c", 3), 3: (run.split("\n")[0], 0), 4: (None, 0)}


def test_passages_begin_and_end_inside_lines(ready):
    words = [f"p{i}." if i % 9 == 4 else f"p{i}" for i in range(50)]
    one = f"a b {' '.join(words)} c"
    wrapped = f"x y {' '.join(words[:30])}\n{' '.join(words[30:])} z\n"
    short = f"k {' '.join(words[1:])} m"
    docs = ready.createDataFrame([(1, one, "s", "n"), (2, wrapped, "s", "n"), (3, short, "s", "n"), (4, one, "s", "n")], SCHEMA)
    got = {r.doc_id: (r.text, r.lines_removed) for r in without_repeated_lines(docs, WorkTables(ready, "t")).collect()}
    assert got == {1: (one, 0), 2: ("x y \nz\n", 0), 3: (short, 0), 4: ("", 1)}


def test_a_repeated_phrase_keeps_its_first_copy(ready):
    phrase = [f"q{i}" for i in range(10)]
    docs = ready.createDataFrame([(1, " ".join(phrase * 20), "s", "n"), (2, " ".join(phrase * 7), "s", "n")], SCHEMA)
    got = {r.doc_id: r.text for r in without_repeated_lines(docs, WorkTables(ready, "t")).collect()}
    assert got == {1: " ".join(phrase * 5), 2: ""}


def _kept_words(docs, size):
    """Plain version: the words of each document outside the stretches of
    ``size`` words that occur earlier."""
    first, kept = {}, {}
    for doc_id, text in docs:
        words, gone = text.split(), set()
        for s in range(len(words) - size + 1):
            where = first.setdefault(tuple(words[s : s + size]), (doc_id, s))
            if where[0] != doc_id or s >= where[1] + size:
                gone.update(range(s, s + size))
        kept[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return kept


@pytest.mark.parametrize("size", [5, 20])
def test_deleted_passages_equal_a_plain_count(ready, size):
    # Made up: passages of common sentences, cut anywhere, between words of their own.
    rng = random.Random(size)
    pool = [w + "." * (rng.random() < 0.15) for w in rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)]
    docs = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            start = rng.randrange(len(pool))
            words += pool[start : start + rng.randrange(1, 80)] * rng.choice([1, 1, 1, 3]) + [f"own{rng.randrange(60)}."] * rng.randrange(3)
        docs.append((i, " ".join(words)))
    table = ready.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in without_repeated_lines(table, WorkTables(ready, "t"), size).collect()}
    assert got == _kept_words(docs, size)


def test_passages_with_a_common_key_are_spread(ready, monkeypatch):
    monkeypatch.setattr(line_runs, "COMMON", 3)
    test_deleted_passages_equal_a_plain_count(ready, 20)


def test_passages_are_compared_in_runs():
    # Made up: one long sentence without an end, which a row for each word would make slow.
    words = random.Random(5).choices([f"w{i}" for i in range(900)], k=20_000)
    docs = pa.RecordBatch.from_pydict({"node": [1, 2], "doc_id": [1, 2], "text": [" ".join(words), " ".join(words[7000:9000])]})
    runs = pa.Table.from_batches(line_runs._runs(50)(iter([docs]))).to_pylist()
    assert len(runs) < 22_000 / 10
    for doc, size in ((1, 20_000), (2, 2000)):
        assert [s for r in runs if r["doc_id"] == doc for s in range(r["start"], r["stop"])] == list(range(size - 49))
    whole = {r["same"] for r in runs if r["doc_id"] == 1}
    assert sum(r["same"] not in whole for r in runs if r["doc_id"] == 2) <= 2


def test_search_ranks_by_shared_words(ready):
    docs = ready.createDataFrame([(1, "red fox"), (2, "red red dog"), (3, "cat"), (4, None)], "doc_id long, text string")
    queries = ready.createDataFrame([(9, "fox red"), (8, None), (7, "none")], "query_id long, text string")
    assert [(r.query_id, r["rank"], r.doc_id) for r in search(docs, queries, 2).collect()] == [(9, 1, 1), (9, 2, 2)]


def test_search_equals_scoring_every_document(ready):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefghij", k=rng.randrange(9))) for _ in range(300)] + ["a b", "b a", None, "", "a, B!"] * 3
    docs = [(i, t) for i, t in enumerate(texts)]
    queries = [(1, "a b"), (2, "j"), (2, "j"), (3, "zz"), (4, None), (5, "c d e f g h"), (6, "")]
    words = [re.findall("[a-z]+", (t or "").lower()) for t in texts]
    mean, expected = sum(map(len, words)) / len(words), []
    for query in (1, 2, 5):
        scores = []
        for i, own in enumerate(words):
            score = 0
            for w in set(dict(queries)[query].split()):
                n, tf = sum(w in o for o in words), own.count(w)
                score += np.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(own) / mean))
            if score:
                scores.append((-round(score, 9), i))
        expected += [(query, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:7])]
    found = search(ready.createDataFrame(docs, "doc_id long, text string").repartition(5), ready.createDataFrame(queries, "query_id long, text string"), 7)
    got = sorted(tuple(r) for r in found.collect())
    assert [r[:3] for r in got] == [r[:3] for r in expected] and np.allclose([r[3] for r in got], [r[3] for r in expected], atol=1e-8)
    nothing = ready.createDataFrame([(4, None)], "query_id long, text string")
    assert search(ready.createDataFrame(docs, "doc_id long, text string"), nothing).count() == 0


def test_a_partition_returns_the_best_of_many_copies():
    docs = pa.RecordBatch.from_pydict({"doc_id": [*range(300, 0, -1), None], "text": ["red fox"] * 301})
    queries = _read_queries([(7, "fox"), (8, "none"), (9, "fox red")])
    found = [row for batch in best_of_partition(iter([docs, docs]), queries, np.ones(3), 2.0, 4) for row in batch.to_pylist()]
    assert [(row["query_id"], [x["doc_id"] for x in row["best"]]) for row in found] == [(7, [None, None, 1, 1]), (9, [None, None, 1, 1])]


def test_blocks_below_the_best_so_far_are_not_scored():
    queries = _read_queries([(1, "red fox"), (2, "none")])
    postings = _postings(pa.array(["red", "dog"] * 50), queries.words)
    scored = [len(list(Scorer(queries).score(postings, np.ones(3), 1.0, np.array([floor, 0.0])))) for floor in (0.5, 9.0)]
    assert scored == [1, 0]


def test_rates_reach_the_targets(ready):
    data = [(i, "good calm text" if i % 4 else "bad loud noise", "good" if i % 4 else "bad") for i in range(400)]
    docs = ready.createDataFrame([*data, (900, None, None)], "doc_id long, text string, domain string")
    prior, evidence = fit_domains(docs)
    _, report = fit_rates(score_documents(docs, prior, evidence), list(prior), {"good": 0.5, "bad": 0.5})
    assert np.allclose(list(report["reached"].values()), list(report["wanted"].values()), rtol=0.01)


def test_shards_share_the_slots(ready, rows):
    table = fill_slots([f"s{i}" for i in range(7)], 1009)
    assert max(map(table.count, range(7))) - min(map(table.count, range(7))) <= 1
    fewer = fill_slots([f"s{i}" for i in range(6)], 1009)
    assert sum(a == b for a, b in zip(table, fewer)) > 0.6 * 1009
    placed = place_on_shards(ready.createDataFrame(rows, SCHEMA), F.col("doc_id"), ["a", "b"])
    assert placed.count() == len(rows)


def test_rules_decide_urls_first(ready):
    urls = [None, "no scheme", "http://A.Example.org/es/1?x", "https://example.org/en/9", "https://badexample.org", "http://x.com/de/1"]
    pages = ready.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages, "page_id", rules).collect()}
    assert got == {0: ("", "", None), 1: ("", "", None), 2: ("a.example.org", "/es/1", "example.org/es/"), 3: ("example.org", "/en/9", "org/"),
                   4: ("badexample.org", "", None), 5: ("x.com", "/de/1", "com/de/")}


def test_widely_copied_secrets_are_examples(ready):
    # Made-up credentials.
    docs = [(i, 'token = "abc123def"', f"s{i}", "n") for i in range(4)] + [(9, "password: hunter22x", "s9", "n"), (10, None, None, "n")]
    found = secret_spans(ready.createDataFrame(docs, SCHEMA), "doc_id", "source", WorkTables(ready, "t")).collect()
    assert {r.doc_id: [(s.start, s.stop, s.live) for s in r.spans] for r in found} == {
        **{i: [(0, 18, False)] for i in range(4)}, 9: [(0, 19, True)], 10: []}


def test_fast_scan_finds_what_the_patterns_find():
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice("a@.1-+ %b4é") for _ in range(40))
        plain = [(m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if is_valid(k, m[0])]
        assert base_spans(text) == sorted(plain)


def test_addresses_with_very_long_parts():
    # Made-up addresses.
    long = "9" * 5000
    assert base_spans(f"x {'0' * 5000}1.2.3.4 y 1.2.3.{long}") == [(2, 1, 5009)]


def test_one_long_text_does_not_fill_the_sample(ready):
    texts = ["1 " * 10000, *["z" * 90 + "5"] * 400]
    schema = "doc_id long, text string, spans array<struct<start: bigint, kind: int, stop: bigint>>"
    labelled = ready.createDataFrame([(i, t, []) for i, t in enumerate(texts)], schema).coalesce(1)
    windows = sample_windows(labelled, 100)
    others = (windows[:, 0] == ord("z") - 32).any(axis=1).sum()
    assert len(windows) == 100 and 0 < others < 100

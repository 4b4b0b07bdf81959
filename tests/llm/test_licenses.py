"""Licence phrases and notices against plain-Python searches."""

import os
import random
import re

import pyarrow as pa

from filmlens.llm.licenses import MIN_RUN, NOTICES, PHRASES, LicenseAutomaton, find_licenses
from filmlens.llm.queries import document_licenses


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_streamed_runs_are_the_longest_ones():
    rng = random.Random(4)
    notices = {"one": [" ".join(rng.choices("abc", k=14))], "two": [" ".join(rng.choices("abcd", k=9)), "a b"]}
    held = {tuple(w[i:j]) for texts in notices.values() for t in texts for w in [t.split()] for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    automaton = LicenseAutomaton({"short": ["b a", "a b a"]}, notices)
    held |= {("b", "a"), ("a", "b", "a"), ("a", "b")}
    number = {w: k for w, k in zip("abcd", automaton.numbers(_hashes("a b c d")).tolist())}
    for _ in range(300):
        text = rng.choices("abcd", k=30)
        longest = [max((n for n in range(e + 1) if tuple(text[e - n : e]) in held), default=0) for e in range(1, 31)]
        expected = [(e, n) for e, n in enumerate(longest, 1) if n >= MIN_RUN and (e == 30 or longest[e] != n + 1)]
        phrases = []
        assert [(e, n) for e, n, _ in automaton.stream([number[w] for w in text], phrases)] == expected
        found = [(i, n) for i in range(30) for n, p in ((2, ["b", "a"]), (3, ["a", "b", "a"])) if text[i : i + n] == p]
        assert sorted((i, automaton.sizes[k]) for i, k in phrases) == sorted(found)


def _hashes(text):
    from filmlens.llm.words import PUNCTUATION, word_hashes

    return word_hashes(pa.array([text]), PUNCTUATION)[0]


def test_changed_notices_are_still_found():
    automaton = LicenseAutomaton(PHRASES, NOTICES)
    mit = NOTICES["mit"][2]
    texts = [
        mit.upper(),
        mit.replace("free of charge", "at no cost").replace("this software", "our software"),
        " ".join(mit.split()[:6]),
        " ".join(reversed(mit.split())),
        "so " * 40 + mit.replace(", ", "\n// "),
        None,
        "",
        "CC-BY " * 3000,
    ]
    found = find_licenses(pa.array(texts), automaton)
    assert [[s["label"] for s in f["notices"]] for f in found] == [["mit"], ["mit"], [], [], ["mit"], [], [], []]
    size = len(_words(mit))
    assert [(s["start"], s["stop"]) for s in found[0]["notices"] + found[4]["notices"]] == [(0, size), (40, 40 + size)]
    assert 0 < found[2]["score"] < 0.75 <= found[1]["score"] < 1 == found[0]["score"]
    assert len(found[-1]["phrases"]) == 3000 and found[5]["score"] == 0


def test_phrases_of_all_documents(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    phrases = {label: texts[0].split() for label, texts in PHRASES.items()}
    expected = []
    for row in spark.read.parquet(f"{root}/documents.parquet").collect():
        words = _words(row.text)
        places = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p)] == p]
        starts = [i for i, _ in places]
        expected.append((row.doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    got = document_licenses(spark, root).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(map(str, expected))
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels for r in got)
    assert all(0 <= r.score <= 1 for r in got) and any(r.labels == "mit" for r in got)

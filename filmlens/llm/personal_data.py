"""Personal data in documents.

Patterns find e-mail and IP addresses, card and phone numbers.  A
character-level bidirectional LSTM with a CRF over its tags, trained in numpy
on labelled spans, reads the surroundings of every digit and ``@`` in
overlapping windows; their scores are averaged and one best tag sequence is
decoded over each stretch.  Spans it adds must pass the checks of their kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filmlens.llm.batches import text_blocks
from filmlens.llm.mixing import document_key

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
PATTERNS = (EMAIL, IP, CARD, PHONE)

HIDDEN, EMBEDDING, WINDOW, STEP = 16, 12, 96, 48
#: Windows that the tagger is trained on at most.
SAMPLE_WINDOWS = 3000
#: Tag 0 is outside; kind k begins with tag 2k + 1 and goes on with 2k + 2.
TAGS = 2 * len(KINDS) + 1

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in values[1::2]) % 10


def is_valid(kind: int, text: str) -> bool:
    """Whether a match of the kind's pattern holds what it looks like."""
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        parts = [part.lstrip("0") for part in text.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    if kind == 2:
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == 0 or 10 <= len(digits) <= 15


def base_spans(text: str) -> list[Span]:
    """(start, kind, end) of all valid leftmost matches, in order."""
    found, at = [], text.find("@")
    # Only text around an @ can match, from the start of the word before it.
    done = 0
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, 0, match.end()))
            done = match.end()
        at = text.find("@", max(at + 1, done))
    if re.search("[0-9]", text):
        for kind in (1, 2, 3):
            found += [(m.start(), kind, m.end()) for m in PATTERNS[kind].finditer(text) if is_valid(kind, m[0])]
    return sorted(found)


def _classes(text: str) -> np.ndarray:
    """Numbers below 96 for printable ASCII characters, 96 for letters beyond
    ASCII, 97 for the rest."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 32, np.where(codes > 127, 96, 97))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """Scores and decodes tags; windows are rows of character classes."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        wide = EMBEDDING + HIDDEN + 1
        self.weights = {
            "embed": rng.normal(0, 0.3, (98, EMBEDDING)),
            "ahead": rng.normal(0, 0.2, (wide, 4 * HIDDEN)),
            "back": rng.normal(0, 0.2, (wide, 4 * HIDDEN)),
            "out": rng.normal(0, 0.2, (2 * HIDDEN + 1, TAGS)),
            "follow": np.zeros((TAGS, TAGS)),
        }
        for name in ("ahead", "back"):
            self.weights[name][-1, HIDDEN : 2 * HIDDEN] = 1  # remember at first
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, x: np.ndarray, name: str) -> tuple[np.ndarray, list]:
        """One direction over x (time, rows, embedding)."""
        state = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
        one, states, tape = np.ones((x.shape[1], 1), np.float32), [], []
        for step in x:
            joined = np.concatenate((step, state, one), axis=1)
            gates = joined @ self.weights[name]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            before, cell = cell, f * cell + i * g
            state = o * np.tanh(cell)
            states.append(state)
            tape.append((joined, i, f, o, g, before, cell))
        return np.stack(states), tape

    def _run_back(self, error: np.ndarray, tape: list, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the input and of the weights of one direction."""
        slope, inputs = np.zeros_like(self.weights[name]), []
        later_state = later_cell = np.zeros_like(error[0])
        for e, (joined, i, f, o, g, before, cell) in zip(error[::-1], tape[::-1]):
            e, t = e + later_state, np.tanh(cell)
            c = later_cell + e * o * (1 - t * t)
            gates = np.concatenate((c * g * i * (1 - i), c * before * f * (1 - f), e * t * o * (1 - o), c * i * (1 - g * g)), axis=1)
            slope += joined.T @ gates
            joined_error = gates @ self.weights[name].T
            inputs.append(joined_error[:, :EMBEDDING])
            later_state, later_cell = joined_error[:, EMBEDDING:-1], c * f
        return np.stack(inputs[::-1]), slope

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """A score for each window, character and tag."""
        return self._forward(windows)[0].transpose(1, 0, 2)

    def _forward(self, windows: np.ndarray) -> tuple:
        x = self.weights["embed"][windows.T]
        ahead, tape_a = self._run(x, "ahead")
        back, tape_b = self._run(x[::-1], "back")
        joined = np.concatenate((ahead, back[::-1], np.ones((*ahead.shape[:2], 1), np.float32)), axis=2)
        return joined @ self.weights["out"], joined, tape_a, tape_b

    def _crf_errors(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus true tags and transitions (forward-backward)."""
        follow, steps = np.exp(self.weights["follow"]), len(scores)
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        alpha, beta = np.empty_like(local), np.ones_like(local)
        alpha[0] = local[0] / local[0].sum(axis=1, keepdims=True)
        for t in range(1, steps):
            alpha[t] = (alpha[t - 1] @ follow) * local[t]
            alpha[t] /= alpha[t].sum(axis=1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            beta[t] = (local[t + 1] * beta[t + 1]) @ follow.T
            beta[t] /= beta[t].sum(axis=1, keepdims=True)
        error = alpha * beta
        error /= error.sum(axis=2, keepdims=True)
        moves = np.zeros_like(follow)
        for t in range(1, steps):
            after = local[t] * beta[t]
            total = np.einsum("ri,ij,rj->r", alpha[t - 1], follow, after)
            moves += (alpha[t - 1] / total[:, None]).T @ after * follow
            np.subtract.at(moves, (tags[t - 1], tags[t]), 1)
        np.put_along_axis(error, tags[:, :, None], np.take_along_axis(error, tags[:, :, None], 2) - 1, 2)
        return error, moves

    def train(self, windows: np.ndarray, tags: np.ndarray, passes: int = 10, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the CRF's log-likelihood."""
        rng = np.random.default_rng(11)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        done = 0
        for _ in range(passes):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), batch):
                rows = order[start : start + batch]
                scores, joined, tape_a, tape_b = self._forward(windows[rows])
                error, moves = self._crf_errors(scores, tags[rows].T)
                error = error.astype(np.float32) / len(rows)
                below = error @ self.weights["out"].T
                x_a, slope_a = self._run_back(below[:, :, :HIDDEN], tape_a, "ahead")
                x_b, slope_b = self._run_back(below[::-1, :, HIDDEN:-1], tape_b, "back")
                embed = np.zeros_like(self.weights["embed"])
                np.add.at(embed, windows[rows].T, x_a + x_b[::-1])
                out = np.einsum("trh,trk->hk", joined, error)
                slopes = {"embed": embed, "ahead": slope_a, "back": slope_b, "out": out, "follow": moves / len(rows)}
                done += 1
                for name, slope in slopes.items():
                    mean, square = moments[name]
                    slope = np.clip(slope, -5, 5)
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    self.weights[name] -= (rate * (mean / (1 - 0.9**done)) / (np.sqrt(square / (1 - 0.99**done)) + 1e-8)).astype(np.float32)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tags for one stretch of scored characters (Viterbi)."""
        best, back = scores[0], []
        for row in scores[1:]:
            paths = best[:, None] + self.weights["follow"]
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return np.array(tags[::-1])


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text around its digits and @, which every kind needs;
    whole numbers of STEP long, WINDOW at least, and apart from each other."""
    places = {m.start() // STEP for m in re.finditer("[0-9@]", text)}
    parts: list[list[int]] = []
    for place in sorted(places):
        if parts and place - 1 <= parts[-1][1]:
            parts[-1][1] = place + 1
        else:
            parts.append([max(place - 1, 0), place + 1])
    return [(a * STEP, (b + 1) * STEP) for a, b in parts]


def spans_of(tags: np.ndarray) -> list[Span]:
    found, start = [], None
    for i, tag in enumerate([*tags.tolist(), 0]):
        if start is not None and tag != 2 * start[1] + 2:
            found.append((start[0], start[1], i))
            start = None
        if tag % 2:
            start = (i, tag // 2)
    return found


def tag_texts(texts: list[str], tagger: Tagger, rows: int = 512) -> list[list[Span]]:
    """Spans that the tagger sees in each text."""
    jobs = [(k, a, b) for k, text in enumerate(texts) for a, b in stretches(text)]
    out: list[list[Span]] = [[] for _ in texts]
    for first in range(0, len(jobs), rows):
        part = jobs[first : first + rows]
        padded, windows = [], []
        for k, a, b in part:
            classes = _classes(texts[k][a:b])
            padded.append(np.concatenate((classes, np.full(b - a - len(classes), 97))))
            windows += [padded[-1][s : s + WINDOW] for s in range(0, b - a - STEP, STEP)]
        scores = np.concatenate([tagger.scores(np.stack(windows[s : s + rows])) for s in range(0, len(windows), rows)])
        at = 0
        for (k, a, b), classes in zip(part, padded):
            total, seen = np.zeros((b - a, TAGS), np.float32), np.zeros((b - a, 1), np.float32)
            for s in range(0, b - a - STEP, STEP):
                total[s : s + WINDOW] += scores[at]
                seen[s : s + WINDOW] += 1
                at += 1
            out[k] += [(a + s, kind, a + e) for s, kind, e in spans_of(tagger.decode(total / seen))]
    return out


def all_spans(texts: list[str], tagger: Tagger | None) -> list[list[Span]]:
    """The patterns' spans, and what the tagger adds to them: valid matches
    inside what it sees that overlap no other span."""
    base = [base_spans(text) for text in texts]
    for text, known, seen in zip(texts, base, tag_texts(texts, tagger) if tagger else []):
        for start, kind, stop in seen:
            match = PATTERNS[kind].search(text, start, stop)
            if match and is_valid(kind, match[0]) and all(e <= match.start() or s >= match.end() for s, _, e in known):
                known.append((match.start(), kind, match.end()))
        known.sort()
    return base


def labelled_windows(text: str, spans: Iterable[Span]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Character classes and tags of the windows of one labelled text."""
    marks = np.zeros(len(text) + 2 * WINDOW, np.int64)
    for start, kind, stop in spans:
        marks[start:stop] = 2 * kind + 2
        marks[start] = 2 * kind + 1
    classes = np.concatenate((_classes(text), np.full(2 * WINDOW, 97)))
    for a, b in stretches(text):
        for s in range(a, b - STEP, STEP):
            yield classes[s : s + WINDOW], marks[s : s + WINDOW]


def sample_windows(labelled: DataFrame, most: int) -> np.ndarray:
    """Classes and tags of ``most`` windows at most, chosen from all texts of
    ``labelled`` (doc_id, text, spans) by a hash of document and place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            for node, text, spans in zip(*(block.column(c).to_pylist() for c in ("node", "text", "spans"))):
                found = list(labelled_windows(text or "", [(s["start"], s["kind"], s["stop"]) for s in spans or ()]))
                if found:
                    both = np.array(found, np.uint8).reshape(len(found), -1)
                    columns = [pa.array([node] * len(found)), pa.array(range(len(found))), pa.array([row.tobytes() for row in both])]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "place", "window"])

    windows = labelled.select(document_key().alias("node"), "text", "spans").mapInArrow(cut, "node bigint, place bigint, window binary")
    # Every text has a window, so this leaves enough of them, and few in all that tasks send.
    share = min(1.0, 4 * most / max(labelled.count(), 1))
    order = F.pmod(F.xxhash64("node", "place"), F.lit(1 << 40))
    rows = windows.where(order < int(share * (1 << 40))).orderBy(order, "node", "place").limit(most).select("window").collect()
    return np.frombuffer(b"".join(r.window for r in rows), np.uint8).reshape(len(rows), 2, WINDOW).astype(np.int64)


def fit_tagger(labelled: DataFrame, most: int = SAMPLE_WINDOWS) -> Tagger | None:
    """Learn from ``labelled`` (doc_id, text, spans), from ``most`` windows of
    it at most.  None if no text has a digit or an @."""
    windows = sample_windows(labelled, most)
    if not len(windows):
        return None
    tagger = Tagger()
    tagger.train(windows[:, 0], windows[:, 1])
    return tagger


def personal_spans(text: Column, tagger: Tagger | None) -> Column:
    """An array of (start, kind, stop) for each text, ordered by start and
    kind; places count characters, ends are exclusive.  None for null."""

    @arrow_udf("array<struct<start: bigint, kind: int, stop: bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("stop", pa.int64())]))
        rows = []
        for first in range(0, len(texts), 500):
            found = all_spans([t or "" for t in texts.slice(first, 500).to_pylist()], tagger)
            rows += [[dict(zip(("start", "kind", "stop"), s)) for s in spans] for spans in found]
        return pa.array(rows, kind)

    return find(text)

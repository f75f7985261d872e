"""Recover the turns of plain chat transcripts with a hidden Markov model, and render them alike.

Transcripts mark speakers in many ways ("User:", "### Response", "<|system|>")
and often not at all. Each line is reduced to a marker class and a few features
of its form. The hidden states say whose turn a line belongs to and whether it
begins the turn. Start, transition and feature chances are counted from labelled
transcripts; the Viterbi path then gives every line its speaker, also where the
marker is missing, because turns alternate and questions differ from answers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardstream.session import ship_package

ROLES = ("system", "user", "assistant")
# State 2r begins a turn of role r; state 2r + 1 continues it.
STATES = 2 * len(ROLES)
_LEADS = {
    0: r"system|context|setup",
    1: r"user|human|question|instruction|prompt|customer|q|me",
    2: r"assistant|ai|bot|answer|response|model|agent|a",
}
_MARKERS = [
    re.compile(rf"\s*(?:<\|\s*(?:{names})\s*\|>|#+\s*(?:{names})\s*:?(?=\s|$)|[\[*]*(?:{names})[\]*]*\s*:[*]*)\s*", re.IGNORECASE)
    for names in _LEADS.values()
]
_OTHER = re.compile(r"\s*\w{1,20}(?: \d+)?:\s")

# Sizes of the features: marker class; form of the line; what stands before it.
SIZES = (len(ROLES) + 2, 6, 3)


def marker(line: str) -> tuple[int, int]:
    """The marker class at the start of a line (0: none, then one per role, last: unknown speaker) and its end."""
    for k, pattern in enumerate(_MARKERS):
        if found := pattern.match(line):
            return k + 1, found.end()
    return (len(ROLES) + 1 if _OTHER.match(line) else 0), 0


def features(lines: list[str]) -> np.ndarray:
    """One row of feature values per line."""
    out = np.zeros((len(lines), len(SIZES)), np.int64)
    before = 0
    for i, line in enumerate(lines):
        kind, end = marker(line)
        rest = line[end:].strip()
        form = 0 if not rest else 1 if rest[-1] == "?" else 2 + (len(rest) > 80) + (len(rest) > 250) + (len(rest) > 800)
        out[i] = kind, form, before
        before = 1 if not line.strip() else 2
    return out


@dataclass
class Model:
    """Log chances of the first state, of each step, and of each feature's values by state."""

    first: np.ndarray
    steps: np.ndarray
    values: list[np.ndarray]

    @classmethod
    def from_counts(cls, first: np.ndarray, steps: np.ndarray, values: list[np.ndarray]) -> Model:
        """Chances from counts, each raised by one, so that nothing unseen is impossible."""
        log = lambda counts: np.log((counts + 1) / (counts + 1).sum(axis=-1, keepdims=True))
        begins, continues = np.arange(0, STATES, 2), np.arange(1, STATES, 2)
        first, steps = log(first), log(steps)
        first[continues] = -np.inf  # a transcript begins with a turn
        for state in range(STATES):  # a turn goes on only after its own lines
            steps[state, [c for c in continues if c // 2 != state // 2]] = -np.inf
        assert np.isfinite(first[begins]).all()
        return cls(first, steps, [log(v) for v in values])

    def path(self, seen: np.ndarray) -> np.ndarray:
        """The most likely states (Viterbi); equal chances go to the lower state."""
        emitted = sum(v[:, seen[:, k]] for k, v in enumerate(self.values)).T
        score, back = self.first + emitted[0], np.zeros((len(seen), STATES), np.int64)
        for i in range(1, len(seen)):
            ways = score[:, None] + self.steps
            back[i] = ways.argmax(axis=0)
            score = ways[back[i], np.arange(STATES)] + emitted[i]
        states = np.empty(len(seen), np.int64)
        states[-1] = score.argmax()
        for i in range(len(seen) - 1, 0, -1):
            states[i - 1] = back[i, states[i]]
        return states


def learn(labelled: DataFrame) -> Model:
    """Count the model from transcripts whose turns are known.

    ``labelled`` has ``text`` and ``turns``, an array of (role, number of lines).
    Roles other than :data:`ROLES` and transcripts whose line counts don't fit
    the text are left out. Every partition sends one small table of counts.
    """
    ship_package(labelled.sparkSession)
    shapes = [(STATES,), (STATES, STATES), *((STATES, n) for n in SIZES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(s, np.int64) for s in shapes]
        for batch in batches:
            for row in batch.to_pylist():
                lines, turns = (row["text"] or "").split("\n"), row["turns"] or []
                if any(t["role"] not in ROLES or not t["lines"] for t in turns) or sum(t["lines"] for t in turns) != len(lines):
                    continue
                states = np.array([2 * ROLES.index(t["role"]) + (k > 0) for t in turns for k in range(t["lines"])])
                counts[0][states[0]] += 1
                np.add.at(counts[1], (states[:-1], states[1:]), 1)
                for k, seen in enumerate(features(lines).T):
                    np.add.at(counts[2 + k], (states, seen), 1)
        flat = np.concatenate([c.ravel() for c in counts])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", "n"])

    found = labelled.select("text", "turns").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    flat = np.zeros(sum(int(np.prod(s)) for s in shapes), np.int64)
    for r in found.collect():  # one row per cell of the model
        flat[r.cell] = r.n
    parts = np.split(flat, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
    first, steps, *values = (p.reshape(s) for p, s in zip(parts, shapes, strict=True))
    return Model.from_counts(first, steps, values)


def parse(text: str | None, model: Model) -> list[tuple[str, str]]:
    """The turns of a transcript as (role, text without its marker). Blank transcripts have none."""
    if not text or not text.strip():
        return []
    lines = text.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, model.path(features(lines)).tolist(), strict=True):
        if state % 2 == 0:
            turns.append((ROLES[state // 2], [line[marker(line)[1] :]]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(body).strip()) for role, body in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in one canonical form."""
    return "".join(f"<|{role}|>\n{body}\n<|end|>\n" for role, body in turns)


PARSED = "conv_id long, turns array<struct<role: string, text: string>>, rendered string"


def parse_transcripts(transcripts: DataFrame, model: Model) -> DataFrame:
    """Parse ``transcripts`` (``conv_id``, ``text``): ``conv_id``, ``turns`` and the canonical ``rendered`` text.

    Null and blank transcripts have no turns and an empty rendering; repeated
    rows repeat; a null ``conv_id`` stays null; other columns are ignored.
    """
    ship_package(transcripts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse(t, model) for t in batch.column("text").to_pylist()]
            named = pa.array([[{"role": r, "text": b} for r, b in t] for t in turns], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), named, pa.array([render(t) for t in turns])], ["conv_id", "turns", "rendered"])

    return transcripts.select(F.col("conv_id").cast("long").alias("conv_id"), "text").mapInArrow(run, PARSED)

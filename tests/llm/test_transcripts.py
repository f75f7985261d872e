"""Speakers are recovered from transcripts. All chat turns here are made up for the test."""

from __future__ import annotations

import random

from shardstream.llm.transcripts import ROLES, learn, marker, parse, parse_transcripts, render


def made_up(n, seed):
    """Transcripts with known turns; a third of the markers are missing."""
    random.seed(seed)
    out = []
    styles = [("User: ", "Assistant: ", "System: "), ("### Instruction\n", "### Response\n", "### System\n"), ("<|user|>", "<|assistant|>", "<|system|>")]
    for i in range(n):
        style, text, turns = random.choice(styles), [], []
        roles = (["system"] if random.random() < 0.3 else []) + ["user", "assistant"] * random.randint(1, 4)
        for role in roles:
            body = "How do I do that?" if role == "user" else "\n".join("First you take it. " * random.randint(5, 20) for _ in range(random.randint(1, 3)))
            lead = style[("user", "assistant", "system").index(role)] if random.random() < 0.67 else ""
            part = lead + body + ("\n" if random.random() < 0.5 else "")
            text.append(part)
            turns.append((role, part.count("\n") + 1))
        out.append((i, "\n".join(text), turns))
    return out


def test_held_out_accuracy(spark):
    schema = "conv_id long, text string, turns array<struct<role: string, lines: int>>"
    model = learn(spark.createDataFrame(made_up(300, 1), schema))
    right = total = 0
    for _, text, turns in made_up(200, 2):
        got = [role for role, _ in parse(text, model)]
        right += got == [role for role, _ in turns]
        total += 1
    assert right >= 0.95 * total


def test_odd_transcripts(spark):
    schema = "conv_id long, text string, turns array<struct<role: string, lines: int>>"
    untrained = learn(spark.createDataFrame([(1, "a\nb", [("user", 1)]), (2, None, None), (3, "x", [("judge", 1)])], schema))
    rows = [(1, None), (2, ""), (3, " \n"), (None, "User: hi\nAssistant: hello\n  there"), (5, "word " * 50_000), (5, "word " * 50_000)]
    df = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, text string, turns string")
    got = parse_transcripts(df, untrained).collect()
    assert len(got) == len(rows) and all(not r.turns and r.rendered == "" for r in got if r.conv_id in (1, 2, 3))
    assert {t.role for r in got for t in r.turns} <= set(ROLES)
    assert parse_transcripts(df.limit(0), untrained).count() == 0


def test_markers_and_rendering():
    assert marker("User: hi") == (2, 6) and marker("**Assistant:** yes")[0] == 3 and marker("<|system|>x") == (1, 10)
    assert marker("### Response") == (3, 12) and marker("Bob: hi")[0] == 4 and marker("a man said") == (0, 0)
    assert render([("user", "hi"), ("assistant", "yes")]) == "<|user|>\nhi\n<|end|>\n<|assistant|>\nyes\n<|end|>\n"

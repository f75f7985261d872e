"""Secret spans against direct pattern search, and the randomness tests on made-up strings.

Every credential here is invented for the test.
"""

from __future__ import annotations

import random
import re
import string

from shardstream.llm.secrets import KINDS, encoding, find_secrets, randomness


def known(text):
    """The known forms by their plain patterns, lengths checked afterwards."""
    a = r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    a = re.sub(r"[a-z](?=[a-z_|)?]*\)\))", lambda m: f"[{m[0]}{m[0].upper()}]", a)
    out = [(m.start(), 0, m.end()) for m in re.finditer(a, text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def test_known_forms_and_random_strings(spark):
    random.seed(2)
    draw = lambda letters, n: "".join(random.choice(letters) for _ in range(n))
    prose = "the quick brown fox jumps over the lazy dog and counterrevolutionaries " * 4
    planted = draw(string.ascii_letters + string.digits, 44)
    texts = [
        prose + "token = abcdef", "API_KEY: 'x'", "é Password=\"hunter22\" secret:secret=abcdefgh", "AKIA" + draw(string.ascii_uppercase, 16),
        "AKIAAKIA1234 AKIA" + "9" * 15, draw("0123456789abcdef", 40) + "G" + "a" * 23, None, "", prose + planted + " " + prose,
        "api_key=token: passwd = 1234567", "toKen=ſecret=1", "x" * 30 + " " + "electroencephalographically " * 9, "token=abc token=abcdefg",
    ]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(None, prose, "s")], "doc_id long, text string, spans string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(df).collect()}
    assert len(got) == len(texts) + 1 and got[None] == []
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[1] < 3] == known(text or "")
        assert [text[a:b] for a, k, b in got[i] if KINDS[k] == "random"] == ([planted] if i == 8 else [])
    assert find_secrets(df.limit(0)).count() == 0


def test_battery_tells_random_strings_from_patterned_ones():
    random.seed(4)
    passed = 0
    for _ in range(300):
        s = "".join(random.choice(string.ascii_letters + string.digits) for _ in range(40))
        passed += randomness(s, encoding(s)) >= 0.001
    assert passed >= 294
    for s in ("abcdefghijklmnopqrstuvwxyz" * 2, "0" * 40, "ab" * 20, "Aa0" * 15):
        assert randomness(s, encoding(s)) < 0.001

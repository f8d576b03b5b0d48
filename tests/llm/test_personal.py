"""Personal data by rule against plain patterns, and the tagger on notations it has to generalise to."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinerank.llm.personal import is_card, mask_personal_data, personal_spans, ruled_spans, spans_of, training_windows
from cinerank.llm.tagger import DECODED, Tagger

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(digits[::-1])) % 10 == 0


def valid(kind, value):
    digits = re.sub(r"[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


@settings(max_examples=1000, deadline=None)
@given(st.text(st.sampled_from("ab1270.@+-() _%,٣"), max_size=60))
def test_rules_match_plain_patterns(text):
    assert ruled_spans(text) == [(kind, *m.span()) for kind, pattern in PATTERNS.items()
                                 for m in re.finditer(pattern, text) if valid(kind, m[0])]


def test_long_runs_take_linear_time():
    for run in ("1" * 300_000, "a." * 150_000 + "@", "1." * 150_000, "+1" * 150_000):
        assert all(end <= len(run) for _, _, end in ruled_spans(run))


def test_gradient():
    rng = np.random.default_rng(2)
    tagger = Tagger.new(3, size=4)
    tagger.weights = {k: v + 0.01 * rng.standard_normal(v.shape) for k, v in tagger.weights.items()}
    x, tags = rng.integers(30, 60, (3, 7)), rng.integers(0, 3, (3, 7))
    for name, gradient in tagger.loss_and_gradient(x, tags)[1].items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        loss = []
        for step in (1e-5, -2e-5):
            tagger.weights[name][at] += step
            loss.append(tagger.loss_and_gradient(x, tags)[0])
        tagger.weights[name][at] += 1e-5
        assert gradient[at] == pytest.approx((loss[0] - loss[1]) / 2e-5, rel=1e-4)


def sentence(rng, value):
    words = rng.choice(["the", "call", "of", "on", "near", "Please", "write,", "by"], 20)
    return " ".join([*words[:10], value, *words[10:]])


@pytest.fixture(scope="module")
def tagger():
    # Made-up addresses and numbers.
    rng, texts = np.random.default_rng(0), []
    for _ in range(120):
        n = "".join(map(str, rng.integers(0, 10, 10)))
        texts += [sentence(rng, f"+1 ({n[:3]}) {n[3:6]}-{n[6:]}"), sentence(rng, f"u{n[:3]}@mail{n[3]}.example.com")]
    return Tagger.new(9).fit(*training_windows(texts), epochs=6, batch=48)


def test_tagger_adds_looser_notations(tagger):
    rng, hits = np.random.default_rng(1), 0
    for _ in range(40):
        n = "".join(map(str, rng.integers(0, 10, 10)))
        text = sentence(rng, f"({n[:3]}) {n[3:6]}-{n[6:]}")  # made up, without a country code
        hits += any(kind == "phone" and not ruled for kind, _, _, ruled in spans_of([text], tagger)[0])
    assert hits >= 30
    assert spans_of(["no numbers here", None, "", "in 1999 and 2001"], tagger) == [[], [], [], []]


def test_masking_keeps_everything_else(spark, documents, tagger):
    docs = documents([None, "", "to a.b@c.de, ok", "ip 10.0.0.1!", "x" * 100_000])  # made up
    assert [r.text for r in mask_personal_data(docs, tagger).orderBy("doc_id").collect()] == [
        None, "", "to <email>, ok", "ip <ip>!", "x" * 100_000]
    found = docs.select("doc_id", F.size(personal_spans(spark, None, docs["text"])).alias("n")).orderBy("doc_id")
    assert [r.n for r in found.collect()] == [0, 0, 1, 1, 0]
    assert is_card("4111 1111 1111 1111")


def test_one_long_text_does_not_fill_up_its_neighbours():
    lengths = [3] * 300 + [60_000, 70_000]
    groups = list(Tagger._groups(range(302), lengths))
    assert [i for rows in groups for i in rows] == list(range(302))
    assert all(len(rows) == 1 or len(rows) * lengths[rows[-1]] <= DECODED for rows in groups) and len(groups) == 3

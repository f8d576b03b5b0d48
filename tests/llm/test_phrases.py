"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from cinerank.llm.phrase_trie import PhraseTrie
from cinerank.llm.phrases import collocations
from cinerank.llm.tables import read_documents


def counted_plainly(rows, least, share, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, n in counts.items():
        rated = []
        for phrase, a in n.items():
            if len(phrase) == 1 or a < least:
                continue
            cuts = [(1_000_000 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rated.append((-score, -a, " ".join(phrase).encode(), phrase, n[phrase[:k]], n[phrase[k:]]))
        long = Counter()
        for *_, phrase, _, _ in rated:
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    long[part] = max(long[part], n[phrase])
        kept = sorted(r for r in rated if len(r[3]) == 3 or 100 * long[r[3]] < share * n[r[3]] or not long[r[3]])
        found += [(lang, rank, text.decode(), -a, left, right, sizes[lang], -score)
                  for rank, (score, a, text, _, left, right) in enumerate(kept[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_phrase_is_found_with_its_counts(spark, request, folder):
    docs = read_documents(spark, request.getfixturevalue({"sf0.001": "sf0001", "odd": "odd"}[folder]))
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    got = sorted(tuple(r) for r in collocations(docs).collect())
    assert got and got == counted_plainly(rows, 10, 50, 2000)


def test_breaks_case_repeats_and_missing_values(spark):
    # Made up: phrases across breaks, doubled blanks, upper case outside A-Z, null text and language.
    rows = [("New  York\tCity. New York, City", "en"), ("ÄB c ÄB c äb c", None), ("a a a a", "en"), (None, "en"), ("", None),
            ("\x00 b \x00 b", "fr"), ("new york city", "en")]
    docs = spark.createDataFrame([(t, lang, 7) for t, lang in rows * 2], "text string, lang string, n int")
    got = sorted(tuple(r) for r in collocations(docs, least=2, top=5).collect())
    assert got == counted_plainly(rows * 2, 2, 50, 5)
    assert ("en", "new york city") in {(r[0], r[2]) for r in got}


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None, "en"), ("", "en"), (" \n.", None)], "text string, lang string")
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0


def test_counts_survive_bursting_and_spilling():
    keys = [bytes([i % 7, i % 5, 1 if i % 3 else i % 251]) for i in range(5000)]
    trie, total = PhraseTrie(stride=1, levels=3, burst=20, most=60), Counter()
    runs = [run for i in range(0, len(keys), 50) for run in trie.add(keys[i:i + 50])]
    assert runs and all(run == sorted(run) for run in runs)
    for run in runs + list(trie.rest()):
        total.update(dict(run))
    assert total == Counter(keys)

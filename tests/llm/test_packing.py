"""Token ids against the tokenizer itself, and packings against what a sequence may hold."""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinerank.llm.packing import END_OF_TEXT, pack_documents, plan_fillings, tokenizer_definition
from cinerank.llm.tokens import WordTokenizer

FULL, FAST = Tokenizer.from_str(tokenizer_definition()), WordTokenizer(tokenizer_definition())


def ids(data: bytes) -> list[int]:
    return array("I", data).tolist()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abTsé ΣςÅİ'’.,!?1²٣<|>\n\t\x1c\x85日ß") | st.characters(exclude_categories=["Cs"]), max_size=30))
def test_ids_are_the_tokenizers(text):
    assert ids(FAST.encode(text)) == FULL.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a<|endoftext|>B", "<|ENDOFTEXT|>", "ΟΔΟΣ", "it'S we'RE", None, ""])
def test_special_texts(text):
    assert ids(FAST.encode(text)) == FULL.encode(text or "", add_special_tokens=False).ids


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=20))
def test_fillings_use_every_piece_once(counts):
    used = Counter()
    for filling, repeats in plan_fillings(counts, 64):
        assert sum(length * n for length, n in filling.items()) <= 64
        used.update({length: n * repeats for length, n in filling.items()})
    assert used == Counter(counts)


def test_exact_fillings_are_found():
    assert len(plan_fillings({60: 1, 30: 1, 20: 1, 10: 1, 40: 1, 4: 1, 36: 1}, 100)) == 2
    assert plan_fillings({50: 1000}, 100) == [({50: 2}, 500)]


def test_every_token_has_its_place(documents):
    texts = [None, "", "one two three " * 40, *["word " * (i % 37) for i in range(300)], "long " * 500]
    docs = documents(texts)
    rows = pack_documents(docs.union(docs.limit(3)), tokenizer_definition(), sequence=64).collect()
    whole, packed = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 2 <= 64
        whole[r.doc_id][r.start] = array("H", r.ids).tolist()
        packed[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        joined = [x for _, part in sorted(whole[i].items()) for x in part]
        assert joined == [*FULL.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT]
    for parts in packed.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    tokens = sum(r.length for r in rows)
    assert len(packed) <= tokens / 64 * 1.02 + 1


def test_no_documents(documents):
    assert pack_documents(documents(["a"]).limit(0), tokenizer_definition()).collect() == []

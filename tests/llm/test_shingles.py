"""Hashes of words depend on the words alone."""

from __future__ import annotations

import importlib

from cinerank.llm import shingles


def test_word_hashes_do_not_depend_on_earlier_texts():
    fresh = importlib.reload(shingles)
    alone = fresh.word_hashes("b").tolist()
    assert fresh.word_hashes("longer b").tolist()[1:] == alone == fresh.word_hashes("b").tolist()

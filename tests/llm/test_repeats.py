"""Repeated passages in documents built from known ones."""

from __future__ import annotations

from cinerank.llm.repeats import remove_passages, repeated_passages


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_later_occurrences_go_and_the_rest_stays(documents):
    passage = words("p", 28) + ". " + words("q", 28) + "."
    texts = [
        f"{words('a', 9)}.\n{passage}\n{words('b', 5)}",
        f"{words('c', 9)}. {passage.upper()} {words('d', 5)}",
        f"{words('s', 4)}.\n{words('e', 9)}", f"{words('s', 4)}.\n{words('f', 9)}",
        None, "", "\n \n", words("g", 50), words("g", 50),
    ]
    docs = documents(texts)
    found = sorted(map(tuple, repeated_passages(docs).collect()))
    start = len(words("c", 9)) + 1
    line = len(words("s", 4)) + 1
    assert found == [(1, start, start + 1 + len(passage), 56, 0), (3, 0, line, 4, 2), (8, 0, len(texts[8]), 50, 7)]
    left = {r.doc_id: r.text for r in remove_passages(docs, repeated_passages(docs)).collect()}
    assert left == dict(enumerate(texts)) | {1: f"{words('c', 9)}. {words('d', 5)}", 3: f"\n{words('f', 9)}", 8: ""}


def test_passages_that_begin_and_end_within_sentences(documents):
    source = words("p", 300).split()
    texts = [" ".join(source)]
    cuts = [(0, 30), (7, 37), (100, 145), (33, 83), (249, 300), (60, 89)]
    for i, (start, end) in enumerate(cuts):
        texts.append(f"{words(f'a{i}x', 20)} {' '.join(source[start:end])} {words(f'b{i}x', 20)}")
    found = {r.doc_id: texts[r.doc_id][r.start:r.end].split() for r in repeated_passages(documents(texts)).collect()}
    assert found == {i: source[start:end] for i, (start, end) in enumerate(cuts[:-1], 1)}


def test_one_copy_of_words_repeated_on_end_stays(documents):
    docs = documents(["so der die " + "der die " * 100])
    assert [tuple(r) for r in repeated_passages(docs).collect()] == [(0, 10, 810, 200, 0)]


def test_no_documents(documents):
    assert repeated_passages(documents(["a"]).limit(0)).collect() == []

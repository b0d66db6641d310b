"""Repeated windows and strings against brute force over small, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadastre.llm.repeated_strings import remove_repeated_strings, repeat_intervals
from cadastre.llm.repeated_windows import remove_repeated_windows


@pytest.fixture(scope="module")
def rows():
    """Made up: copies, shared passages, periodic and blank texts, ties and a null."""
    rng = random.Random(5)
    words = ["of", "the", "été", "naïve", "x", "running", "e\x0bf", "Σ"]
    passage = " ".join(rng.choice(words) for _ in range(40))
    out = []
    for i in range(60):
        text = " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(rng.randrange(60)))
        out.append((i * 7 - 20, f"{text} {passage[rng.randrange(30):]} {text[:50]}" if i % 3 else text))
    out += [(900, out[4][1]), (901, out[4][1]), (902, "ab " * 90), (903, "b ab" * 40), (904, ""), (905, None)]
    return out


def test_removes_words_of_windows_that_start_earlier(documents, rows):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                keep[a : a + 20] = [False] * 20
            seen.add(window)
        expected[doc_id] = (len(words), b" ".join(w for w, k in zip(words, keep) if k))
    found = remove_repeated_windows(documents(rows)).collect()
    assert {r.doc_id: (r.n_words, bytes(r.kept_text)) for r in found} == expected


def test_removes_bytes_of_strings_in_smaller_documents(documents, rows):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        strings = [data[a : a + 50] for a in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for a, string in enumerate(strings):
            if string in seen:
                gone[a : a + 50] = True
        seen |= set(strings)
        spans = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        expected[doc_id] = (int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    found = remove_repeated_strings(documents(rows)).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept_text)) for r in found} == expected


def test_other_columns_come_back(documents):
    kept = remove_repeated_strings(documents([(1, "a" * 60), (None, "a" * 60)]), ["doc_id", "score"])
    assert {(r.rest.doc_id, r.rest.score, r.n_removed) for r in kept.collect()} == {(1, 1.5, 0), (None, 1.5, 60)}


def test_only_characters_cut_in_two_go(spark, documents):
    # Made up: the shared 50 bytes end within é and è; the other odd characters are the document's own.
    shared = "".join(chr(48 + i) for i in range(49))
    docs = documents([(1, f"{shared}é"), (2, f"a � \x01b \x01a {shared}è end")])
    kept = corpus_pipeline.drop_repeated_strings(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in kept} == {1: f"{shared}é", 2: "a � \x01b \x01a  end"}


def test_interval_tree_of_common_prefixes():
    # Common prefixes of the sorted suffixes of "banana": a, ana, anana, banana, na, nana.
    found = set(repeat_intervals([0, 1, 3, 0, 0, 2], 1))
    assert found == {(3, 1, 2), (1, 0, 2), (2, 4, 5)}


def test_empty_table(documents):
    nothing = documents([])
    assert remove_repeated_windows(nothing).count() == 0
    assert remove_repeated_strings(nothing).where(F.col("n_removed") > 0).count() == 0

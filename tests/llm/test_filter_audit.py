"""Word counts against plain counting, and the filter audit against applying the filters."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from cadastre.llm import chunks as C
from cadastre.llm import term_matrix as T
from cadastre.llm.filter_audit import filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    rng = random.Random(2)
    words = ["alpha", "Beta", "GAMMA", "a|b", "é", "x\x85y", "\x1c", "delta", "u v", "#"]
    out = [None, "", " \n\t", "ONE", "\x0bedge\x0c"]
    for _ in range(120):
        some = rng.sample(words, rng.randint(1, len(words)))
        out.append(rng.choice(" \n\t\r").join(rng.choice([*some, f"w{rng.randint(0, 300)}"]) for _ in range(rng.randint(1, 90))))
    return out + rng.choices(out, k=60)


def test_one_word_has_one_number_everywhere(spark, monkeypatch):
    monkeypatch.setattr(T, "SHARD_BYTES", 2000)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    word_of, told = {}, {}
    matrix = T.term_matrix(docs, ["doc_id", "text"]).collect()
    assert len(matrix) > 5
    for shard in matrix:
        lengths, terms, counts = (C.unpack_ints(x).tolist() for x in (shard.lengths, shard.terms, shard.counts))
        at = 0
        for row, n in zip(shard.rows, lengths):
            told[row.doc_id] = dict(zip(terms[at : at + n], counts[at : at + n]))
            at += n
    for doc_id, text in rows:
        expected = Counter(WORD.findall(text or ""))
        assert sorted(told[doc_id].values()) == sorted(expected.values())
        if len(expected) == 1:
            word_of[next(iter(told[doc_id]))] = next(iter(expected))
    assert len(set(word_of.values())) == len(word_of)
    distinct = {w for _, text in rows for w in WORD.findall(text or "")}
    assert len({term for row in told.values() for term in row}) == len(distinct)
    totals = {r.doc_id: (r.n_words, r.n_distinct) for r in T.row_totals(T.term_matrix(docs, ["doc_id"])).collect()}
    assert totals == {i: (len(w := WORD.findall(t or "")), len(set(w))) for i, t in rows}


def apply_filters(rows, labels):
    """The audit by its definition: every order, one document after another."""
    seen, failing = {}, []
    for doc_id, _, text in rows:
        text = text or ""
        if doc_id is not None:
            seen[text] = min(doc_id, seen.get(text, doc_id))
    for doc_id, source, text in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = set()
        fails |= {"A"} if len(words) < 50 else set()
        fails |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
        fails |= {"D"} if re.search("[#$%&*|]", text) else set()
        fails |= {"E"} if text in seen and (doc_id is None or seen[text] < doc_id) else set()
        failing.append((source or "", fails, *labels.get(doc_id, (0, 0))))
    out = {}
    for part in {f[0] for f in failing}:
        own = [f[1:] for f in failing if f[0] == part]
        gone = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                gone[name] += len(removed)
                failed = sum(name in d[0] for d in own)
                alone = sum(d[0] == {name} for d in own)
                good, toxic = (sum(d[i] == 1 for d in removed) for i in (1, 2))
                out[part, order, step] = [len(left), len(removed), failed - len(removed), alone, good, toxic]
        for (of, order, step), row in out.items():
            if of == part:
                row.append(gone[order[step - 1]])
    return out


def audit(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as n", "2 as fails", "3 as part")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return {tuple(r)[:3]: list(r)[3:] for r in filter_interactions(docs.repartition(4), marks).collect()}


def test_audit_equals_applying_the_filters(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["web", "books", "", None]), text) for i, text in enumerate(texts())]
    rows += [(None, "web", "no id"), (None, "web", "no id"), (3, "books", rows[3][2]), (500, "web", rows[9][2]), (500, "books", rows[9][2])]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)]
    expected = apply_filters(rows, {i: (q, t) for i, q, t in labels})
    assert audit(spark, rows, labels) == expected


def test_empty_tables(spark):
    assert audit(spark, [], []) == {}
    found = audit(spark, [(1, None, None)], [])
    assert len(found) == 600
    assert found["", "ABCDE", 1] == [0, 1, 0, 1, 0, 0, 120]

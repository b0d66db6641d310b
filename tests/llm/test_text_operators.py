"""Encoding, formatting, fingerprints, leaks and scores on small, odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadastre.llm import (
    benchmark_leaks,
    byte_pairs,
    conversations,
    fingerprints,
    language_model,
    lexicon,
    pieces,
    token_store,
    toxicity,
    vectors,
)
from cadastre.llm.byte_pairs import decode_documents, encode_documents
from cadastre.llm.vectors import linked_vectors, passes_for

#: Made up: odd white space, control strings of tokenizers, a null and a repeated row.
TEXTS = [
    (1, "The  cat\n\n sat,  the CAT's mat.   End "),
    (2, "<|endoftext|> x<|startoftext|>y \t\n"),
    (3, None),
    (4, ""),
    (5, "ΣΑΣ naïve é \x1c 12,345 ..."),
    (5, "ΣΑΣ naïve é \x1c 12,345 ..."),
    (None, "word " * 3000),
]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding_equals_the_tokenizer_and_decodes(documents):
    plain = tokenizer("byte_bpe_50k.json")
    encoded = encode_documents(documents(TEXTS), lexicon_words=3)
    found = sorted((r.doc_id or 0, r.ids_text, r.text) for r in decode_documents(encoded).collect())
    ids = [(i or 0, plain.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS]
    assert found == sorted((i, ",".join(map(str, x)), plain.decode(x, skip_special_tokens=False)) for i, x in ids)


def test_token_store_reads_back_in_order(spark, documents, tmp_path):
    words, path = tokenizer("word_bpe_49k.json"), str(tmp_path / "store")
    token_store.write_token_store(documents(TEXTS), path)
    found = token_store.read_token_store(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == [1, 2, 3, 4, 5, 5, None]
    start = 0
    for row, (_, text) in zip(found, TEXTS):
        ids = [*words.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_single_words_get_the_ids_of_all_steps():
    # Made up: case, accents (also as marks of their own), letters of other scripts, digits and control strings.
    words = ["Cat", "cat.", "ÉTÉ,", "e\u0301t", "J\u030c", "İst", "ŉ", "Ÿ.", "it's.", "a.,", "ΣΑΣ", "x1.", "ß", "ª", "Å", "<|endoftext|>"]
    words += [a + b for a in ("Thou", "ñandÚ", "LONG" * 40, "ǅ", "ȺȾ", "ɏ") for b in ("", ".", ",", "!", "..")]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        definition = tokenizer(name).to_str()
        assert pieces.LowerCaseWords(definition)(words) == pieces.encode_pieces(definition, words)
    assert pieces.LowerCaseWords(tokenizer("word_bpe_49k.json").to_str()).direct


def test_merge_table_equals_the_tokenizer():
    definition = tokenizer("byte_bpe_50k.json").to_str()
    merges, draw = byte_pairs.merge_table(definition), random.Random(5)
    words = ["".join(draw.choices(" aeinorsthdlçé.'!0中\n", k=draw.randint(1, 30))) for _ in range(20_000)]
    found = [np.uint32(merges.encode_ordinary(w)).tobytes() for w in words]
    assert found == pieces.encode_pieces(definition, words)
    assert byte_pairs.merge_table(tokenizer("word_bpe_49k.json").to_str()) is None


def test_direct_codes_give_any_token():
    ids = np.array([0, 255, 256, 49407, 1 << 31, 7] * 400, np.uint32)
    codes = token_store.DirectCodes(token_store.encode(ids))
    assert codes.all().tolist() == ids.tolist() == [codes[i] for i in range(len(codes))]


def test_lexicon_finds_its_words_only():
    words = [b"tap", b"taps", b"top", b"tops", "é".encode()]
    compiled = lexicon.Lexicon(lexicon.build(words, [np.uint32([i, i]).tobytes() for i in range(5)]))
    places = compiled.find([*words, b"ta", b"tapss", b"x"])
    assert [np.frombuffer(compiled.ids_of(p), np.uint32).tolist() for p in places[:5]] == [[i, i] for i in range(5)]
    assert places[5:].tolist() == [-1, -1, -1]
    assert len(compiled.is_word) == 6  # "p" and "ps" are shared by tap(s) and top(s)


def test_conversations_read_back(spark):
    # Made up: texts that hold control strings, broken and whole.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST] <\\/s>"),
        (1, 1, "assistant", "[ANSWER] a\\ </s>"),
        (2, 0, None, None),
        (2, 1, "tool [TEXT] ", "é[/ROLE]"),
    ]
    frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    back = conversations.format_conversations(frame).select(
        "conv_id", "in_order", conversations.read_turns(F.col("formatted")).alias("t"), conversations.loss_text().alias("l")
    )
    first, second = back.orderBy("conv_id").collect()
    assert [tuple(t) for t in first.t] == [t[2:] for t in turns[:2]]
    assert [tuple(t) for t in second.t] == [("", ""), turns[3][2:]]
    assert (first.l, first.in_order, second.l, second.in_order) == (turns[1][3], True, "", False)


def test_close_fingerprints_against_all_pairs():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 1 << 63, 40, np.uint64)
    near = [b ^ np.uint64(1 << int(i)) for b in bits[:20] for i in rng.integers(0, 48, 3)]
    prints = np.unique(np.concatenate([bits, near]) & np.uint64((1 << 48) - 1))
    prints = prints[np.argsort(fingerprints.gray_rank(prints), kind="stable")]
    pairs = fingerprints.close_pairs(np.zeros(len(prints), np.int64), prints)
    found = {tuple(sorted(p)) for a, b in pairs for p in zip(a.tolist(), b.tolist())}
    differ = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert found == {(i, j) for i in range(len(prints)) for j in range(i) if differ[i, j] <= 3} or found == {
        (j, i) for i in range(len(prints)) for j in range(i) if differ[i, j] <= 3
    }


def test_near_duplicates_keep_ties_and_nulls(documents):
    found = fingerprints.near_duplicates(documents([*TEXTS, (9, " ")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [
        (0, 0), (1, 1), (2, 2), (3, 3), (4, 3), (5, 5), (5, 5), (9, 3),
    ]


def test_documents_without_id_do_not_join_groups(documents):
    # Made up: two unrelated texts, and a near copy of each that has no id.
    texts = [" ".join(f"{name}{i}" for i in range(400)) for name in ("a", "b")]

    def differ(a, b):
        return (fingerprints.fingerprint(a.encode()) ^ fingerprints.fingerprint(b.encode())).bit_count()

    near = [next(t for k in range(400) if 0 < differ(text, t := text + f" z{k}" * (k % 9 + 1)) <= 3) for text in texts]
    rows = [(1, texts[0]), (2, texts[1]), (None, near[0]), (None, near[1])]
    found = fingerprints.near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (0, 2), (1, 1), (2, 2)]


def test_edited_benchmark_passages_are_found(spark, documents):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    item = [rng.choice(words) for _ in range(30)]
    edited = [*item[:5], "new", *item[5:14], *item[16:]]
    docs = [(1, " ".join(words[:50] + edited + words[50:])), (2, " ".join(words)), (3, None), (4, " ".join(item[:10]))]
    benchmark = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "w1 w2")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(documents(docs), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(1, 7, 3), (1, 9, 0), (2, 9, 0)]


def test_scores_favour_known_word_pairs(documents):
    docs = [(i, "red fox runs home" if i % 2 else "home runs fox red") for i in range(2, 60)] + [(None, None)]
    found = {r.doc_id: r for r in language_model.score_documents(documents(docs)).collect()}
    assert len(found) == 59 and found[None].n_tokens == 1
    assert all(r.score > r.base_score for i, r in found.items() if i)


def test_pairs_seen_once_count(documents):
    docs = [(2, "red fox"), (3, "old home"), (4, "x"), (5, "x"), (7, "red fox"), (10, "red home")]
    held_out = {7, 10}.__contains__
    found = {r.doc_id: r for r in language_model.score_documents(documents(docs), held_out).collect()}
    assert found[7].base_score == pytest.approx(found[10].base_score)
    assert found[7].score > found[10].score + 0.01


def test_pair_filter_grows_with_its_pairs():
    rng = np.random.default_rng(3)
    for n in (10, 1000, 1_000_000):
        pairs = np.unique(rng.integers(0, 1 << 63, 2 * n, np.uint64))
        counts = np.where(np.arange(len(pairs)) % 2, rng.zipf(2, len(pairs)).clip(max=1 << 40), 0)
        levels = language_model.read_filter(language_model.fill_filter(pairs, counts), pairs)
        exact = np.frexp(counts)[1]
        assert (levels >= exact).all()
        assert (levels > exact).mean() < 0.01


def test_toxicity_learns_folded_words(spark, documents):
    # Made up: "zorgle" stands for an insult, also written with digits and look-alikes.
    docs = [(i, f"plain words {i} zorgle here" if i % 2 else f"plain words {i} zone here") for i in range(200)]
    docs += [(1000, "a z0rg1e"), (1001, "a zоrgle!"), (1002, None), (1003, "all fine")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents(docs), labels).collect()}
    assert [found[i] for i in (1001, 1002, 1003)] == [1, 0, 0]
    assert all(found[i] == i % 2 for i in range(200))


def test_toxicity_learns_short_words_and_exception_phrases(spark, documents):
    # Made up: "zog" stands for a short insult, "zog river" for a harmless place.
    docs = [(i, "plain zog here" if i % 3 == 1 else "the zog river" if i % 20 == 0 else "plain words here") for i in range(300)]
    # Long clean texts with one insult teach that length counts.
    docs = [(i, "plain words " * (10 * i) + "zog") if i % 15 == 2 else (i, text) for i, text in docs]
    docs += [(1000, "such a zog"), (1001, "the zog river"), (1002, "nothing " * 50_000 + "zog"), (1003, "")]
    labels = spark.createDataFrame([(i, int(i % 3 == 1)) for i in range(300)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents(docs), labels).collect()}
    assert [found[i] for i in (1000, 1001, 1002, 1003)] == [1, 0, 0, 0]
    assert all(found[i] == (i % 3 == 1) for i in range(300))


def test_toxicity_finds_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    found = scored.selectExpr("avg(predicted) filter (where toxic = 1)", "avg(predicted) filter (where toxic = 0)").first()
    assert found[0] >= 0.9 and found[1] <= 0.01


def test_toxicity_without_documents_or_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(documents([]), labels).collect() == []
    assert [r.score for r in toxicity.score_toxicity(documents([(1, "a"), (None, None)]), labels).collect()] == [0.0, 0.0]


@pytest.mark.parametrize("dims", [3, 8])
def test_vectors_link_by_cosine(spark, dims):
    one = [1.0] + [0.0] * (dims - 1)
    rows = [(4, one), (2, [2.0, 0.1] + one[2:]), (7, [-1.0] + one[1:]), (8, None), (9, [0.0] * dims), (10, [None] * dims)]
    rows += [(11, [float("nan")] * dims), (12, [float("inf")] * dims), (13, [1e300] + one[1:]), (14, one[:2])]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert links == {i: (2, 2) if i in (2, 4, 13) else (0, i) for i, _ in rows}


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    # Small blocks, so that the passes and the large group span several.
    monkeypatch.setattr(vectors, "PASS_ROWS", 256)
    monkeypatch.setattr(vectors, "BLOCK_BYTES", 64 * 8 * 40)
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((3000, 64))
    near = rows[:600] + 0.3 * rng.standard_normal((600, 64))
    close = rows[700] + 0.15 * rng.standard_normal((150, 64))
    rows = rng.permutation(np.concatenate([rows, near, close, np.repeat(rows[:1], 300, axis=0)]))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in linked_vectors(frame, neighbours=32).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[i] == n for i, n in enumerate(links.tolist())]) > 0.998
    assert passes_for(10**6, 0.95, 512) > passes_for(10**4, 0.95, 512) > passes_for(500, 0.95, 512)


@pytest.mark.parametrize("size, edits", [(3, 0), (7, 0), (8, 1), (10, 2), (15, 3), (25, 5), (56, 11)])
@pytest.mark.parametrize("even", [False, True], ids=["random", "evenly spread"])
def test_edited_benchmark_items_are_found(size, edits, even):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(20_000)]
    texts, docs = [rng.choices(words, k=size) for _ in range(200)], []
    for text in texts:
        places = [(2 * k + 1) * size // (2 * edits) for k in range(edits)] if even else rng.sample(range(size), edits)
        edited = [[f"changed{k}"] if k in places else [word] for k, word in enumerate(text)]
        if not even:
            edited = [rng.choice([w, w, [], [*w, text[k]]]) if k in places else w for k, w in enumerate(edited)]
        around = rng.choices(words, k=200)
        docs.append([w.encode() for w in [*around[:100], *(w for part in edited for w in part), *around[100:]]])
    items = benchmark_leaks.Items(list(range(200)), [" ".join(text).encode() for text in texts])
    found = {(doc, item) for doc, item, _, _ in benchmark_leaks.find_in(items, docs, 0.8)}
    assert sum((k, k) in found for k in range(200)) >= 180

"""Packing: every id in exactly one place, and hardly any padding."""

from __future__ import annotations

import random
import zlib
from array import array

import numpy as np
from tokenizers import Tokenizer

from cadastre.llm.packing import END_ID, Packer, Piece, pack_sequences
from cadastre.llm.token_store import default_tokenizer

ROWS = [
    (1, "The quick brown fox. " * 40),
    (2, None),
    (3, ""),
    (4, "long " * 9000),
    (5, "é ß 漢字\x00 a b"),
    (5, "again"),
    (None, "without an id"),
    *[(i, f"Document {i}. " * (i % 60)) for i in range(10, 300)],
]


def test_pieces_restore_every_document(spark, documents):
    packed = pack_sequences(documents(ROWS).repartition(3)).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = sorted(
        array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]).tobytes() for _, text in ROWS
    )
    found = {}
    for row in packed:
        assert len(row.ids) // 4 == sum(p.length for p in row.pieces)
        at = 0
        for p in row.pieces:
            assert p.offset == at
            at += p.length
            # Rows may share an id, so a document is told by its length too.
            found.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, row.ids[4 * p.offset : 4 * at]))
    whole = []
    for (_, n), parts in found.items():
        ids = b"".join(part for _, part in sorted(parts))
        assert len(ids) == 4 * n
        whole.append(ids)
    assert sorted(whole) == expected
    assert len({row.sequence_id for row in packed}) == len(packed)


def test_sequences_are_full_or_a_power_of_two(spark, documents):
    lengths = [len(row.ids) // 4 for row in pack_sequences(documents(ROWS).coalesce(1), length=512).collect()]
    assert all(n.bit_count() == 1 and n <= 512 for n in lengths)
    assert sum(n < 512 for n in lengths) <= 9


def test_each_document_goes_where_the_squares_stay_smallest():
    rng, packer = random.Random(3), Packer(16)
    for number in range(400):
        size = rng.randint(1, 15)
        before = packer.levels.copy()

        def squares(level):
            after = before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 16
            return int((after.astype(np.int64) ** 2).sum())

        possible = [0, *[level for level in range(1, 17 - size) if before[level]]]
        packer.add(Piece(number, 0, size, np.zeros(size, np.uint32)))
        assert int((packer.levels**2).sum()) == min(map(squares, possible))
    assert packer.levels.tolist() == [len(packer.open.get(level, [])) for level in range(17)]


def test_most_documents_stay_whole():
    rng, packer = random.Random(4), Packer(4096)
    sizes = [min(4000, int(rng.lognormvariate(6.3, 1))) + 1 for _ in range(3000)]
    for number, size in enumerate(sizes):
        packer.add(Piece(number, 0, size, np.zeros(size, np.uint32)))
    packer.close()
    pieces = [p for sequence in packer.finished for p in sequence]
    assert sum(len(p.ids) for p in pieces) == sum(sizes)
    assert len(pieces) < 1.1 * len(sizes)


def test_no_documents(spark, documents):
    assert pack_sequences(documents([])).collect() == []


def test_checksum_of_a_piece(spark, tmp_path):
    from cadastre.llm.packing import packed_documents

    spark.createDataFrame([(7, "one two")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = packed_documents(spark, str(tmp_path)).orderBy("start").collect()
    ids = [*Tokenizer.from_file(default_tokenizer()).encode("one two", add_special_tokens=False).ids, END_ID]
    assert [r.ids_crc32 for r in rows] == [
        zlib.crc32(array("I", ids[r.start : r.start + r.length]).tobytes()) for r in rows
    ]

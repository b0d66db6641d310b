"""Byte-pair encoding of documents, and decoding back to text.

Frequent words of the corpus are compiled once into a transducer with their ids
(`lexicon`), which every worker maps into memory. Words outside it are merged
exactly by the tokenizer's own merge table, each distinct one once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm import chunks as C
from cadastre.llm.lexicon import Lexicon, build
from cadastre.llm.pieces import PieceIds, byte_names, encode_pieces, gather, parts

LEXICON_WORDS = 1 << 16
#: Pieces outside the lexicon that a worker remembers. Encoding and decoding run side by
#: side, in two workers for each core, so each must stay small.
REMEMBERED = 500_000
#: Steps between a word count and its double.
LEVELS_PER_DOUBLING = 8
#: Unicode white space. A word keeps the white space before it.
SPACE = "\t-\r \x85\xa0  -     　"
_WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
COUNTED_AT_ONCE = 400_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def frequent_words(docs: DataFrame, n: int) -> list[str]:
    """At most `n` of the most frequent words with the space before them, by their counts over all documents.

    Words whose counts differ by less than a tenth are taken or left together, so
    the driver sees a short table of levels and then only the words that it keeps.

    A word that a batch of documents holds only once isn't counted there: the
    lexicon decides how fast a word is encoded, never into what.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            often = {w: c for w, c in counts.items() if c > 1}
            return pa.RecordBatch.from_arrays(
                [pa.array(list(often), pa.string()), pa.array(often.values(), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                counts.update(text.as_py().split())
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
                    counts.clear()
        yield flush()

    counted = docs.where("text is not null").select("text").mapInArrow(count, "word string, n long")
    level = F.floor(F.log2(F.sum("n")) * LEVELS_PER_DOUBLING).alias("level")
    words = C.stage(counted.groupBy("word").agg(level), "word-counts")
    held, lowest = 0, None
    for row in words.groupBy("level").count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > n:
            break
        lowest = row.level
    return [f" {row.word}" for row in words.where(F.col("level") >= F.lit(lowest)).select("word").collect()]


#: How byte-level tokenizers without a pattern of their own split a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_table(definition: str):
    """The merges of a plain byte-level tokenizer by rank, or None if its definition asks for more."""
    import tiktoken

    steps = json.loads(definition)
    model, split = steps["model"], steps["pre_tokenizer"] or {}
    vocabulary = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    plain = (
        steps["normalizer"] is None
        and split.get("type") == "ByteLevel"
        and split["use_regex"]
        and not split["add_prefix_space"]
        and sorted(vocabulary[name] for name in byte_names()) == list(range(256))
        and all(vocabulary[a + b] == 256 + rank for rank, (a, b) in enumerate(merges))
    )
    if not plain:
        return None
    ranks = {token: i for i, token in enumerate(token_bytes(definition)[: 256 + len(merges)])}
    return tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def _word_ids(definition: str, lexicon: bytes) -> PieceIds:
    words, merges = Lexicon(lexicon), merge_table(definition)
    special = re.compile("|".join(re.escape(t["content"]) for t in json.loads(definition)["added_tokens"]) or "(?!)")

    def merge(unseen: list[str]) -> list[bytes]:
        if merges is None or special.search("\n".join(unseen)):
            return encode_pieces(definition, unseen)
        return [array("I", merges.encode_ordinary(w)).tobytes() for w in unseen]

    def encode(new: list[str]) -> list[bytes]:
        places = words.find([w.encode() for w in new]).tolist()
        merged = iter(merge([w for w, at in zip(new, places) if at < 0]))
        return [words.ids_of(at) if at >= 0 else next(merged) for at in places]

    return PieceIds(encode, REMEMBERED)


def encode_documents(
    docs: DataFrame, tokenizer: str | None = None, lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Encode every text: `doc_id`, `n_tokens` and `ids` (little-endian 32-bit numbers).

    The ids are those of the tokenizer file for the whole text, without special
    tokens added; the file's own special tokens are recognised inside texts. A null
    text is empty. Ids of documents, null or repeated, pass through; other columns
    are ignored.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    words = frequent_words(docs, lexicon_words)
    lexicon = build([w.encode() for w in words], encode_pieces(definition, words))
    shared = docs.sparkSession.sparkContext.broadcast((definition, lexicon))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(*shared.value)
        for batch in batches:
            for at, texts in parts(batch.column(1)):
                ids, lengths = known.texts(_WORD.findall(t) for t in texts)
                split = np.split(ids.astype("<u4"), np.cumsum(lengths)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at], pa.array(lengths), pa.array([x.tobytes() for x in split], pa.binary())],
                    names=["doc_id", "n_tokens", "ids"],
                )

    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes that each id stands for."""
    model = json.loads(definition)
    byte_of = {name: b for b, name in enumerate(byte_names())}
    vocabulary = model["model"]["vocab"]
    out = [b""] * (max([*vocabulary.values(), *(t["id"] for t in model["added_tokens"])]) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    for token in model["added_tokens"]:
        out[token["id"]] = token["content"].encode()
    return out


def spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words in one array, and where each ends, for `gather`."""
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])


def spell(words: tuple[np.ndarray, np.ndarray], ids: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """The words of these ids joined, cut after so many ids each."""
    spelled, lengths = gather(*words, ids)
    ends = np.cumsum([0, *lengths])[np.concatenate([[0], cuts])].tolist()
    whole = spelled.tobytes()
    return [whole[a:b] for a, b in zip(ends[:-1], ends[1:])]


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Turn `ids`, as `encode_documents` returns them, back into `text`.

    Adds `ids_text`, the decimal ids joined by commas. Null ids are an empty text;
    bytes that aren't UTF-8 become U+FFFD.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(shared.value)
        texts, decimals = spelling(tokens), spelling([b"%d," % i for i in range(len(tokens))])
        for batch in batches:
            for at, packed in parts(batch.column(2).fill_null(b"")):
                ids = np.frombuffer(b"".join(packed), "<u4")
                cuts = np.cumsum([len(x) // 4 for x in packed])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[at],
                        batch.column(1)[at],
                        pa.array([x[:-1].decode() for x in spell(decimals, ids, cuts)], pa.string()),
                        pa.array([x.decode("utf-8", "replace") for x in spell(texts, ids, cuts)], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids_text", "text"],
                )

    schema = "doc_id long, n_tokens long, ids_text string, text string"
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, schema)


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    decoded = decode_documents(encode_documents(C.read_documents(spark, tables_dir)))
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.col("ids_text").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )

"""Token ids of texts, one piece of text at a time.

A tokenizer never merges across white space, so a text splits into pieces that
encode alone as they do in place. Each distinct piece is encoded once per Python
worker and then looked up.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces that a worker remembers before it starts afresh; this only bounds memory.
REMEMBERED = 1_500_000


@lru_cache(maxsize=2)
def tokenizer_from(definition: str):
    """The tokenizer of a JSON definition, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_pieces(definition: str, pieces: list[str]) -> list[bytes]:
    """The ids of every piece, packed as 32-bit numbers."""
    found = tokenizer_from(definition).encode_batch_fast(pieces, add_special_tokens=False)
    return [array("I", x.ids).tobytes() for x in found]


def gather(values: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of `values` with these numbers, one after another, and their lengths.

    Run `i` lies between `ends[i]` and `ends[i + 1]`.
    """
    first, length = ends[numbers], ends[numbers + 1] - ends[numbers]
    before = np.cumsum(length) - length
    return values[np.repeat(first - before, length) + np.arange(int(length.sum()))], length


class LowerCaseWords:
    """Ids of single words by a tokenizer that lowers case and splits letters from marks.

    A word of Latin letters, perhaps with a full stop or comma behind it, goes straight
    to the tokenizer's merges: its other steps would only lower its case. All other
    words, and all words of tokenizers with other steps, take every step.
    """

    _plain = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,]?)").fullmatch
    _remembered = 500_000

    def __init__(self, definition: str):
        self.definition = definition
        self.merge = tokenizer_from(definition).model.tokenize
        self.stems: dict[str, bytes] = {}
        self.marks = {"": b""} | dict(zip(".,", encode_pieces(definition, [".", ","])))
        self.byte_names = dict(enumerate(byte_names()))
        steps = json.loads(definition)
        clean = (steps["normalizer"] or {}).get("normalizers", [])
        split = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
        pattern = split[0].get("pattern", {}).get("Regex", "") if split else ""
        self.direct = (
            [x["type"] for x in clean] == ["NFC", "Replace", "Lowercase"]
            and clean[1]["pattern"] == {"Regex": r"\s+"}
            and [x["type"] for x in split] == ["Split", "ByteLevel"]
            and not split[1]["add_prefix_space"]
            and pattern.endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
            and all(re.search(r"[^\w.,]", t["content"]) for t in steps["added_tokens"])
        )

    def __call__(self, words: list[str]) -> list[bytes]:
        if not self.direct:
            return encode_pieces(self.definition, words)
        if len(self.stems) > self._remembered:
            self.stems.clear()
        out, others = [], []
        for word in words:
            plain = self._plain(word)
            if plain is None:
                others.append(word)
                out.append(None)
                continue
            stem, mark = plain.groups()
            stem = stem.lower()
            ids = self.stems.get(stem)
            if ids is None:
                named = stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.byte_names)
                ids = self.stems[stem] = array("I", [t.id for t in self.merge(named)]).tobytes()
            out.append(ids + self.marks[mark])
        rest = iter(encode_pieces(self.definition, others))
        return [next(rest) if ids is None else ids for ids in out]


def byte_names() -> list[str]:
    """The character by which byte-level vocabularies write each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class PieceIds(dict):
    """Numbers the pieces it is asked for; `encode` turns new ones into packed ids.

    It starts afresh after `remembered` pieces, at about 170 bytes each.
    """

    def __init__(self, encode: Callable[[list], list[bytes]], remembered: int = REMEMBERED):
        super().__init__()
        self.encode, self.remembered = encode, remembered
        self.new: list = []
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def __missing__(self, piece) -> int:
        self.new.append(piece)
        self[piece] = number = len(self)
        return number

    def texts(self, split: Iterable[list]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given as lists of pieces, and the number of ids in each text."""
        if len(self) > self.remembered:
            self.clear()
            self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        get = self.__getitem__
        parts = [np.fromiter(map(get, pieces), np.int64, len(pieces)) for pieces in split]
        if self.new:
            found = self.encode(self.new)
            lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.new = []
        numbers = np.concatenate([*parts, np.zeros(0, np.int64)])
        ids, length = gather(self.ids, self.ends, numbers)
        total = np.concatenate([[0], np.cumsum(length)])
        cuts = total[np.cumsum([0, *map(len, parts)])]
        return ids, np.diff(cuts)


@lru_cache(maxsize=1)
def word_ids(definition: str) -> PieceIds:
    """Ids of the words seen so far, as UTF-8 bytes, kept from task to task."""
    encode = LowerCaseWords(definition)
    return PieceIds(lambda new: encode([w.decode() for w in new]))


def parts(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[slice, list]]:
    """The values of a column of texts or bytes, about `size` bytes at a time, and their places."""
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        stop = min(int(np.searchsorted(ends, before + size)) + 1, len(column))
        yield slice(first, stop), column[first:stop].to_pylist()
        first = stop


def groups(texts: list, size: int = 1 << 20) -> Iterable[tuple[int, int]]:
    """Ranges of texts of about `size` characters or bytes."""
    first, total = 0, 0
    for i, text in enumerate(texts, 1):
        total += len(text)
        if total >= size:
            yield first, i
            first, total = i, 0
    if first < len(texts):
        yield first, len(texts)

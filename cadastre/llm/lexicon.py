"""Frequent words and their token ids in a minimal acyclic transducer.

Words are added in byte order, and states with equal continuations are merged as
soon as they are complete, so common endings are stored once. Each transition
carries the number of words that branch off before it; the sum along a word's path
is its place in the id table. The arrays can be memory-mapped and are read for many
words at a time.
"""

from __future__ import annotations

import tempfile

import numpy as np

_MAGIC = 4


def build(words: list[bytes], ids: list[bytes]) -> bytes:
    """Compile distinct non-empty words with their ids, packed as 32-bit numbers."""
    order = sorted(range(len(words)), key=words.__getitem__)
    # A state is [is_word, {byte: state number}]; states are final once registered.
    finished: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    register: dict[tuple, int] = {}
    path: list[list] = [[False, []]]
    previous = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            is_word, arcs = path.pop()
            state = (is_word, tuple(arcs))
            number = register.get(state)
            if number is None:
                number = register[state] = len(finished)
                finished.append(state)
            path[-1][1][-1] = (path[-1][1][-1][0], number)

    for i in order:
        word = words[i]
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        previous = word
    close(0)
    finished.append((path[0][0], tuple(path[0][1])))
    below = [0] * len(finished)
    arcs = []
    for number, (is_word, out) in enumerate(finished):
        before = int(is_word)
        for byte, target in out:
            arcs.append((number << 8 | byte, target, before))
            before += below[target]
        below[number] = before
    table = np.array(arcs, np.int64).reshape(-1, 3)
    lengths = np.array([len(ids[i]) // 4 for i in order], np.int64)
    flat = np.frombuffer(b"".join(ids[i] for i in order), np.uint32).astype(np.int64)
    parts = [table.T.reshape(-1), np.array([x[0] for x in finished], np.int64), np.cumsum([0, *lengths]), flat]
    head = np.array([len(table), len(finished), len(order), len(flat)], np.int64)
    return np.concatenate([head, *parts]).astype("<i8").tobytes()


class Lexicon:
    """A compiled lexicon, mapped into memory from a file that vanishes on close."""

    def __init__(self, data: bytes):
        with tempfile.NamedTemporaryFile() as file:
            file.write(data)
            file.flush()
            values = np.memmap(file.name, "<i8", "r")
        arcs, states, words, ids = values[:_MAGIC].tolist()
        cuts = np.cumsum([_MAGIC, arcs, arcs, arcs, states, words + 1, ids])
        self.keys, self.targets, self.before, self.is_word, self.ends, self.ids = (
            values[a:b] for a, b in zip(cuts[:-1], cuts[1:])
        )

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the id table, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state = np.full(len(words), len(self.is_word) - 1, np.int64)
        place = np.zeros(len(words), np.int64)
        alive, depth = np.arange(len(words)) if len(self.keys) else np.zeros(0, np.int64), 0
        if not len(alive):
            return np.full(len(words), -1)
        while len(alive := alive[lengths[alive] > depth]):
            key = state[alive] << 8 | text[starts[alive] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[arc] == key
            state[alive] = np.where(there, self.targets[arc], -1)
            place[alive] += self.before[arc]
            alive, depth = alive[there], depth + 1
        return np.where((state >= 0) & (self.is_word[state] > 0), place, -1)

    def ids_of(self, place: int) -> bytes:
        return self.ids[self.ends[place] : self.ends[place + 1]].astype(np.uint32).tobytes()

"""A lexicon of words as a minimal acyclic transducer.

Words that end alike share states, so the automaton stays small. Every arc
carries how many words sort before the ones it leads to; the sum along a
path is the number of the word, and that number points to its output ids.
The lexicon is one file of 32-bit integers which every Python worker of an
executor maps into memory, so they share one copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np


def _automaton(words: Iterable[bytes]) -> tuple[list[tuple[bool, tuple]], int]:
    """States ``(final, ((byte, target), ...))`` of sorted ``words``, and the start."""
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    path: list[list] = [[False, []]]  # open states of the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1].append((last[len(path) - 1], known[state]))

    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(common)
        path.extend([False, []] for _ in range(len(word) - common))
        path[-1][0] = True
        last = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    return states, len(states) - 1


def write(path: str, outputs: Mapping[bytes, Sequence[int]]) -> None:
    """Compile ``outputs`` (word to ids) into the file ``path``."""
    words = sorted(outputs)
    states, start = _automaton(words)
    below = np.zeros(len(states), np.int32)  # words that can be read from a state on
    keys, targets, before = [], [], []
    for number, (final, arcs) in enumerate(states):  # targets come before their sources
        count = int(final)
        for byte, target in arcs:
            keys.append(number << 8 | byte)
            targets.append(target)
            before.append(count)
            count += below[target]
        below[number] = count
    ends = np.cumsum([len(outputs[w]) for w in words], dtype=np.int64)
    parts = [keys, targets, before, [final for final, _ in states], [0, *ends], [i for w in words for i in outputs[w]]]
    with open(path, "wb") as out:
        np.array([start, *map(len, parts)], np.int32).tofile(out)
        for part in parts:
            np.asarray(part, np.int32).tofile(out)


class Lexicon:
    """Reads a file of :func:`write` in place."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, np.int32, "r"))
        self.start = int(data[0])
        edges = 7 + np.cumsum([0, *data[1:7]])
        self.keys, self.targets, self.before, self.final, self.ends, self.ids = (
            data[a:b] for a, b in zip(edges[:-1], edges[1:]))

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """The number of each word, -1 if the lexicon lacks it."""
        number = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not len(words):
            return number
        letters = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        size = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(size) - size
        who, state, count = np.arange(len(words)), np.full(len(words), self.start), np.zeros(len(words), np.int64)
        at = 0
        while len(who):
            done = size[who] == at
            ended = done & (self.final[state] == 1)
            number[who[ended]] = count[ended]
            who, state, count = who[~done], state[~done], count[~done]
            key = state << 8 | letters[begin[who] + at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            who, arc = who[hit], arc[hit]
            state, count = self.targets[arc].astype(np.int64), count[hit] + self.before[arc]
            at += 1
        return number

    def output(self, number: int) -> np.ndarray:
        return self.ids[self.ends[number]:self.ends[number + 1]]

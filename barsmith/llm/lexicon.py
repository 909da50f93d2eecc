"""A word list as a minimal acyclic transducer in one memory-mapped array."""

from __future__ import annotations

import numpy as np

MAX_BYTES = 48


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """One array of whole numbers that maps each word to its token ids.

    Words share their prefixes and, because equal states are merged, their
    suffixes too.  The outputs along a word's arcs add up to its number, which
    leads to its ids.  The array holds the lengths of its sections, then arc keys
    (state * 256 + byte, ascending), targets, outputs, final states, id offsets and
    ids; state numbers end with the start state.
    """
    states: dict[tuple, int] = {}
    below: list[int] = []
    path: list[list] = [[False, []]]  # whether a word ends here, and (byte, target) arcs

    def close(depth: int) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            key = (final, *arcs)
            if key not in states:
                states[key] = len(states)
                below.append(final + sum(below[target] for _, target in arcs))
            if path:
                arcs = path[-1][1]
                arcs[-1] = (arcs[-1][0], states[key])

    last, words = b"", sorted(entries)
    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(same + 1)
        for byte in word[same:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)

    arcs = []
    for (final, *out), state in states.items():
        skipped = int(final)
        for byte, target in out:
            arcs.append((state * 256 + byte, target, skipped))
            skipped += below[target]
    arcs.sort()
    ids = [entries[x] for x in words]
    sections = [
        *np.array(arcs, np.int64).reshape(-1, 3).T,
        np.array([key[0] for key in states], np.int64),
        np.cumsum([0, *map(len, ids)], dtype=np.int64),
        np.array([x for own in ids for x in own], np.int64),
    ]
    return np.concatenate([np.array([len(x) for x in sections]), *sections])


class Lexicon:
    """Looks up many words at once in a compiled lexicon."""

    def __init__(self, array: np.ndarray) -> None:
        ends = 6 + np.cumsum(array[:6])
        self.keys, self.targets, self.outputs, self.final, self.offsets, self.ids = np.split(array[6:], ends[:-1] - 6)

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        """The ids of each word, or None if the lexicon lacks it."""
        if not len(self.keys) or not words:
            return [None] * len(words)
        length = np.array([len(x) for x in words])
        some = np.flatnonzero((length > 0) & (length <= MAX_BYTES))
        letters = np.frombuffer(b"".join(words[i].ljust(MAX_BYTES, b"\0") for i in some), np.uint8).reshape(-1, MAX_BYTES)
        state, number = np.full(len(some), len(self.final) - 1), np.zeros(len(some), np.int64)
        alive = np.arange(len(some))
        for i in range(int(length[some].max(initial=0))):
            alive = alive[length[some[alive]] > i]
            key = state[alive] * 256 + letters[alive, i]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            state[alive[~hit]] = -1
            alive, arc = alive[hit], arc[hit]
            state[alive] = self.targets[arc]
            number[alive] += self.outputs[arc]
        out: list[list[int] | None] = [None] * len(words)
        known = np.flatnonzero((state >= 0) & (self.final[state] == 1))
        for i in known.tolist():
            n = number[i]
            out[some[i]] = self.ids[self.offsets[n] : self.offsets[n + 1]].tolist()
        return out

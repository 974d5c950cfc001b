"""Five-word shingles of whole texts as numbers, computed for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
# One odd factor per place of a word in a shingle.
PLACES = np.array([0xD1342543DE82EF95, 0xAF251AF3B0F025B5, 0xB564EF22EC7AECE5, 0xF1357AEA2E62A9C5,
                   0x8CB92BA72F3D8DD7], np.uint64)
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers whose every bit depends on every bit of the given ones; different inputs stay different."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def powers(factor: np.uint64, length: int) -> np.ndarray:
    out = np.full(length, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Shingler:
    """Turns texts into sets of shingle numbers. Equal shingles get equal numbers in every process."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def word_numbers(self, joined: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The start and the number of every word in lower-cased text."""
        letters = np.frombuffer(b" " + joined + b" ", np.uint8)
        if len(self.up) < len(letters) + 1:
            self.up = powers(BASE, 2 * len(letters))
            self.down = powers(np.uint64(pow(int(BASE), -1, 1 << 64)), 2 * len(letters))
        edges = np.flatnonzero(np.diff(WHITE_SPACE[letters])) + 1
        starts, ends = edges[::2], edges[1::2]
        # A word's number is its polynomial in BASE, taken from running sums.
        sums = np.append(np.uint64(0), np.cumsum((letters + np.uint64(1)) * self.up[:len(letters)], dtype=np.uint64))
        return starts - 1, mixed((sums[ends] - sums[starts]) * self.down[starts])

    def __call__(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Per text its distinct shingles, sorted; texts under five words have all their words as one shingle."""
        texts = [text or b"" for text in texts]
        starts, words = self.word_numbers(b"\n".join(texts).lower())
        ends = np.cumsum([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, np.append(0, ends))
        n = max(0, len(words) - SHINGLE_WORDS + 1)
        every = np.zeros(n, np.uint64)
        for place, factor in enumerate(PLACES):
            every += words[place:place + n] * factor
        every = mixed(every)
        sets = []
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= SHINGLE_WORDS:
                sets.append(np.unique(every[first:last - SHINGLE_WORDS + 1]))
            elif last > first:
                whole = (words[first:last] * PLACES[:last - first]).sum(dtype=np.uint64)
                sets.append(mixed(np.array([whole + np.uint64(last - first)], np.uint64)))
            else:
                sets.append(np.zeros(0, np.uint64))
        return sets

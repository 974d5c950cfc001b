"""A range coder for token ids that mixes predictions from the one or two ids before.

A block of ids is cut into equally long lanes that are coded side by side, one
id of every lane at a time, so each step works on whole arrays. All lanes of a
block share three predictors: the id that last followed the same two ids, the
id that last followed the same single id, and the frequencies of all ids so
far. How far the first two are trusted follows from how often they were right
at the same confidence. Every block starts afresh and carries a checksum, so
any block can be read on its own.

Layout of a block, little-endian: the mark ``IDRC``, then as 32-bit numbers the
count of ids, the count of lanes, the CRC-32 of the ids as 32-bit numbers and
each lane's count of code words, then the code words lane by lane.
"""

from __future__ import annotations

import zlib

import numpy as np

MARK = b"IDRC"
VOCABULARY = 1 << 16
LANES = 4096
STEPS_AT_LEAST = 64
PAIR_CONTEXTS = 1 << 18
CONFIDENCES = 8
CHOICE_TOTAL = 1 << 12

U = np.uint64
HALF, LOW_HALF = U(32), U(0xFFFFFFFF)


class Model:
    """What is known about the next id of every lane, learned from the ids coded so far."""

    def __init__(self, lanes: int):
        self.counts = np.ones(VOCABULARY, np.int64)
        self.sums = np.arange(VOCABULARY + 1, dtype=np.int64)
        self.seen = self.fresh = 0
        # Per context the predicted id, times ``CONFIDENCES``, plus the confidence in it.
        self.guess = [np.zeros(VOCABULARY, np.int32), np.zeros(PAIR_CONTEXTS, np.int32)]
        # Per confidence how often the guess was right, and tried.
        self.right = np.ones((2, CONFIDENCES))
        self.tried = np.full((2, CONFIDENCES), 4.0)
        self.before = np.zeros((2, lanes), np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The guesses after one and after two ids, and their shares of ``CHOICE_TOTAL``."""
        last, older = self.before
        self.context = last, (last * 40503 + older * 2654435 >> 3) & (PAIR_CONTEXTS - 1)
        self.state = [guess[context] for guess, context in zip(self.guess, self.context)]
        one, two = (state // CONFIDENCES for state in self.state)
        levels = self.state[0] % CONFIDENCES, self.state[1] % CONFIDENCES
        self.levels = levels[1] * CONFIDENCES + levels[0]
        # The shares depend on the two confidences alone.
        odds = self.right / self.tried
        by_two = np.repeat(1 + (odds[1] * (CHOICE_TOTAL - 64)).astype(np.int64), CONFIDENCES)
        by_one = 1 + ((CHOICE_TOTAL - 32 - by_two) * np.tile(odds[0], CONFIDENCES)).astype(np.int64)
        return one, two, by_one[self.levels], by_two[self.levels]

    def learn(self, ids: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        hits = one == ids, two == ids
        cases = np.bincount(4 * self.levels + 2 * hits[1] + hits[0], minlength=4 * CONFIDENCES ** 2)
        cases = cases.reshape(CONFIDENCES, CONFIDENCES, 2, 2)
        self.right[1] += cases[:, :, 1].sum((1, 2))
        self.tried[1] += cases.sum((1, 2, 3))
        # A guess after one id only counts where the one after two ids failed.
        self.right[0] += cases[:, :, 0, 1].sum(0)
        self.tried[0] += cases[:, :, 0].sum((0, 2))
        fresh = (ids * CONFIDENCES).astype(np.int32)
        for guess, context, state, hit in zip(self.guess, self.context, self.state, hits):
            level = state % CONFIDENCES
            missed = np.where(level < 2, fresh, state - level + (level >> 1))
            guess[context] = np.where(hit, state + (level < CONFIDENCES - 1), missed)
        self.before = np.array([ids, self.before[0]])
        np.add.at(self.counts, ids, 32)
        self.fresh += len(ids)
        if 8 * self.fresh >= self.seen:
            self.seen, self.fresh = self.seen + self.fresh, 0
            np.cumsum(self.counts, out=self.sums[1:])


class Ranges:
    """The interval of every lane, of 64 bits, renewed by 32 bits whenever it gets small."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)

    def shrink(self, at: np.ndarray, start: np.ndarray, size: np.ndarray, total) -> tuple[np.ndarray, np.ndarray]:
        """Narrow the intervals of the lanes ``at``; returns the lanes to renew and their finished words."""
        part = self.range[at] // U(total)
        low = self.low[at] + part * start.astype(np.uint64)
        width = part * size.astype(np.uint64)
        small = width <= LOW_HALF
        lanes, low_s, width_s = at[small], low[small], width[small]
        # An interval across a word's border is cut at the border.
        crosses = (low_s >> HALF) != ((low_s + width_s - U(1)) >> HALF)
        width_s = np.where(crosses, (LOW_HALF + U(1)) - (low_s & LOW_HALF), width_s)
        self.low[at], self.range[at] = low, width
        self.low[lanes], self.range[lanes] = low_s << HALF, width_s << HALF
        return lanes, (low_s >> HALF).astype(np.uint32)


def lanes_of(n: int) -> tuple[int, int]:
    """How many lanes ``n`` ids are coded in, and how many ids a lane has; the last lanes may have one less."""
    lanes = max(1, min(LANES, n // STEPS_AT_LEAST))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """The ids, each below ``VOCABULARY``, as one block."""
    lanes, steps = lanes_of(len(ids))
    grid = np.zeros(lanes * steps, np.int64)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, ranges, every = Model(lanes), Ranges(lanes), np.arange(lanes)
    at, words = [], []

    def shrink(*args) -> None:
        for out, new in zip((at, words), ranges.shrink(*args)):
            out.append(new)

    for now in grid:
        one, two, by_one, by_two = model.predict()
        is_two = now == two
        is_one = (now == one) & ~is_two
        rest = by_one + by_two
        start = np.where(is_two, 0, np.where(is_one, by_two, rest))
        shrink(every, start, np.where(is_two, by_two, np.where(is_one, by_one, CHOICE_TOTAL - rest)), CHOICE_TOTAL)
        missed = np.flatnonzero(~(is_one | is_two))
        if len(missed):
            low = model.sums[now[missed]]
            shrink(missed, low, model.sums[now[missed] + 1] - low, model.sums[-1])
        model.learn(now, one, two)
    at += [every, every]
    words += [(ranges.low >> HALF).astype(np.uint32), (ranges.low & LOW_HALF).astype(np.uint32)]
    lane = np.concatenate(at)
    head = [len(ids), lanes, zlib.crc32(ids.astype("<u4").tobytes()), *np.bincount(lane, minlength=lanes)]
    code = np.concatenate(words)[np.argsort(lane, kind="stable")]
    return MARK + np.array(head, "<u4").tobytes() + code.astype("<u4").tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if it is damaged."""
    if block[:4] != MARK or len(block) < 16:
        raise ValueError("not a block of token ids")
    numbers = np.frombuffer(block, "<u4", (len(block) - 4) // 4, 4)
    n, lanes, checksum = numbers[:3].tolist()
    if lanes != lanes_of(n)[0] or len(numbers) != 3 + lanes + numbers[3:3 + lanes].sum():
        raise ValueError("damaged block of token ids")
    steps = lanes_of(n)[1]
    code = np.append(numbers[3 + lanes:], np.zeros(2, np.uint32)).astype(np.uint64)
    next_word = np.append(0, np.cumsum(numbers[3:2 + lanes], dtype=np.int64))
    value = code[next_word] << HALF | code[next_word + 1]
    next_word += 2
    model, ranges, every = Model(lanes), Ranges(lanes), np.arange(lanes)
    grid = np.zeros((steps, lanes), np.int64)

    def found(at: np.ndarray, total) -> np.ndarray:
        inside = (value[at] - ranges.low[at]) // (ranges.range[at] // U(total))
        return np.minimum(inside, U(total - 1)).astype(np.int64)

    def shrink(*args) -> None:
        renewed, _ = ranges.shrink(*args)
        value[renewed] = value[renewed] << HALF | code[np.minimum(next_word[renewed], len(code) - 1)]
        next_word[renewed] += 1

    for now in grid:
        one, two, by_one, by_two = model.predict()
        rest = by_one + by_two
        inside = found(every, CHOICE_TOTAL)
        is_two, is_rest = inside < by_two, inside >= rest
        now[:] = np.where(is_two, two, one)
        start = np.where(is_two, 0, np.where(is_rest, rest, by_two))
        shrink(every, start, np.where(is_two, by_two, np.where(is_rest, CHOICE_TOTAL - rest, by_one)), CHOICE_TOTAL)
        missed = np.flatnonzero(is_rest)
        if len(missed):
            now[missed] = np.searchsorted(model.sums, found(missed, model.sums[-1]), "right") - 1
            low = model.sums[now[missed]]
            shrink(missed, low, model.sums[now[missed] + 1] - low, model.sums[-1])
        model.learn(now, one, two)
    ids = grid.T.reshape(-1)[:n].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("damaged block of token ids: wrong checksum")
    return ids

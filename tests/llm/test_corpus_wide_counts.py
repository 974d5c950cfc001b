"""Operators whose result for one text depends on all texts, compared with plain versions over a few texts."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from larder.llm import repeated_passages, target_sampling, token_links

# Made-up words with unusual white space, capitals, marks and special tokens.
ODD_PARTS = [" ", "  ", "\n", " \n", "\t", " ", " ", "a", "The", " the", "ING", "12", "'s", ".", ",", "é", "中文",
             "▁", "<s>", "<|endoftext|>", "\x1c", "́", "😀", "____"]


def odd_texts(n: int, seed: int) -> list[tuple]:
    """Short made-up texts, a null, an empty and a repeated one, and a repeated id."""
    rng = random.Random(seed)
    rows = [(i, "".join(rng.choice(ODD_PARTS) for _ in range(rng.randint(0, 60)))) for i in range(n)]
    return [*rows, (n, None), (n + 1, ""), (n + 2, rows[0][1]), (0, rows[1][1])]


def table(spark, rows: list[tuple]):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "doc_id AS features", "doc_id AS `rank`", "doc_id AS block", "doc_id AS n", "text AS kept")


# ---------------------------------------------------------------- draws that resemble a target

def plain_draw(docs, target, buckets, longest, least_words, percent, seed):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        its = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(one.encode()) % buckets for one in its]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    s = Counter(b for _, _, its in found for b in its)
    t = Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    rows = []
    for doc_id, n_words, its in found:
        weight = sum(gain[b] for b in its)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, n_words, len(its), weight, score, None])
    able = sorted((row for row in rows if row[1] >= least_words), key=lambda row: (-row[4], row[0]))
    for at, row in enumerate(able[:len(able) * percent // 100]):
        row[5] = at + 1
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("longest, part_chars", [(1, 1 << 20), (3, 40)])
def test_draw_equals_plain_version(spark, monkeypatch, longest, part_chars):
    monkeypatch.setattr(target_sampling, "PART_CHARS", part_chars)
    docs, target = odd_texts(300, 1), [text for _, text in odd_texts(20, 2)]
    split = target_sampling.Features(500, longest)
    for _, text in docs[:50]:  # parts of a text lose no run of words
        n_words, packed = split((text or "").encode())
        want = next(iter(plain_draw([(0, text)], [], 500, longest, 5, 20, 7)))
        assert (n_words, len(packed) // 2) == want[1:3]
    drawn = target_sampling.resample(
        table(spark, docs), table(spark, [(0, text) for text in target]), 500, longest, 5, 20, 7)
    got = Counter(map(tuple, drawn.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()))
    assert got == plain_draw(docs, target, 500, longest, 5, 20, 7)


def test_draw_from_empty_tables(spark):
    none = table(spark, odd_texts(2, 1)).where("false")
    assert target_sampling.resample(none, none).count() == 0
    one = target_sampling.resample(spark.createDataFrame([(None, "a b")], "doc_id long, text string"), none).first()
    assert (one["n_features"], one["rank"]) == (2, None)


# ---------------------------------------------------------------- repeated passages

def plain_repeats(rows, length):
    seen, found = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        its = (text or "").encode()
        gone = [False] * len(its)
        for at in range(len(its) - length + 1):
            if its[at:at + length] in seen:
                gone[at:at + length] = [True] * length
            seen.add(its[at:at + length])
        edges = [i for i in range(len(its) + 1) if (i and gone[i - 1]) != (i < len(its) and gone[i])]
        found[doc_id, len(its), tuple(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(its, gone) if not g)] += 1
    return found


@pytest.mark.parametrize("crowd, block_bytes", [(1000, 1 << 20), (3, 5000)])
def test_repeats_equal_plain_version(spark, monkeypatch, crowd, block_bytes):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcdefg hij") for _ in range(rng.randint(60, 300))) for _ in range(12)]
    parts = [lambda: rng.choice(passages), lambda: rng.choice(passages)[:rng.randint(0, 200)],
             lambda: "x" * rng.randint(0, 400), lambda: "".join(rng.choice("abc de") for _ in range(90))]
    rows = [(i, "".join(rng.choice(parts)() for _ in range(rng.randint(0, 6)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "é" * 200), (None, passages[0] + "!")]
    found = repeated_passages.remove_repeats(table(spark, rows).repartition(5)).collect()
    got = Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in found)
    assert got == plain_repeats(rows, 100)


def test_repeats_of_repeated_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdef ", k=500))
    same = spark.createDataFrame([(5, text)] * 4, "doc_id long, text string")
    assert sorted(len(r.kept) for r in repeated_passages.remove_repeats(same).collect()) == [0, 0, 0, 500]
    assert repeated_passages.remove_repeats(same.where("false")).count() == 0


# ---------------------------------------------------------------- links between tokens

def plain_links(rows, a_path, b_path):
    a_side, b_side = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_side.encode_special_tokens = True
    symbols = token_links.byte_of_symbol()
    holders, found = defaultdict(set), []
    for at, (doc_id, text) in enumerate(rows):
        want = (" " + (text or "")).encode()
        a = a_side.encode(" " + text, add_special_tokens=False) if text else None
        a_bytes = [bytes(symbols[c] for c in token) for token in a.tokens] if text else []
        b = b_side.encode(text) if text else []
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
                   else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != want or b"".join(b_bytes) != want:
            found.append((doc_id, 0, 0, 0, [], ""))
            continue
        groups, a_left, b_left = [], list(zip(a.ids, a_bytes)), list(zip(b, b_bytes))
        while a_left:
            its, a_size, b_size = ([], []), 0, 0
            while a_size != b_size or not a_size:
                side, left = (0, a_left) if a_size <= b_size else (1, b_left)
                i, token = left.pop(0)
                its[side].append(i)
                a_size, b_size = a_size + len(token) * (side == 0), b_size + len(token) * (side == 1)
            groups.append(its)
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        for link in links:
            holders[link].add(at)
        shown = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in groups)
        found.append((doc_id, len(a.ids), len(b), len(groups), links, hashlib.sha256(shown.encode()).hexdigest()))
    best = Counter()
    for (x, _), docs in holders.items():
        best[x] = max(best[x], len(docs))
    return Counter(
        (doc_id, n_a, n_b, n_groups, len(links), sum(len(holders[link]) == best[link[0]] for link in links),
         sum(len(holders[link]) for link in links), digest) for doc_id, n_a, n_b, n_groups, links, digest in found)


@pytest.mark.parametrize("block_words", [1 << 20, 100])
def test_links_equal_plain_version(spark, monkeypatch, block_words):
    monkeypatch.setattr(token_links, "BLOCK_WORDS", block_words)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = [*odd_texts(400, 4), (None, "the the the the ball"), (500, " the" * 9)]
    got = token_links.align_tokens(table(spark, rows), *paths).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert Counter(map(tuple, got.collect())) == plain_links(rows, *paths)
    assert token_links.align_tokens(table(spark, rows).where("false"), *paths).count() == 0


def test_dense_and_sparse_bitmaps_hold_the_same(spark):
    import numpy as np
    import pyarrow as pa
    doc = np.array([0, 1, 2, 3, 4, 5, 6, 7, 70, 3])
    pair = np.array([1] * 9 + [2], np.uint64)
    pairs, n, packed = token_links.bitmaps(pair, doc, 80)
    assert (pairs.tolist(), n.tolist(), [len(one) for one in packed]) == ([1, 2], [9, 1], [10, 2])
    total = token_links.add_up(pa.array(packed), np.array([[1, 10]]), 80)
    assert total[0, [0, 3, 70, 71]].tolist() == [1, 11, 1, 0]

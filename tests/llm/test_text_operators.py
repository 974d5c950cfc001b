"""Operators on single texts against plain versions of the same rules, on texts made up here."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from larder.llm import licenses, page_text, personal_data, quality_rules
from larder.llm.id_coder import decode_block, encode_block
from larder.llm.languages import LanguageGuesser, gram_counts, ranked
from larder.llm.pieces import WordTable
from larder.llm.token_files import IdTable


def made_up(parts, n, most=12, seed=7):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, most))) for _ in range(n)]


def test_patterns_find_what_plain_expressions_find():
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def plain(text):
        for kind, pattern in enumerate(patterns):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                if (kind == 0 or kind == 1 and all(int(x) <= 255 for x in match[0].split("."))
                        or kind == 2 and 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
                        or kind == 3 and 9 <= len(digits) <= 15):
                    yield match.start(), kind, match.end()

    parts = ["a@b.c", "@", ".", "-", "+", "1", "22", "000000000000", "4026083977531", "255", "256", " ", "(", "x", "é", "٣"]
    for text in made_up(parts, 5000):
        assert personal_data.pattern_spans(text) == sorted(plain(text)), text


def test_equal_values_carry_their_label_to_other_places():
    # Invented numbers and addresses.
    counts = Counter()
    for text in ["call +1 (017) 555-7713 now", "mail joe@x.org", "pay 4026083977531332 today", "version 2.0"] * 20:
        counts += personal_data.label_counts(personal_data.signed_words(text, personal_data.pattern_spans(text)))
    model = personal_data.Potentials.from_counts(counts)
    text = "call +1 (017) 555-7713, later 555-7713; not 1234567890123456 or 2.0"
    base, spans = personal_data.all_spans(text, model)
    assert set(base) <= set(spans)
    assert [text[s:e] for s, _, e in spans] == ["+1 (017) 555-7713", "555-7713"]
    assert personal_data.mask(text, spans).startswith("call <PHONE>, later <PHONE>;")


def test_measures_match_plain_counts():
    for text in made_up(["a", "b", " ", " ", "\n", "#", "é", "\t", "\x0b"], 3000, 30):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert quality_rules.measure(text.encode()) == (
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(covered)), text
    assert quality_rules.measure(None) == (0, 0, 0, 0, 0)


def test_licence_templates_allow_only_marked_changes():
    match = licenses.LicenseMatcher()
    labels = lambda text: sorted({f.label for f in match(text.encode())[1]})
    assert labels("Licensed under the Apache License, Version 2.0.") == ["apache-2"]
    assert labels("licensed under the terms of the GNU General Public License v 3") == ["gpl-3"]
    assert labels("licensed under the new GNU General Public License 3") == []
    assert labels("Released under the MIT-style License") == []
    assert labels("GNU General Public License v2") == ["gpl-2"]
    assert labels("Dual licence: GPL v3 or commercial") == ["gpl-3"]
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
              " Public License as published by the Free Software Foundation; either version {} of the License")
    assert [labels(notice.format(n)) for n in (1, 2, 3)] == [[], ["gpl-2"], ["gpl-3"]]
    assert match(None) == (0, [])
    automaton = licenses.compile_template("x", "a <2> b [c [d]] e")
    for text, length in [("a z b e", 4), ("a z z b c e", 6), ("a b e", 0), ("a z b c d e", 6), ("a z b d e", 0)]:
        assert automaton.longest(text.encode().split(), 0) == length, text
    with pytest.raises(ValueError):
        licenses.compile_template("x", "a [b")


def test_rank_order_profiles_tell_made_up_languages_apart():
    rng = random.Random(1)
    speak = lambda sounds: " ".join("".join(rng.choices(sounds, k=3)) for _ in range(80)).encode()
    tongues = {"a": ["ba", "du", "gi"], "b": ["ba", "ko", "lu"], "c": ["ßä", "öm", "ba"]}
    guess = LanguageGuesser({lang: ranked(*gram_counts(speak(s))).tolist() for lang, s in tongues.items()})
    for lang, sounds in tongues.items():
        assert all(guess(speak(sounds))[0] == lang for _ in range(20))
    assert guess(None) == guess(b"12 + 3") == ("und", 0.0)


def test_word_tables_encode_like_their_libraries():
    folder = os.environ["TOKENIZER_DIR"]
    parts = [" ", "  ", "a", "The", "\n", "\t", "▁", "é", "É", "ß", "İ", "Σ", "🙂", "　", "<s>", "<|endoftext|>",
             "́", "12", ".", "'s", "\x00"]
    texts = made_up(parts, 4000) + ["", " ", "   "]
    path = os.path.join(folder, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for text, (ids, decoded) in zip(texts, WordTable(path)(texts)):
        want = model.encode(text)
        assert np.frombuffer(ids, np.int32).tolist() == want and decoded == model.decode(want), repr(text)
    path = os.path.join(folder, "word_bpe_49k.json")
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for text, ids, its in zip(texts, IdTable(path)([t.encode() for t in texts]), want):
        assert np.frombuffer(ids, np.uint32).tolist() == its.ids, repr(text)


@pytest.mark.parametrize("n", [0, 1, 2, 63, 129, 5000])
def test_blocks_give_back_their_ids(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 49407).astype(np.uint32)
    block = encode_block(ids)
    assert decode_block(block).tolist() == ids.tolist()
    if n:
        damaged = bytearray(block)
        damaged[12] ^= 1
        with pytest.raises(ValueError):
            decode_block(bytes(damaged))


def main_texts(spark, pages):
    """The main texts of some pages of one host, in order."""
    rows = [(at, "https://user@Host.example:80/x", html) for at, html in enumerate(pages)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    return [row["text"] for row in sorted(found.collect())]


def test_wrappers_leave_out_what_pages_of_a_host_share(spark):
    page = lambda n: (f"<body><div>Site name</div><div><p>Story {n} &amp; more<p>part {n * 7}</div>"
                      f"<nav>menu {n}</nav><div>All rights reserved</div></body>")
    assert main_texts(spark, [page(n) for n in [*range(5), 9]])[5] == "Story 9 & more\n\npart 63"
    assert all("Story 1" in text for text in main_texts(spark, [page(1)] * 5))
    article = "<article><h1>T</h1><p><b>a\n b<br>c</article><div class='comments'>x</div><footer>f</footer>"
    assert main_texts(spark, [article, None, ""]) == ["T\n\na b c", "", ""]


@pytest.mark.parametrize("tag", ["article", "main"])
def test_wrappers_leave_out_what_articles_of_a_host_share(spark, tag):
    page = lambda n: (f"<body><{tag}><h1>Story {n}</h1><div>Read this in our app</div>"
                      f"<p>part {n * 7} <b>and</b> more<p>end {n}</{tag}></body>")
    assert main_texts(spark, [page(n) for n in [*range(5), 9]])[5] == "Story 9\n\npart 63 and more\n\nend 9"


def test_articles_keep_headings_and_harmless_class_names(spark):
    page = lambda n: (
        f"<div class='site-header'>Home</div><article class='post has-comments'><div class='article-header'>Soup {n}</div>"
        f"<div class='content no-sidebar'><h2>Ingredients</h2><p>{n} beans at <span class='share-price'>{n} cents</span>"
        f"<h2>Method</h2><p>Cook for {n} minutes</div><p>We use made-up notices</article><div class='main-nav'>Next</div>")
    texts = main_texts(spark, [page(n) for n in range(8)])
    assert texts == [f"Soup {n}\n\nIngredients\n\n{n} beans at {n} cents\n\nMethod\n\nCook for {n} minutes"
                     for n in range(8)]


def test_pages_keep_text_that_few_share_or_that_edits_leave_alike(spark):
    prose = [" ".join(f"w{n}{at}" for at in range(40)) for n in range(6)]
    edited = [f"<article>{''.join(f'<p>{text}' for text in prose)}<p>edit {n}</article>" for n in range(5)]
    assert all(text.startswith("\n\n".join(prose)) for text in main_texts(spark, edited))
    some = [f"<article><p>{prose[n % 6]} {n}<p>{'Shared by most' if n % 5 else 'Other'}</article>" for n in range(20)]
    assert sum("Shared by most" in text for text in main_texts(spark, some)) == 16
    named = "<body><p>short</p><div class='banner'><p>" + prose[0] + "</div></body>"
    assert main_texts(spark, [named]) == ["short\n\n" + prose[0]]

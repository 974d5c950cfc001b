"""Personal data in texts: fixed patterns, completed by a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers. The random field then labels the remaining words that hold a digit or
an at sign. Neighbouring words are joined in a chain; words with the same
value anywhere in the document are joined as well, so a number that a pattern
recognised in one place is also found where it stands in a form that the
patterns miss. What the patterns found is fixed evidence and always stays.

The potentials are counts over the whole corpus, with the patterns as the
labels: which kinds of words carry which label, which label follows which, and
how often equal values carry equal labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import free_name, read_documents, utf8, with_text_column

KINDS = ("email", "ip", "card", "phone")
PLAIN = len(KINDS)  # the label of a word that is not personal data
LABELS = len(KINDS) + 1

MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Rounds of message passing, and the share of a message that each round renews.
ROUNDS = 12
RENEWED = 0.7
# Digits that a number needs before equal numbers are taken for the same thing.
LINKED_DIGITS = 7

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mail_spans(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right. Each has one at sign, so the search goes from sign to sign."""
    free, sign = 0, text.find("@")
    while sign >= 0:
        before = text[free:sign]
        name = len(before) - len(before.rstrip(MAIL_NAME))
        host = MAIL_HOST.match(text, sign + 1) if name else None
        if host:
            yield sign - name, host.end()
        free = host.end() if host else sign + 1
        sign = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and then kind."""
    found = [(start, 0, end) for start, end in mail_spans(text)]
    for match in IP.finditer(text):
        if in_range(match[0]):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


@dataclass
class Words:
    """The words of a text that hold a digit or an at sign.

    All other words are certainly plain. They cut the chain, so no message
    needs to pass them. ``label`` is the pattern's kind, or ``PLAIN``.
    """

    spans: list[tuple[int, int]]
    shape: np.ndarray
    label: np.ndarray
    follows: np.ndarray  # whether a word comes right after the one before it in the list
    value: np.ndarray  # number of the word's value, -1 if it isn't linked to equal ones


SIGN = re.compile(r"[0-9@]\S*")
SHAPE_SIGNS = ("@", "+", "(", ".", "-")
SHAPES = 21 << (len(SHAPE_SIGNS) + 2)


def word_shape(word: str, digits: str) -> int:
    """One of ``SHAPES`` kinds of words.

    They differ in the number of digits up to 20, in having letters, in which
    signs they have, and in whether the digits pass the check of their kind.
    """
    signs = sum((sign in word) << at for at, sign in enumerate(SHAPE_SIGNS))
    valid = passes_luhn(digits) if len(digits) > 11 else in_range(word.strip(".,;:()<>"))
    return ((min(len(digits), 20) * 2 + any(map(str.isalpha, word))) * 2 + valid) << len(SHAPE_SIGNS) | signs


def in_range(address: str) -> bool:
    """Whether ``address`` is four dotted numbers up to 255."""
    parts = address.split(".")
    return bool(IP.fullmatch(address)) and all(
        len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in parts)


def signed_words(text: str, found: list[Span]) -> Words:
    spans, shape, label, follows, value = [], [], [], [], []
    values: dict[str, int] = {}
    end = at = 0
    for match in SIGN.finditer(text):
        start = match.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        follows.append(bool(spans) and text[end:start].isspace())
        end = match.end()
        word = text[start:end]
        digits = "".join(c for c in word if "0" <= c <= "9")
        key = digits if len(digits) >= LINKED_DIGITS else word.strip(".,;:()<>").lower() if "@" in word[1:-1] else None
        while at < len(found) and found[at][2] <= start:
            at += 1
        kinds = [kind for first, kind, last in found[at:at + LABELS] if first < end and start < last]
        spans.append((start, end))
        shape.append(word_shape(word, digits))
        label.append(min(kinds, default=PLAIN))
        value.append(-1 if key is None else values.setdefault(key, len(values)))
    return Words(spans, np.array(shape, int), np.array(label, int), np.array(follows, bool), np.array(value, int))


@dataclass
class Potentials:
    """Log potentials: label by shape, next label by label, and label by the label of an equal value."""

    by_shape: np.ndarray
    by_previous: np.ndarray
    by_equal: np.ndarray

    @staticmethod
    def from_counts(counts: dict[tuple[str, int, int], int]) -> Potentials:
        def table(name: str, rows: int, prior: np.ndarray) -> np.ndarray:
            n = np.zeros((rows, LABELS)) + prior
            for (its, row, label), times in counts.items():
                if its == name:
                    n[row, label] += times
            return np.log(n / n.sum(axis=1, keepdims=True))

        plain = np.eye(LABELS)[PLAIN] + 0.01
        return Potentials(
            table("shape", SHAPES, plain),
            # How much likelier a label is after another than on its own.
            table("previous", LABELS, np.eye(LABELS) + 0.1) - table("any", 1, np.full(LABELS, 0.3)),
            table("equal", LABELS, 9 * np.eye(LABELS) + 0.1) - table("any", 1, np.full(LABELS, 0.3)))


def label_counts(words: Words) -> Counter:
    """What one text adds to the counts behind the potentials."""
    counts: Counter = Counter()
    counts.update(("shape", s, k) for s, k in zip(words.shape.tolist(), words.label.tolist()))
    counts.update(("any", 0, k) for k in words.label.tolist())
    after = np.flatnonzero(words.follows)
    counts.update(("previous", a, b) for a, b in zip(words.label[after - 1].tolist(), words.label[after].tolist()))
    first: dict[int, int] = {}
    for value, label in zip(words.value.tolist(), words.label.tolist()):
        if value >= 0 and first.setdefault(value, label) is not label:
            counts["equal", first[value], label] += 1
    return counts


def beliefs(words: Words, model: Potentials) -> np.ndarray:
    """Each word's probability per label, by loopy belief propagation.

    Equal values are joined through one extra node each, so a value that occurs
    n times costs n links instead of one for every pair.
    """
    n = len(words.spans)
    linked = np.flatnonzero(words.value >= 0)
    own = np.zeros((n + words.value.max(initial=-1) + 1, LABELS))
    own[:n] = model.by_shape[words.shape]
    fixed = np.flatnonzero(words.label != PLAIN)
    own[fixed] = -50.0
    own[fixed, words.label[fixed]] = 0.0
    after = np.flatnonzero(words.follows)
    one = np.concatenate([after - 1, linked])
    two = np.concatenate([after, n + words.value[linked]])
    forward = np.concatenate([
        np.broadcast_to(model.by_previous, (len(after), LABELS, LABELS)),
        np.broadcast_to((model.by_equal + model.by_equal.T) / 2, (len(linked), LABELS, LABELS))])
    source, target = np.concatenate([one, two]), np.concatenate([two, one])
    factor = np.exp(np.concatenate([forward, forward.transpose(0, 2, 1)]))
    back = np.roll(np.arange(len(source)), len(one))
    sent = np.zeros((len(source), LABELS))
    for _ in range(ROUNDS if len(source) else 0):
        total = own.copy()
        np.add.at(total, target, sent)
        cavity = total[source] - sent[back]
        cavity = np.exp(cavity - cavity.max(axis=1, keepdims=True))
        new = np.log(np.einsum("ea,eab->eb", cavity, factor))
        new -= new.max(axis=1, keepdims=True)
        sent = RENEWED * new + (1 - RENEWED) * sent
    total = own[:n].copy()
    inward = target < n
    np.add.at(total, target[inward], sent[inward])
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def all_spans(text: str, model: Potentials) -> tuple[list[Span], list[Span]]:
    """What the patterns find in ``text``, and that together with what the random field adds."""
    found = pattern_spans(text)
    words = signed_words(text, found)
    if (words.label != PLAIN).all():
        return found, found
    odds, more = beliefs(words, model), []
    kinds = np.where(odds.max(axis=1) > 0.5, odds.argmax(axis=1), PLAIN)
    for at in np.flatnonzero((kinds != PLAIN) & (words.label == PLAIN)).tolist():
        start, end = words.spans[at]
        word = text[start:end]
        start += len(word) - len(word.lstrip(".,;:<>\"'"))
        end -= len(word) - len(word.rstrip(".,;:<>\"'"))
        kind = int(kinds[at])
        if more and words.follows[at] and more[-1][1] == kind and kinds[at - 1] == kind and words.label[at - 1] == PLAIN:
            more[-1] = (more[-1][0], kind, end)
        else:
            more.append((start, kind, end))
    return found, sorted(found + more)


def fit_potentials(docs: DataFrame, text: str = "text") -> Potentials:
    """Count the potentials over every text. The counts have a fixed number of distinct rows, whatever the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for raw in utf8(batch.column(0)):
                if raw and SIGN_BYTES.search(raw):
                    value = raw.decode("utf-8")
                    counts.update(label_counts(signed_words(value, pattern_spans(value))))
        rows = [[*key, n] for key, n in counts.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [[]] * 4, (pa.string(), pa.int32(), pa.int32(), pa.int64()))],
            ["name", "row", "label", "n"])

    counted = (
        docs.select(docs[text]).mapInArrow(count, "name string, row int, label int, n bigint")
        .groupBy("name", "row", "label").agg(F.sum("n").alias("n")))
    return Potentials.from_counts({(r["name"], r["row"], r["label"]): r["n"] for r in counted.collect()})


SIGN_BYTES = re.compile(rb"[0-9@]")


def with_personal_data(docs: DataFrame, model: Potentials, carry: list[str], name: str = "personal") -> DataFrame:
    """The columns ``carry`` of ``docs`` and a struct ``name``: ``base``, ``spans`` and the ``masked`` text.

    ``base`` are the patterns' spans and ``spans`` all of them, each with its
    kind, start and end in code points. In ``masked`` every span is replaced
    by its kind in angle brackets; a null text stays null and has no spans.
    Every row of ``docs`` gives one row.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("base", pa.list_(span)), ("spans", pa.list_(span)), ("masked", pa.string())])

    def row(raw: bytes | None) -> dict:
        value = None if raw is None else raw.decode("utf-8")
        base, spans = all_spans(value, model) if raw and SIGN_BYTES.search(raw) else ([], [])
        named = [[{"kind": KINDS[k], "start": start, "end": end} for start, k, end in its] for its in (base, spans)]
        return {"base": named[0], "spans": named[1], "masked": mask(value, spans) if spans else value}

    ddl = "array<struct<kind: string, start: bigint, end: bigint>>"
    return with_text_column(docs, carry, name, f"struct<base: {ddl}, spans: {ddl}, masked: string>",
                            lambda: lambda texts: pa.array([row(t) for t in texts], kind))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with its spans replaced; of overlapping spans the first gives the name."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many pieces of personal data of each kind the patterns find, and where all of them stand."""
    docs = read_documents(spark, tables_dir)
    found = with_personal_data(docs, fit_potentials(docs), ["doc_id"])
    base = F.col("personal.base")

    def number_of(kind: str):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(number_of(kind) for kind in KINDS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("personal.spans")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all other columns and all rows stay as they are."""
    name = free_name(docs)
    found = with_personal_data(docs, fit_potentials(docs), docs.columns, name)
    return found.withColumn("text", F.col(f"{name}.masked")).drop(name)

"""Quality rules kept as a ledger of failure bits.

Every document is measured once and every rule is evaluated once. The ledger
stores the measurements and one bit per failed rule, so a policy (a named set
of rules) is applied, changed or compared later by bit operations alone,
without reading any text again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import free_name, read_documents, with_text_column

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Rule name and the condition, over the measurements m, under which a document
# fails it. A rule's position is its bit in the ledger: append, never reorder.
RULES: tuple[tuple[str, str], ...] = (
    ("too_few_words", "m.n_words < 50"),
    ("repeated_word_windows", "100 * m.n_repeat_words > 50 * m.n_words"),
    ("symbols_per_word", "10 * m.n_symbols > m.n_words"),
    ("word_length", "m.word_chars < 2 * m.n_words or m.word_chars > 15 * m.n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_word_windows"))
PROSE_POLICY = Policy("prose-1", tuple(name for name, _ in RULES))


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The measurements of one text; a missing or blank text measures zero throughout but for symbols."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def rule_ledger(docs: DataFrame, carry: list[str], name: str = "ledger") -> DataFrame:
    """The columns ``carry`` of ``docs`` and a struct ``name``: the measurements and ``failed``, the failure bits.

    One row comes out per row that goes in, repeated rows and rows without an
    id included; a null text counts as a text without words.
    """
    fields = ", ".join(f"{m}: bigint" for m in MEASURES)
    kind = pa.struct([(m, pa.int64()) for m in MEASURES])

    def start():
        return lambda texts: pa.array([dict(zip(MEASURES, measure(t))) for t in texts], kind)

    measured = with_text_column(docs, carry, name, f"struct<{fields}>", start)
    failed = F.lit(0).cast("long")
    for bit, (_, condition) in enumerate(RULES):
        condition = F.expr(condition.replace("m.", f"`{name}`."))
        failed = failed + F.when(condition, F.lit(1 << bit)).otherwise(F.lit(0))
    return measured.withColumn(name, measured[name].withField("failed", failed))


def passes(failed: Column, policy: Policy) -> Column:
    """Whether a document with these failure bits is kept under ``policy``."""
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ablation_report(ledger: DataFrame, policy: Policy, name: str = "ledger") -> DataFrame:
    """Per rule of ``policy``: how many documents fail it, and how many it alone rejects.

    ``n_only`` is what dropping the rule from the policy would win back. The
    ledger is first counted per distinct set of failure bits, of which there
    are at most two to the power of the number of rules.
    """
    sets = (
        ledger.select(ledger[name]["failed"].bitwiseAND(F.lit(policy.mask)).alias("bits"))
        .groupBy("bits").agg(F.count(F.lit(1)).alias("n")))
    bits = F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << at).cast("long").alias("bit"))
        for at, (rule, _) in enumerate(RULES) if rule in policy.rules))).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        sets.select("bits", "n", bits)
        .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
             F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of every document: kept when it passes the prose policy."""
    ledger = rule_ledger(read_documents(spark, tables_dir), ["doc_id"])
    failed = F.col("ledger.failed")
    return ledger.select(
        "doc_id", *(F.col(f"ledger.{m}") for m in MEASURES),
        (~passes(failed, BASE_POLICY)).alias("base_failed"),
        passes(failed, PROSE_POLICY).alias("kept"),
        failed.alias("failed_rules"))


def keep_good_documents(docs: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes ``policy``."""
    name = free_name(docs)
    ledger = rule_ledger(docs, docs.columns, name)
    return ledger.where(passes(F.col(f"{name}.failed"), policy)).drop(name)

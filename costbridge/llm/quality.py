"""Quality rules as a ledger of failure bits, judged by versioned policies.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule; policies are bit masks over it, so changing a
policy, or asking what each rule removes, needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_upper_words"]
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Rules by bit: each says from the measurements whether a document fails.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 20 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "capitals": lambda m: 100 * m["n_upper_words"] > 60 * m["n_words"],
    "word_length": lambda m: ((2 * m["word_chars"] < 5 * m["n_words"])
                              | (m["word_chars"] > 12 * m["n_words"])),
}


@dataclass(frozen=True)
class Policy:
    """A version of the verdict: the rules whose failure rejects a document."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("too_short", "repeated_passages"))
STRICT = Policy("strict", 1, tuple(RULES))


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one whole text, in the order of MEASURES; null counts as empty.

    Words are runs of anything but ASCII white space. n_repeat_words counts the
    words in windows of eight words that occur twice or more (compared by a
    64-bit hash); n_dup_lines the lines with a word that equal an earlier one.
    """
    words = text.encode().split() if text else []
    if not words:
        return (0,) * len(MEASURES)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), _repeated(words),
            sum(map(bytes.isupper, words)))


def _repeated(words: list[bytes]) -> int:
    n = len(words) - WINDOW + 1
    if n < 2 or len(set(words)) == len(words):
        return 0
    each = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    window = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + each[k:k + n]
    ordered = np.sort(window)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(np.isin(window, twice))
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + WINDOW, -1)
    return int((np.cumsum(inside) > 0).sum())


def failures(measured: Column) -> Column:
    """One bit for each failed rule, in the order of RULES."""
    bits = F.lit(0).cast("long")
    for i, fails in enumerate(RULES.values()):
        bits = bits + F.when(fails(measured), F.lit(1 << i)).otherwise(F.lit(0))
    return bits


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, measurements, failed) of every row; no other column is read.

    A null or empty text has measurements 0 and fails ``too_short``. Repeated
    rows are measured each; an empty table gives no rows.
    """
    return (docs.select(F.col(id_col).alias("id"), _measured()(text_col).alias("m"))
            .select("id", "m.*", failures(F.col("m")).alias("failed")))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def accepted(docs: DataFrame, policy: Policy, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with their own columns only."""
    return (docs.select(F.struct("*").alias("row"), _measured()(text_col).alias("m"))
            .withColumn("failed", failures(F.col("m"))).where(passes(policy)).select("row.*"))


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and that it alone rejects.

    Ledger rows are first counted by their failure bits, of which there are at
    most 2 to the number of rules.
    """
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"),
                               F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in policy.rules])
    return (patterns.select("bits", "count", F.inline(rules))
            .groupBy("rule")
            .agg(F.sum(F.when(F.expr("bits & bit != 0"), F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.expr("bits = bit"), F.col("count")).otherwise(0)).alias("only")))


def _measured():
    @F.pandas_udf(StructType([StructField(x, LongType()) for x in MEASURES]))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=MEASURES, dtype="int64")

    return of

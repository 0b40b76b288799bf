"""Identify page languages by fusing Bayesian evidence.

A naive Bayes model over byte trigrams scores the text; the declared markup
language, the address suffix and the host add what the other pages show about
them. Those tables come from grouped sums of the pages' text posteriors, with
a host smoothed towards its suffix and a suffix towards all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from costbridge.llm.common import cut, hashed_sample
from costbridge.llm.urls import host

TRAINING_ROWS = 2000
BUCKETS = 1 << 14
# Trigrams overlap and repeat; a text counts as this many independent ones at most.
EVIDENCE = 40.0
# Pages that a suffix's prior is worth to a host, and all pages to a suffix or declaration.
PRIOR = 5.0
OPENING = re.compile(r"(?i)<(?:(?P<script>script)\b|(?P<style>style)\b|(?P<comment>!--))?")
CLOSING = {"script": re.compile(r"(?i)</script\s*>"), "style": re.compile(r"(?i)</style\s*>"),
           "comment": re.compile("-->"), "tag": re.compile(">")}
DECLARED = r"(?is)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]+)"


def visible(html: str) -> str:
    """``html`` with a space for each script, style sheet, comment and tag.

    One that is never closed counts as a tag, and a tag without an end as text.
    A closing mark that isn't found once is not looked for again, so the time
    grows with the text however many are left open.
    """
    parts, at, absent = [], 0, set()
    for opening in OPENING.finditer(html):
        if opening.start() < at:
            continue
        for kind in (opening.lastgroup or "tag", "tag"):
            closing = None if kind in absent else CLOSING[kind].search(html, opening.end())
            if closing:
                parts.append(html[at:opening.start()])
                at = closing.end()
                break
            absent.add(kind)
        if "tag" in absent:
            break
    return " ".join([*parts, html[at:]])


def trigrams(text: str) -> np.ndarray:
    """How often each bucket of hashed byte trigrams occurs in the lower-cased text."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    codes = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(32 - 14), minlength=BUCKETS)


def fit(samples: DataFrame, text_col: str = "text", lang_col: str = "lang",
        rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages, and a log-likelihood for each trigram bucket and language.

    Fitted on ``rows`` labelled texts picked by hash. Texts or labels that are
    null are no samples.
    """
    picked = hashed_sample(samples.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
                           .where("text is not null and lang is not null"), "text", rows)

    def counted(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang").text:
                total = sum(map(trigrams, texts))
                some = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": some, "n": total[some]})

    counts = (picked.mapInPandas(counted, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts.lang.unique())
    table = np.full((BUCKETS, len(langs)), 0.5)
    for i, lang in enumerate(langs):
        own = counts[counts.lang == lang]
        table[own.bucket.to_numpy(), i] += own.n.to_numpy()
    return langs, np.log(table / table.sum(axis=0))


def text_posterior(text: str, model: np.ndarray) -> np.ndarray:
    """Probability of each language by the text alone; even for a text without a trigram."""
    counts = trigrams(text)
    some = np.flatnonzero(counts)
    n = counts[some].sum()
    score = counts[some] @ model[some] * (min(n, EVIDENCE) / max(n, 1))
    chance = np.exp(score - score.max())
    return chance / chance.sum()


def identify(pages: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "page_id",
             url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, lang, probability, declared, by_text) of every row.

    ``by_text`` is the language that the text alone suggests. A null page or URL
    gives no evidence of its own, so the host or the average page decides. Rows
    with equal or null ids are judged each. An empty table, or a model without
    languages, gives no rows.
    """
    langs, table = model
    if not langs:
        return pages.select(F.col(id_col).alias("id"), F.lit("").alias("lang"), F.lit(0.0).alias("probability"),
                            F.lit("").alias("declared"), F.lit("").alias("by_text")).limit(0)

    @F.pandas_udf(ArrayType(DoubleType()))
    def of(htmls: pd.Series) -> pd.Series:
        return pd.Series([text_posterior(visible(x or ""), table) for x in htmls])

    rows = cut(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), host(F.col(url_col)).alias("host"),
        F.lower(F.coalesce(F.regexp_extract(html_col, DECLARED, 1), F.lit(""))).alias("declared"),
        of(html_col).alias("chances")))
    rows = rows.select("row", "id", "host", F.substring_index("host", ".", -1).alias("suffix"), "declared",
                       F.posexplode("chances").alias("lang", "chance"))
    sums = cut(rows.groupBy("host", "suffix", "declared", "lang").agg(F.sum("chance").alias("chance")))
    everywhere = sums.groupBy("lang").agg(F.sum("chance").alias("all"))
    total = float(sums.agg(F.sum("chance")).first()[0] or 1)
    base = everywhere.select("lang", F.col("all"), (F.col("all") / total).alias("base"))
    by_suffix = _smoothed(sums, "suffix", base, "base")
    by_host = (sums.groupBy("host", "suffix", "lang").agg(F.sum("chance").alias("own"))
               .join(sums.groupBy("host").agg(F.sum("chance").alias("pages")), "host")
               .join(by_suffix, ["suffix", "lang"]))
    # How often pages of a language carry this declaration.
    declared = (sums.groupBy("declared", "lang").agg(F.sum("chance").alias("with"))
                .join(base, "lang")
                .select("declared", "lang", ((F.col("with") + 0.1) / (F.col("all") + 1)).alias("says")))
    # A page's own text is taken out of its host's sum, so it doesn't count twice.
    prior = ((F.greatest(F.col("own") - F.col("chance"), F.lit(0.0)) + PRIOR * F.col("by_suffix"))
             / (F.col("pages") - 1 + PRIOR))
    fused = (rows.join(by_host.select("host", "lang", "own", "pages", "by_suffix"), ["host", "lang"])
             .join(declared, ["declared", "lang"])
             .select("row", "id", "declared", "lang", "chance",
                     (F.col("chance") * F.col("says") * prior).alias("weight")))
    name = F.array(*[F.lit(x) for x in langs])
    return (fused.groupBy("row", "id").agg(F.max_by("lang", F.struct("weight", "lang")).alias("best"),
                                           (F.max("weight") / F.sum("weight")).alias("probability"),
                                           F.max("declared").alias("declared"),
                                           F.max_by("lang", F.struct("chance", "lang")).alias("text"))
            .select("id", name[F.col("best")].alias("lang"), "probability", "declared",
                    name[F.col("text")].alias("by_text")))


def _smoothed(sums: DataFrame, level: str, base: DataFrame, prior: str) -> DataFrame:
    """(level, lang, by_level): shares of the languages, smoothed towards ``base``."""
    own = sums.groupBy(level, "lang").agg(F.sum("chance").alias("own"))
    pages = sums.groupBy(level).agg(F.sum("chance").alias("pages"))
    return own.join(pages, level).join(base, "lang").select(
        level, "lang", ((F.col("own") + PRIOR * F.col(prior)) / (F.col("pages") + PRIOR)).alias(f"by_{level}"))

"""Find and redact secrets: fixed patterns, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, score every long token, or what the fixed patterns leave of it; where
the log-likelihood ratio favours the random model, that is a secret too. All of it is built from Spark's own
expressions, so no text leaves the JVM.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbridge.llm.common import hashed_sample

# Kind: pattern, group that holds the value, and the value's least length.
# A run that is too short can't hold a longer one, so for access keys and hex
# digits the pattern itself asks for the length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Least length of a string that the models judge.
LONG = 20
TOKEN = rf"[A-Za-z0-9+/_=-]{{{LONG},}}"
KINDS = [*PATTERNS, "random"]
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
# Rows whose words train the model of ordinary identifiers.
TRAINING_ROWS = 1000
# Nats by which the random model must win, for each pair of characters.
MARGIN = 0.3
REDACTED = "[secret]"
# Matches that are folded at a time, and code points that a text is cut into, so that work grows with the text.
FOLD = 128
BLOCK = 4096
SPAN = "struct<start:int,kind:int,stop:int>"


def training_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rows: int = TRAINING_ROWS) -> DataFrame:
    """Labelled samples (sample, random, weight) from ``rows`` rows picked by hash.

    Ordinary: the texts' words, alone and joined to identifiers. Random: digests
    of the rows' ids written in the alphabets that keys use.
    """
    picked = hashed_sample(docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")),
                           "id", rows)
    word = F.split("text", r"[^A-Za-z]+")
    joined = F.zip_with(word, F.slice(word, 2, F.greatest(F.size(word), F.lit(1))),
                        lambda x, y: F.concat_ws("_", x, y))
    plain = picked.select(F.explode(F.concat(word, joined)).alias("sample"), F.lit(False).alias("random"))
    digest = [F.sha2(F.concat_ws("#", F.lit(str(i)), F.coalesce("id", F.lit(""))), 256) for i in range(6)]
    random = picked.select(F.explode(F.array(
        digest[0], F.upper(F.conv(F.substring(digest[1], 1, 15), 16, 36)),
        *[F.base64(F.unhex(x)) for x in digest[2:]])).alias("sample"), F.lit(True).alias("random"))
    return plain.unionByName(random).groupBy("sample", "random").agg(F.count("*").alias("weight"))


def fit(samples: DataFrame, backoff: float = 5.0) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each pair of ALPHABET's characters.

    Row-major by first and second character. A character's chance after another
    leans on its chance anywhere, by the weight of ``backoff`` pairs. Counts are
    at most two numbers a pair. Without samples every ratio is 0.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("sample") - 1))
    pairs = (samples.where(F.length("sample") > 1).select("sample", "random", "weight", at.alias("i"))
             .groupBy("random", F.expr("substring(sample, i, 2)").alias("pair"))
             .agg(F.sum("weight").alias("n")).where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")))
    counts = {(r.random, r.pair): r.n for r in pairs.collect()}

    def chances(random: bool) -> list[float]:
        table = [[counts.get((random, a + b), 0) for b in ALPHABET] for a in ALPHABET]
        anywhere = [sum(column) + 1 for column in zip(*table)]
        return [math.log((n + backoff * all_ / sum(anywhere)) / (sum(row) + backoff))
                for row in table for n, all_ in zip(row, anywhere)]

    return [round(x - y, 5) for x, y in zip(chances(True), chances(False))]


def find(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """Each row as struct ``row``, its ``text`` and its ``spans``.

    ``spans`` is an array of (start, kind, stop), ordered, in code points with an
    exclusive end; ``kind`` is a position in KINDS. Spans of the patterns may
    overlap each other; spans of the models overlap none of them. A null text is
    an empty one.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    for kind, (pattern, group, least) in PATTERNS.items():
        rows = _located(rows, kind, pattern, group, least)
    rows = _located(rows, "random", TOKEN, 0, LONG)
    rows = rows.select("row", "text", F.array_sort(F.concat(*PATTERNS)).alias("fixed"), "random")
    code = [str(ALPHABET.find(chr(i))) for i in range(128)]
    rows = rows.withColumn("random", _once(_blocks(F.col("text")), lambda blocks: F.filter(
        _uncovered(), lambda s: (_ratio(_part(blocks, s["start"], s["stop"]), code, ratios)
                                 > MARGIN * (s["stop"] - s["start"] - 1)))))
    return rows.select("row", "text", F.array_sort(F.concat("fixed", "random")).alias("spans"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _blocks(text: Column) -> Column:
    """The text in pieces of BLOCK code points, so that a part is found without a walk from the start."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK}}}"), F.lit(0))


def _part(blocks: Column, start: Column, stop: Column) -> Column:
    """What lies from ``start`` to before ``stop`` in a text cut by :func:`_blocks`."""
    first = F.floor(start / BLOCK).cast("int")
    last = F.floor((stop - 1) / BLOCK).cast("int")
    some = F.array_join(F.slice(blocks, first + 1, F.greatest(last - first + 1, F.lit(0))), "")
    return F.substring(some, start % BLOCK + 1, stop - start)


def _swept(items: Column, state: Column, step: Callable[[Column, Column], Column],
           found: Callable[[Column, Column], Column]) -> Column:
    """Spans that ``found(state, item)`` gives, nulls left out, while ``step`` moves the state from item to item.

    Goes by FOLD items at a time, since an array that grows is copied at every step.
    """
    def fold(parts: Column, before: Column, kind: str, use: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(parts, F.struct(before.alias("state"), F.array().cast(kind).alias("out")), use)

    def one(a: Column, item: Column) -> Column:
        return F.struct(step(a["state"], item).alias("state"),
                        F.array_append(a["out"], found(a["state"], item)).alias("out"))

    def many(a: Column, first: Column) -> Column:
        part = fold(F.slice(items, first, FOLD), a["state"], f"array<{SPAN}>", one)
        return _once(part, lambda x: F.struct(x["state"].alias("state"), F.array_append(
            a["out"], F.filter(x["out"], lambda s: s.isNotNull())).alias("out")))

    firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(FOLD)))
    return F.coalesce(F.flatten(fold(firsts, state, f"array<array<{SPAN}>>", many)["out"]),
                      F.array().cast(f"array<{SPAN}>"))


def _span(start: Column, kind: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), kind.alias("kind"), stop.alias("stop"))


def _located(rows: DataFrame, kind: str, pattern: str, group: int, least: int) -> DataFrame:
    """Add column ``kind``: the pattern's matches, left to right, less those too short.

    What lies between the matches and the matches themselves add up to the text,
    which gives each match its place.
    """
    rows = rows.withColumn("between", F.split("text", pattern, -1))
    some = F.size("between") > 1
    match = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else match
    matches = F.when(some, F.transform(F.arrays_zip(
        F.col("between").alias("gap"), match.alias("match"), value.alias("value")), lambda m: F.struct(
            F.length(m["gap"]).alias("gap"), F.coalesce(F.length(m["match"]), F.lit(0)).alias("match"),
            F.coalesce(F.length(m["value"]), F.lit(0)).alias("value"))))
    spans = _once(matches, lambda items: _swept(
        items, F.lit(0), lambda at, m: at + m["gap"] + m["match"],
        lambda at, m: F.when(m["value"] >= least, _span(
            at + m["gap"], F.lit(KINDS.index(kind)), at + m["gap"] + m["match"]))))
    return rows.withColumn(kind, spans).drop("between")


def _edges(spans: Column, step: int) -> Column:
    """Both ends of each span as (at, turn, kind); ``turn`` is -step at a start and step at a stop."""
    return F.flatten(F.transform(spans, lambda s: F.array(*[
        F.struct(s[end].alias("at"), F.lit(turn).alias("turn"), s["kind"].alias("kind"))
        for end, turn in (("start", -step), ("stop", step))])))


def _uncovered() -> Column:
    """What the spans ``fixed`` leave of the spans ``random``, in pieces of at least LONG characters.

    A sweep over all ends knows how many fixed spans and whether a random one are open.
    """
    state = F.struct(F.lit(0).alias("at"), F.lit(0).alias("fixed"), F.lit(0).alias("random"))
    ends = F.array_sort(F.concat(_edges(F.col("fixed"), 1), _edges(F.col("random"), 2)))
    pieces = _once(ends, lambda items: _swept(
        items, state,
        lambda a, e: F.struct(
            e["at"].alias("at"),
            (a["fixed"] - F.when(F.abs(e["turn"]) == 1, e["turn"]).otherwise(0)).alias("fixed"),
            (a["random"] - F.when(F.abs(e["turn"]) == 2, e["turn"]).otherwise(0)).alias("random")),
        lambda a, e: F.when((a["fixed"] == 0) & (a["random"] > 0) & (e["at"] - a["at"] >= LONG),
                            _span(a["at"], F.lit(KINDS.index("random")), e["at"]))))
    return F.when(F.size("fixed") == 0, F.col("random")).otherwise(pieces)


def _ratio(token: Column, code: list[str], ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token, summed over its pairs of characters."""
    codes = F.split(F.lit(",".join(code)), ",").cast("array<int>")
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    place = F.transform(F.split(token, ""), lambda c: codes[F.ascii(c)])
    pairs = F.zip_with(place, F.slice(place, 2, F.length(token)),
                       lambda a, b: F.coalesce(table[a * len(ALPHABET) + b], F.lit(0.0)))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)


def described(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(x) for x in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redact(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by REDACTED; texts without one stay as they are."""
    found = find(docs, ratios, text_col)
    # Spans that overlap or touch become one; then the text between them is kept.
    ends = F.array_sort(_edges(F.col("spans"), 1))
    state = F.struct(F.lit(0).alias("start"), F.lit(0).alias("open"))
    merged = _once(ends, lambda items: _swept(
        items, state,
        lambda a, e: F.struct(F.when(a["open"] == 0, e["at"]).otherwise(a["start"]).alias("start"),
                              (a["open"] - e["turn"]).alias("open")),
        lambda a, e: F.when(a["open"] - e["turn"] == 0, _span(a["start"], F.lit(0), e["at"]))))
    gaps = F.zip_with(F.concat(F.array(F.lit(0)), F.col("merged")["stop"]),
                      F.concat(F.col("merged")["start"], F.array(F.length("text"))),
                      lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")))
    kept = _once(_blocks(F.col("text")), lambda blocks: F.transform(
        gaps, lambda gap: _part(blocks, gap["start"], gap["stop"])))
    clean = F.when(F.size("spans") == 0, F.col("row")[text_col]).otherwise(F.array_join(kept, REDACTED))
    return (found.withColumn("merged", merged)
            .select("row", clean.alias("clean"))
            .select(*[F.col("clean").alias(c) if c == text_col else F.col("row")[c].alias(c)
                      for c in docs.columns]))

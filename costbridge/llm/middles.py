"""Turn texts into fill-in-the-middle samples, in whole Arrow batches.

A text is cut into units, a word with the white space before it each. Two cuts
part the units into prefix, middle and suffix, which are written in another
order with a mark before each, so that a model learns to write the middle last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
# The order of the parts in each form; a plain text is left as it is.
FORMS = {"psm": ["prefix", "suffix", "middle"], "spm": ["suffix", "prefix", "middle"]}
ROLES = ["prefix", "middle", "suffix"]

# White space is ASCII white space; the pattern reads bytes.
UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
# Ends a unit while a batch is cut; this byte never occurs in UTF-8.
END = b"\xff"
EMPTY = pa.scalar(b"", pa.large_binary())


def units(texts: pa.Array) -> pa.ListArray:
    """The units of each text, as lists of bytes; none for an empty text."""
    ended = pc.replace_substring_regex(texts.cast(pa.large_binary()), UNIT, rb"\0" + END)
    cut = pc.split_pattern(ended, END)  # an empty piece follows each text's last end
    pieces = pc.list_flatten(cut)
    last = np.zeros(len(pieces), dtype=bool)
    last[np.cumsum(pc.list_value_length(cut)) - 1] = True
    return _lists(pieces.filter(pa.array(~last)), np.asarray(pc.list_value_length(cut)) - 1)


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), values)


def parts(cut: pa.ListArray, first: np.ndarray, second: np.ndarray) -> dict[str, pa.Array]:
    """Prefix, middle and suffix of each list of units, joined; the cuts are unit numbers."""
    parent = np.asarray(pc.list_parent_indices(cut))
    begin = np.cumsum(pc.list_value_length(cut)) - np.asarray(pc.list_value_length(cut))
    ordinal = np.arange(len(parent)) - begin[parent]
    role = (ordinal >= first[parent]).astype(int) + (ordinal >= second[parent])
    values = pc.list_flatten(cut)
    return {name: pc.binary_join(_lists(values.filter(pa.array(role == k)),
                                        np.bincount(parent[role == k], minlength=len(cut))), EMPTY)
            for k, name in enumerate(ROLES)}


def _written(form: str, part: dict[str, pa.Array]) -> pa.Array:
    pieces = [x for name in FORMS[form] for x in (pa.scalar(MARKS[name].encode(), pa.large_binary()), part[name])]
    return pc.binary_join_element_wise(*pieces, EMPTY)


def middles_last(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                 rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) of every row.

    ``rate`` percent of the texts are rewritten, ``suffix_first`` percent of these
    with the suffix first (spm), the others with the prefix first (psm). Which
    ones, and where they are cut, follows from ``seed`` and id alone, so rows with
    equal ids fare alike and a null id counts as an empty one. ``n`` counts units. Empty
    texts and texts that hold a mark stay plain; null texts are empty ones. Other
    columns are not read; an empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    dice = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"dice{k}") for k in range(4)]
    text = F.coalesce(text_col, F.lit(""))
    marked = F.lit(False)
    for mark in MARKS.values():
        marked = marked | F.contains(text, F.lit(mark))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), *dice).select(
        "id", "text", "dice0", "dice1",
        F.when((text == "") | marked | (F.col("dice2") % 100 >= rate), "plain")
        .when(F.col("dice3") % 100 < suffix_first, "spm").otherwise("psm").alias("form"))

    def rewritten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = units(batch["text"])
            n = np.asarray(pc.list_value_length(cut)).astype(np.int64)
            one, other = (np.asarray(batch[c]) % (n + 1) for c in ("dice0", "dice1"))
            part = parts(cut, np.minimum(one, other), np.maximum(one, other))
            form = batch["form"]
            plain = pc.equal(form, "plain")
            output = pc.if_else(plain, batch["text"].cast(pa.large_binary()), pc.if_else(
                pc.equal(form, "spm"), _written("spm", part), _written("psm", part)))
            chars = [pc.if_else(plain, None, pc.utf8_length(part[x].cast(pa.large_string())).cast(pa.int64()))
                     for x in ("prefix", "middle")]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n), form, *chars, output.cast(pa.large_string()).cast(pa.string())],
                names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(rewritten, f"id {rows.dtypes[0][1]}, n long, form string, prefix_chars long, "
                                      "middle_chars long, output string")


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that ``output`` in ``form`` was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    piece = F.split(output, "|".join(MARKS.values()))
    value = F.when(form == "plain", output)
    for name, order in FORMS.items():
        value = value.when(form == name, F.concat(*[piece[order.index(role) + 1] for role in ROLES]))
    return value

"""Encode text to SentencePiece ids, sample segmentations, and decode them again.

Segmentations are sampled without replacement by Gumbel top-k: every path
through a text's lattice of pieces has a perturbed log-probability, and a
best-first search takes the paths in that order. A set of untried paths is
bounded by the Gumbel maximum of all of them at once, so only the paths that
are returned are ever walked. The texts of a pass go through each step together.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

SEED = 42
# Texts of about this many characters go through the steps together.
PASS_CHARS = 200_000
# Distinct words of about this many characters share one lattice.
WORD_CHARS = 120_000
# Texts of about this many bytes are taken from a batch at a time.
SLICE_BYTES = 4 << 20
# Pieces are frequent by their rank; ranks under this one count about alike.
RANK_OFFSET = 100.0
SLOT_BITS = 20
# Odd multipliers that keep the random streams of words, rounds and branches apart.
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_ROUND = np.uint64(0xD1342543DE82EF95)
MIX_WORD = np.uint64(0xA0761D6478BD642F)
MIX_BOUND = np.uint64(0xE7037ED1A0B428DB)
MIX_PICK = np.uint64(0x8EBC6AF09C88C6E3)


class Vocabulary:
    """A model's pieces with their ids and log-probabilities.

    The model's scores are the order in which pieces were merged. By Zipf's law
    a piece's chance falls with that rank. Bytes spell what no piece holds.
    Pieces and all their beginnings lie in a hash table that arrays can search.
    """

    def __init__(self, model: bytes, smoothness: float = 1.0):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(processor.get_piece_size()) if not (
            processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
        # The word mark stands for a space, so pieces are matched against the text itself.
        ids = {processor.id_to_piece(i).replace("▁", " "): i for i in plain}
        self.chances = np.zeros(processor.get_piece_size())
        self.chances[plain] = [1 / (RANK_OFFSET - min(0.0, processor.get_score(i))) for i in plain]
        self.chances /= self.chances.sum()
        self.byte_chance = smoothness * math.log(self.chances[plain].min())
        with np.errstate(divide="ignore"):
            self.chances = smoothness * np.log(self.chances)
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spellings = pa.array([bytes([self.bytes.index(i)]) if processor.is_byte(i) else
                                   processor.id_to_piece(i).replace("▁", " ").encode()
                                   for i in range(processor.get_piece_size())], pa.large_binary())
        self.longest = max(map(len, ids))
        self.keys = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.values = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        for start in {x[:n] for x in ids for n in range(1, len(x) + 1)}:
            key = 0
            for c in start:
                key = (key * int(MIX) + ord(c) + 1) % (1 << 64)
            slot = (key * int(MIX) % (1 << 64)) >> (64 - SLOT_BITS)
            while self.keys[slot]:
                slot = (slot + 1) % (1 << SLOT_BITS)
            self.keys[slot], self.values[slot] = key, ids.get(start, -1)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key begins a piece, and the id of the piece that it spells or -1."""
        slot = ((keys * MIX) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        held = self.keys[slot]
        begins, ids = held == keys, self.values[slot]
        other = np.flatnonzero(~begins & (held != 0))
        while len(other):
            slot[other] = (slot[other] + 1) % (1 << SLOT_BITS)
            held = self.keys[slot[other]]
            same = held == keys[other]
            begins[other[same]] = True
            ids[other[same]] = self.values[slot[other[same]]]
            other = other[~same & (held != 0)]
        return begins, np.where(begins, ids, -1)

    def spelt(self, ids: pa.ListArray) -> pa.Array:
        """The texts that sampled ids spell, without the space that is put in front."""
        pieces = self.spellings.take(ids.values)
        # Spellings lie end to end, so a text is all from its first piece to its last.
        ends = np.frombuffer(pieces.buffers()[1], dtype=np.int64)[np.asarray(ids.offsets)]
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pieces.buffers()[2]])
        return pc.utf8_slice_codeunits(texts.cast(pa.large_string()), 1).cast(pa.string())


def words(text: str) -> list[str]:
    """Cut a text where no piece crosses: before each run of spaces. A space is put in front."""
    parts = f" {text}".split(" ")[1:]
    if "" not in parts:
        return parts
    out, spaces = [], ""
    for part in parts:
        if part:
            out.append(spaces + part)
            spaces = ""
        else:
            spaces += " "
    return [*out, spaces[1:]] if spaces else out


class Lattices:
    """The lattices of distinct words, end to end: a node for each character, edges by node.

    ``share`` is the chance of taking an edge at its node over all ways to the
    word's end, ``run`` the shares up to and with this edge. An edge's ``piece`` is
    ``-1 - character`` where bytes spell it. ``stop`` is -1 at a word's end.
    """

    def __init__(self, vocabulary: Vocabulary, distinct: list[str]):
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) + 1
        chars = np.frombuffer((" " + " ".join(distinct)).encode("utf-32-le"), dtype=np.uint32) if distinct else \
            np.empty(0, dtype=np.uint32)
        n = len(chars)
        self.start = np.cumsum(sizes) - sizes
        end = np.repeat(self.start + sizes, sizes)
        codes = chars.astype(np.uint64) + np.uint64(1)
        at, keys, found = np.arange(n, dtype=np.int32), np.zeros(n, dtype=np.uint64), []
        alone = np.ones(n, dtype=bool)
        for length in range(1, vocabulary.longest + 1):
            keys = keys * MIX + codes[at + length - 1]
            begins, ids = vocabulary.find(keys)
            whole = ids >= 0
            found.append((at[whole], np.full(whole.sum(), length, dtype=np.int32), ids[whole]))
            if length == 1:
                alone[at[whole]] = False
            begins &= at + length < end[at]
            at, keys = at[begins], keys[begins]
        spelt = np.flatnonzero(alone).astype(np.int32)
        found.append((spelt, np.ones(len(spelt), dtype=np.int32), -1 - chars[spelt].astype(np.int32)))
        # Longer pieces first: they are mostly taken, so a search by share ends early.
        node, length, piece = (np.concatenate(x) for x in zip(*found[::-1]))
        order = np.argsort(node, kind="stable")
        length, piece = length[order], piece[order]
        edges = np.bincount(node, minlength=n)
        node = np.repeat(np.arange(n, dtype=np.int32), edges)
        self.first = np.concatenate([[0], np.cumsum(edges)])
        chance = vocabulary.chances[np.maximum(piece, 0)]
        spelt = np.flatnonzero(piece < 0)
        chance[spelt] = vocabulary.byte_chance * (
            1 + np.searchsorted([0x80, 0x800, 0x10000], -1 - piece[spelt], side="right"))
        # Nodes are summed up from their words' ends; the node past all of them stands for every end.
        ahead, stop = np.zeros(n + 1), node + length
        past = stop == np.repeat(end, edges)
        stop[past] = n
        left = end - np.arange(n)
        if left.max(initial=0) < 1 << 15:
            left = left.astype(np.int16)  # sorted in linear time
        nodes = np.argsort(left, kind="stable")
        order = np.argsort(np.repeat(left, edges), kind="stable")
        starts = np.concatenate([[0], np.cumsum(edges[nodes])])
        alone, onward = chance[order], stop[order]
        levels = np.cumsum(np.unique(left, return_counts=True)[1]).tolist()
        for a, b in zip([0, *levels], levels):
            some = slice(starts[a], starts[b])
            ahead[nodes[a:b]] = np.logaddexp.reduceat(alone[some] + ahead[onward[some]], starts[a:b] - starts[a])
        self.chance = chance + ahead[stop] - np.repeat(ahead[:-1], edges)
        run = np.concatenate([[0.0], np.cumsum(np.exp(self.chance))])
        self.run = run[1:] - np.repeat(run[self.first[:-1]], edges)
        if n:
            self.run[self.first[1:] - 1] = 2.0  # a node's last edge takes what rounding leaves
        stop[past] = -1
        self.node, self.stop, self.piece = node, stop, piece

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample the edges from each node to its word's end: (edges, position in ``nodes``), ordered."""
        taken, places, place = [], [], np.arange(len(nodes))
        while len(nodes):
            seeds = seeds + MIX
            chance, edge = uniform(seeds), self.first[nodes]
            on = np.flatnonzero(chance >= self.run[edge])
            while len(on):
                edge[on] += 1
                on = on[chance[on] >= self.run[edge[on]]]
            taken.append(edge)
            places.append(place)
            nodes = self.stop[edge]
            more = nodes >= 0
            nodes, place, seeds = nodes[more], place[more], seeds[more]
        if not taken:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        places = np.concatenate(places)
        order = np.argsort(places, kind="stable")
        return np.concatenate(taken)[order], places[order]


def uniform(seeds: np.ndarray) -> np.ndarray:
    """A number in (0, 1) for each 64-bit seed; neighbouring seeds give unrelated numbers."""
    x = (seeds ^ (seeds >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(np.float64) / 2.0 ** 52 + 2.0 ** -53


def sample(lattices: Lattices, texts: list[np.ndarray], keys: np.ndarray,
           k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` distinct paths as (edges, log-probability, inclusion score).

    ``texts`` hold the words' first nodes, ``keys`` a seed for each text. The score
    is the chance that a path with this probability is among the paths returned,
    given the best perturbed value left out: 1 if there is no other.
    """
    n = len(texts)
    found: list[list] = [[] for _ in range(n)]
    heaps: list[list] = [[] for _ in range(n)]
    # Of each text in turn: the value to stay under, the kept part of a path, edges barred after it.
    value = -np.log(-np.log(uniform(keys)))
    turn, kept = np.arange(n), [np.empty(0, dtype=np.int64)] * n
    barred: list[frozenset] = [frozenset()] * n
    rest = texts
    for round_ in range(k):
        sizes = np.fromiter(map(len, rest), np.int64, len(rest))
        owner = np.repeat(np.arange(len(rest)), sizes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        base = keys[turn] + MIX_ROUND * np.full(len(turn), round_ + 1, dtype=np.uint64)
        seeds = (base[owner] ^ (within.astype(np.uint64) * MIX_WORD)) * MIX
        edges, place = lattices.walk(np.concatenate(rest) if len(rest) else np.empty(0, dtype=np.int64), seeds)
        cuts = np.searchsorted(owner[place], np.arange(len(rest) + 1)) if len(place) else np.zeros(len(rest) + 1, int)
        # The last kept edge is the branch: what is still barred there stays so.
        whole = [np.concatenate([kept[i], edges[cuts[i]:cuts[i + 1]]]) for i in range(len(rest))]
        lengths = np.fromiter(map(len, whole), np.int64, len(whole))
        path = np.concatenate(whole)
        first = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(whole)), lengths)
        chance = lattices.chance[path]
        total = np.concatenate([[0.0], np.cumsum(chance)])
        before = total[:-1] - total[first][owner]
        branch = np.maximum(np.fromiter(map(len, kept), np.int64, len(kept)) - 1, 0)
        # At each step from the branch on, the edges not taken hold all untried paths.
        left = -np.expm1(np.minimum(chance, 0.0))
        for i in [i for i, x in enumerate(barred) if x]:
            j = first[i] + branch[i]
            ways = range(lattices.first[lattices.node[path[j]]], lattices.first[lattices.node[path[j]] + 1])
            left[j] = sum(math.exp(lattices.chance[e]) for e in ways if e not in barred[i] and e != path[j])
        node = lattices.node[path]
        open_ = np.flatnonzero((lattices.first[node + 1] - lattices.first[node] > 1) & (left > 1e-12)
                               & (np.arange(len(path)) >= (first + branch)[owner]))
        mass = before[open_] + np.log(left[open_])
        noise = uniform((base[owner[open_]] ^ ((open_ - first[owner[open_]]).astype(np.uint64)
                                              * MIX_BOUND)) * MIX)
        # The best of those paths, given that it is below the path just taken.
        bound = mass - np.logaddexp(mass - value[owner[open_]], np.log(-np.log(noise)))
        spans = np.searchsorted(owner[open_], np.arange(len(whole) + 1))
        turns = []
        for i, text in enumerate(turn):
            found[text].append((whole[i], float(total[first[i] + lengths[i]] - total[first[i]])))
            some = bound[spans[i]:spans[i + 1]]
            wanted = k - round_  # no more of this path's branches can be reached, with one for the score
            best = [int(some.argmax())] if wanted == 1 and len(some) else np.argsort(-some)[:wanted].tolist()
            for j in best:
                at = int(open_[spans[i] + j] - first[i])
                shut = {int(whole[i][at])} | (barred[i] if at == branch[i] else frozenset())
                heapq.heappush(heaps[text], (-float(some[j]), round_, at, whole[i], frozenset(shut)))
            if heaps[text] and round_ < k - 1:
                turns.append((text, *heapq.heappop(heaps[text])))
        if not turns:
            break
        turn = np.array([t[0] for t in turns])
        value = np.array([-t[1] for t in turns])
        picks = uniform((keys[turn] ^ MIX_PICK) + MIX_ROUND * np.full(len(turn), round_ + 1, dtype=np.uint64))
        kept, barred, rest = [], [], []
        for (text, _, _, at, old, shut), pick in zip(turns, picks):
            here = lattices.node[old[at]]
            ways = [e for e in range(lattices.first[here], lattices.first[here + 1]) if e not in shut]
            share = np.cumsum(np.exp(lattices.chance[ways]))
            edge = ways[min(int(np.searchsorted(share, pick * share[-1])), len(ways) - 1)]
            # Words after the branch are walked anew, the branch's own word from the edge's end.
            after = texts[text][int((lattices.stop[old[:at]] < 0).sum()) + 1:]
            stop = lattices.stop[edge]
            kept.append(np.append(old[:at], edge))
            barred.append(shut)
            rest.append(np.append(stop, after) if stop >= 0 else after)
    least = [-heap[0][0] if heap else -math.inf for heap in heaps]
    return [[(p, c, -math.expm1(-math.exp(min(c - low, 700.0)))) for p, c in paths]
            for paths, low in zip(found, least)]


def numbered(texts: list[str]) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """Consecutive texts as numbers of their words, with the words that the numbers stand for.

    Most words are frequent, so many texts share a modest list of words.
    """
    number: dict[str, int] = defaultdict(count().__next__)
    numbers, size = [], 0
    for text in texts:
        parts, known = words(text), len(number)
        numbers.append(np.fromiter(map(number.__getitem__, parts), np.int64, len(parts)))
        size += sum(map(len, islice(reversed(number), len(number) - known)))
        if size > WORD_CHARS:
            yield list(number), numbers
            number = defaultdict(count().__next__)
            numbers, size = [], 0
    if numbers:
        yield list(number), numbers


def segmentations(vocabulary: Vocabulary, texts: list[str], keys: list[object],
                  k: int) -> Iterator[list[list[tuple[np.ndarray, float, float]]]]:
    """For each text in turn up to ``k`` distinct (ids, log-probability, inclusion score), pass by pass."""
    seeds = np.array([xxhash.xxh64_intdigest(str(key), SEED) for key in keys], dtype=np.uint64)
    sizes = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    done = 0
    for distinct, numbers in numbered(texts):
        lattices = Lattices(vocabulary, distinct)
        passes = sizes[done:done + len(numbers)] // PASS_CHARS
        cuts = [*np.flatnonzero(np.diff(passes, prepend=-1)).tolist(), len(numbers)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            nodes = [lattices.start[x] for x in numbers[a:b]]
            yield [[(_ids(lattices.piece[path], vocabulary), chance, score) for path, chance, score in paths]
                   for paths in sample(lattices, nodes, seeds[done + a:done + b], k)]
        done += len(numbers)


def _ids(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Piece ids, with characters that no piece holds spelt in bytes."""
    spelt = np.flatnonzero(pieces < 0)
    if not len(spelt):
        return pieces
    spellings = [[vocabulary.bytes[b] for b in chr(-1 - p).encode()] for p in pieces[spelt].tolist()]
    sizes = np.ones(len(pieces), dtype=np.int64)
    sizes[spelt] = [len(x) for x in spellings]
    out = np.repeat(pieces, sizes)
    out[out < 0] = list(chain.from_iterable(spellings))
    return out


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch of (id, text) by the size of their texts."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0)).astype(np.int64))
    edges = [0, *(np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1).tolist(), len(sizes)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def sampled(docs: DataFrame, model: str, k: int = 2, smoothness: float = 1.0,
            id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """(id, sample, ids, log_probability, inclusion) with up to ``k`` rows for each row of ``docs``.

    ``model`` is the path of a SentencePiece model with byte fallback; its content
    is sent to the executors. Samples are numbered from 0 in the order found and
    are distinct; a text with fewer segmentations gives fewer. Rows are seeded by
    their id, so equal rows give equal samples. An empty or null text has the one
    segmentation of the space that the model puts before every text. Decoding any sample gives the
    text back; with ``decoded`` a column ``text`` holds what the ids spell.
    """
    with open(model, "rb") as file:
        content = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(content, smoothness)
        for batch in chain.from_iterable(map(_slices, batches)):
            keys, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            first = 0
            for found in segmentations(vocabulary, texts, keys, k):
                ids, chances, scores = zip(*chain.from_iterable(found))
                rows = np.repeat(np.arange(first, first + len(found)), [len(paths) for paths in found])
                first += len(found)
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                columns = {
                    "id": batch.column(0).take(pa.array(rows)),
                    "sample": pa.array([i for paths in found for i in range(len(paths))], pa.int32()), "ids": lists,
                    "log_probability": pa.array(chances, pa.float64()), "inclusion": pa.array(scores, pa.float64())}
                if decoded:
                    columns["text"] = vocabulary.spelt(lists)
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.select(F.col(id_col).alias("id")).dtypes[0][1]
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, sample int, ids array<int>, log_probability double, inclusion double"
                        + ", text string" * decoded))


def encode(texts: str, model: str):
    """Column of the ids of the model's own best segmentation of column ``texts``; null stays null."""
    with open(model, "rb") as file:
        content = file.read()

    @F.pandas_udf(ArrayType(IntegerType()))
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        for batch in batches:
            yield pd.Series([None if t is None else processor.encode(t) for t in batch], dtype=object)

    return of(texts)


def decode(ids: str, model: str):
    """Column of the texts that the id lists in column ``ids`` spell; null stays null."""
    with open(model, "rb") as file:
        content = file.read()

    @F.pandas_udf(StringType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        for batch in batches:
            yield pd.Series([None if x is None else processor.decode(x.tolist()) for x in batch],
                            dtype=object)

    return of(ids)

"""Periodic runs: stretches of words that repeat with some period, found by internal pattern matching.

The texts of a batch are read as one sequence in which words of different texts
never equal each other. Doubling sorts all blocks of 1, 2, 4, ... words; the last
step gives the suffix array, in which equal blocks of any such length are
neighbours. A wavelet tree over it answers where a block occurs next after a
given place.

A run repeats every block it holds one period later. Blocks of each length are
therefore laid over the text at even distances, and each one looks for itself in
the window that holds the periods of its scale. Occurrences that overlap by half
or more form an arithmetic progression, which is skipped as a whole; its ends
give the candidate periods. A candidate is a run if the words around it agree
for long enough, which the sorted blocks tell in steps of halving length.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from strata.llm.text import quoted, with_results

#: Words searched at once; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 18

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
RESULT = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed_text", StringType())])
ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))


class SortedBlocks:
    """Ranks of all blocks of 2**k words for each k, and the suffix array they end in.

    The rank of a block is the place of the first suffix that starts with it.
    Blocks that reach past the end equal no other.
    """

    def __init__(self, codes: np.ndarray):
        self.size = size = len(codes)
        self.suffixes = np.argsort(codes, kind="stable")
        ordered = codes[self.suffixes]
        first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        rank = np.full(size + 1, -1, np.int32)
        rank[self.suffixes] = np.maximum.accumulate(np.where(first, np.arange(size), 0))
        self.ranks, length = [rank], 1
        open_places = np.flatnonzero(~(first & np.append(first[1:], True)))
        while len(open_places):
            starts = self.suffixes[open_places]
            keys = rank[starts] * np.int64(size + 1) + rank[np.minimum(starts + length, size)] + 1
            order = np.argsort(keys, kind="stable")
            starts, keys = starts[order], keys[order]
            first = np.concatenate([[True], keys[1:] != keys[:-1]])
            rank = rank.copy()
            rank[starts] = open_places[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
            self.suffixes[open_places] = starts
            self.ranks.append(rank)
            open_places, length = open_places[~(first & np.append(first[1:], True))], 2 * length

    def equal_after(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words from ``one`` on equal those from ``other`` on; ``one < other``."""
        at = one.copy()
        for k in reversed(range(len(self.ranks))):
            rank = self.ranks[k]
            at += (rank[np.minimum(at, self.size)] == rank[np.minimum(at + other - one, self.size)]) * np.int64(1 << k)
        return at - one

    def equal_before(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words before ``one`` equal those before ``other``."""
        at = one.copy()
        for k in reversed(range(len(self.ranks))):
            rank, back = self.ranks[k], np.maximum(at - (1 << k), 0)
            at -= ((at >> k > 0) & (rank[back] == rank[back + other - one])) * np.int64(1 << k)
        return one - at


class WaveletTree:
    """Numbers in a fixed order; finds the next larger number within any stretch of them."""

    def __init__(self, numbers: np.ndarray, bound: int):
        self.beyond, self.levels = bound, []
        for bit in reversed(range(max(1, bound.bit_length()))):
            high = (numbers >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~high)])
            self.levels.append((bit, zeros, zeros[-1]))
            numbers = np.concatenate([numbers[~high], numbers[high]])

    def successor(self, start: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number of at least ``least`` between two places, or the bound if there is none."""
        low, high, smaller = start, end, np.zeros(len(start), np.int64)
        for bit, zeros, ones_from in self.levels:
            up, a, b = (least >> bit & 1).astype(bool), zeros[low], zeros[high]
            smaller += np.where(up, b - a, 0)
            low, high = np.where(up, ones_from + low - a, a), np.where(up, ones_from + high - b, b)
        found = smaller < end - start
        low, high, left, number = start, end, smaller, np.zeros(len(start), np.int64)
        for bit, zeros, ones_from in self.levels:
            a, b = zeros[low], zeros[high]
            up = left >= b - a
            left = np.where(up, left - (b - a), left)
            number += up * np.int64(1 << bit)
            low, high = np.where(up, ones_from + low - a, a), np.where(up, ones_from + high - b, b)
            low, high = np.minimum(low, zeros.size - 1), np.minimum(high, zeros.size - 1)
        return np.where(found, number, self.beyond)


def candidate_pairs(blocks: SortedBlocks, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places that hold equal blocks one period apart, at least one pair of every run.

    The lowest scale is the greatest whose blocks fit into half the shortest
    run; it takes all shorter periods too.
    """
    size, pairs = blocks.size, [np.empty((2, 0), np.int64)]
    half = -(-min_words // 2)
    lowest = max(k for k in range(half.bit_length() + 1) if k == 0 or 3 << k < 2 * (half + 1))
    if len(blocks.ranks) <= lowest:
        return pairs[0][0], pairs[0][1]
    copies = np.bincount(blocks.ranks[lowest][:-1], minlength=size)
    repeated = copies[blocks.ranks[lowest][blocks.suffixes]] > 1
    places = np.concatenate([[0], np.cumsum(repeated)])
    tree = WaveletTree(blocks.suffixes[repeated], size)
    for k in range(lowest, len(blocks.ranks)):
        length, rank = 1 << k, blocks.ranks[k]
        shortest, longest = (1 if k == lowest else 3 * length // 2), 3 * length - 1
        copies = np.bincount(rank[:-1], minlength=size)
        at = np.arange(0, size, max(1, length // 2))
        at = at[copies[rank[at]] > 1]
        stretch = places[rank[at]], places[rank[at] + copies[rank[at]]]

        def occurrences(stretch, least):
            """The next occurrence, the last of its progression, the progression's step (0: alone) and reach."""
            first = tree.successor(*stretch, least)
            second = tree.successor(*stretch, np.minimum(first + 1, size))
            step = np.where((second < size) & (2 * (second - first) <= length), second - first, 0)
            last, low, high = first.copy(), first.copy(), first + length
            many = np.flatnonzero(step)
            one, other = first[many], second[many]
            low[many] = one - blocks.equal_before(one, other)
            high[many] = other + blocks.equal_after(one, other)
            last[many] += (high[many] - length - one) // step[many] * step[many]
            return first, last, step, low, high

        _, last, step, low, high = occurrences(stretch, at)
        first = at - np.where(step, (at - low) // np.maximum(step, 1) * step, 0)
        own = (step >= shortest) & (step > 0)
        pairs.append(np.stack([at[own], at[own] + step[own]]))
        reached = last
        while len(at):
            next_first, next_last, next_step, next_low, next_high = occurrences(stretch, np.minimum(reached + 1, size))
            near = next_first <= np.minimum(at + longest, size - 1)
            at, first, last, step, low, high = (x[near] for x in (at, first, last, step, low, high))
            next_first, next_last, next_step, next_low, next_high = (
                x[near] for x in (next_first, next_last, next_step, next_low, next_high)
            )
            stretch = stretch[0][near], stretch[1][near]
            for one, other in ((first, next_first), (last, next_last)):
                fits = (other - one >= shortest) & (other - one <= longest)
                pairs.append(np.stack([one[fits], other[fits]]))
            # Where two progressions touch, every further step is a period of its own.
            touching = np.flatnonzero((step > 0) & (next_step > 0) & (high >= next_low))
            by, nearest = step[touching], (next_first - last)[touching]
            lower = nearest + np.maximum(0, -(-(shortest - nearest) // by)) * by
            upper = np.minimum.reduce([x[touching] for x in (next_last - first, high - low, next_high - next_low)])
            times = np.maximum(0, (np.minimum(upper, longest) - lower) // by + 1)
            which = np.repeat(np.arange(len(touching)), times)
            periods = lower[which] + by[which] * (np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times))
            one = np.minimum(last[touching][which], next_last[touching][which] - periods)
            pairs.append(np.stack([one, one + periods]))
            reached = next_last
    return tuple(np.unique(np.concatenate(pairs, axis=1), axis=1))


def runs_of(codes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least two periods and ``min_words`` words, by start and period."""
    if not len(codes):
        return (np.empty(0, np.int64),) * 3
    blocks = SortedBlocks(codes)
    one, other = candidate_pairs(blocks, min_words)
    start, end, period = one - blocks.equal_before(one, other), other + blocks.equal_after(one, other), other - one
    long_enough = end - start >= np.maximum(min_words, 2 * period)
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.flatnonzero((np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0))
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def search(texts: list[list[bytes]], min_words: int) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without repetitions."""
    codes, next_code = [], count()
    for words in texts:
        of_word = defaultdict(next_code.__next__)  # new for each text, so that no run crosses texts
        codes.append(np.fromiter(map(of_word.__getitem__, words), np.int64, len(words)))
    start, length, period = runs_of(np.concatenate(codes), min_words)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    depth = np.zeros(sizes.sum() + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    repeated = np.cumsum(depth) > 0
    bounds = np.searchsorted(start, np.append(begins, sizes.sum()))
    runs, collapsed = [], []
    for words, begin, low, high in zip(texts, begins.tolist(), bounds[:-1], bounds[1:]):
        found = zip((start[low:high] - begin).tolist(), length[low:high].tolist(), period[low:high].tolist())
        runs.append([dict(zip(RUN.names, run)) for run in found])
        if high > low:
            words = [words[at] for at in np.flatnonzero(~repeated[begin : begin + len(words)])]
        collapsed.append(b" ".join(words))
    return runs, collapsed


def find_runs(docs: DataFrame, text: str = "text", min_words: int = 12) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to every document.

    A run is a stretch of consecutive words, as long as possible, in which words
    one period apart are equal. It holds its smallest period at least twice and
    ``min_words`` words or more. ``runs`` lists start (a word's number from 0),
    length and period, by start and then period. ``collapsed_text`` holds the
    words that no run repeats, that is, all but those behind the first period of
    a run, joined by single spaces.

    Texts are searched whole, in one pass without a shuffle. A null or empty
    text has no runs and an empty ``collapsed_text``; repeated rows get equal
    results; an empty table gives an empty one; input columns named like a
    result are replaced.
    """

    def batch(texts: pa.Array) -> pa.Array:
        runs, collapsed, waiting, words = [], [], [], 0
        for raw in texts.to_pylist():
            waiting.append((raw or b"").split())
            words += len(waiting[-1])
            if words >= WORDS_AT_ONCE:
                for results, found in zip((runs, collapsed), search(waiting, min_words)):
                    results += found
                waiting, words = [], 0
        if waiting:
            for results, found in zip((runs, collapsed), search(waiting, min_words)):
                results += found
        return pa.StructArray.from_arrays([pa.array(runs, ARROW_RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())], RESULT.names)

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    udf = F.arrow_udf(batch, RESULT).asNondeterministic()
    return with_results(docs, udf(F.col(quoted(text)).cast("binary")), RESULT)


def summarise_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smaller period; a
    document without runs has nulls there. ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the collapsed text.
    """
    found = find_runs(docs.select(F.col(quoted(id_column)).alias(id_column), F.col(quoted(text)).alias("_text")), "_text")
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, -run.start, -run.period)))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("_longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    ).selectExpr(
        quoted(id_column),
        "n_runs",
        "-_longest.col2 AS start",
        "_longest.length AS length",
        "-_longest.col3 AS period",
        "1000 * _longest.length DIV -_longest.col3 AS exponent_milli",
        "runs_sha256",
        "collapsed_sha256",
    )

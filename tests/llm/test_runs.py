"""Periodic runs against a search of every period, and odd rows."""

import hashlib
import random
import time

import numpy as np

from strata.llm.runs import find_runs, runs_of, summarise_runs


def every_run(words, min_words):
    """All runs by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(min_words, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_a_full_search():
    draw = random.Random(7)
    for _ in range(1500):
        letters, size = draw.choice([1, 2, 2, 3, 4]), draw.randrange(draw.choice([20, 60, 200]))
        words = [draw.randrange(letters) for _ in range(size)]
        for _ in range(draw.randrange(4) if size > 4 else 0):
            start = draw.randrange(size)
            period = draw.randrange(1, size - start + 1)
            for at in range(start, draw.randrange(start, size + 1)):
                words[at] = words[start + (at - start) % period]
        min_words = draw.choice([2, 5, 12, 12, 20])
        found = list(zip(*(part.tolist() for part in runs_of(np.array(words, np.int64), min_words))))
        assert found == every_run(words, min_words), (min_words, words)


def test_a_long_text_of_one_word_takes_little_time():
    started = time.process_time()
    start, length, period = runs_of(np.zeros(300_000, np.int64), 12)
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0], [300_000], [1])
    assert time.process_time() - started < 30


def test_runs_of_odd_rows(spark):
    twice = "one two three four five six " * 2
    rows = [(1, None), (2, ""), (3, " \n"), (4, twice), (4, twice), (5, "start " + twice + "end"), (None, "a " * 12), (6, "a " * 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS RUNS")
    found = [(row.doc_id, [tuple(run) for run in row.runs], row.collapsed_text) for row in find_runs(docs).collect()]
    six = "one two three four five six"
    assert sorted(found, key=str) == sorted(
        [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 12, 6)], six), (4, [(0, 12, 6)], six),
         (5, [(1, 12, 6)], f"start {six} end"), (None, [(0, 12, 1)], "a"), (6, [], " ".join("a" * 11))],
        key=str,
    )
    assert find_runs(docs.limit(0)).count() == 0
    summary = {row.doc_id: row for row in summarise_runs(docs).collect()}
    assert summary[5][1:6] == (1, 1, 12, 6, 2000) and summary[1][1:6] == (0, None, None, None, None)
    assert summary[5].runs_sha256 == hashlib.sha256(b"1,12,6\n").hexdigest()

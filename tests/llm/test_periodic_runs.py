"""Runs against a search of every place and period."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from doclens.llm.periodic_runs import find_runs, periodic_runs


def runs_by_search(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(draw):
    """Random words of a small alphabet with stretches that repeat."""
    words = []
    for _ in range(draw.randint(1, 6)):
        unit = draw.choices("abcd", k=draw.randint(1, 7))
        words += (unit * draw.randint(1, 9))[:draw.randint(1, 60)] + draw.choices("abcdef", k=draw.randint(0, 5))
    return words


def test_runs_equal_a_search_of_all_places():
    draw = random.Random(3)
    for _ in range(1500):
        words = made_up_words(draw)
        assert find_runs(np.array([ord(w) for w in words])) == runs_by_search(words), words


def test_long_text_of_one_word():
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


def test_column_of_texts(spark):
    draw = random.Random(4)
    texts = [None, "", " \n\t", "a a a a a", "A a " * 4, "x y " * 6, *[" ".join(made_up_words(draw)) for _ in range(300)]]
    texts.append("one two  three\n" * 5000)
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(5)
    rows = {r.id: r.r for r in docs.select("id", periodic_runs(F.col("text")).alias("r")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_search(words) if len(words) < 9999 else [(0, len(words), 3)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[i].n_words == len(words)
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs(F.col("text"))).collect() == []

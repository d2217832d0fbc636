"""Phrases, word bursts and the monthly backtest, against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest

from doclens.operators import phrases as P
from doclens.operators.backtest import backtest_by_month
from doclens.operators.bursts import word_bursts

ARTICLES = "doc_id long, title string, text string, category string"
DATED = "doc_id long, title string, text string, section string, week date"


def test_phrases_are_read_from_left_to_right(spark):
    # Made-up articles and phrases: "new york", "york times", and "ha ha", which overlaps itself.
    rows = [(1, "new york", "times new york times", None), (2, None, "ha ha ha ha ha", None), (3, "", None, None)]
    tokens = P.successive_tokens(spark.createDataFrame(rows, ARTICLES))
    phrases = spark.createDataFrame([("new", "york"), ("york", "times"), ("ha", "ha")], "first string, second string")
    for n_phrases in (3, 10**9):  # Broadcast and shuffled.
        got = [tuple(r) for r in P.join_phrases(tokens, phrases, n_phrases).orderBy("doc_id", "pos").collect()]
        assert got == [(1, 0, "new york", "title"), (1, 1, "times", "text"), (1, 2, "new york", "text"), (1, 3, "times", "text"),
                       (2, 0, "ha ha", "text"), (2, 1, "ha ha", "text"), (2, 2, "ha", "text")]


def _best_runs(r: list[int], d: list[int]) -> list[tuple[int, int, int, float]]:
    """Every choice of weeks is tried: (first, last, articles, strength) of the best one's runs."""
    p, cost = sum(r) / sum(d), math.log(len(d))
    gains = [a * math.log(2) + (b - a) * math.log((1 - 2 * p) / (1 - p)) for a, b in zip(r, d)]
    best = (0.0, 0, [])
    for chosen in itertools.product((0, 1), repeat=len(d)):
        runs, at = [], 0
        for on, group in itertools.groupby(chosen):
            end = at + len(list(group))
            if on:
                runs.append((at, end - 1, sum(r[at:end]), sum(gains[at:end]) - cost))
            at = end
        total = sum(run[3] for run in runs)
        if total > best[0] + 1e-9 or (abs(total - best[0]) <= 1e-9 and sum(chosen) < best[1]):
            best = (total, sum(chosen), runs)
    return best[2]


def test_bursts_equal_brute_force(spark):
    monday = dt.date(2024, 1, 1)
    # Articles of a section in each week, and those with each made-up word; some weeks have none.
    articles = [6, 9, 0, 8, 7, 0, 0, 9, 6, 12]
    words = {"flood": [0, 6, 0, 7, 0, 0, 0, 1, 0, 0], "vote": [5, 0, 0, 0, 1, 0, 0, 8, 5, 0], "gap": [5, 0, 0, 7, 0, 0, 0, 0, 6, 0],
             "even": [2, 2, 0, 2, 2, 0, 0, 2, 2, 3], "rare": [0, 0, 0, 0, 3, 0, 0, 0, 0, 0], "usual": [4, 6, 0, 5, 5, 0, 0, 6, 4, 8]}
    rows = []
    for week, n in enumerate(articles):
        for i in range(n):
            text = " ".join(2 * [w for w, used in words.items() if i < used[week]])
            rows.append((len(rows), None, text, "News", monday + dt.timedelta(weeks=week)))
    want = set()
    for word, used in words.items():
        if 2 * sum(used) < sum(articles):
            want |= {(word, first, last, n, round(s, 9)) for first, last, n, s in _best_runs(used, articles)}
    got = {(r.term, (r.first_week - monday).days // 7, (r.last_week - monday).days // 7, r.n_articles, round(r.strength, 9))
           for r in word_bursts(spark.createDataFrame(rows, DATED)).collect()}
    assert got == want and {w[0] for w in want} >= {"flood", "vote"}


def test_bursts_and_backtest_without_articles(spark):
    none = spark.createDataFrame([], DATED)
    assert word_bursts(none).count() == 0
    assert backtest_by_month(none.withColumnRenamed("week", "month")).count() == 0

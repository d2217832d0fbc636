"""Find the weeks in which a section suddenly uses a word far more than usual.

A burst is a run of weeks in which the word is twice as likely as over the whole time. Each
run has a fixed cost, so short flickers don't count. The best runs come from one pass over
the weeks in which the word occurs: the weeks between them only matter by their articles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclens.operators.corpus import doc_term_counts
from doclens.session import cut_lineage

BURSTS = "section string, term string, first_week date, last_week date, n_articles long, strength double"
_RUN = "struct<first_week:date,last_week:date,n_articles:bigint,strength:double>"
_CHOICE = f"struct<total:double,weeks:int,closed:array<{_RUN}>,run:{_RUN}>"
#: Totals this close are tied.
_TIED = 1e-9


def word_bursts(corpus: DataFrame) -> DataFrame:
    """section, term, first_week, last_week, n_articles, strength of every burst.

    ``corpus``: doc_id, title, text, section, week (a Monday); one row per doc_id, nothing null
    but titles and texts. With p the share of the section's articles that contain the term, a
    burst week with r of d articles containing it gains r ln 2 + (d - r) ln((1 - 2p) / (1 - p));
    each run costs the logarithm of the number of weeks. Terms in half of a section's articles
    or more are left out. Of equally good choices, the one with the fewest weeks wins.
    """
    first, last = corpus.agg(F.min("week"), F.max("week")).first()
    if first is None:
        return corpus.sparkSession.createDataFrame([], BURSTS)
    cost = math.log((last - first).days // 7 + 1)
    # One row per section and calendar week.
    weeks = corpus.groupBy("section", "week").agg(F.count(F.lit(1)).alias("d"))
    so_far, whole = Window.partitionBy("section").orderBy("week"), Window.partitionBy("section")
    weeks = cut_lineage(weeks.select("section", "week", "d", F.sum("d").over(so_far).alias("until"), F.sum("d").over(whole).alias("size")))

    used = doc_term_counts(corpus, keep=["section", "week"]).groupBy("section", "term", "week").agg(F.count(F.lit(1)).alias("r"))
    # Sections and weeks are few, so no group holds more rows than there are weeks.
    terms = used.join(F.broadcast(weeks), ["section", "week"]).groupBy("section", "term").agg(
        F.sum("r").alias("n"), F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("week", "r", "d", "until"))).alias("weeks"))
    # Fewer articles can't make up for the cost of one run.
    likely = terms.filter((2 * F.col("n") < F.col("size")) & (F.col("n") * math.log(2) > cost))
    absent = F.log((F.col("size") - 2 * F.col("n")) / (F.col("size") - F.col("n")))
    found = likely.withColumn("absent", absent).select("section", "term", F.explode(_best_runs(F.col("weeks"), F.col("absent"), cost)).alias("b"))
    return found.select("section", "term", "b.*")


def _best_runs(weeks: Column, absent: Column, cost: float) -> Column:
    """The runs of highest total; ``absent`` is the gain of an article without the term."""
    nothing = F.struct(F.lit(0.0), F.lit(0), F.array(), F.lit(None)).cast(_CHOICE)
    start = F.struct(nothing.alias("best"), F.lit(None).cast(_CHOICE).alias("open"), F.lit(0).cast("long").alias("until"))

    def add(state: Column, at: Column) -> Column:
        gain = at["r"] * math.log(2) + (at["d"] - at["r"]) * absent
        best, running = state["best"], state["open"]
        begun = _choice(best["total"] + gain - cost, best["weeks"] + 1, _runs(best),
                        _run(at["week"], at["week"], at["r"], gain - cost))
        # The articles of the weeks between lack the term.
        more = gain + (at["until"] - at["d"] - state["until"]) * absent
        run = running["run"]
        longer = _choice(running["total"] + more, running["weeks"] + (F.datediff(at["week"], run["last_week"]) / 7).cast("int"),
                         running["closed"], _run(run["first_week"], at["week"], run["n_articles"] + at["r"], run["strength"] + more))
        return F.struct(best.alias("best"), _better(longer, begun).alias("open"), at["until"].alias("until"))

    def close(state: Column) -> Column:
        return F.struct(_better(state["open"], state["best"]).alias("best"), state["open"].alias("open"), state["until"].alias("until"))

    # Each step is bound to a name by a one-element array, so nothing is computed twice.
    return F.aggregate(weeks, start, lambda state, at: F.get(F.transform(F.array(add(state, at)), close), F.lit(0)),
                       lambda state: _runs(state["best"]))


def _run(first: Column, last: Column, n: Column, strength: Column) -> Column:
    return F.struct(first.alias("first_week"), last.alias("last_week"), n.alias("n_articles"), strength.alias("strength"))


def _choice(total: Column, weeks: Column, closed: Column, run: Column) -> Column:
    return F.struct(total.alias("total"), weeks.alias("weeks"), closed.alias("closed"), run.alias("run"))


def _runs(choice: Column) -> Column:
    return F.when(choice["run"].isNull(), choice["closed"]).otherwise(F.concat(choice["closed"], F.array(choice["run"])))


def _better(one: Column, other: Column) -> Column:
    """``one`` if its total is higher, or tied with fewer weeks; a null one loses."""
    ahead = one["total"] - other["total"]
    return F.when((ahead > _TIED) | ((ahead >= -_TIED) & (one["weeks"] < other["weeks"])), one).otherwise(other)

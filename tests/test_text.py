"""Tokens, vocabulary, labels and word clouds against DuckDB and hand-made rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from doclens.functions.text import hash_bucket, word_tokens
from doclens.operators import corpus as C
from doclens.plans import text as T
from doclens.plans.tables import read_table
from oracle import assert_same

ORACLE_QUERIES = [
    "tokenize", "article_tokens", "vocabulary", "inverse_document_frequency",
    "ranked_vocabulary", "corpus_stopwords", "category_counts", "label_index",
    "encode_decode_labels", "encode_fixed_labels", "category_term_counts",
    "informative_terms", "wordcloud_top_words", "wordcloud_weights", "build_wordclouds",
    "vocabulary_drift", "monthly_wordclouds",
]


@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(T, name)(spark, sf001), sf001, getattr(T, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["ranked_vocabulary", "category_counts", "wordcloud_top_words", "vocabulary_drift"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(T, name)(spark, odd), odd, getattr(T, name.upper() + "_SQL"))


def test_word_tokens_examples(spark):
    rows = [("Don't stop-me NOW, b2b 2016 a",), ("café naïve über",), ("snake_case __ x_1",),
            ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(word_tokens("t")).collect()]
    assert got == [["don", "stop", "me", "now"], ["caf", "na", "ve", "ber"],
                   ["snake_case", "__"], [], None]


def test_hash_buckets(spark):
    df = spark.createDataFrame([("spark",), ("football",), ("ab",), ("internationalization",)], "t string")
    assert [r[0] for r in df.select(hash_bucket("t", 1000)).collect()] == [365, 909, 105, 454]


def test_whitespace_tokens(spark):
    # A Kelvin sign and a no-break space: the first lower-cases to k, the second is no separator.
    rows = [(1, "Hello,  World 42\tx "), (2, ""), (3, "K B")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {}
    for r in C.whitespace_tokens(df).collect():
        got.setdefault(r.doc_id, []).append((r.pos, r.token))
    assert [t for _, t in sorted(got[1])] == ["hello,", "", "world", "42", "x"]
    assert got[2] == [(0, "")]
    assert got[3] == [(0, "k b")]


def test_remove_corpus_stopwords_laws(spark, sf001):
    from doclens.plans.tables import corpus_of
    lc = corpus_of(spark, sf001)
    out = T.corpus_without_stopwords(lc, 0.03)
    stop = {r.term for r in T.corpus_stopwords(spark, sf001).collect()}
    rows = out.collect()
    assert len(rows) == lc.n_docs
    assert not any(t in stop for r in rows for t in r.tokens)
    same = T.corpus_without_stopwords(lc, 0.0).join(
        C.with_token_array(lc.corpus, ["doc_id"]).select("doc_id", F.col("tokens").alias("all")), "doc_id")
    assert same.filter(F.col("tokens") != F.col("all")).count() == 0


def test_wordcloud_json_parses(spark, sf001):
    top = {(r.category, r.term): r.n for r in T.wordcloud_top_words(spark, sf001).collect()}
    counts = {r.category: r.n_docs for r in T.category_counts(spark, sf001).collect()}
    for r in T.wordcloud_json(spark, sf001).collect():
        doc = json.loads(r.json)
        assert doc["category"] == r.category and doc["count"] == counts[r.category]
        assert all(top[(r.category, w["text"])] == w["size"] for w in doc["words"])
        assert [w["size"] for w in doc["words"]] == sorted((w["size"] for w in doc["words"]), reverse=True)


def test_encode_fails_on_unknown(spark):
    corpus = spark.createDataFrame([(1, "A"), (2, "B")], "doc_id long, category string")
    labels = spark.createDataFrame([("A", 0, 1)], "category string, label int, n_docs long")
    with pytest.raises(Exception):
        T.encode_labels(corpus, labels).collect()
    fixed = spark.createDataFrame([("A", 0)], "category string, label int")
    assert T.encode_fixed(corpus.limit(1).withColumn("category", F.lit(" A\r")), fixed).first().label == 0.0
    with pytest.raises(Exception):
        T.encode_fixed(corpus, fixed).collect()


def test_approx_vocabulary_within_five_percent(spark, sf001):
    from oracle import duck
    got = {r.category: r.n_terms for r in T.approx_vocabulary_size(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(T.APPROX_VOCABULARY_SIZE_EXACT_SQL).fetchall())
    assert got.keys() == exact.keys()
    for cat, n in exact.items():
        assert abs(got[cat] - n) <= 0.05 * n


def test_length_quantiles_rise(spark, sf001):
    rows = {}
    for r in T.approx_document_length_quantiles(spark, sf001).collect():
        rows.setdefault(r.category, []).append((r.q, r.length))
    assert rows
    for pts in rows.values():
        lengths = [length for _, length in sorted(pts)]
        assert [q for q, _ in sorted(pts)] == [0.5, 0.9, 0.99]
        assert lengths == sorted(lengths)


def test_ordered_index_matches_sort(spark):
    from doclens.operators.ranking import ordered_index
    import random
    rnd = random.Random(5)
    # Made-up terms and frequencies with many ties in the frequency.
    rows = [(f"{rnd.choice('abc')}{rnd.choice('xyz')}{i:04d}", rnd.choice([1, 1, 1, 2, 3]), rnd.choice([0, 1]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "term string, df long, g int")
    from pyspark.sql import functions as F
    got = {r.term: r.idx for r in ordered_index(df, [F.col("df"), F.substring("term", 1, 1)], [F.col("term")]).collect()}
    want = {t: i for i, (t, _, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want
    grouped = ordered_index(df, [F.col("df")], [F.col("term")], group=["g"]).collect()
    for g in (0, 1):
        sub = sorted((r for r in rows if r[2] == g), key=lambda r: (r[1], r[0]))
        assert {r.term: r.idx for r in grouped if r.g == g} == {t: i for i, (t, _, _) in enumerate(sub)}


def test_terms_are_counted_inside_each_article(spark):
    docs = spark.createDataFrame([(1, "be aa", "to be or not to be", "x"), (2, None, "", "x"), (3, "aa", "aa AA b", None)],
                                 "doc_id long, title string, text string, category string")
    counts = C.doc_term_counts(docs, keep=["category"])
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(
        [(1, "x", "aa", 1), (1, "x", "be", 3), (1, "x", "not", 1), (1, "x", "or", 1), (1, "x", "to", 2), (3, None, "aa", 3)], key=str)
    # A grouping would hold the terms of all articles of a partition at once.
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_copies_are_dealt_out_before_texts_are_sorted(spark, sf0001):
    plan = C.distinct_articles(read_table(spark, sf0001, "articles"))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_repeated_words_are_counted_in_any_number(spark):
    # Made-up texts: words that begin like others, digits beside letters, and one word very often.
    texts = ["ab ab_ ab__c abc AB a_b ab1 1ab ab-ab _ __ a b ab_ caf\u00e9s", "no " * 200_000 + "not no", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("title", F.lit("No"))
    found = {(r.doc_id, r.term): r.tf for r in C.doc_term_counts(docs).collect()}
    first = {"ab": 4, "ab_": 2, "ab__c": 1, "abc": 1, "a_b": 1, "__": 1, "caf": 1, "no": 1}
    assert found == {**{(0, t): n for t, n in first.items()}, (1, "no"): 200_002, (1, "not"): 1, (2, "no"): 1, (3, "no"): 1}

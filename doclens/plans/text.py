"""Queries over the article store: tokens, vocabulary, labels and word clouds.

Each query takes a session and the folder holding the input tables and returns
a DataFrame. The SQL constants state the same results for DuckDB over the same
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doclens.functions.text import trim_control
from doclens.operators import corpus as C
from doclens.operators import features as FT
from doclens.operators import vocabulary as V
from doclens.operators import wordcloud as W
from doclens.plans.tables import LabeledCorpus, corpus_of, read_table
from doclens.session import broadcast_if_small, cut_lineage

# ---------------------------------------------------------------------------
# Shared SQL fragments (DuckDB dialect).

_TOKS = ("list_transform(list_filter(regexp_extract_all({x}, '[A-Za-z0-9_]+'), "
         "lambda p: length(p) >= 2 AND NOT regexp_matches(p, '[0-9]')), lambda p: lower(p))")

SQL_LABELED_TERMS = f"""
docs AS (SELECT DISTINCT doc_id, title, text, category FROM articles),
lab AS (SELECT * FROM docs WHERE category IS NOT NULL),
tok AS (SELECT doc_id, category,
               list_concat(coalesce({_TOKS.format(x='title')}, []),
                           coalesce({_TOKS.format(x='text')}, [])) AS tokens FROM lab),
terms AS (SELECT doc_id, category, unnest(tokens) AS term FROM tok),
dt AS (SELECT doc_id, category, term, count(*)::BIGINT AS tf FROM terms GROUP BY ALL),
n AS (SELECT count(*)::BIGINT AS n FROM lab),
freq AS (SELECT term, count(*)::BIGINT AS df FROM dt GROUP BY term),
ranked AS (SELECT term, (row_number() OVER (ORDER BY df, term) - 1)::INT AS term_id, df,
                  ln(((SELECT n FROM n) + 1.0) / (df + 1.0)) AS idf FROM freq),
vsize AS (SELECT count(*)::BIGINT AS v FROM freq),
counts AS (SELECT category, count(*)::BIGINT AS n_docs,
                  row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank
           FROM lab GROUP BY category),
labels AS (SELECT category, (rank - 1)::INT AS label, n_docs FROM counts)
"""

# ---------------------------------------------------------------------------
# Tokens


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word tokens of every distinct article's text: doc_id, pos, token."""
    return C.text_tokens(read_table(spark, base_dir, "articles"))


TOKENIZE_SQL = f"""
WITH docs AS (SELECT DISTINCT doc_id, text FROM articles),
t AS (SELECT doc_id, {_TOKS.format(x='text')} AS toks FROM docs)
SELECT doc_id, unnest(generate_series(0, len(toks) - 1))::INT AS pos, unnest(toks) AS token FROM t
"""


def article_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title tokens followed by text tokens: doc_id, pos, token, part."""
    return C.article_tokens(read_table(spark, base_dir, "articles"))


ARTICLE_TOKENS_SQL = f"""
WITH docs AS (SELECT DISTINCT doc_id, title, text FROM articles),
t AS (SELECT doc_id, coalesce({_TOKS.format(x='title')}, []) AS a,
             coalesce({_TOKS.format(x='text')}, []) AS b FROM docs),
u AS (SELECT doc_id, len(a) AS na, list_concat(a, b) AS toks FROM t)
SELECT doc_id, pos::INT AS pos, token, CASE WHEN pos < na THEN 'title' ELSE 'text' END AS part
FROM (SELECT doc_id, na, unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS token FROM u)
"""


def tokenize_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased text split at each whitespace character: doc_id, pos, token."""
    return C.whitespace_tokens(read_table(spark, base_dir, "articles"))


def remove_english_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace tokens without the English stop list: doc_id, pos, token."""
    return C.without_english_stopwords(read_table(spark, base_dir, "articles"))


# ---------------------------------------------------------------------------
# Vocabulary


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct terms of the labeled corpus with v_size."""
    lc = corpus_of(spark, base_dir)
    return lc.doc_terms.select("term").distinct().withColumn("v_size", F.lit(lc.v_size).cast("bigint"))


VOCABULARY_SQL = f"WITH {SQL_LABELED_TERMS} SELECT term, (SELECT v FROM vsize) AS v_size FROM freq"


def inverse_document_frequency(spark: SparkSession, base_dir: str, min_doc_freq: int = 0) -> DataFrame:
    """term, df, idf of the labeled corpus."""
    lc = corpus_of(spark, base_dir)
    return V.inverse_document_frequency(lc.doc_terms, lc.n_docs, min_doc_freq)


INVERSE_DOCUMENT_FREQUENCY_SQL = f"WITH {SQL_LABELED_TERMS} SELECT term, df, idf FROM ranked"


def ranked_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """term, term_id, df, idf: the rarest term is 0."""
    return corpus_of(spark, base_dir).ranked


RANKED_VOCABULARY_SQL = f"WITH {SQL_LABELED_TERMS} SELECT term, term_id, df, idf FROM ranked"


def corpus_stopwords(spark: SparkSession, base_dir: str, p: float = 0.03) -> DataFrame:
    """The floor(V * p) most common terms of the labeled corpus."""
    lc = corpus_of(spark, base_dir)
    return V.corpus_stopwords(lc.ranked, lc.v_size, p)


CORPUS_STOPWORDS_SQL = f"""WITH {SQL_LABELED_TERMS}
SELECT term, term_id, df FROM ranked
WHERE term_id >= (SELECT v FROM vsize) - floor((SELECT v FROM vsize) * 0.03)"""


def corpus_without_stopwords(lc: LabeledCorpus, p: float = 0.03) -> DataFrame:
    """doc_id, category, tokens: article tokens with the corpus stop words removed.

    Tokens are exploded with their positions, anti-joined with the stop list
    (broadcast while small; the stop words are the commonest terms, so a
    shuffled join relies on adaptive skew splitting), and gathered again in
    order per article. Articles left empty keep an empty array.
    """
    stop = V.corpus_stopwords(lc.ranked, lc.v_size, p).select(F.col("term").alias("token"))
    stop = broadcast_if_small(stop, int(lc.v_size * p) * FT.BYTES_PER_TERM)
    arr = C.with_token_array(lc.corpus, ["doc_id", "category"])
    rows = (arr.select("doc_id", F.posexplode_outer("tokens").alias("pos", "token"))
               .filter(F.col("token").isNotNull())
               .join(stop, "token", "left_anti"))
    gathered = rows.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_s"))
    return (arr.select("doc_id", "category").join(gathered, "doc_id", "left")
               .select("doc_id", "category",
                       F.coalesce(F.transform("_s", lambda s: s["token"]),
                                  F.array().cast("array<string>")).alias("tokens")))


def remove_corpus_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, category, tokens without the corpus stop words (p = 0.03)."""
    return corpus_without_stopwords(corpus_of(spark, base_dir), 0.03)


# ---------------------------------------------------------------------------
# Labels


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """category, n_docs, rank of the labeled corpus."""
    return corpus_of(spark, base_dir).counts


CATEGORY_COUNTS_SQL = f"WITH {SQL_LABELED_TERMS} SELECT category, n_docs, rank FROM counts"


def label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """category, label, n_docs: label 0 is the largest category."""
    return corpus_of(spark, base_dir).labels


LABEL_INDEX_SQL = f"WITH {SQL_LABELED_TERMS} SELECT category, label, n_docs FROM labels"


def encode_labels(corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, category, label, decoded. A category or label missing from the
    dictionary fails the job through ``raise_error``."""
    d = F.broadcast(labels.select("category", "label"))
    enc = corpus.select("doc_id", "category").join(d, "category", "left")
    enc = enc.withColumn("label", F.when(F.col("label").isNull(), F.raise_error(
        F.concat(F.lit("unknown category: "), F.col("category")))).otherwise(F.col("label")))
    back = F.broadcast(labels.select(F.col("label").alias("_l"), F.col("category").alias("decoded")))
    dec = enc.join(back, enc["label"] == back["_l"], "left")
    dec = dec.withColumn("decoded", F.when(F.col("decoded").isNull(), F.raise_error(
        F.concat(F.lit("unknown label: "), F.col("label").cast("string")))).otherwise(F.col("decoded")))
    return dec.select("doc_id", "category", F.col("label").cast("int"), "decoded")


def encode_decode_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labeled article's category encoded to its index and decoded back."""
    lc = corpus_of(spark, base_dir)
    return encode_labels(lc.corpus, lc.labels)


ENCODE_DECODE_LABELS_SQL = f"""WITH {SQL_LABELED_TERMS}
SELECT l.doc_id, l.category, d.label, d.category AS decoded FROM lab l JOIN labels d USING (category)"""


def encode_fixed(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """doc_id, label (double): the trimmed category looked up case-sensitively
    in a fixed dictionary; a missing category fails the job."""
    d = F.broadcast(dictionary.select(F.col("category").alias("_key"), "label"))
    j = corpus.select("doc_id", trim_control("category").alias("_key")).join(d, "_key", "left")
    label = F.when(F.col("label").isNull(), F.raise_error(
        F.concat(F.lit("category not in dictionary: "), F.col("_key")))).otherwise(F.col("label"))
    return j.select("doc_id", label.cast("double").alias("label"))


def encode_fixed_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labeled articles' trimmed categories looked up in ``section_codes``."""
    corpus = C.labeled_corpus(read_table(spark, base_dir, "articles"))
    return encode_fixed(corpus, read_table(spark, base_dir, "section_codes"))


ENCODE_FIXED_LABELS_SQL = """
WITH lab AS (SELECT DISTINCT doc_id, category FROM articles WHERE category IS NOT NULL)
SELECT doc_id, s.label::DOUBLE AS label FROM lab
JOIN section_codes s ON s.category = regexp_replace(lab.category, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')
"""

# ---------------------------------------------------------------------------
# Word clouds


def category_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """category, term, n: occurrences of each term per category."""
    return W.category_term_counts(corpus_of(spark, base_dir).doc_terms)


CATEGORY_TERM_COUNTS_SQL = f"""WITH {SQL_LABELED_TERMS}
SELECT category, term, sum(tf)::BIGINT AS n FROM dt GROUP BY ALL"""


def informative_terms(spark: SparkSession, base_dir: str, ratio: float = 0.02) -> DataFrame:
    """term, term_id, df of the vocabulary minus its commonest share and the
    terms found in every article."""
    lc = corpus_of(spark, base_dir)
    return V.informative_terms(lc.ranked, lc.v_size, lc.n_docs, ratio)


def _informative_sql(ratio: float) -> str:
    return (f"SELECT term, term_id, df FROM ranked WHERE term_id < (SELECT v FROM vsize) - "
            f"floor((SELECT v FROM vsize) * {ratio}) AND df < (SELECT n FROM n)")


INFORMATIVE_TERMS_SQL = f"WITH {SQL_LABELED_TERMS} {_informative_sql(0.02)}"


def top_words(lc: LabeledCorpus, k: int = 100, ratio: float = 0.02) -> DataFrame:
    informative = V.informative_terms(lc.ranked, lc.v_size, lc.n_docs, ratio)
    return W.top_words(W.category_term_counts(lc.doc_terms), informative, k)


def wordcloud_top_words(spark: SparkSession, base_dir: str, k: int = 100,
                        ratio: float = 0.02) -> DataFrame:
    """category, term, n, rank: each category's k most frequent informative terms."""
    return top_words(corpus_of(spark, base_dir), k, ratio)


def _top_words_sql(k: int, ratio: float) -> str:
    return f"""WITH {SQL_LABELED_TERMS},
inf AS ({_informative_sql(ratio)}),
ct AS (SELECT category, term, sum(tf)::BIGINT AS n FROM dt WHERE term IN (SELECT term FROM inf) GROUP BY ALL),
top AS (SELECT category, term, n, row_number() OVER (PARTITION BY category ORDER BY n DESC, term)::INT AS rank FROM ct)
"""


WORDCLOUD_TOP_WORDS_SQL = _top_words_sql(100, 0.02) + "SELECT * FROM top WHERE rank <= 100"


def wordcloud_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """category, term, weight: display weights 10..100 of the word clouds."""
    return W.cloud_weights(top_words(corpus_of(spark, base_dir))).select("category", "term", "weight")


_WEIGHT_SQL = """SELECT category, term, n, rank, CASE WHEN max(n) OVER w = min(n) OVER w THEN 10.0
  ELSE 10.0 + 90.0 * (n - min(n) OVER w) / (max(n) OVER w - min(n) OVER w) END AS weight
  FROM top WHERE rank <= {k} WINDOW w AS (PARTITION BY category)"""

WORDCLOUD_WEIGHTS_SQL = (_top_words_sql(100, 0.02)
                         + f"SELECT category, term, weight FROM ({_WEIGHT_SQL.format(k=100)})")


def wordcloud_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """category, json: one word-cloud record per category."""
    lc = corpus_of(spark, base_dir)
    return W.cloud_json(top_words(lc), lc.counts)


def build_clouds(lc: LabeledCorpus, k: int = 100, ratio: float = 0.5) -> DataFrame:
    """category, n_docs, term, n, rank, weight of each category's cloud."""
    top = W.cloud_weights(top_words(lc, k, ratio))
    return (top.join(F.broadcast(lc.counts.select("category", "n_docs")), "category")
               .select("category", "n_docs", "term", "n", "rank", "weight"))


def build_wordclouds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word clouds with 100 words and stop-word ratio 0.5, over the whole corpus."""
    return build_clouds(corpus_of(spark, base_dir), 100, 0.5)


BUILD_WORDCLOUDS_SQL = (_top_words_sql(100, 0.5)
                        + f"SELECT category, c.n_docs, term, n, rank, weight FROM ({_WEIGHT_SQL.format(k=100)}) "
                        + "JOIN (SELECT category, n_docs FROM counts) c USING (category)")


# ---------------------------------------------------------------------------
# Approximate statistics


def approx_vocabulary_size(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """category, n_terms: HyperLogLog estimates of the distinct terms per
    category, and a row with a null category for the whole corpus.

    With a relative standard deviation of 1%, a 5% error is five deviations
    away; the sketches merge map-side, so a large category costs no more than
    a small one.
    """
    doc_terms = corpus_of(spark, base_dir).doc_terms
    return (doc_terms.rollup("category").agg(F.approx_count_distinct("term", rsd).alias("n_terms"))
                     .select("category", F.col("n_terms").cast("bigint")))


APPROX_VOCABULARY_SIZE_EXACT_SQL = f"""WITH {SQL_LABELED_TERMS}
SELECT category, count(DISTINCT term)::BIGINT AS n_terms FROM dt GROUP BY ROLLUP (category)"""

QUANTILES = (0.5, 0.9, 0.99)


def approx_document_length_quantiles(spark: SparkSession, base_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """category, q, length: approximate 0.5, 0.9 and 0.99 quantiles of article
    length in tokens per category (rank error at most n / accuracy)."""
    lc = corpus_of(spark, base_dir)
    lengths = C.with_token_array(lc.corpus, ["doc_id", "category"]).select(
        "category", F.size("tokens").cast("bigint").alias("length"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per = lengths.groupBy("category").agg(F.percentile_approx("length", qs, accuracy).alias("_v"))
    return per.select("category", F.posexplode("_v").alias("_i", "length")).select(
        "category", F.element_at(qs, F.col("_i") + 1).alias("q"), F.col("length").cast("bigint"))


# ---------------------------------------------------------------------------
# Change over time


def publication_days(publications: DataFrame) -> DataFrame:
    """doc_id and day: the UTC day of each article's earliest publication."""
    # Counted in whole days since 1970, so the session's time zone doesn't matter.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("first") / 86400).cast("int"))
    return publications.groupBy("doc_id").agg(F.min("published_at").alias("first")).select("doc_id", day.alias("day"))


def publication_months(publications: DataFrame) -> DataFrame:
    """doc_id and month: the first day of the UTC month of each article's earliest publication."""
    return publication_days(publications).select("doc_id", F.trunc("day", "month").alias("month"))


def dated_sections(articles: DataFrame, publications: DataFrame, unit: str) -> DataFrame:
    """doc_id, title, text, section and ``unit``: labeled articles with their trimmed section and the first
    day of the UTC week or month of their earliest publication; articles without one are left out."""
    dates = publication_days(publications).filter("day IS NOT NULL").select("doc_id", F.trunc("day", unit).alias(unit))
    return C.labeled_corpus(articles).join(dates, "doc_id").select("doc_id", "title", "text", trim_control("category").alias("section"), unit)


def build_monthly_clouds(lc: LabeledCorpus, publications: DataFrame, k: int = 100, ratio: float = 0.02) -> DataFrame:
    """month, category, term, n, rank, weight: a word cloud per month and category."""
    informative = V.informative_terms(lc.ranked, lc.v_size, lc.n_docs, ratio)
    counts = (lc.doc_terms.join(publication_months(publications), "doc_id")
                          .groupBy("month", "category", "term").agg(F.sum("tf").alias("n")))
    by = ("month", "category")
    return W.cloud_weights(W.top_words(counts, informative, k, by), by)


def monthly_wordclouds(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each section wrote about, month by month: its 100 most frequent informative words."""
    return build_monthly_clouds(corpus_of(spark, base_dir), read_table(spark, base_dir, "publications"))


MONTHLY_WORDCLOUDS_SQL = f"""WITH {SQL_LABELED_TERMS},
inf AS ({_informative_sql(0.02)}),
months AS (SELECT doc_id, date_trunc('month', min(published_at) AT TIME ZONE 'UTC')::DATE AS month FROM publications GROUP BY doc_id),
ct AS (SELECT month, category, term, sum(tf)::BIGINT AS n FROM dt JOIN months USING (doc_id)
       WHERE term IN (SELECT term FROM inf) GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY month, category ORDER BY n DESC, term)::INT AS rank FROM ct)
SELECT month, category, term, n, rank, CASE WHEN max(n) OVER w = min(n) OVER w THEN 10.0
  ELSE 10.0 + 90.0 * (n - min(n) OVER w) / (max(n) OVER w - min(n) OVER w) END::DOUBLE AS weight
FROM top WHERE rank <= 100 WINDOW w AS (PARTITION BY month, category)"""


def vocabulary_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the language of published articles moves from month to month.

    An article counts in the UTC month of its earliest publication. ``new_terms`` are found
    in no earlier month, ``unseen_share`` is their share of the month's tokens, and
    ``divergence`` (0 to 1) is half the summed difference between the term shares of a month
    and the one before. Months without a token have no row.
    """
    articles = read_table(spark, base_dir, "articles")
    months = publication_months(read_table(spark, base_dir, "publications"))
    sizes = articles.select("doc_id").distinct().join(months, "doc_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("n_articles"))
    docs = C.distinct_articles(articles).join(months, "doc_id")
    counts = cut_lineage(C.doc_term_counts(docs, keep=["month"]).groupBy("month", "term").agg(F.sum("tf").alias("n")))
    # One row per calendar month, so a single window and a broadcast are safe.
    totals = (counts.groupBy("month").agg(F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms"))
              .withColumn("before", F.lag("month").over(Window.orderBy("month"))))
    shares = counts.join(F.broadcast(totals), "month").withColumn("share", F.col("n") / F.col("n_tokens"))
    by_term = Window.partitionBy("term").orderBy("month")
    seen = shares.withColumn("last", F.lag("month").over(by_term)).withColumn("last_share", F.lag("share").over(by_term))
    new = F.col("last").isNull()
    # Shares sum to 1 in each month, so what two months don't have in common is their divergence.
    common = F.when(F.col("last") == F.col("before"), F.least("share", "last_share")).otherwise(0.0)
    drift = seen.groupBy("month", "n_tokens", "n_terms", "before").agg(
        F.count_if(new).alias("new_terms"), F.sum(F.when(new, F.col("n")).otherwise(0)).alias("unseen"),
        F.sum(common).alias("common"))
    return drift.join(F.broadcast(sizes), "month").select(
        "month", "n_articles", "n_tokens", "n_terms", "new_terms", (F.col("unseen") / F.col("n_tokens")).alias("unseen_share"),
        F.when(F.col("before").isNotNull(), F.greatest(F.lit(0.0), 1 - F.col("common"))).alias("divergence"))


VOCABULARY_DRIFT_SQL = f"""WITH
months AS (SELECT doc_id, date_trunc('month', min(published_at) AT TIME ZONE 'UTC')::DATE AS month FROM publications GROUP BY doc_id),
docs AS (SELECT DISTINCT doc_id, title, text, month FROM articles JOIN months USING (doc_id)),
terms AS (SELECT month, unnest(list_concat(coalesce({_TOKS.format(x='title')}, []), coalesce({_TOKS.format(x='text')}, []))) AS term FROM docs),
mt AS (SELECT month, term, count(*) AS n FROM terms GROUP BY ALL),
firsts AS (SELECT term, min(month) AS first FROM mt GROUP BY term),
tot AS (SELECT month, sum(n) AS n_tokens, count(*) AS n_terms, lag(month) OVER (ORDER BY month) AS before FROM mt GROUP BY month),
fresh AS (SELECT month, count(*) FILTER (first = month) AS new_terms, coalesce(sum(n) FILTER (first = month), 0) AS unseen
          FROM mt JOIN firsts USING (term) GROUP BY month),
sh AS (SELECT month, term, n / n_tokens AS share, before FROM mt JOIN tot USING (month)),
pairs AS (SELECT month, term, share AS now, 0.0 AS past FROM sh UNION ALL
          SELECT tot.month, term, 0.0, share FROM tot JOIN sh ON sh.month = tot.before),
moved AS (SELECT month, sum(abs(now - past)) / 2 AS d FROM (SELECT month, term, sum(now) AS now, sum(past) AS past FROM pairs GROUP BY ALL) GROUP BY month)
SELECT month, (SELECT count(DISTINCT doc_id) FROM docs WHERE docs.month = tot.month)::BIGINT AS n_articles, n_tokens::BIGINT AS n_tokens,
       n_terms::BIGINT AS n_terms, new_terms::BIGINT AS new_terms, (unseen / n_tokens)::DOUBLE AS unseen_share,
       CASE WHEN before IS NOT NULL THEN d END::DOUBLE AS divergence
FROM tot JOIN fresh USING (month) JOIN moved USING (month)"""

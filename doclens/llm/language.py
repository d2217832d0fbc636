"""Identify languages word by word, backing off to letter n-grams.

A known word adds its log-frequency in each language. An unseen word is spelled out: each
letter is judged after the longest run of letters before it that is known, and after
shorter ones where it isn't. The language with the highest sum wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclens.llm.letters import BackoffModel, Table, class_counts, collect_table, fit_backoff, packed_letters, sample_by_class
from doclens.llm.words import ALPHANUMERIC, blocks, split_words, utf8
from doclens.session import broadcast_if_small

#: Bound of the fitting sample: about so many documents of each language.
MOST_LABELLED = 2000
#: Occurrences in the sample from which a word counts as known.
FEWEST = 3
UNDETERMINED = "und"
BLOCK_BYTES = 8 << 20
RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


@dataclass
class LanguageModel:
    languages: list[str]
    words: Table
    letters: BackoffModel


def fit_languages(documents: DataFrame, most: int = MOST_LABELLED) -> LanguageModel:
    """Fit on about ``most`` documents of each language; needs doc_id, text and lang (null: left out)."""
    known = documents.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    # One row for each language.
    languages = sorted(row[0] for row in known.select("lang").distinct().collect())
    spark = documents.sparkSession
    numbers = spark.createDataFrame(list(enumerate(languages)), "class int, lang string")
    sample = (sample_by_class(known, "lang", most).join(broadcast_if_small(numbers, 100 * len(languages)), "lang")
              .select("text", "class").persist())
    try:
        words = collect_table(class_counts(sample, words=True), len(languages), FEWEST)
        letters = collect_table(class_counts(sample), len(languages), FEWEST)
    finally:
        sample.unpersist()
    totals = words.values.sum(axis=0)
    logs = np.log((words.values + 0.1) / (totals + 0.1 * (len(words.keys) + 1)))
    return LanguageModel(languages, Table(words.keys, logs), fit_backoff(letters))


def _has_letter(texts: pa.Array, words_data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    folded = words_data | 0x20
    ascii_letters = np.concatenate([[0], np.cumsum((folded >= 0x61) & (folded <= 0x7A))])[offsets]
    found = np.diff(ascii_letters) > 0
    for row in np.flatnonzero(~found):
        found[row] = any(map(str.isalpha, texts[row].as_py() or ""))
    return found


def identify(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """(lang, score) of each text, in blocks; ``und`` and 0 where it has no letter."""
    names, scores = [], []
    for part in blocks(texts, BLOCK_BYTES):
        words = split_words(part, ALPHANUMERIC)
        found, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = model.words.find(found)
        logs = np.zeros((len(found), len(model.languages)))
        logs[at >= 0] = model.words.values[at[at >= 0]]
        unseen = np.flatnonzero(at < 0)
        packed, lengths, word = packed_letters(words.data, words.starts[first[unseen]], words.ends[first[unseen]])
        spelled = model.letters.log_probabilities(packed, lengths)
        rows = words.rows()
        sums = np.empty((len(part), len(model.languages)))
        for c in range(len(model.languages)):
            logs[unseen, c] = np.bincount(word, spelled[:, c], minlength=len(unseen))
            sums[:, c] = np.bincount(rows, logs[inverse, c], minlength=len(part))
        letters = _has_letter(part, *utf8(part))
        if not model.languages:
            letters[:] = False
            sums = np.zeros((len(part), 1))
        best = sums.argmax(axis=1)
        share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        names += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best.tolist(), letters.tolist())]
        scores.append(np.where(letters, share, 0.0))
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else np.zeros(0))],
                                      RESULT.fieldNames())


def language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Language and score (its share of the likelihood, 0 to 1) of a text column, as a struct.

    Null texts and texts without a letter are ``und``, as is everything if no language was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        return identify(texts, shared.value)

    return judge(text)

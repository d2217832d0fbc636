r"""Clean documents line by line, then reject those that lose too much text.

Each line is judged on its own: by its punctuation, by marks of navigation, and as
boilerplate. Failing lines are removed, and a document is kept if enough of its letters
remain and its repetition statistics are in order.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclens.llm.words import BETWEEN_SPACES, blocks, mix, shingles, split_words, utf8

#: Share of a document's word characters that line cleaning may remove.
MOST_LOST = 0.3
FEWEST_WORDS = 50
#: Percentage of words that may stand in repeated windows of WINDOW words.
MOST_REPEATED = 50
WINDOW = 3

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: Boilerplate is looked for in short lines; longer ones are prose that may mention it.
BOILERPLATE_LENGTH = 200
BOILERPLATE = re.compile(
    r"all rights reserved|licen[sc]ed under|released under the .{1,20} licen[sc]e|terms of (?:use|service)"
    r"|privacy policy|accept (?:all )?cookies|uses cookies|enable javascript|copyright (?:\(c\)|©|[0-9]{4})"
    r"|lorem ipsum|subscribe to our newsletter|sign up for our", re.IGNORECASE)
_SIGNS = re.compile(r"[#*$%&|<>{}=\\^~]")
_DOUBLED = re.compile(r"[!?]{2,}")

RESULT = T.StructType([T.StructField(name, T.LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_chars")]
    + [T.StructField("cleaned", T.StringType())])


def failed_rule(line: str) -> str | None:
    """The first rule that a line breaks: punctuation, navigation or boilerplate; else None."""
    n = line.count(" ") + 1
    if line.count("|") * 4 > n or line.count(" > ") * 4 > n or line.count(" · ") * 4 > n:
        return "navigation"
    if len(_SIGNS.findall(line)) * 5 > n or len(_DOUBLED.findall(line)) * 5 > n:
        return "punctuation"
    if len(line) <= BOILERPLATE_LENGTH and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def clean_lines(text: str) -> tuple[str, int, int]:
    r"""The text without failing lines, the characters lost, and the number of repeated lines.

    Lines end at ``\n``. A line with a word that equals an earlier line counts as repeated
    and is boilerplate too. Lines of white space stay and are never repeated.
    """
    kept, lost, repeated, seen = [], 0, 0, set()
    for line in text.split("\n"):
        if line.strip(" \t\r\x0b\x0c"):
            again = line in seen
            seen.add(line)
            repeated += again
            if again or failed_rule(line):
                lost += len(line)
                continue
        kept.append(line)
    return "\n".join(kept), lost, repeated


def _measure(texts: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    words = split_words(texts, fold_case=False)

    def per_row(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    starts_character = (data & 0xC0) != 0x80
    windows, bounds = shingles(words, WINDOW)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    keys = windows ^ mix(rows.astype(np.uint64) + np.uint64(1))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    twice = counts[inverse] > 1
    first_word = (np.arange(len(windows)) + (words.bounds[:-1] - bounds[:-1])[rows])[twice]
    covered = np.zeros(len(words.hashes), bool)
    for i in range(WINDOW):
        covered[first_word + i] = True
    lines = [clean_lines(text or "") for text in texts.to_pylist()]
    return pa.StructArray.from_arrays([
        pa.array(words.counts(), pa.int64()),
        pa.array(per_row(BETWEEN_SPACES[data] & starts_character, offsets), pa.int64()),
        pa.array(per_row(SYMBOLS[data], offsets), pa.int64()),
        pa.array([x[2] for x in lines], pa.int64()),
        pa.array(per_row(covered, words.bounds), pa.int64()),
        pa.array([x[1] for x in lines], pa.int64()),
        pa.array([x[0] for x in lines], pa.string())], RESULT.fieldNames())


@F.arrow_udf(RESULT)
def _quality(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_measure(part) for part in blocks(texts)] or [_measure(texts)])


def line_quality(text: Column) -> Column:
    """Statistics of a text column and the ``cleaned`` text, as a struct; null counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines equal to an
    earlier one), n_repeat_words (words in windows of three that occur twice or more) and
    n_lost_chars (characters in removed lines).
    """
    return _quality(text)


def fails_statistics(quality: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (quality["n_words"] < FEWEST_WORDS) | (100 * quality["n_repeat_words"] > MOST_REPEATED * quality["n_words"])


def is_kept(quality: Column, text: Column) -> Column:
    """The statistics are in order, and line cleaning removes no more than ``MOST_LOST`` of the text."""
    lost = quality["n_lost_chars"] > MOST_LOST * F.char_length(F.coalesce(text, F.lit("")))
    return ~fails_statistics(quality) & ~lost

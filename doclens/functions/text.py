"""Column expressions for tokenizing article text and hashing terms.

Everything here is a built-in Spark expression, so it runs inside the JVM and
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of ASCII letters, ASCII digits and underscore, if it has two
# characters or more and no digit. Every other character, accented and non-Latin letters
# included, separates.
WORD = "(?<![A-Za-z0-9_])[A-Za-z_]{2,}+(?![0-9])"

# Java's \s: the six ASCII whitespace characters. A no-break space is not one.
WHITESPACE_CHARS = " \t\n\u000b\f\r"


def word_tokens(text: Column | str) -> Column:
    """Lower-case word tokens of a text, in order, repeats kept.

    Pieces with fewer than 2 characters or with a digit are dropped, so every
    token matches ``[a-z_]{2,}``. A null text gives null, an empty text an
    empty array.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), lambda p: F.lower(p))


def java_string_hash(term: Column | str) -> Column:
    """The JVM ``String.hashCode`` of a term as a signed 32-bit value (bigint).

    ``h = sum(c_i * 31^(n-1-i))`` over UTF-16 code units, reduced modulo 2^32
    and read as signed. Computed with an ``aggregate`` over the code units; the
    arithmetic stays in bigint, so it cannot overflow under ANSI mode.
    """
    term = F.col(term) if isinstance(term, str) else term
    # UTF-16BE bytes, two per code unit, as a hex string of 4 digits per unit.
    units = F.regexp_extract_all(F.hex(F.encode(term, "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0)
    unsigned = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * F.lit(31) + F.conv(u, 16, 10).cast("bigint"),
                            F.lit(4294967296)),
    )
    return F.when(unsigned >= F.lit(2147483648), unsigned - F.lit(4294967296)).otherwise(unsigned)


def hash_bucket(term: Column | str, width: int) -> Column:
    """Bucket of a term for feature hashing: the JVM string hash modulo ``width``,
    made non-negative."""
    return F.pmod(java_string_hash(term), F.lit(width)).cast("int")


def strip_trailing_tabs(line: Column | str) -> Column:
    """The line without its trailing tab characters."""
    line = F.col(line) if isinstance(line, str) else line
    # \z is the absolute end: $ would also match before a final carriage return.
    return F.regexp_replace(line, "\t+\\z", "")


def split_fields(line: Column | str) -> Column:
    """Tab-separated fields of a feed line: trailing tabs removed, then split at
    every tab with no quoting or trimming. An empty line has one empty field."""
    return F.split(strip_trailing_tabs(line), "\t", -1)


def decimal_id(field: Column) -> Column:
    """A field read as a decimal id if it is 1 to 18 ASCII digits, else null."""
    return F.when(field.rlike("\\A[0-9]{1,18}\\z"), field.cast("bigint"))


def trim_control(col: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")

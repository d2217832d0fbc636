r"""Find personal data by expanding anchors.

An Aho-Corasick automaton finds at-signs, digits, plus signs, url schemes and words that
announce an identifier, in one pass over each text. At each anchor a small deterministic
parser widens to the full boundaries and validates what it found.

Kinds, in this order where they start together:

* email: ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+``
* ip: four dotted numbers of at most 255
* card: 12 to 19 digits with single spaces or hyphens between, passing the Luhn test
* phone: ``+`` and 9 to 15 digits with spaces, dots, hyphens or brackets between
* account: an IBAN with right check digits, or digits after a word like "account", also in groups of four
* login: user name and password in a url
* secret: the value after a word like "password", quoted or not, or a cloud access key

Spans of one kind never overlap; of different kinds they may.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclens.llm.words import blocks

KINDS = ("email", "ip", "card", "phone", "account", "login", "secret")
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()),
                                  T.StructField("end", T.LongType())]))
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

ACCOUNT_WORDS = ("iban", "account", "acct", "konto", "cuenta", "compte")
SECRET_WORDS = ("password", "passwd", "passwort", "secret", "api_key", "api-key", "apikey", "apiKey", "token")
KEY_STARTS = ("AKIA", "ASIA")
#: Characters of an IBAN in the countries that use it most; others are found by their check digits alone.
IBAN_LENGTHS = {"AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27,
                "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IT": 27, "LT": 20, "LU": 20, "LV": 21, "MT": 31, "NL": 18, "NO": 15,
                "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "TR": 26}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[ :#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_CAPITALS = re.compile(r"[A-Z0-9]+")
_ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?|#|:)){0,3} ?([0-9]{4}(?: [0-9]{4}){1,4}(?: [0-9]{1,3})?|[0-9][0-9-]{5,18}[0-9])(?![0-9])")
_LOGIN = re.compile(r"[^\s/@:?#]++:[^\s/@?#]++(?=@)")
# A word may be quoted, as in JSON, and so may its value, which then ends at the same quote.
_ASSIGNED = re.compile(r"(?:[_-]?[Kk][Ee][Yy])?[\"']? {0,2}(?:=>|[=:]) {0,2}")
_QUOTED = re.compile(r"\"((?:\\.|[^\"\\\r\n]){4,}+)\"|'((?:\\.|[^'\\\r\n]){4,}+)'")
_VALUE = re.compile(r"[\"']?([^\s\"',;]{4,})")
_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+":
        found.add_word(sign, sign)
    for digit in "0123456789":
        found.add_word(digit, "digit")
    found.add_word("://", "login")
    for kind, cues in (("account", ACCOUNT_WORDS), ("secret", SECRET_WORDS)):
        for cue in cues:
            for spelling in (cue, cue.capitalize(), cue.upper()):
                found.add_word(spelling, kind)
    for start in KEY_STARTS:
        found.add_word(start, "key")
    for country in IBAN_LENGTHS:
        for digit in "0123456789":
            found.add_word(country + digit, "iban")
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _valid_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return len(text) >= 15 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _find_iban(text: str, at: int) -> tuple[int, int] | None:
    """Start and end of an IBAN here; capitals or digits after a space may belong to the words behind it."""
    if not (match := _IBAN.match(text, at)):
        return None
    start = match.start(1)
    ends = [word.end() for word in _CAPITALS.finditer(text, start, match.end()) if _valid_iban(text[start:word.end()])]
    usual = IBAN_LENGTHS.get(text[start:start + 2])
    # Longer runs fit the check digits by chance, one in 97; the country's length decides then.
    return (start, max(ends, key=lambda end: (len(text[start:end].replace(" ", "")) == usual, end))) if ends else None


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of everything found, in code points, ordered by start and kind."""
    spans = []
    email_end = ip_end = card_end = 0
    ends = dict.fromkeys(("account", "login", "secret"), 0)

    def add(kind: str, start: int, end: int) -> None:
        if start >= ends[kind]:
            spans.append((start, kind, end))
            ends[kind] = end

    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            # Anchors come in order, so this is the first digit behind the last match.
            if at >= card_end:
                if match := _CARD.match(text, at):
                    card_end = match.end()
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and passes_luhn(digits):
                        spans.append((at, "card", card_end))
                else:
                    card_end = at + 1
            if at >= ip_end:
                if match := _IP.match(text, at):
                    ip_end = match.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                        spans.append((at, "ip", ip_end))
                else:
                    ip_end = _DIGITS.match(text, at).end()
        elif anchor == "@":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (match := _DOMAIN.match(text, at + 1)):
                email_end = match.end()
                spans.append((start, "email", email_end))
        elif anchor == "+":
            if (match := _PHONE.match(text, at)) and 9 <= sum(map(str.isdigit, match[0])) <= 15:
                spans.append((at, "phone", match.end()))
        elif anchor == "account":
            if iban := _find_iban(text, at + 1):
                add("account", *iban)
            elif match := _ACCOUNT.match(text, at + 1):
                add("account", match.start(1), match.end(1))
        elif anchor == "login":
            if match := _LOGIN.match(text, at + 1):
                add("login", match.start(), match.end())
        elif anchor == "secret":
            # A word inside the last value starts none: each value is read once, however long it is.
            if (sign := _ASSIGNED.match(text, at + 1)) and sign.end() >= ends["secret"]:
                if match := _QUOTED.match(text, sign.end()) or _VALUE.match(text, sign.end()):
                    add("secret", *match.span(match.lastindex))
        elif anchor == "iban":
            # Without a word before it, an IBAN must stand by itself.
            if (at < 3 or not text[at - 3].isalnum()) and (iban := _find_iban(text, at - 2)):
                add("account", *iban)
        elif match := _KEY.match(text, at + 1):
            add("secret", at - 3, match.end())
    spans.sort(key=lambda span: (span[0], KINDS.index(span[1])))
    return spans


def redact(text: str) -> str:
    """The text with each find replaced by its kind, as in ``[email]``; overlapping ones count as the first."""
    parts, at = [], 0
    for start, kind, end in find_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    return pa.array((_found(text.as_py()) for part in blocks(texts) for text in part), _SPAN_TYPE)


def _found(text: str | None) -> list[dict]:
    return [{"start": s, "kind": k, "end": e} for s, k, e in find_spans(text)] if text else []


@F.arrow_udf(T.StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    values = (value.as_py() for part in blocks(texts) for value in part)
    return pa.array((text and redact(text) for text in values), pa.string())


def personal_data(text: Column) -> Column:
    """All spans of a text column as structs (start, kind, end); null and empty texts have none."""
    return _spans(text)


def redact_personal_data(text: Column) -> Column:
    """The text column with personal data replaced by its kind; null stays null."""
    return _redacted(text)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

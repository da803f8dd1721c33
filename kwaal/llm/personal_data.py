"""Personal data in texts by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, digits, plus signs,
URL schemes and cue words such as "account". A small parser at each anchor
then finds where the item begins and ends and checks it. Most text has no
anchor and is passed over once.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds with an exact definition, then the kinds that cues add.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

# Words before an account name, number or secret; also found capitalised and in capitals.
ACCOUNT_CUES = (
    "account", "acct", "api key", "api_key", "apikey", "iban", "passport", "password",
    "secret", "ssn", "token", "user id", "user_id", "username",
)
# After these a colon or equals sign is enough: names and secrets may have no digits.
NAMED_CUES = frozenset(["password", "secret", "username"])

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/?#@]+@[A-Za-z0-9.-]+")
# What may stand between a cue and its item: "number", "no." and "is", then a sign and a quote.
_FILLER = re.compile(r"(?:[\s_-]{0,3}(?:number|no|nr|is)\b\.?){0,2}", re.IGNORECASE)
_SIGN = re.compile(r"""["']?\s{0,3}[=:#]?\s{0,3}["']?""")
_ACCOUNT = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]{5,}")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30}")
_NAMED = re.compile(r"""["']?[ \t]{0,3}[=:][ \t]{0,3}(?:"([^"\n]+)"|'([^'\n]+)'|((?:(?!&\w+=)[^\s"'<>])*[^\s"'<>.,:;)&]))""")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[A-Za-z0-9_]")


class Span(NamedTuple):
    """A piece of personal data: code points from ``start`` up to ``end``."""

    kind: str
    start: int
    end: int


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for key in "0123456789":
        found.add_word(key, ("digit", 1))
    for key, what in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        found.add_word(key, (what, len(key)))
    for cue in ACCOUNT_CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the digits end in the right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _iban_end(text: str, at: int) -> int | None:
    """End of the IBAN that begins at ``at``, in one piece or in groups, if its check digits are right."""
    if not (m := _IBAN.match(text, at)):
        return None
    for end in range(m.end(), at + 14, -1):
        if text[end - 1].isalnum() and not _WORD.match(text, end):
            code = re.sub("[ -]", "", text[at:end])
            if len(code) >= 15 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
                return end
    return None


def _account(text: str, cue: str, at: int) -> tuple[int, int] | None:
    """Where the name, number or secret stands whose cue ends at ``at``."""
    at = _FILLER.match(text, at).end()
    if _WORD.match(text, at):
        return None
    if cue in NAMED_CUES and (m := _NAMED.match(text, at)) and m[m.lastindex].lower() not in ACCOUNT_CUES:
        return m.span(m.lastindex)
    at = _SIGN.match(text, at).end()
    if end := _iban_end(text, at):
        return at, end
    if (m := _ACCOUNT.match(text, at)) and len(_NOT_DIGIT.sub("", m[0])) >= 4:
        return m.span()
    return None


def find_spans(text: str | None) -> list[Span]:
    """All personal data of a text, by kind as listed in KINDS, then by start.

    Spans of one kind do not overlap; spans of different kinds may.
    """
    if not text:
        return []
    spans: list[Span] = []
    done = dict.fromkeys(KINDS, 0)  # where the search for a kind goes on

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append(Span(kind, start, end))

    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            # Within a run of digits only the first can begin something new.
            inner = at > 0 and "0" <= text[at - 1] <= "9"
            if at >= done["ip"] and not (inner and at > done["ip"]) and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")))
            if at >= done["card"] and not (inner and at > done["card"]) and (m := _CARD.match(text, at)):
                take("card", at, m.end(), _is_card(m[0]))
        elif anchor == "plus":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15)
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "scheme":
            start = at
            while start > done["login"] and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := _LOGIN.match(text, at)):
                take("login", start, m.end())
        elif at >= done["account"] and not (at and _WORD.match(text, at - 1)):
            if found := _account(text, text[at : last + 1].lower(), last + 1):
                take("account", *found)
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def span_column(text: Column) -> Column:
    """Personal data of a text column as an array of ``kind``, ``start`` and ``end``."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def personal_data(texts: pa.Array) -> pa.Array:
        return pa.array([[s._asdict() for s in find_spans(t.as_py())] for t in texts], kind)

    # Not repeated where several columns are derived from the spans.
    return personal_data.asNondeterministic()(text)


def masked(text: str | None) -> str | None:
    """The text with ``<email>``, ``<ip>`` and so on in place of personal data.

    Overlapping items become one mark, named after the first of them.
    """
    spans = sorted(find_spans(text), key=lambda s: (s.start, -s.end))
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with personal data in their texts masked; other columns and null texts stay as they are."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py()) for t in texts], pa.string())

    return documents.withColumn(text_column, mask(F.col(text_column)))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document the number of items of each base kind and where all items are.

    ``base_sha256`` is the digest of the base items, written as
    ``kind:start:end`` and joined by commas; ``spans`` lists all items so. A
    null or empty text has none.
    """
    found = documents.select("doc_id", span_column(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *(F.size(_of_kinds(F.col("found"), kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_as_text(_of_kinds(F.col("found"), *BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        _as_text(F.col("found")).alias("spans"),
    )


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

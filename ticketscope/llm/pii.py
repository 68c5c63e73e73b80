"""Personal data: proposed by regular expressions, confirmed by checksums, weighed by context.

Everything here is a Column expression, so detection and masking run inside the
JVM with no Python worker.  Patterns use possessive runs and look-behinds, so a
text of one endless word or number is scanned in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,kind_rank:int,end:int,kind:string,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def worth(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    return F.aggregate(F.transform(places, worth), F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international account number (spaces removed) leaves 1 when divided by 97."""
    turned = F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4))

    def carry(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(turned), F.lit(1))), F.lit(0), carry) == 1


def _count_between(match: Column, least: int, most: int) -> Column:
    return F.length(_digits(match)).between(least, most)


def _small_parts(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a cheap pattern without which a text cannot hold the kind;
    ``score`` is a confirmed match's score before its context is read; a match
    counts from a score of 0.5.
    """

    name: str
    pattern: str
    needs: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


# The local part begins where its run begins, or where the previous match ended.
LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = Kind(
    "email", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True), 0.9, "mail|contact|write"
)
IP = Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _small_parts, 0.7, "address|host|server|login")
CARD = Kind(
    "card", r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9][\x20-]?[0-9]",
    lambda m: _count_between(m, 14, 19) & luhn_valid(_digits(m)), 0.8, "card|credit|visa|payment|tarjeta|karte|carte",
)
PHONE = Kind(
    "phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
    lambda m: _count_between(m, 10, 15), 0.7, "phone|call|mobile|telefon|fax",
)
ACCOUNT = Kind(
    "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}",
    lambda m: mod97_valid(F.replace(m, F.lit(" "), F.lit(""))), 0.8, "iban|account|bank|konto|cuenta|compte",
)
# Without a country code only the context tells a telephone number from any other.
LOCAL_PHONE = Kind(
    "local_phone", r"(?<![0-9+.)-]|[0-9+)]\x20)\(?[0-9]{2,5}\)?[\x20-][0-9]{3,4}[\x20-][0-9]{3,5}(?![0-9-])", r"[0-9]{2}\)?[\x20-][0-9]{3}",
    lambda m: _count_between(m, 9, 12), 0.3, "phone|call|mobile|telefon|fax",
)
BASE = (EMAIL, IP, CARD, PHONE)
KINDS = (*BASE, ACCOUNT, LOCAL_PHONE)
CONTEXT_CHARS = 40


def _scored(kind: Kind, before: Column, match: Column) -> Column:
    """The score of a match: 0 unless confirmed, higher after a word that announces it."""
    near = F.lower(F.right(before, F.lit(CONTEXT_CHARS))).rlike(kind.context)
    return F.when(match.isNotNull() & kind.confirmed(match), kind.score + F.when(near, 0.3 * (1 - kind.score) + 0.1).otherwise(0.0)).otherwise(0.0)


def _accepted(kind: Kind, before: Column, match: Column) -> Column:
    """Whether a match counts; a base kind does once confirmed, whatever stands near."""
    if kind.score >= 0.5:
        return match.isNotNull() & kind.confirmed(match)
    return _scored(kind, before, match) >= 0.4


def _parts(text: Column, kind: Kind) -> Column:
    """The text as (text before a match, match) pairs; the last match is null."""
    return F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match")
    )


def find_kind(text: Column, kind: Kind, rank: int) -> Column:
    """All accepted spans of one kind, leftmost and non-overlapping, in code points."""
    def step(state: Column, part: Column) -> Column:
        before, match = part["before"], part["match"]
        start = state["at"] + F.length(before)
        end = start + F.coalesce(F.length(match), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("kind_rank"), end.alias("end"), F.lit(kind.name).alias("kind"), _scored(kind, before, match).alias("score")
        )
        found = F.when(_accepted(kind, before, match), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.cast(SPAN).alias("spans"))

    none = F.array().cast(SPAN)
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(_parts(text, kind), begin, step, lambda state: state["spans"])
    return F.when(text.rlike(kind.needs), spans).otherwise(none)


def find_personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All spans of a text by start, then kind: array of start, kind_rank, end, kind and score.

    Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(find_kind(text, kind, rank) for rank, kind in enumerate(kinds))))


def count_kind(spans: Column, kind: Kind) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind.name)).cast("long")


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _masked(text: Column, kind: Kind) -> Column:
    def replaced(part: Column) -> Column:
        before, match = part["before"], part["match"]
        kept = F.coalesce(match, F.lit(""))
        return F.concat(before, F.when(_accepted(kind, before, match), F.lit(f"[{kind.name.upper()}]")).otherwise(kept))

    return F.when(text.rlike(kind.needs), F.array_join(F.transform(_parts(text, kind), replaced), "")).otherwise(text)


def mask_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = (EMAIL, IP, PHONE, CARD, ACCOUNT, LOCAL_PHONE)) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; other columns unchanged.

    Kinds are masked one after another, so text left over by one is still searched
    for the next.  A column n_chars, if there is one, follows the new text.
    """
    for kind in kinds:
        docs = docs.withColumn("text", _masked(F.col("text"), kind))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        docs = docs.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), length))
    return docs

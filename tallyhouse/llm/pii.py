"""Detect and redact PII using built-in Spark functions, in a single pass with no shuffle.

For each PII type, a regex finds candidate spans, a validator checks them, and context keywords raise
or lower the score. The patterns are possessive and cannot restart within a run of characters, so they
take linear time and do not overflow the stack on very long words or digit sequences.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    exists,
    expr,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from tallyhouse.llm.arrays import slice_code_points, code_points, let, exclusive_scan

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, 0.2

_NO_SPANS = "CAST(array() AS array<struct<start: int, rank: int, end: int, kind: string, score: double>>)"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    A `pattern` match that passes `is_valid` gets the base `score`. A nearby `support` keyword adds `SUPPORT`,
    and a nearby `doubt` keyword subtracts `DOUBT`. Texts that lack the substring `needs` are skipped.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = lambda match: lit(True)
    support: Sequence[str] = ()
    doubt: Sequence[str] = ()
    needs: str = ""


def is_address(match: Column) -> Column:
    """Check that every octet of a candidate IPv4 address is at most 255."""
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(_digits(match)), ""), compute_luhn_term),
        lit(0),
        operator.add,
    )
    return when(
        (length(match) >= 12) & length(_digits(match)).between(12, 19),
        checksum % 10 == 0,
    ).otherwise(False)


def is_phone_number(match: Column) -> Column:
    return length(_digits(match)).between(9, 15)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 non-space characters and a valid IBAN mod-97 checksum.

    The remainder must be 1 after moving the first four characters to the end and mapping A-Z to 10-35.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substring(compact, 5, 30), substring(compact, 1, 4))
    return length(compact).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_social_security_number(match: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def mixes_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


_PHONE_WORDS = (
    "phone",
    "tel",
    "telephone",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# The first five reach `MIN_SCORE` even with the `DOUBT` penalty. The rest require a `support` keyword.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        support=("email", "mail", "contact", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        is_address,
        support=("ip", "address", "host", "server", "client", "login"),
        doubt=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.75,
        is_card_number,
        support=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        doubt=("isbn", "order", "tracking", "serial", "invoice"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        is_phone_number,
        support=_PHONE_WORDS,
        needs="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)"
        r"(?![A-Za-z0-9])",
        0.85,
        is_iban,
        support=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        is_social_security_number,
        support=("ssn", "social security", "taxpayer"),
        doubt=("order", "part", "serial"),
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}-[0-9]{4}(?![0-9-])",
        0.3,
        support=_PHONE_WORDS,
        doubt=("order", "part", "serial"),
        needs="-",
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        0.3,
        mixes_letters_and_digits,
        support=(
            "token",
            "secret",
            "password",
            "passwd",
            "key",
            "apikey",
            "bearer",
            "credential",
        ),
        doubt=("commit", "checksum", "public"),
    ),
)


def find_personal_data(
    df: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or overwrite a `spans` column with the PII (`kind`, `start`, `end`, `score`) found in each full text.

    Offsets are zero-based code points, with `end` exclusive. Matches of the same type are leftmost and
    non-overlapping, and a match that fails validation is discarded entirely. Spans are sorted by start
    offset, then by the order of `recognizers`. Null or empty text has no spans.
    """
    text = coalesce(text_col, lit(""))
    candidates = concat(
        *(
            _find_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    spans = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    fields = ("kind", "start", "end", "score")
    return df.withColumn(
        "spans",
        transform(spans, lambda span: struct(*(span[f].alias(f) for f in fields))),
    )


def redact(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the `spans` that `find_personal_data` detected in `text_col` with placeholders such as `<EMAIL>`.

    Overlapping spans are merged into one placeholder with the first span's type. Null text and text
    without spans are unchanged.
    """

    def mask_spans(spans: Column, chars: Column, prev_ends: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            mask = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_code_points(chars, prev_end, span["start"]), mask),
            )

        suffix = slice_code_points(chars, array_max(spans["end"]), length(text_col))
        return concat(array_join(zip_with(spans, prev_ends, build_segment), ""), suffix)

    def redact_text(spans: Column) -> Column:
        redacted = let(
            code_points(col(text_col)),
            lambda chars: mask_spans(
                spans, chars, exclusive_scan(spans["end"], greatest)
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(col(text_col))

    return df.withColumn(text_col, let(col("spans"), redact_text))


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's validated spans. Offsets are cumulative lengths of all matches and the gaps between."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(gap_start: Column, i: Column) -> Column:
            start = gap_start + length(gaps[i])
            context_size = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ", right(gaps[i], context_size), left(gaps[i + 1], context_size)
            )
            fields = struct(
                start.alias("start"),
                lit(rank).alias("rank"),
                (start + length(matches[i])).alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score(recognizer, context).alias("score"),
            )
            return when(recognizer.is_valid(matches[i]), fields)

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return F.filter(
            transform(exclusive_scan(segment_lengths, operator.add), build_span),
            lambda span: span.isNotNull(),
        )

    def get_valid_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(exists(matches, recognizer.is_valid), spans)

    candidates = when(
        text.contains(recognizer.needs),
        regexp_extract_all(text, lit(recognizer.pattern), 0),
    )
    return coalesce(let(candidates, get_valid_spans), expr(_NO_SPANS))


def _score(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for keywords, adjustment in (recognizer.support, SUPPORT), (
        recognizer.doubt,
        -DOUBT,
    ):
        if keywords:
            pattern = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
            score += when(
                context.rlike(rf"(?iu)(?<!\p{{L}})(?:{pattern})(?!\p{{L}})"), adjustment
            ).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 2)


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")

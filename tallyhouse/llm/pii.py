"""Detection and redaction of personally identifiable information (PII) using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum accepts or rejects each one, and context
words raise or lower its score. Each row is processed independently, in time close to linear in the text length.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import bind_once

THRESHOLD = 0.5
# Score adjustment for a supporting or negative context word, and the size of the context window in characters.
CONTEXT_WEIGHT = 0.3
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
# Words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version|build|release|order|invoice|serial|isbn|sku|part|ticket|tracking"
)

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def passes_luhn(candidate: Column) -> Column:
    """Check that ``candidate`` has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = _extract_digits(candidate)
    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def passes_mod_97(candidate: Column) -> Column:
    """Check that an IBAN equals 1 mod 97 after moving its first four characters to the end and mapping letters to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(candidate, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _has_valid_octets(candidate: Column) -> Column:
    return F.forall(
        F.split(candidate, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _has_phone_length(candidate: Column) -> Column:
    return F.length(_extract_digits(candidate)).between(9, 15)


def _is_issuable_ssn(candidate: Column) -> Column:
    return ~candidate.rlike("^(?:000|666|9)|^....00|0000$")


def _has_eight_groups(candidate: Column) -> Column:
    num_groups = F.regexp_count(candidate, F.lit("[0-9A-Fa-f]+"))
    num_gaps = F.regexp_count(candidate, F.lit("::"))
    return ((num_gaps == 0) & (num_groups == 8)) | ((num_gaps == 1) & (num_groups < 8))


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_replace(candidate, "[^0-9]", "")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        score: Base score of a validated match, before context adjustment.
        supporting_words: Regex alternation of context words that raise the score.
        confirms: Validator for each match. A rejected match is not retried at the same position.
        clue: Cheap prefilter pattern that every match contains, so most texts skip the full search.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: str
    confirms: Callable[[Column], Column] = lambda candidate: F.lit(True)
    clue: str = "[0-9]"


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long character runs.
# These four base scores meet the default threshold even with negative context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.95,
        "e-?mail|contact|write|courriel|correo",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.85,
        "ip|address|host|client|server",
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.85,
        "card|visa|mastercard|amex|karte|carte|tarjeta",
        passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.85,
        "phone|tel|call|mobile|fax|telefon",
        _has_phone_length,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){1,6})\b",
        0.85,
        "iban|account|bank|transfer|konto|compte|cuenta",
        passes_mod_97,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        0.6,
        "ip|ipv6|address|host|client|server",
        _has_eight_groups,
        clue=":",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        "ssn|social security",
        _is_issuable_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.4,
        "phone|tel|call|mobile|fax|telefon",
    ),
)


def with_pii_spans(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace a ``spans`` column by applying :func:`detect_pii_spans` to ``text``. All rows are preserved."""
    return documents.withColumn(
        "spans", detect_pii_spans(F.col("text"), recognizers, threshold)
    )


def redact(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. All rows and other columns are preserved.

    Overlapping spans merge into one placeholder, named after the first. Null text and text without spans are unchanged.
    """
    text = F.col("text")
    sorted_spans = F.sort_array(
        F.transform(
            detect_pii_spans(text, recognizers, threshold),
            lambda span: F.struct(
                *(span[field].alias(field) for field in ("start", "end", "kind"))
            ),
        )
    )
    return documents.withColumn(
        "text",
        bind_once(
            sorted_spans,
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
                text
            ),
        ),
    )


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``score`` of all validated spans that score at least ``threshold``.

    Offsets are zero-based code points, and ends are exclusive. Spans are ordered by recognizer and then by start, and
    spans of different kinds may overlap. The full text is searched; null or empty text has no spans.
    """
    prefilters = sorted({recognizer.clue for recognizer in recognizers})
    no_spans = F.array().cast(_SPANS_TYPE)

    def find_spans(hits: Column) -> Column:
        spans = [
            F.when(hits[prefilters.index(r.clue)], _scored_spans(text, r)).otherwise(
                no_spans
            )
            for r in recognizers
        ]
        return F.filter(F.concat(*spans), lambda span: span["score"] >= threshold)

    return bind_once(
        F.array(*(text.rlike(pattern) for pattern in prefilters)), find_spans
    )


def _scored_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span per match, with a null score if invalid. Offsets and context come from the gaps between matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def make_span(end: Column, index: Column) -> Column:
            before = F.right(gaps[index], F.lit(CONTEXT_BEFORE))
            after = F.left(gaps[index + 1], F.lit(CONTEXT_AFTER))
            score = bind_once(
                F.concat_ws(" ", before, after),
                lambda context: _score_with_context(context, recognizer),
            )
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                F.when(recognizer.confirms(matches[index]), score).alias("score"),
            )

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(_running(offset_deltas, add), make_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return bind_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_with_context(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    context_sign = contains_any(recognizer.supporting_words) - contains_any(
        NEGATIVE_CONTEXT_WORDS
    )
    return F.least(
        F.round(recognizer.score + CONTEXT_WEIGHT * context_sign, 6), F.lit(1.0)
    )


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix sum or maximum of an array of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.zeroifnull(F.get(acc, index - stride))
            ),
        )

    return bind_once(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(F.size(arr)))), arr, scan_step
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Mask ``spans``, which must be sorted by start. UTF-32 makes a slice's cost depend on its length, not its offset."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_order_mark = F.lit(codecs.BOM_UTF32_BE)
            return F.decode(
                F.concat(
                    byte_order_mark, utf32.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def mask_span(span: Column, index: Column) -> Column:
            previous_end = F.zeroifnull(F.get(max_ends, index - 1))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, mask_span), ""),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    running_max = _running(spans["end"], F.greatest)
    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: bind_once(
            running_max, lambda ends: build_masked_text(utf32, ends)
        ),
    )

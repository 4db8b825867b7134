"""PII detection and redaction using regex matching, checksum validation and context scoring.

Uses only row-level built-in functions, with no Python UDFs and no shuffle.

Edge cases: null or empty text has no spans and is unchanged by redaction. Texts are never
truncated. Duplicate rows get identical results. Other columns pass through regardless of name,
except that each operator overwrites its output column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from branchcast.llm import spans
from branchcast.llm.batches import sanitize_text
from branchcast.llm.spans import let

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Words indicating that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "version",
    "isbn",
    "sku",
    "tracking",
)
CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
PHONE_WORDS = (
    "phone",
    "call",
    "mobile",
    "tel",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# Maps each IBAN length to the country codes that use it.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check that the value has ``min_digits`` to ``max_digits`` digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        total = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return when(
            F.length(digits).between(min_digits, max_digits), total % 10 == 0
        ).otherwise(False)

    return let(_extract_digits(value), is_valid)


def passes_mod_97(value: Column) -> Column:
    """Validate the ISO 7064 check digits of an uppercase alphanumeric account number."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return (F.length(rotated) >= 15) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def _iban_pattern() -> str:
    """Build a regex for IBANs written in groups of four or without spaces.

    Matches are limited to the country's IBAN length where it is known. Otherwise a match would
    consume a trailing word such as BIC or EUR, and the number would fail its checksum.
    """
    country_patterns = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    ]
    fallback_pattern = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{'|'.join([*country_patterns, fallback_pattern])})\b"


def _is_ip_address(value: Column) -> Column:
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(value, r"\."), lambda part: part.rlike(octet_pattern))


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of PII.

    Attributes:
        kind: Label assigned to detected spans.
        pattern: Java regex whose leftmost non-overlapping matches are the candidate spans.
        confirm: Validates a candidate. Invalid ones are dropped without retrying their substrings.
        score: Base confidence of a validated span, before context adjustment.
        context: Words that raise the score when they appear near the match.
        always: Whether validated spans are reported regardless of score.
        needs_digit: Whether every match contains a digit, so texts without one can be skipped.
        needs_text: Substring that every match contains, so texts without it can be skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column] = isnotnull
    score: float = 0.5
    context: tuple[str, ...] = ()
    always: bool = False
    needs_digit: bool = False
    needs_text: str = ""


# Possessive quantifiers and lookbehinds keep matching linear on long runs of one character class.
CORE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        context=("email", "mail", "contact", "courriel", "correo"),
        always=True,
        needs_text="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        score=0.6,
        context=("ip", "address", "host", "client", "login"),
        always=True,
        needs_digit=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: passes_luhn(value, 16, 19),
        score=0.7,
        context=CARD_WORDS,
        always=True,
        needs_digit=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        score=0.7,
        context=PHONE_WORDS,
        always=True,
        needs_digit=True,
    ),
)

DETECTORS = (
    *CORE_DETECTORS,
    Detector(
        "iban",
        _iban_pattern(),
        passes_mod_97,
        score=0.8,
        context=("iban", "account", "bank", "konto", "compte", "cuenta"),
        needs_digit=True,
    ),
    # Catches a card number adjacent to another number, which "card" rejects as one overlong match.
    Detector(
        "pan",
        r"(?<![0-9])[0-9]{16}(?![0-9])",
        lambda value: passes_luhn(value, 16, 16),
        score=0.6,
        context=CARD_WORDS,
        needs_digit=True,
    ),
    Detector(
        "shortcard",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: passes_luhn(value, 13, 15),
        score=0.3,
        context=CARD_WORDS,
        needs_digit=True,
    ),
    Detector(
        "ssn",
        r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
        score=0.3,
        context=("ssn", "social security", "taxpayer"),
        needs_digit=True,
    ),
    Detector(
        "tel",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        context=PHONE_WORDS,
        needs_digit=True,
    ),
)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    if not words:
        return lit(0)
    alternatives = "|".join(rf"\Q{word}\E" for word in words)
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})").cast("int")


def _detect(text: Column, has_digit: Column, detector: Detector, rank: int) -> Column:
    def score_match(match: Column) -> Column:
        context = match["around"]
        context_signal = _contains_any_word(
            context, detector.context
        ) - _contains_any_word(context, NEGATIVE_CONTEXT_WORDS)
        score = F.round(detector.score + CONTEXT_WEIGHT * context_signal, 6)
        return struct(
            lit(detector.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            least(greatest(score, lit(0.0)), lit(1.0)).alias("score"),
            lit(rank).alias("rank"),
            lit(detector.always).alias("always"),
        )

    candidates = spans.find_regex_spans(text, detector.pattern, CONTEXT_CHARS)
    validated = F.filter(candidates, lambda match: detector.confirm(match["value"]))
    may_match = (has_digit | (not detector.needs_digit)) & text.contains(
        detector.needs_text
    )
    return when(may_match, transform(validated, score_match))


def _drop_nested_spans(detected: Column) -> Column:
    """Drop spans that are fully covered by another span, unless they are flagged ``always``."""

    def drop_covered(sorted_spans: Column) -> Column:
        return let(
            spans.running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s["always"] | (s["end"] > max_ends[i])
            ),
        )

    return let(
        spans.sort_spans_by(detected, lambda s: [s["start"], -s["end"], s["rank"]]),
        drop_covered,
    )


def detect_pii_spans(
    text: Column | str,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of (kind, start, end, score), sorted by detector order and then by start.

    Spans from ``always`` detectors are never filtered out. Other spans must score at least
    ``min_score`` and are dropped if nested inside another span.
    """

    def run_detectors(sanitized_text: Column) -> Column:
        return let(
            sanitized_text.rlike("[0-9]"),
            lambda has_digit: spans.concat_spans(
                [
                    _detect(sanitized_text, has_digit, detector, rank)
                    for rank, detector in enumerate(detectors)
                ]
            ),
        )

    detected = let(sanitize_text(text), run_detectors)
    accepted = F.filter(
        detected, lambda span: span["always"] | (span["score"] >= min_score)
    )
    sorted_spans = spans.sort_spans_by(
        _drop_nested_spans(accepted), lambda s: [s["rank"], s["start"]]
    )
    return transform(sorted_spans, lambda span: span.dropFields("rank", "always"))


def find_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Add a ``spans`` column by applying ``detect_pii_spans`` to ``text``."""
    return docs.withColumn("spans", detect_pii_spans("text", detectors, min_score))


def redact_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, keeping the rest."""
    detected = detect_pii_spans("text", detectors, min_score)
    return docs.withColumn("text", spans.mask_spans(make_valid_utf8("text"), detected))

"""PII detection and redaction tests with reference regexes. Addresses and numbers are synthetic."""

import hashlib
import re

import pytest

from branchcast.llm.pii import find_personal_data, redact_personal_data
from branchcast.llm.queries import personal_data_report
from tests.llm.support import make_documents, random_texts, sample_texts
from tests.support import get_physical_plan


def digits(value):
    return [int(c) for c in value if c.isdigit()]


def is_card(value):
    reversed_digits = digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * d, 10)) for d in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    return [
        row.spans
        for row in find_personal_data(make_documents(spark, enumerate(texts))).collect()
    ]


def test_core_spans_match_reference_regexes(spark):
    parts = [
        "a@b.c",
        "@",
        ".",
        "x_y",
        " ",
        "-",
        "+",
        "1",
        "255",
        "256",
        "007",
        "1.2.3",
        "😀",
        "é",
    ]
    parts += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+49 (30) 1234",
        "\n",
        "(",
        "%",
    ]
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.999.1.2.3.4", "0000000000001.2.3.4"]
    texts += random_texts(parts, 1500, 12)
    for text, spans in zip(texts, detect_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_DETECTORS
        ] == reference_spans(text), text


def test_extended_detectors_use_checksums_and_context(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "to GB83 WEST 1234 5698 7654 32.": [],
        "Amex 378282246310005": [("shortcard", 0.6)],
        "Amex 378282246310006": [],
        "discard 378282246310005": [],
        "my SSN is 123-45-6789": [("ssn", 0.6)],
        "part 123-45-6789": [],
        "call (555) 555-0100": [("tel", 0.8)],
        "invoice 555-555-0100": [],
        "+1 (555) 555-0100": [("phone", 0.7)],
        "version 1.2.3.4": [("ip", 0.3)],
        "1.2.3.4 is the client": [("ip", 0.9)],
        "4111111111111111 5555555555554444": [("pan", 0.6), ("pan", 0.6)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in detect_spans(spark, expected)
    ]
    assert dict(zip(expected, actual)) == expected


def test_iban_span_excludes_trailing_uppercase_letters_and_digits(spark):
    expected = {
        "BE68 5390 0754 7034 BIC EXAMPLEX": "<IBAN> BIC EXAMPLEX",
        "AT611904300234573201 EUR 100": "<IBAN> EUR 100",
        "ES91 2100 0418 4502 0005 1332 2021": "<IBAN> 2021",
        "NO93 8601 1117 947 DE89370400440532013000": "<IBAN> <IBAN>",
        "to SA03 8000 0000 6080 1016 7519.": "to <IBAN>.",
        "SA03 8000 0000 6080 1016 7519 SAR 20": "<IBAN> SAR 20",
        "PK36 SCBL 0000 0011 2345 6702 PKR": "<IBAN> PKR",
        "BE69 5390 0754 7034 BIC": "BE69 5390 0754 7034 BIC",
    }
    redacted = redact_personal_data(make_documents(spark, enumerate(expected)))
    assert [row.text for row in redacted.collect()] == list(expected.values())


def test_redaction_changes_only_detected_spans(spark):
    expected = {
        None: None,
        "": "",
        "nothing 12 here": "nothing 12 here",
        "😀 a@b.example\n\ufeff10.0.0.1": "😀 <EMAIL>\n\ufeff<IP>",
        "root@10.0.0.1, é": "<EMAIL>, é",
        "a@b.c_d@e.f": "<EMAIL><EMAIL>",
    }
    docs = make_documents(spark, [(None, text) for text in expected] * 2)
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert [(row.text, row.spans) for row in redacted.collect()] == [
        (text, "clash") for text in expected.values()
    ] * 2


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "0."])
def test_long_repetitive_text_does_not_hang_or_overflow_stack(spark, unit):
    text = "x@" + unit * 300_000 + "_ end@far.example"
    (spans,) = detect_spans(spark, [text])
    assert ("email", len(text) - 15, len(text)) in [span[:3] for span in spans]


def test_redacts_text_with_many_spans(spark):
    redacted = redact_personal_data(
        make_documents(spark, [(1, "é a@b.example " * 20_000)])
    )
    assert redacted.first().text == "é <EMAIL> " * 20_000


def test_empty_input_returns_no_rows(spark):
    assert detect_spans(spark, []) == []


def test_report_matches_reference_without_python_udfs_or_shuffles(spark, sample_dir):
    report = personal_data_report(spark, sample_dir)
    texts = sample_texts(spark, sample_dir)
    assert not re.search("Python|Exchange", get_physical_plan(report))
    rows = report.collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )

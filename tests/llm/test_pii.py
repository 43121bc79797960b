"""Test PII detection against reference regexes, and PII redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.pii import find_personal_data, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    write_documents,
)
from tests.support import get_physical_plan


def digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match: str) -> bool:
    reversed_digits = digits(match)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def expected(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, pii_type, match.end())
        for rank, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans
    )
    return (
        *(
            sum(span[2] == pii_type for span in spans)
            for pii_type in REFERENCE_DETECTORS
        ),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        *"@.. -+(_%a1🙂\n",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "007",
        "4111111111111111",
        "+49 30 123456",
        "isbn ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x@y.zz " * 700,
        *(row["text"] for row in read_sample_rows("documents")),
    ]
    result_df = queries.personal_data(spark, write_documents(tmp_path, texts))
    assert not re.search("Python|Exchange", get_physical_plan(result_df))
    assert {row[0]: row[1:6] for row in result_df.collect()} == dict(
        enumerate(map(expected, texts))
    )


def test_validators_and_context_determine_score(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 4, 31, 0.85)],
        "IBAN DE89370400440532013000": [("iban", 5, 27, 1.0)],
        "IBAN DE89370400440532013001": [],
        "SSN: 219-09-9999": [("ssn", 5, 16, 0.65)],
        "SSN: 666-09-9999": [],
        "row 219-09-9999": [],
        "call (212) 555-0142": [("local_phone", 5, 19, 0.65)],
        "call +1 (212) 555-0142": [("phone", 5, 22, 1.0)],
        "version 1.2.3.4": [("ip", 8, 15, 0.55)],
        "🙂 1.2.3.4 is the server": [("ip", 2, 9, 1.0)],
        'api_key = "ab12cd34ef56ab12cd34ef56"': [("secret", 11, 35, 0.65)],
        "monkey ab12cd34ef56ab12cd34ef56": [],
    }
    rows = find_personal_data(documents(spark, cases, clashing=["spans"])).collect()
    assert {row.text: [tuple(span) for span in row.spans] for row in rows} == cases


def test_redacts_only_detected_spans(spark):
    pathological_texts = [
        "9" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "+1" + "(" * 300_000,
    ]
    cases = {
        "é a@b.cd\ufeff🙂 1.2.3.4.": "é <EMAIL>\ufeff🙂 <IP>.",
        "to x1.2.3.4_5.6.7.8@b.cd!": "to <EMAIL>!",
        "4111 1111 1111 1111@b.cd and more": "<CARD> and more",
        "x@y.zz " * 20_000: "<EMAIL> " * 20_000,
        "a@b" + ".c" * 100_000: "<EMAIL>",
        **{text: text for text in [*EDGE_CASE_TEXTS, *pathological_texts]},
    }
    rows = (
        redact(find_personal_data(documents(spark, cases)))
        .orderBy("doc_id")
        .select("text")
        .collect()
    )
    assert [row.text for row in rows] == list(cases.values())


def test_handles_null_ids_duplicates_and_empty_input(spark):
    rows = redact(
        find_personal_data(documents(spark, [(None, "a@b.cd")] * 2))
    ).collect()
    assert [row.text for row in rows] == ["<EMAIL>"] * 2
    assert find_personal_data(documents(spark, [])).collect() == []

"""Tests for PII spans against reference regexes. All addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq

from tallyhouse.llm.pii import BASE_RECOGNIZERS, redact, with_pii_spans
from tallyhouse.llm.queries import personal_data
from tests.building import row_multiset, get_executed_plan
from tests.llm.building import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]


def test_base_spans_match_reference_rules(spark):
    fragments = [
        *"@.- +(a1é\U0001f4e6\n%",
        "a@b.c",
        "10.0.0.1",
        "256",
        "00000000000001",
        "4111 1111 1111 1111",
        "+1 555 010 9999",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(random.Random(seed).choices(fragments, k=seed % 40))
            for seed in range(3000)
        ),
    ]
    result_rows = (
        with_pii_spans(documents(spark, enumerate(texts)), BASE_RECOGNIZERS)
        .orderBy("doc_id")
        .collect()
    )
    assert [[span[:3] for span in row.spans] for row in result_rows] == list(
        map(plain_spans, texts)
    )


def test_redaction_uses_checksums_and_context(spark):
    expected_redactions = {
        "IBAN GB82 WEST 1234 5698 7654 32 AND more": "IBAN [IBAN] AND more",
        "to DE89370400440532013000.": "to [IBAN].",
        "to DE89370400440532013001.": None,
        "my SSN is 078-05-1120": "my SSN is [SSN]",
        "item 078-05-1120": None,
        "SSN 666-05-1120": None,
        "call (555) 010-9999 now": "call [LOCAL_PHONE] now",
        "call about order 555-010-9999": None,
        "call +1 (555) 010-9999": "call [PHONE]",
        "from 2001:db8::8a2e:370 at 12:30:45": "from [IPV6] at 12:30:45",
        "order 4111111111111111, not 4111111111111112": "order [CARD], not 4111111111111112",
        "﻿\U0001f4e6 10.0.0.1@mail.example.org﻿ é": "﻿\U0001f4e6 [IP]﻿ é",
    }
    rows = [
        (None, text)
        for text in [*expected_redactions, *expected_redactions, *EDGE_CASE_TEXTS]
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "spans kind start")
    redacted_df = redact(docs_df)
    assert (
        redacted_df.columns == docs_df.columns and redacted_df.first().spans == "theirs"
    )
    assert [row.text for row in redacted_df.collect()] == [
        expected_redactions.get(text) or text for _, text in rows
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(redacted_df))


def test_context_words_adjust_score(spark):
    texts = ["server 10.0.0.1", "10.0.0.1", "version 10.0.0.1"]
    result_rows = with_pii_spans(documents(spark, enumerate(texts))).collect()
    assert [span.score for row in result_rows for span in row.spans] == [
        1.0,
        0.85,
        0.55,
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 500_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 200_000,
        "+1" + " " * 500_000,
        "é a@b.cc " * 20_000,
    ]
    redacted_texts = [
        row.text for row in redact(documents(spark, enumerate(texts))).collect()
    ]
    assert redacted_texts == [*texts[:2], "[EMAIL]", texts[3], "é [EMAIL] " * 20_000]
    assert redact(documents(spark, [])).isEmpty()


def test_full_corpus_matches_reference(spark, small_extract):
    def hash_reference_spans(text):
        return hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in plain_spans(text)).encode()
        ).hexdigest()

    rows = pq.read_table(f"{small_extract}/documents.parquet").to_pylist()
    assert set(
        row_multiset(personal_data(spark, small_extract), "doc_id", "base_sha256")
    ) == {(row["doc_id"], hash_reference_spans(row["text"])) for row in rows}

"""All addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re

from crosswave.llm import queries
from crosswave.llm.pii import find_pii, mask_pii
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    write_source_tables,
    to_spark_df,
    generate_text,
    collect_sorted,
)
from tests.support import get_physical_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MASKING_CASES = {
    "Write to 😀 Jo.Doe+x@Mail.example.com.": "Write to 😀 [EMAIL].",
    "jo (at) example (dot) org, or jo[at]example.org": "[SPELLED_EMAIL], or [SPELLED_EMAIL]",
    "hosts 192.0.2.7 and 2001:db8::8a2e:370, not 1.2.3.256": "hosts [IP] and [IPV6], not 1.2.3.256",
    "4111-1111-1111-1111 but not 4111111111111112": "[CARD] but not 4111111111111112",
    "192.0.2.7 4111111111111111": "[IP] [EMBEDDED_CARD]",
    "+1 (555) 555-0100 4111 1111 1111 1111": "[EMBEDDED_PHONE] [EMBEDDED_CARD]",
    "Call +44 20 7946 0000 or Tel.: (555) 555-0100": "Call [PHONE] or Tel.: [LOCAL_PHONE]",
    "ftp://jo:pass1@files.example.com/x": "ftp://[LOGIN]/x",
    'API_KEY = "madeup0123456789", password: required': 'API_KEY = "[SECRET]", password: required',
    "Account no. 0012-345678, account 42": "Account no. [ACCOUNT], account 42",
    "IBAN GB82 WEST 1234 5698 7654 32 is mine": "IBAN [IBAN] is mine",
    "at 12 Made Up Street, 3 miles down the road": "at [STREET], 3 miles down the road",
}
PII_FREE_TEXTS = [
    "at 12:30:45 @noon, a+1 in v1.2.3",
    "std::vector and 2024-01-31",
    "https://example.com/a:b",
    generate_text(1, 500),
]


def is_valid_match(pii_type: str, match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits)
    )
    if pii_type == "ip":
        return max(map(int, match.split("."))) <= 255
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[pii_type]


def test_anchor_based_detection_matches_reference_regexes(spark, tmp_path):
    fragments = [
        *"@@...+- ()aZé😀0199",
        "a.b",
        "x@y.z",
        "255",
        "256",
        "1.2.",
        "+1 ",
        "555-0100",
        "4111111111111111",
        "000",
    ]
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(20_000)
    ]
    result_df = queries.personal_data_spans(
        spark, write_source_tables(tmp_path, documents=make_documents(texts))
    )
    rows = collect_sorted(result_df, "doc_id")
    for row, text in zip(rows, texts, strict=True):
        expected_spans = [
            f"{pii_type}:{match.start()}:{match.end()}"
            for pii_type, pattern in PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if is_valid_match(pii_type, match[0])
        ]
        assert row["spans"].startswith(",".join(expected_spans)), text
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        ), text
        assert all(
            row[f"n_{pii_type}"]
            == sum(span.startswith(pii_type) for span in expected_spans)
            for pii_type in PATTERNS
        )
    assert all(sum(row[f"n_{pii_type}"] for row in rows) > 50 for pii_type in PATTERNS)
    assert "Exchange" not in get_physical_plan(result_df)


def test_masking_replaces_only_pii(spark):
    texts = [*MASKING_CASES, *PII_FREE_TEXTS, *EDGE_CASE_TEXTS]
    df = to_spark_df(spark, make_documents(texts, masked=texts, row=texts))
    masked_df = mask_pii(df)
    assert masked_df.columns == df.columns
    assert [
        (row["text"], row["masked"]) for row in collect_sorted(masked_df, "doc_id")
    ] == [(MASKING_CASES.get(t, t), t) for t in texts]


def test_detects_pii_after_long_runs_of_anchor_characters(spark):
    fragments = [
        "7",
        "@",
        "a@",
        ".1",
        "+1",
        ":",
        "token=",
        "0" * 5000 + ".",
        "(at)",
        "a",
        " ",
    ]
    texts = [
        fragment * (100_000 // len(fragment)) + "\n!jo@example.com"
        for fragment in fragments
    ]
    for row in find_pii(
        to_spark_df(spark, make_documents(texts, spans=texts))
    ).collect():
        assert row.spans[0] == ("email", len(row.text) - 14, len(row.text))


def test_empty_table_returns_no_spans(spark, tmp_path):
    assert (
        queries.personal_data_spans(
            spark, write_source_tables(tmp_path, documents=make_documents([]))
        ).collect()
        == []
    )

"""All addresses, numbers and credentials in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from courselake.llm.pii import (
    IBAN_COUNTRIES,
    find_spans,
    personal_data_report,
    redact_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    write_table,
    with_clashing_columns,
)
from tests.support import physical_plan, rows_of


def passes_luhn(match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_report(text: str | None) -> tuple:
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def redact_texts(spark, *texts: str | None) -> list[str | None]:
    rows = rows_of(
        redact_documents(documents(spark, enumerate(texts))),
        "doc_id",
        "text",
        "n_chars",
    )
    assert all(
        length == (None if text is None else len(text)) for _, text, length in rows
    )
    return [text for _, text, _ in rows]


def test_base_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@@...--  +_()é😀\n",
        *"a b.c x@y.z 0 7 25 256 0000000000001 1.2.3 4111111111111111".split(),
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(4000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        *random_texts,
        *load_sample_texts(sample_dir).values(),
    ]
    report_df = personal_data_report(
        spark,
        write_table(
            with_clashing_columns(documents(spark, enumerate(texts))), tmp_path
        ),
    )
    assert not re.search("Python|Exchange", physical_plan(report_df))
    actual = rows_of(report_df)
    assert [row[1:-1] for row in actual] == [reference_report(text) for text in texts]
    assert all(sum(row[column] for row in actual) > 20 for column in range(1, 5))
    assert actual[len(EDGE_CASE_TEXTS)][-1] == "email:0:5,email:5:11"


def test_redacts_only_matches_with_valid_checksums(spark):
    valid = [
        "4111-1111-1111-1111",
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "S1234567D",
        "G1234567X",
    ]
    invalid = [
        "4111-1111-1111-1112",
        "GB83 WEST 1234 5698 7654 32",
        "DE88370400440532013000",
        "S1234567A",
    ]
    placeholders = ["[CARD]", "[IBAN]", "[IBAN]", "[NATIONAL_ID]", "[NATIONAL_ID]"]
    assert redact_texts(spark, *valid, *invalid) == [*placeholders, *invalid]


def test_detects_adjacent_numbers(spark):
    texts = [
        "4111111111111111 4111111111111111",
        "4111 1111 1111 1111 12/27",
        "+1 (202) 555-0100 192.168.10.1",
    ]
    assert redact_texts(spark, *texts) == [
        "[JOINED_CARD] [JOINED_CARD]",
        "[JOINED_CARD] 12/27",
        "[JOINED_PHONE] [IP]",
    ]


def format_iban(country: str, account: str) -> str:
    check_digits = (
        98 - int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97
    )
    return " ".join(re.findall(".{1,4}", f"{country}{check_digits:02}{account}"))


def test_iban_span_uses_country_specific_length(spark):
    countries = [
        (country, length)
        for length, codes in IBAN_COUNTRIES.items()
        for country in codes.split("|")
    ]
    ibans = [
        format_iban(country, ("7KM" * 10)[: length - 4])
        for country, length in countries
    ]
    ibans += [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "MU17 BOMM 0101 1010 3030 0200 000M UR",
    ]
    cases = [(iban, suffix) for iban in ibans for suffix in ("", " 250 EUR", " BANK")]
    assert redact_texts(spark, *map("".join, cases)) == [
        f"[IBAN]{suffix}" for _, suffix in cases
    ]


def test_detects_iban_with_unknown_country_by_checksum(spark):
    assert redact_texts(spark, f"to {format_iban('ZZ', '7KM' * 4)}.") == ["to [IBAN]."]


def test_context_words_adjust_confidence_score(spark):
    texts = [
        "1.2.3.4",
        "Client 1.2.3.4",
        "version 1.2.3.4",
        "ship 1.2.3.4",
        "219-09-9999",
        "SSN: 219-09-9999",
    ]
    scores_df = documents(spark, enumerate(texts)).select(
        "doc_id", find_spans("text")["score"]
    )
    assert [row[1] for row in rows_of(scores_df)] == [[70], [100], [50], [70], [], [70]]
    key = "0a1b2c3d4e5f6a7b8c9d0e1f"
    assert redact_texts(
        spark,
        f'api_key = "{key}"',
        f"commit {key}",
        "call 555-0100 now",
        "pages 555-0100",
    ) == [
        'api_key = "[SECRET]"',
        f"commit {key}",
        "call [LOCAL_PHONE] now",
        "pages 555-0100",
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text = "é😀 me@1.2.3.4.example, +1 (202) 555-0100 or 10.0.0.1"
    assert redact_texts(spark, text, *EDGE_CASE_TEXTS) == [
        "é😀 [EMAIL], [PHONE] or [IP]",
        *EDGE_CASE_TEXTS,
    ]


def test_handles_long_character_runs_and_many_matches(spark):
    runs = [
        "1" * 300_000 + " 1.2",
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "+1" + "(" * 200_000,
    ]
    actual = redact_texts(
        spark, *runs, "a@b" + ".c" * 100_000, "é a@b.example " * 30_000
    )
    assert actual == [*runs, "[EMAIL]", "é [EMAIL] " * 30_000]


def test_redaction_preserves_rows_and_columns(spark):
    df = with_clashing_columns(documents(spark, [(None, "a@b.example")] * 2))
    assert redact_documents(df).columns == df.columns
    assert rows_of(redact_documents(df), "doc_id", "text") == [(None, "[EMAIL]")] * 2
    assert redact_texts(spark) == []


def test_other_matches_do_not_mask_context_words(spark):
    key = "0a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d"
    ssn = "219-09-9999"
    cases = {
        f"AWS_SECRET_ACCESS_KEY={key}": "AWS_SECRET_ACCESS_KEY=[SECRET]",
        f"DATABASE_ADMIN_PASSWORD={key[:24]}": "DATABASE_ADMIN_PASSWORD=[SECRET]",
        f"SSN: {ssn}, 078-05-1120": "SSN: [SSN], [SSN]",
        "call 555-0100 or 555-0101": "call [LOCAL_PHONE] or [LOCAL_PHONE]",
        f"api key {key * 2} {key}": "api key [SECRET] [SECRET]",
        f"{'é' * 30} SSN: {f'{ssn}, ' * 9}and {ssn}": f"{'é' * 30} SSN: {'[SSN], ' * 9}and [SSN]",
        f"token {key * 2} was changed in commit {key}": f"token [SECRET] was changed in commit {key}",
    }
    assert redact_texts(spark, *cases) == list(cases.values())


@pytest.mark.parametrize("copies", [0, 2])
def test_report_has_one_row_per_input_row(spark, tmp_path, copies):
    report_df = personal_data_report(
        spark, write_table(documents(spark, [(1, "a@b.example")] * copies), tmp_path)
    )
    assert rows_of(report_df, "doc_id", "spans") == [(1, "email:0:11")] * copies

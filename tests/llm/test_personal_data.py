"""Tests for rule-based and context-based PII detection. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelcast.llm import queries
from parcelcast.llm.identifiers import mentions, find_rule_spans
from parcelcast.llm.personal_data import BootstrapConfig, detect_pii
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_texts
from tests.support import assert_same_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (_é07",
    *"b.c|x@y.z|1.2.|255|256|0000|4111 1111 1111 1111|+1 555 010".split("|"),
]


def is_valid(kind: str, value: str) -> bool:
    digits = re.findall("[0-9]", value)
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match)
        for kind in REFERENCE_PATTERNS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_rule_spans_match_reference_patterns(text):
    assert list(find_rule_spans(text)) == reference_pii_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "999."])
def test_detects_pii_after_long_repeated_prefix(unit):
    text = f"{unit * 200_000}; ann@example.org"
    assert [mention.value for mention in mentions(text) if mention.kind] == [
        "ann@example.org"
    ]


def make_cue_corpus() -> dict[int, str]:
    """Build a corpus with three context cues: one learned from seeds, one from the first's matches, one never learned."""
    lines = [f"Ring me via +1 555 010 00{n:02}" for n in range(14)]
    lines += [f"ring me via 0555/77{n}" for n in range(5)]
    lines += [f"pager: 0555/77{n}" for n in range(5)]
    lines += ["pager: PG-4410-X", "as I said PG-4410-X"]
    lines += [f"the 10.0.0.{n}" for n in range(5)] + ["the 10.0.0.1"] * 200
    lines += ["the cat"] * 20 + ["the ISO-9001"]
    return {
        100 + n: f"\U0001f3e0 {random_text(n, 6)} {line} {random_text(500 + n, 6)}"
        for n, line in enumerate(lines)
    }


@pytest.mark.parametrize("iterations, second_hand", [(1, []), (4, ["PG-4410-X"] * 2)])
def test_context_patterns_detect_unseen_identifiers(spark, iterations, second_hand):
    texts = make_cue_corpus()
    result = detect_pii(
        documents(spark, [*EDGE_CASE_ROWS, *texts.items()]), BootstrapConfig(iterations)
    )
    rows = result.documents.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + len(texts)
    for row in rows:
        assert [span[:3] for span in row.spans if span.by_rule] == reference_pii_spans(
            texts.get(row.doc_id, "")
        )
    context_matches = [
        (texts[row.doc_id][s.start : s.end], s.kind)
        for row in rows
        for s in row.spans
        if not s.by_rule
    ]
    expected = [f"0555/77{n}" for n in range(5)] * 2 + second_hand
    assert sorted(context_matches) == sorted((value, "phone") for value in expected)
    assert {row.phrase for row in result.patterns.collect()} - {"pager:"} == {
        "via",
        "me via",
    }


def test_preserves_spans_for_null_and_duplicate_doc_ids(spark):
    rows = [(None, "a@b.c"), (None, " 1.2.3.4"), (1, "a@b.c"), (1, "a@b.c")]
    result_df = detect_pii(documents(spark, rows)).documents
    spans_df = result_df.selectExpr("doc_id", "spans.kind", "spans.start")
    assert_same_rows(
        spans_df,
        [(None, ["email"], [0]), (None, ["ip"], [1]), *[(1, ["email"], [0])] * 2],
    )


def test_personal_data_spans_query_matches_reference(spark, data_dir):
    expected = []
    for doc_id, text in read_texts(data_dir).items():
        spans = sorted(reference_pii_spans(text), key=lambda span: span[1])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(queries.personal_data_spans(spark, data_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(documents(spark, [])).documents.count() == 0

"""Test PII detection against reference regexes, and quasi-identifier masking. All personal data here is synthetic."""

import math
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_scalable_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    digest,
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tillhouse.llm.identifiers import find_identifiers
from tillhouse.llm.queries import personal_data
from tillhouse.llm.sanitising import sanitise


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(card_digits[-1::-2])
        + sum(sum(digits(str(2 * digit))) for digit in card_digits[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and passes_luhn(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def find_reference_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_PATTERNS[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"@.+- (a0é٣",
    "a@b.c",
    "1.2",
    "255",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "0000000",
    "+1 555 010 0000",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert find_identifiers(text) == find_reference_spans(text)


def test_long_repetitive_text_is_fully_scanned():
    for fragment in ("a", "7", "7.", "+1", "a@", "1 "):
        assert find_identifiers(fragment * 500_000 + "\na@b.c")[-1][0] == "email"


def test_sample_spans_match_reference_and_clean_documents_are_not_masked(spark, small):
    texts = dict(read_sample_rows(small, "documents", "doc_id", "text"))
    result_df = personal_data(spark, small)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == digest(",".join(expected_spans))
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == expected_spans
        )
        assert expected_spans or not row.spans
    assert_scalable_plan(result_df)


def test_quasi_identifier_is_generalised_when_sufficient_and_otherwise_masked(cluster):
    rng = random.Random(1)
    filler_texts = [
        " ".join(rng.choices(["write", "to", "or", "at", "rose", "roses"], k=200))
        for _ in range(30)
    ]
    texts = [
        "Write to Rosalind Quimby at rq@example.org",
        "rosalind QUIMBY or RQ@example.org",
        f"Quimby {filler_texts[0]} rq@example.org",
        "Write to Quimby at 192.0.2.1 or Once",
        "Write to Rosalind",
    ]
    sanitised = dict(
        collect_sorted_rows(
            sanitise(documents(cluster, enumerate(texts + filler_texts)), 0.8),
            "doc_id",
            "sanitised",
        )
    )
    assert list(sanitised.values()) == [
        "Write to ros* [TERM] at [EMAIL]",
        "ros* [TERM] or [EMAIL]",
        f"[TERM] {filler_texts[0]} [EMAIL]",
        "Write to Quimby at [IP] or [TERM]",
        "Write to Rosalind",
        *filler_texts,
    ]


def test_masks_name_occurring_once_near_email_address(spark):
    # The name and email address are synthetic.
    texts = ["Write to Quimby at rq@example.org", *["Write to us at home"] * 50]
    result_df = sanitise(documents(spark, enumerate(texts)))
    first_row, *other_rows = sorted(result_df.collect())
    assert first_row.sanitised == "Write to [TERM] at [EMAIL]"
    assert first_row.spans == [("term", 9, 15), ("email", 19, 33)]
    assert [row.sanitised for row in other_rows] == texts[1:]


def test_masked_terms_match_corpus_wide_pmi_reference(cluster):
    rng = random.Random(2)
    window_radius = 2
    threshold = 0.3
    vocabulary = random_text(rng, 150).split()
    cards = ["4111111111111111", "5555555555554444", "378282246310005"]
    texts = [rng.choices(vocabulary + cards, k=25) for _ in range(120)]
    term_counts = Counter(word for words in texts for word in words)
    cooccurrence_counts = {card: Counter() for card in cards}
    for words, card in ((words, card) for words in texts for card in cards):
        cooccurrence_counts[card].update(
            word
            for index, word in enumerate(words)
            if card in words[max(0, index - window_radius) : index + window_radius + 1]
        )

    def meets_pmi_threshold(word: str, card: str) -> bool:
        prior = cooccurrence_counts[card].total() / term_counts.total()
        joint_count = cooccurrence_counts[card][word]
        return joint_count > 0 and math.log(
            joint_count / term_counts[word] / prior
        ) >= -threshold * math.log(prior)

    expected = [
        [
            word
            for word in words
            if word not in cards
            and any(meets_pmi_threshold(word, card) for card in cards if card in words)
        ]
        for words in texts
    ]
    rows = sorted(
        sanitise(
            documents(cluster, enumerate(map(", ".join, texts))),
            threshold,
            window_radius,
        ).collect()
    )
    assert [
        [row.text[start:end] for kind, start, end in row.spans if kind == "term"]
        for row in rows
    ] == expected
    assert any(expected)


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    long_text = "word " * 200_000
    masked_texts = {
        "+1 10.0.0.1 55501": "[PHONE]",
        long_text + "a@b.c": long_text + "[EMAIL]",
    }
    texts = [*EDGE_CASE_TEXTS, *masked_texts] * 2
    result_df = sanitise(
        with_clashing_columns(
            documents(spark, [(None, text) for text in texts]), "spans"
        )
    )
    assert Counter(collect_sorted_rows(result_df, "text", "sanitised")) == Counter(
        (text, masked_texts.get(text, text)) for text in texts
    )
    assert_columns_preserved(result_df, ["spans", "sanitised"])
    assert (
        collect_sorted_rows(sanitise(documents(spark, [(1, "a@b.c")] * 2)), "sanitised")
        == [("[EMAIL]",)] * 2
    )
    assert sanitise(documents(spark, [])).count() == 0

"""Test PII detection against reference regexes and disclosure against hand-computed scores. All PII is synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.identifiers import PII_KINDS, find_identifiers
from loanloom.llm.queries import personal_data
from loanloom.llm.sanitisation import SanitisationPolicy, sanitise, term_disclosures
from tests.llm.support import collect_by_doc_id, documents, generate_text

TEST_CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@..+-_ (é😀a0",
                "b.c",
                "255",
                "256",
                "1.2.",
                "007",
                "55501",
                TEST_CARD_NUMBER,
                "٣",
            ]
        ),
        max_size=14,
    )
)
def test_identifiers_match_reference_patterns(fragments):
    assert find_identifiers("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_scans_long_repetitive_input_in_linear_time():
    assert (
        find_identifiers(
            "a" * 10**6
            + " "
            + "1" * 10**6
            + " "
            + "a@" * 10**5
            + " "
            + "1." * 3
            + "9" * 5000
        )
        == []
    )


def test_matches_reference_on_edge_case_corpus(spark, odd_corpus_dir, odd_texts):
    actual = collect_by_doc_id(personal_data(spark, odd_corpus_dir))
    assert actual.keys() == odd_texts.keys()
    for doc_id, text in odd_texts.items():
        spans = reference_pii_spans(text) if "@" in text else []
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        assert actual[doc_id][:7] == (
            doc_id,
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
            serialised,
        )
        assert (
            actual[doc_id].has_personal_data
            == bool(spans)
            == (actual[doc_id].sanitised_text != text)
        )


def test_redacts_overlapping_identifiers_and_secrets(spark):
    [row] = sanitise(
        documents(
            spark,
            [
                f'😀 1.2.3.4@a.b pays {TEST_CARD_NUMBER}, api_key = "0123456789abcdefgh".'
            ],
        )
    ).collect()
    assert row.text == '😀 [EMAIL] pays [CARD], api_key = "[SECRET]".'
    assert [tuple(span) for span in row.spans[:2]] == [("email", 2, 13), ("ip", 2, 9)]


@pytest.fixture
def corpus():
    """Return texts where one email address co-occurs with 9 of 10 mentions of Quillon and 4 of 12 of Oslo."""
    rng = random.Random(10)
    suffixes = (
        ["Quillon, Oslo, Q@example.com"] * 4
        + ["Quillon, q@example.com"] * 5
        + ["says Quillon"]
        + ["Oslo"] * 8
    )
    duplicated_text = f"{generate_text(rng, 30)} Zebulon z@example.com"
    return [f"{generate_text(rng, 30)} {suffix}" for suffix in suffixes + [""] * 81] + [
        duplicated_text
    ] * 30


def test_disclosure_is_pmi_over_information_content_and_ignores_duplicates(
    spark, corpus
):
    pairs = term_disclosures(
        documents(spark, corpus),
        SanitisationPolicy(max_disclosure=0.5, chance_terms=1000),
    ).collect()
    actual = {(row.entity, row.term): row.disclosure for row in pairs}
    assert actual["email:q@example.com", "quillon"] == pytest.approx(
        math.log(0.9 / 0.09) / -math.log(0.09)
    )
    assert actual["email:q@example.com", "oslo"] == pytest.approx(
        math.log(4 / 12 / 0.09) / -math.log(0.09)
    )
    assert {entity for entity, _ in actual} == {"email:q@example.com"}


def reference_disclosures(texts, max_disclosure, max_false_positives):
    """Return significant (email, term) disclosure scores by brute force. Assumes no duplicate texts."""
    postings = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for token in [
            *re.findall(r"\w+", text.lower()),
            *re.findall(r"\w+@example\.com", text),
        ]:
            postings[token].add(doc_id)
    disclosures = {}
    for entity in (token for token in postings if "@" in token):
        prior, baseline_rate = len(postings[entity]) / len(texts), (
            len(postings[entity]) - 1
        ) / (len(texts) - 1)
        candidate_terms = [
            term
            for term in postings
            if "@" not in term and postings[term] & postings[entity]
        ]
        for term in candidate_terms:
            joint_count, term_count = len(postings[term] & postings[entity]), len(
                postings[term]
            )
            rate = (joint_count - 1) / max(term_count - 1, 1)
            disclosure = math.log(joint_count / term_count / prior) / -math.log(prior)
            if rate > baseline_rate and disclosure > max_disclosure:
                likelihoods = [
                    p ** (joint_count - 1) * (1 - p) ** (term_count - joint_count)
                    for p in (baseline_rate, rate)
                ]
                if (
                    len(candidate_terms) * likelihoods[0] / likelihoods[1]
                    <= max_false_positives
                ):
                    disclosures[f"email:{entity}", term] = pytest.approx(disclosure)
    return disclosures


def test_disclosures_use_document_level_cooccurrence(spark):
    rng = random.Random(12)
    people = [
        (f"name{n}", f"user{n}@example.com") for n in range(8) for _ in range(1 + 3 * n)
    ] + [("", "")] * 200
    texts = [
        f"{name} {generate_text(rng, 60)} {email if rng.random() < 0.9 else ''}"
        for name, email in people
    ]
    pairs = term_disclosures(
        documents(spark, texts), SanitisationPolicy(max_disclosure=0.6)
    ).collect()
    actual = {(row.entity, row.term): row.disclosure for row in pairs}
    assert actual == reference_disclosures(texts, 0.6, 0.05)
    assert ("email:user7@example.com", "name7") in actual and (
        "email:user0@example.com",
        "name0",
    ) not in actual


def test_redacts_quasi_identifier_in_all_documents(spark, corpus, monkeypatch):
    monkeypatch.setattr("loanloom.llm.corpus.BROADCAST_BYTES", -1)
    actual = collect_by_doc_id(sanitise(documents(spark, corpus)))
    assert actual[0].text.endswith("[REMOVED], Oslo, [EMAIL]") and actual[
        9
    ].text.endswith("says [REMOVED]")
    assert all(
        actual[n].text == corpus[n] and not actual[n].spans for n in range(10, 99)
    )


def test_generalises_terms_until_below_disclosure_threshold(spark):
    rng = random.Random(11)
    suffixes = (
        ["takes Zorvex for glimpox"] * 5
        + ["takes a drug for an illness"] * 20
        + [""] * 20
    )
    policy = SanitisationPolicy(
        protected={"glimpox"},
        broader={"zorvex": "antiglimp", "antiglimp": "drug", "glimpox": "illness"},
    )
    actual = collect_by_doc_id(
        sanitise(
            documents(
                spark, [f"{generate_text(rng, 30)} {suffix}" for suffix in suffixes]
            ),
            policy,
        )
    )
    assert actual[0].text.endswith("takes drug for illness") and not actual[5].spans

"""Test indexed secret scans against a full regex scan. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.queries import leaked_secrets
from loanloom.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretRule,
    scan_for_secrets,
)
from loanloom.llm.trigram_index import build_trigram_index, find_candidates
from loanloom.llm.trigram_query import MATCH_ALL, TrigramQuery, regex_to_query
from tests.llm.support import collect_by_doc_id, documents, odd_corpus, write_corpus

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
EXAMPLE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
    "web_token": "eyJxxxx.eyJxxxx.xxxx",
    "bearer": "Bearer " + "x" * 20,
    "url_password": "://user:xxxx@",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 10,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
}


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_trigram_query(text, node):
    if isinstance(node, TrigramQuery):
        return (all if node.needs_all else any)(
            matches_trigram_query(text, child) for child in node.parts
        )
    return node.to_bytes(3) in text.encode().lower()


def compound(patterns):
    templates = [
        "(?:{}){{2}}",
        "(?:{})?",
        "(?:{})*",
        "(?:{})+?",
        "(?:{}){{4,5}}",
        "({})",
        "(?i:{})",
        "(?ui:{})",
    ]
    operands = st.lists(patterns, min_size=2, max_size=4)
    return (
        st.builds(str.format, st.sampled_from(templates), patterns)
        | operands.map("".join)
        | operands.map("|".join)
    )


REGEX_ATOMS = st.sampled_from(
    r"a abc Ks é 😀 [ab] [^a] [A-Cx-z] [é😀] [^😀] . \d [0-9a-f]".split()
)


@settings(max_examples=400, deadline=None)
@given(st.recursive(REGEX_ATOMS, compound, max_leaves=6), st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_trigram_query(text, regex_to_query(pattern))


@pytest.mark.parametrize(
    ("pattern", "admitted", "refused"),
    [
        ("api_?key", ["APIKEY", "api_key"], ["api key", "api-key"]),
        (r"abc\d+(def|ghi)", ["ghi abc"], ["abc", "def ghi"]),
        (r"\bab(?!x)c{3,}", ["abccc"], ["abcc"]),
        ("(?ui:kelvin)", ["\u212aelvin"], []),
        ("abc|d", ["x"], []),
    ],
)
def test_trigram_query_matches_only_expected_texts(pattern, admitted, refused):
    assert [
        text
        for text in admitted + refused
        if matches_trigram_query(text, regex_to_query(pattern))
    ] == admitted


def test_only_rule_without_literal_requires_full_scan():
    assert [
        rule.kind
        for rule in GENERIC_RULES + FORMAT_RULES
        if regex_to_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_matches_reference_on_edge_case_corpus_with_secrets_and_near_misses(
    spark, odd_texts, tmp_path
):
    rng = random.Random(23)
    fragments = [
        *"=: '\"😀\n",
        "Token",
        "to\u212aen",
        "API_KEY",
        "passwd=",
        "secret: ",
        "AKIA",
    ]
    fragments += ["X" * 11, "0a" * 8, "1234567"]
    texts = {
        1000 + n: "".join(rng.choices(fragments, k=rng.randrange(30)))
        for n in range(1500)
    }
    texts[999] = "é " * 300_000 + "password=" + "f" * 32
    rows = odd_corpus()["documents"] + [
        {"doc_id": doc_id, "text": text} for doc_id, text in texts.items()
    ]
    actual = collect_by_doc_id(
        leaked_secrets(spark, write_corpus(tmp_path, documents=rows))
    )
    assert actual.keys() == (odd_texts | texts).keys()
    for doc_id, text in (odd_texts | texts).items():
        spans = reference_secret_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert actual[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
            serialised,
            bool(spans),
        )


def test_detects_each_known_secret_format(spark):
    actual = collect_by_doc_id(
        scan_for_secrets(
            documents(
                spark, [f"é {example} end" for example in EXAMPLE_SECRETS.values()]
            )
        )
    )
    assert [actual[n].spans for n in range(len(EXAMPLE_SECRETS))] == [
        [(k, 2, 2 + len(text))] for k, text in EXAMPLE_SECRETS.items()
    ]


def test_persisted_index_returns_exact_candidates_and_supports_new_rules(
    spark, setting, monkeypatch, tmp_path
):
    monkeypatch.setattr("loanloom.llm.corpus.BROADCAST_BYTES", -1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    rng = random.Random(24)
    texts = ["".join(rng.choices("abCé", k=rng.randrange(9))) for _ in range(1000)]
    docs = documents(spark, texts).coalesce(2)
    build_trigram_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))

    queries = {
        3: regex_to_query("abca|éb+"),
        7: regex_to_query("aaa.*bbb"),
        8: regex_to_query("never"),
    }
    expected = {
        n: [key for key, query in queries.items() if matches_trigram_query(text, query)]
        for n, text in enumerate(texts)
    }
    assert dict(find_candidates(index, queries).collect()) == {
        n: keys for n, keys in expected.items() if keys
    }

    actual = collect_by_doc_id(
        scan_for_secrets(
            docs, [SecretRule("second", "abCa"), SecretRule("first", "abC")], index
        )
    )
    spans = actual[
        next(n for n, text in enumerate(texts) if text.startswith("abCa"))
    ].spans
    assert spans[:2] == [("second", 0, 4), ("first", 0, 3)]
    assert {n for n, row in actual.items() if row.spans} == {
        n for n, text in enumerate(texts) if "abC" in text
    }


@pytest.mark.parametrize("rules", [(), GENERIC_RULES])
def test_texts_without_trigrams_have_no_spans(spark, rules):
    assert [
        row.spans
        for row in scan_for_secrets(documents(spark, [None, "", "a"]), rules).collect()
    ] == [[]] * 3


def test_scans_adversarial_input_in_linear_time():
    for fragment in (
        "eyJ",
        "://a",
        "token ",
        "bearer ",
        "-----BEGIN PRIVATE KEY-----a",
        "0" * 31 + " ",
    ):
        for rule in GENERIC_RULES + FORMAT_RULES:
            assert rule.kind == "private_key" or not re.search(
                rule.pattern, fragment * 30_000, re.ASCII
            )

"""Tests for URL rules, host reputation shrinkage and the lower credible bound. All hosts are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanloom.llm.queries import url_verdicts
from loanloom.llm.text_cnn import TextCnnConfig, TextCnn
from loanloom.llm.url_filter import (
    UrlRule,
    beta_lower_bound,
    host_reputation,
    classify_urls,
    label_pages,
)
from tests.llm.support import (
    TABLE_SCHEMAS,
    generate_text,
    make_document_rows,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, rows_of, collect_column

# Maps each URL to its expected (host, path, rule, verdict).
URL_RULE_CASES = {
    "https://WWW.Example.org/es/Á?q=/en/1#x": (
        "www.example.org",
        "/es/Á",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "x://a.com/de/://b.com/fr/": ("a.com", "/de/://b.com/fr/", "com/de/", "block"),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
    "a.com/de/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        pages=[{"page_id": n, "url": url} for n, url in enumerate(URL_RULE_CASES)],
    )
    assert [
        row[1:5] for row in sorted(rows_of(url_verdicts(spark, corpus_dir)))
    ] == list(URL_RULE_CASES.values())


def test_classifies_all_edge_case_pages(spark, odd_corpus_dir):
    assert (
        sorted(collect_column(url_verdicts(spark, odd_corpus_dir), "verdict"))
        == ["allow"] * 10 + ["block"] * 2
    )


def test_hosts_with_few_observations_shrink_toward_domain_prior(spark):
    # Maps each host to its (bad, good) page counts.
    hosts = {f"h{n}.farm.co.uk": (19, 1) for n in range(8)} | {
        f"h{n}.site{n % 6}.co.uk": (n % 2, 19) for n in range(24)
    }
    hosts |= {
        "new.farm.co.uk": (0, 0),
        "once.site1.co.uk": (1, 0),
        "huge.site2.co.uk": (3000, 0),
        "fine.farm.co.uk": (0, 200),
    }
    rows = [
        {"url": f"http://{host}/", "bad": is_bad}
        for host, (num_bad, num_good) in hosts.items()
        for is_bad in [True] * num_bad + [False] * num_good + [None]
    ]
    reputation_df = host_reputation(
        make_df(spark, rows, {"url": "string", "bad": "boolean"})
    )

    query_hosts = [
        "h0.farm.co.uk",
        "huge.site2.co.uk",
        "fine.farm.co.uk",
        "once.site1.co.uk",
        "h2.site2.co.uk",
        "new.farm.co.uk",
        "unknown.org",
    ]
    pages_df = make_df(
        spark,
        [
            {"page_id": n, "url": f"http://{host}/a"}
            for n, host in enumerate(query_hosts)
        ],
        TABLE_SCHEMAS["pages"],
    )
    actual = sorted(classify_urls(pages_df, reputation_df).collect())
    assert [row.verdict for row in actual] == ["block"] * 2 + ["allow"] * 5
    assert (
        actual[5].bad_rate > 0.5 > actual[5].lower_bound
        and actual[3].bad_rate < 0.6
        and actual[6].bad_rate is None
    )
    assert set(
        collect_column(
            classify_urls(pages_df, reputation_df, [UrlRule("allow", "uk", "/")]),
            "verdict",
        )
    ) == {"allow"}


@pytest.mark.parametrize(
    ("alpha", "beta"), [(0.6, 30), (2, 2), (3.5, 0.6), (40, 8), (900, 2000)]
)
def test_beta_lower_bound_approximates_sampled_quantile(spark, alpha, beta):
    [(bound,)] = rows_of(
        spark.range(1).select(
            beta_lower_bound(F.lit(float(alpha)), F.lit(float(beta)), 0.95)
        )
    )
    assert bound == pytest.approx(
        np.quantile(np.random.default_rng(7).beta(alpha, beta, 10**6), 0.05), abs=0.01
    )


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule("allow", "a.org", "/"),
        UrlRule("block", "org", "/xy"),
        UrlRule("block", "net", "/"),
    ]
    rules.append(UrlRule("allow", "net", "/"))
    pages_df = make_df(
        spark,
        [{"url": "http://a.org/xy"}, {"url": "http://a.net/"}],
        TABLE_SCHEMAS["pages"],
    )
    empty_reputation_df = make_df(
        spark, [], {"host": "string", "bad_rate": "double", "lower_bound": "double"}
    )
    for ordered_rules in (rules, rules[::-1]):
        verdicts = rows_of(
            classify_urls(pages_df, empty_reputation_df, ordered_rules).select(
                "rule", "verdict"
            )
        )
        assert sorted(verdicts) == [("a.org/", "allow"), ("net/", "block")]


def reference_posteriors(page_counts):
    """Compute posterior (alpha, beta) per name from (bad, good) counts. The parent domain follows the first dot."""
    if list(page_counts) == [""]:
        return {"": page_counts[""] + 0.5}
    parents = np.array([name.partition(".")[2] for name in page_counts])
    counts = np.array(list(page_counts.values()), float)
    num_bad = counts[:, 0]
    n = counts.sum(axis=1)
    siblings = parents[:, None] == parents
    rate = (siblings @ num_bad + 0.5) / (siblings @ n + 1)
    has_multiple_pages = n >= 2
    cross_products = (
        (num_bad - n * rate) ** 2 - num_bad * (1 - rate) ** 2 - (n - num_bad) * rate**2
    )
    covariance = (
        cross_products[has_multiple_pages] / (n * (n - 1))[has_multiple_pages]
    ).sum()
    correlation = np.clip(
        covariance / (rate * (1 - rate))[has_multiple_pages].sum(), 0.001, 0.5
    )
    effective_counts = counts / (1 + np.maximum(n - 1, 0) * correlation)[:, None]
    parent_counts = defaultdict(float)
    for parent, child_counts in zip(parents, effective_counts, strict=True):
        parent_counts[parent] += child_counts
    parent_posteriors = reference_posteriors(parent_counts)
    leave_one_out = (
        np.array([parent_posteriors[parent] for parent in parents]) - effective_counts
    )
    concentration = leave_one_out.sum(axis=1, keepdims=True)
    # Moment-match a beta prior to the mean and variance of the child's rate, accounting for parent uncertainty.
    priors = (
        leave_one_out
        / concentration
        * (1 / (correlation + (1 - correlation) / (concentration + 1)) - 1)
    )
    return dict(zip(page_counts, priors + counts, strict=True))


def test_posteriors_match_reference_implementation(spark):
    rng, page_counts = np.random.default_rng(10), {}
    for n in range(90):
        num_pages = rng.integers(30)
        num_bad = rng.binomial(num_pages, rng.beta(1 + n % 15, 12))
        page_counts[f"h{n}.site{n % 15}.{('com', 'org', 'net')[n % 3]}"] = (
            num_bad,
            num_pages - num_bad,
        )
    rows = [
        {"url": f"http://{host}/", "bad": is_bad}
        for host, (num_bad, num_good) in page_counts.items()
        for is_bad in [True] * num_bad + [False] * num_good + [None]
    ]
    actual = {
        row.host: row
        for row in host_reputation(
            make_df(spark, rows, {"url": "string", "bad": "boolean"})
        ).collect()
    }
    assert actual.keys() == page_counts.keys()
    for host, (alpha, beta) in reference_posteriors(page_counts).items():
        assert actual[host].bad_rate == pytest.approx(alpha / (alpha + beta))
        quantile = np.quantile(rng.beta(alpha + 0.5, beta + 0.5, 10**5), 0.05)
        assert actual[host].lower_bound == pytest.approx(quantile, abs=0.01)


def generate_labelled_texts(rng, labels):
    """Generate one text per label, appending a synthetic toxic word when the label is 1."""
    return [generate_text(rng, 30) + " zorgling" * label for label in labels]


def test_labels_pages_by_visible_text_excluding_hostname(spark):
    labels = [0, 0, 1] * 50
    body = "<p>" + "plain words " * 15
    model = TextCnn(TextCnnConfig(buckets=2**16))
    model.fit(
        pa.array(generate_labelled_texts(random.Random(11), labels)), np.array(labels)
    )
    expected_by_html = {
        body: False,
        f"{body}<script>zorgling</script><a href='/zorgling'>": False,
        f"{body}<footer>Zorgling.example.com</footer>": False,
        f"{body} Zorgling!": True,
        "<b>thin</b>": True,
        "": True,
        None: None,
    }
    rows = [
        {"url": f"http://zorgling.example.com:80/{n}", "html": html}
        for n, html in enumerate(expected_by_html)
    ]
    labelled_df = label_pages(make_df(spark, rows, TABLE_SCHEMAS["pages"]), model)
    assert_same_rows(
        rows_of(labelled_df),
        [(row["url"], expected_by_html[row["html"]]) for row in rows],
    )


def test_blocks_host_by_page_content_not_hostname(spark, tmp_path):
    rng, labels = random.Random(12), [0, 0, 1] * 50
    hosts = {
        "calm.example.net": [1] * 18 + [0] * 2,
        "zorgling.example.net": [0] * 20,
        "once.example.net": [1, 0, 0],
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(generate_labelled_texts(rng, labels)),
        labels=[{"doc_id": n, "toxic": label} for n, label in enumerate(labels)],
        pages=[
            {"url": f"http://{host}/", "html": f"<p>{text}<footer>{host}"}
            for host, page_labels in hosts.items()
            for text in generate_labelled_texts(rng, page_labels)
        ],
    )
    assert (
        collect_column(
            url_verdicts(spark, corpus_dir).filter("verdict = 'block'"), "host"
        )
        == ["calm.example.net"] * 20
    )

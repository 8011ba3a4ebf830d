from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from courselake.llm.quality import (
    QUALITY_METRICS,
    STRONGEST_PRIOR,
    extract_domain,
    drop_low_quality,
    fit_prior,
    extract_host,
    evaluate_documents,
    quality_verdicts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    write_table,
    with_clashing_columns,
)
from tests.support import create_df, rows_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference(spark, sample_dir):
    rng = random.Random(0)
    fragments = ["a ", "a ", "é ", "#", "\n", "\r\n", " "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(0, 800_000),
        *load_sample_texts(sample_dir).values(),
    ]
    actual = rows_of(
        evaluate_documents(documents(spark, enumerate(texts))),
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
    )
    assert [row[1:-1] for row in actual] == [
        reference_metrics(text or "") for text in texts
    ]
    assert not any(failed and kept for *_, failed, kept in actual)


def test_failed_rules_are_reported_by_name(spark):
    text_by_rule = {
        "": generate_text(0, 10),
        "too_short": generate_text(0, 9),
        "repeated_words": f"{generate_text(0, 30)} " * 2,
        "symbols": f"{generate_text(0, 27)} ## |",
        "repeated_lines": "".join(
            f"{generate_text(i, 12)}\nmenu\nmenu\n" for i in range(9)
        ),
        "word_length": " ".join(f"{i:020}" for i in range(10)),
    }
    evaluated_df = evaluate_documents(
        documents(spark, enumerate(text_by_rule.values()))
    )
    assert rows_of(evaluated_df, "doc_id", "failed_rules", "kept") == [
        (doc_id, rule, not rule) for doc_id, rule in enumerate(text_by_rule)
    ]


def test_blocks_low_quality_host_unless_sample_is_small(spark, many_partitions):
    counts_by_url = {f"https://site{i}.example/": (20, i % 4) for i in range(30)}
    counts_by_url |= {
        "http://www.spam.example/a": (5, 95),
        "small.example": (1, 2),
        None: (1, 50),
    }
    pages = [
        (text, url)
        for url, (n_good, n_bad) in counts_by_url.items()
        for text in [generate_text(url, 40)] * n_good + ["junk"] * n_bad
    ]
    df = with_clashing_columns(
        documents(spark, [(None, text, None, source) for text, source in pages])
    )
    evaluated_df = evaluate_documents(df)
    kept_counts = Counter(
        host for host, is_kept in rows_of(evaluated_df, "host", "kept") if is_kept
    )
    assert evaluated_df.count() == len(pages)
    assert (
        kept_counts["spam.example"],
        kept_counts["small.example"],
        kept_counts[None],
        kept_counts["site3.example"],
    ) == (0, 1, 1, 20)
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert (
        Counter(host for (host,) in rows_of(filtered_df.select(extract_host("source"))))
        == kept_counts
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 5000)).tolist())
    assert fit_prior(
        create_df(spark, "documents long, failures long", counts)
    ) == pytest.approx((0.2, 10), rel=0.15)
    for degenerate_counts in (
        [],
        [(10, 0), (5, 0)],
        [(1, 0), (1, 1)],
        [(100, 10), (100, 11)],
    ):
        assert (
            fit_prior(
                create_df(spark, "documents long, failures long", degenerate_counts)
            ).weight
            == STRONGEST_PRIOR
        )


def test_extract_host_parses_urls_and_bare_hostnames(spark):
    sources = [
        "HTTPS://user@WWW.Site.example:8080/a@b?c",
        "site.example/path",
        " site.example ",
        "",
        "file:///a",
        None,
    ]
    hosts_df = create_df(
        spark, "source string", [(source,) for source in sources]
    ).select(extract_host("source"))
    assert rows_of(hosts_df) == [(None,)] * 3 + [("site.example",)] * 3


def test_extract_domain_returns_registrable_domain(spark):
    expected = {
        "https://a.b.site.example./page": "site.example",
        "news.site.co.uk": "site.co.uk",
        "someone.github.io": "someone.github.io",
        "deep.someone.github.io": "someone.github.io",
        "http://192.0.2.1:80/": "192.0.2.1",
        "src1": "src1",
    }
    sources_df = create_df(spark, "source string", [(source,) for source in expected])
    assert (
        dict(rows_of(sources_df.select("source", extract_domain("source")))) == expected
    )


def test_host_without_failures_is_not_blocked_by_prior(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 40) if doc_id < 200 else "junk",
            None,
            f"host{doc_id}.example",
        )
        for doc_id in range(500)
    ]
    assert rows_of(drop_low_quality(documents(spark, rows)), "doc_id") == [
        (doc_id,) for doc_id in range(200)
    ]


def test_verdicts_match_per_domain_empirical_bayes_reference(spark, tmp_path):
    rng = np.random.default_rng(1)
    outcomes = [
        (rng.random(rng.integers(1, 9)) < rng.beta(3, 6)).tolist() for _ in range(300)
    ]
    rates = [np.mean(failures) for failures in outcomes]
    mean_inverse_size = np.mean([1 / len(failures) for failures in outcomes])
    prior_mean = np.mean(rates)
    prior_weight = (1 - mean_inverse_size) / (
        np.var(rates, ddof=1) / (prior_mean * (1 - prior_mean)) - mean_inverse_size
    ) - 1
    posterior_rates = [
        (sum(failures) + prior_mean * prior_weight) / (len(failures) + prior_weight)
        for failures in outcomes
    ]
    blocked = np.minimum(rates, posterior_rates) > 0.5
    assert 0 < blocked.sum() < sum(rate > 0.5 for rate in rates)

    pages = list(
        enumerate(
            (site, failed)
            for site, failures in enumerate(outcomes)
            for failed in failures
        )
    )
    rows = [
        (
            doc_id,
            "junk" if failed else generate_text(doc_id, 40),
            None,
            f"p{doc_id}.s{site}.example",
        )
        for doc_id, (site, failed) in pages
    ]
    verdicts_df = quality_verdicts(spark, write_table(documents(spark, rows), tmp_path))
    assert rows_of(verdicts_df, "doc_id", "kept") == [
        (doc_id, not (failed or blocked[site])) for doc_id, (site, failed) in pages
    ]


def test_empty_input_produces_no_verdicts(spark):
    assert evaluate_documents(documents(spark, [])).count() == 0

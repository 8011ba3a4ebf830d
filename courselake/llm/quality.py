"""Document quality rules and host-level blocking.

A host that serves mostly low-quality documents is blocked entirely, including its passing pages. The raw
failure rate of a small host is noisy, so every rate is shrunk towards a beta prior fitted to all hosts.
Hosts are grouped by registered domain, since new subdomains cost their owner nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.arrays import (
    EncodedWords,
    parent_indices,
    split_words,
    segment_sums,
)
from courselake.llm.corpus import (
    nest_columns,
    read_documents,
    unnest_columns,
    sanitise_text,
)
from courselake.llm.tasks import sliced_udf
from courselake.operators.joins import skew_join
from courselake.sources.scratch import scratch_space, stored

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Lower and upper bounds on the prior's weight, in documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0

# Public suffixes, under which unrelated owners register names: common country-code second levels and large hosting platforms.
COUNTRY_SECOND_LEVELS = "ac|co|com|edu|go|gob|gov|ne|net|or|org"
SHARED_DOMAINS = (
    "blogspot.com",
    "github.io",
    "substack.com",
    "tumblr.com",
    "wordpress.com",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality metrics and for a host's failure rate.

    Subdomains of ``shared_domains`` are evaluated as separate hosts.
    """

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 50
    min_mean_word_length: int = 2
    max_mean_word_length: int = 15
    max_host_failure_rate: float = 0.5
    shared_domains: Sequence[str] = SHARED_DOMAINS

    def base_failures(self) -> dict[str, Column]:
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_word_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        n_words = F.col("n_words")
        length_in_range = F.col("word_chars").between(
            self.min_mean_word_length * n_words, self.max_mean_word_length * n_words
        )
        return {
            **self.base_failures(),
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * F.col("n_lines"),
            "word_length": ~length_in_range,
        }


class BetaPrior(NamedTuple):
    """A beta distribution parameterised by its mean and its weight in documents (alpha + beta)."""

    mean: float
    weight: float


def extract_host(source: Column | str) -> Column:
    """Extract the lower-case host, without ``www.``, from a URL or bare host name. Return NULL if there is none."""
    host_pattern = r"^(?:[a-z][a-z0-9+.-]*://)?+(?:[^/?#@]*@)?+(?:www\.)?([^/?#:]*)"
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(source)), host_pattern, 1), F.lit("")
    )


def extract_domain(
    source: Column | str, shared_domains: Sequence[str] = SHARED_DOMAINS
) -> Column:
    """Extract a host's registered domain. IP addresses and single-label hosts are returned unchanged."""
    suffixes = "|".join(
        [
            *map(re.escape, shared_domains),
            rf"(?:{COUNTRY_SECOND_LEVELS})\.[a-z]{{2}}",
            "[^.0-9][^.]*",
        ]
    )
    return F.regexp_replace(
        extract_host(source), rf"^.*?(?<![^.])([^.]++\.(?:{suffixes}))\.?$", "$1"
    )


def evaluate_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    source: str = "source",
) -> DataFrame:
    """Return each document's quality metrics, failed rules, host status and ``kept`` flag.

    A document is kept if it passes every rule and its host is not blocked. A NULL or empty text has no
    words and is too short; long texts are never truncated. A document without a host is evaluated on
    its text alone. Duplicate rows are all returned and each counts towards its host. Empty input yields
    empty output. Columns other than ``doc_id``, ``text`` and ``source`` are ignored.
    """
    host = extract_domain(source, rules.shared_domains).alias("host")
    doc_metrics = stored(
        _with_quality_metrics(documents.select("doc_id", host, "text"))
    )
    hosts = evaluate_hosts(doc_metrics, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return skew_join(doc_metrics, hosts, "host", "left").select(
        "doc_id",
        *QUALITY_METRICS,
        _any_rule_failed(rules.base_failures()).alias("base_failed"),
        (~_any_rule_failed(rules.failures()) & ~is_blocked).alias("kept"),
        F.concat_ws(
            ",", *[F.when(failed, name) for name, failed in rules.failures().items()]
        ).alias("failed_rules"),
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    source: str = "source",
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their columns.

    Metrics are computed twice, once to evaluate hosts and once to filter documents, which is cheaper
    than shuffling or materialising the texts in between.
    """
    doc_metrics = _with_quality_metrics(
        nest_columns(
            documents,
            host=extract_domain(source, rules.shared_domains),
            text=F.col("text"),
        )
    )
    blocked_hosts = stored(
        evaluate_hosts(doc_metrics, rules).where("host_blocked").select("host")
    )
    return unnest_columns(
        skew_join(
            doc_metrics.where(~_any_rule_failed(rules.failures())),
            blocked_hosts,
            "host",
            "anti",
        )
    )


def evaluate_hosts(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's ``documents``, ``failures`` (total and per rule), smoothed failure rate and blocked flag.

    A host is blocked if both its raw and smoothed rates exceed the threshold, so the prior can prevent
    a block but cannot cause one based on other hosts' failures.
    """
    failures = rules.failures()
    host_counts = doc_metrics.where(F.col("host").isNotNull()).groupBy("host")
    host_counts = host_counts.agg(
        F.count("*").alias("documents"),
        F.count_if(_any_rule_failed(failures)).alias("failures"),
        *[F.count_if(failed).alias(name) for name, failed in failures.items()],
    )
    with scratch_space(doc_metrics.sparkSession) as materialise:
        host_counts = materialise(host_counts)
        prior = fit_prior(host_counts)
        smoothed_rate = (F.col("failures") + prior.mean * prior.weight) / (
            F.col("documents") + prior.weight
        )
        is_blocked = (
            F.least(smoothed_rate, F.col("failures") / F.col("documents"))
            > rules.max_host_failure_rate
        )
        return stored(
            host_counts.withColumns(
                {"host_failure_rate": smoothed_rate, "host_blocked": is_blocked}
            )
        )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior by the method of moments. Hosts are weighted equally, so a large one cannot dominate.

    With mean m and r = 1 / (weight + 1), the failure rate of a host with n documents has variance
    m (1 - m) (r + (1 - r) / n). If sampling noise explains all the variance, the strongest prior is used.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    weight = 1 / correlation - 1 if correlation > 0 else STRONGEST_PRIOR
    return BetaPrior(mean, min(max(weight, WEAKEST_PRIOR), STRONGEST_PRIOR))


def _any_rule_failed(failures: dict[str, Column]) -> Column:
    return F.greatest(*failures.values())


def _with_quality_metrics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its quality metric columns."""
    metrics_udf = sliced_udf(
        _measure_texts,
        ", ".join(f"{name} long" for name in (*QUALITY_METRICS, "n_lines")),
    )
    return df.select("*", F.inline(F.array(metrics_udf(sanitise_text())))).drop("text")


def _measure_texts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    n_lines, n_distinct_lines = _count_lines(texts)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return segment_sums(word_values.to_numpy()[words.codes], words.offsets)

    metrics = [
        np.diff(words.offsets),
        sum_per_text(pc.utf8_length(words.vocabulary)),
        sum_per_text(pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)),
        n_lines - n_distinct_lines,
        _words_in_repeated_windows(words),
        n_lines,
    ]
    return pa.StructArray.from_arrays(metrics, (*QUALITY_METRICS, "n_lines"))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    )
    text_idx = parent_indices(lines.offsets.to_numpy())[is_non_blank]
    distinct_keys = pd.unique(
        text_idx << 32
        | lines.values.dictionary_encode().indices.to_numpy()[is_non_blank]
    )
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _words_in_repeated_windows(words: EncodedWords) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    N-grams are extended one word at a time and pruned as soon as they are unique within their text.
    """
    text_idx = parent_indices(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_idx)) + REPEAT_WINDOW <= words.offsets[text_idx + 1]
    )
    ngram_ids = text_idx[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(text_idx), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return segment_sums(is_covered, words.offsets)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on its text quality and its host's failure rate."""
    return evaluate_documents(read_documents(spark, data_dir))

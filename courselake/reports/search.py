"""Keyword search over course descriptions, ranked by BM25."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.text import words
from courselake.operators.latest import get_top_n_per_key
from courselake.schemas import DESCRIPTION, REF
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint

DEFAULT_QUERIES = (
    "data analytics",
    "café hygiene",
    "fire rescue permit",
    "team leadership",
)

# Standard BM25 parameters for term-frequency saturation and length normalisation.
BM25_K1 = 1.2
B = 0.75


def search(details: DataFrame, queries: Sequence[str], count: int) -> DataFrame:
    """Return the top ``count`` courses for each query by BM25 score.

    Each document is tokenised once for all queries, and only its length and matching tokens are retained.
    """
    query_terms = F.array_distinct(words(F.lit(" ".join(queries))))
    matched_tokens = F.filter(
        "words", lambda token: F.array_contains(query_terms, token)
    )
    documents = details.select(REF, words(*DESCRIPTION).alias("words"))
    documents = checkpoint(
        documents.select(
            REF, F.size("words").alias("length"), matched_tokens.alias("hits")
        )
    )
    doc_count, avg_doc_length = documents.agg(F.count("*"), F.avg("length")).first()

    postings = documents.withColumn("word", F.explode(F.array_distinct("hits")))
    term_stats = (
        details.sparkSession.tvf.explode(
            F.lit(sorted(set(queries))).cast("array<string>")
        )
        .toDF("query_text")
        .withColumn("word", F.explode(F.array_distinct(words("query_text"))))
        .join(postings.groupBy("word").agg(F.count("*").alias("documents")), "word")
    )
    idf = F.log1p((doc_count - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    term_frequency = F.size("hits") - F.size(F.array_remove("hits", F.col("word")))
    tf_denominator = term_frequency + BM25_K1 * (
        1 - B + B * F.col("length") / (avg_doc_length or 1.0)
    )
    scores = (
        # ``term_stats`` is safe to broadcast: it has one row per query term, regardless of catalogue size.
        postings.join(F.broadcast(term_stats), "word")
        .groupBy("query_text", REF)
        .agg(
            F.sum(idf * (BM25_K1 + 1) * term_frequency / tf_denominator).alias("score")
        )
    )
    # Round so that floating-point summation order does not affect how tied scores are ranked.
    order_by = [F.round("score", 9).desc(), REF]
    return get_top_n_per_key(
        scores, ["query_text"], order_by, count, "search_rank"
    ).select("query_text", "search_rank", REF, "score")


def course_keyword_search(
    spark: SparkSession,
    data_dir: str,
    *,
    queries: Sequence[str] = DEFAULT_QUERIES,
    count: int = 20,
) -> DataFrame:
    """Search course titles, objectives and contents for several keyword queries at once.

    Returns up to ``count`` rows per query. A course matches if it contains any query term. Matching is
    case-insensitive, with no stemming.
    """
    return search(Catalogue(spark, data_dir).details(*DESCRIPTION), queries, count)

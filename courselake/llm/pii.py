"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

Regular expressions find candidate spans, checksums and range checks validate them, and context
keywords raise or lower their score. Every step is a row-level expression, so there is no shuffle,
and the cost is close to linear in the text length regardless of the number of matches.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.corpus import let, read_documents, sanitise_text

# Scores range from 0 to 100.
MIN_SCORE = 50
SUPPORT, DOUBT = 30, 20
# Context window around a match, in bytes. Matches at most ``LIST_GAP`` bytes apart are treated as a list.
CONTEXT_BEFORE = 40
CONTEXT_AFTER = 16
LIST_GAP = 6

_CARD_WORDS = "card|credit|debit|visa|payment"
_PHONE_WORDS = "phone|tel|call|mobile|fax"

# Published IBAN lengths, mapped to the countries that use them.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII. ``pattern`` runs only on texts that match the cheaper ``hint`` prefilter."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: int
    supporting_words: str
    doubting_words: str = "dummy|placeholder"


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in log n passes; a plain ``aggregate`` would copy n arrays."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(values.cast("array<int>"), scan)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _weighted_sum(
    digits: Column, apply_weight: Callable[[Column, Column], Column]
) -> Column:
    terms = F.transform(F.split(digits, "").cast("array<int>"), apply_weight)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""
    total = _weighted_sum(
        F.reverse(_extract_digits(match)),
        lambda digit, i: F.when(i % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return F.when(F.length(_extract_digits(match)).between(13, 19), total % 10 == 0)


def is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _build_iban_pattern() -> str:
    """Build the IBAN regex from per-country lengths, with a generic fallback for other lengths.

    Only the country's length distinguishes the end of an IBAN from an amount that follows it.
    """
    country_patterns = [
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in IBAN_COUNTRIES.items()
    ]
    fallback_pattern = "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)"
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"


def is_iban(match: Column) -> Column:
    """Validate an IBAN's length and mod 97-10 checksum.

    With the first four characters moved to the end and A to Z mapped to 10 to 35, the remainder must be 1.
    """
    rearranged = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rearranged, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.length(rearranged).between(15, 34) & (remainder == 1)


def is_national_id(match: Column) -> Column:
    """Validate the mod-11 check letter of a Singapore identity number (NRIC or FIN)."""
    # The published weights of the seven digits, and the check letters for citizens and for foreigners.
    weights = [2, 7, 6, 5, 4, 3, 2]
    citizen_letters = "JZIHGFEDCBA"
    foreigner_letters = "XWUTRQPNMLK"
    prefix = F.substring(match, 1, 1)
    total = _weighted_sum(
        _extract_digits(match), lambda digit, i: digit * F.get(F.lit(weights), i)
    )
    remainder = (total + F.when(prefix.isin("T", "G"), 4).otherwise(0)) % 11
    return match.endswith(
        F.substring(
            F.when(prefix.isin("S", "T"), citizen_letters).otherwise(foreigner_letters),
            remainder + 1,
            1,
        )
    )


# These four are reported regardless of context. The look-behinds and possessive quantifiers do not affect
# the matches; they prevent quadratic time and stack overflows on long runs of letters or digits.
BASE_RECOGNISERS = (
    Recogniser(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=lambda match: F.lit(True),
        score=90,
        supporting_words="e-?mail|contact|write",
    ),
    Recogniser(
        kind="ip",
        hint=r"[0-9]\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid=is_ip_address,
        score=70,
        supporting_words="ip|address|host|client|login",
        doubting_words="version|release|section",
    ),
    Recogniser(
        kind="card",
        hint="[0-9]",
        pattern="[0-9](?:[ -]?[0-9])++",
        is_valid=is_card_number,
        score=80,
        supporting_words=_CARD_WORDS,
        doubting_words="order|tracking|isbn|serial",
    ),
    Recogniser(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=is_phone_number,
        score=70,
        supporting_words=_PHONE_WORDS,
    ),
)

# Recognisers that score below ``MIN_SCORE`` have no checksum and need a supporting keyword.
RECOGNISERS = (
    *BASE_RECOGNISERS,
    # The base patterns merge a card or phone number and an adjacent number into one invalid match.
    Recogniser(
        kind="joined_card",
        hint="[0-9][ -][0-9]",
        pattern=(
            "(?<=[0-9][ -])[0-9]{13,19}(?![0-9])|(?<![0-9])[0-9]{13,19}(?=[ -][0-9])"
            "|(?<![0-9])(?<![0-9][ -])[0-9]{4}(?:[ -][0-9]{4}){3}(?=[ -][0-9]{1,3}(?![0-9]))"
        ),
        is_valid=is_card_number,
        score=60,
        supporting_words=_CARD_WORDS,
        doubting_words="order|tracking|isbn|serial",
    ),
    Recogniser(
        kind="joined_phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?=[ ().-]++[0-9])",
        is_valid=is_phone_number,
        score=60,
        supporting_words=_PHONE_WORDS,
    ),
    Recogniser(
        kind="iban",
        hint="[A-Z][0-9]",
        pattern=_build_iban_pattern(),
        is_valid=is_iban,
        score=90,
        supporting_words="iban|account|bank|transfer",
    ),
    Recogniser(
        kind="national_id",
        hint="[A-Z][0-9]",
        pattern=r"\b[STFG][0-9]{7}[A-Z]\b",
        is_valid=is_national_id,
        score=60,
        supporting_words="nric|fin|id|identity",
        doubting_words="order|model|serial",
    ),
    Recogniser(
        kind="ssn",
        hint="-[0-9]",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_valid=lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"),
        score=40,
        supporting_words="ssn|social security",
    ),
    Recogniser(
        kind="local_phone",
        hint="[0-9]{4}",
        pattern=r"(?<![0-9+(])(?<![0-9)][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])?[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        is_valid=lambda match: F.lit(True),
        score=30,
        supporting_words=_PHONE_WORDS,
    ),
    Recogniser(
        kind="secret",
        hint="[0-9]",
        pattern="(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        is_valid=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        score=30,
        supporting_words="token|key|secret|password|bearer",
        doubting_words="commit|checksum|public",
    ),
)


def find_spans(
    text: Column | str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text, ordered by recogniser and then by position. A NULL text has no spans.

    A span has a ``kind``, a ``score``, zero-based code point offsets ``start`` and ``end`` (exclusive),
    and UTF-8 offsets ``byte_start`` and ``byte_end``. Spans of one kind are the leftmost
    non-overlapping matches that are valid; spans of different kinds may overlap. A match's context
    is the surrounding text, including other matches, plus the text preceding the list it belongs to.
    """

    def search(text: Column) -> Column:
        candidates = F.concat(
            *[
                F.coalesce(_find_scored_matches(text, recogniser), F.array())
                for recogniser in recognisers
            ]
        )
        return F.filter(candidates, lambda span: span["score"] >= min_score)

    return let(sanitise_text(text), search)


def _find_scored_matches(text: Column, recogniser: Recogniser) -> Column:
    """Return a span for each match, with a NULL score if invalid. Offsets are derived from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column, text_bytes: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return _prefix_scan(
                F.transform(
                    matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
                ),
                operator.add,
            )

        def build_spans(byte_ends: Column, list_heads: Column) -> Column:
            def byte_start(i: Column) -> Column:
                return byte_ends[i] - F.octet_length(matches[i])

            def context_before(i: Column) -> Column:
                length = F.least(byte_start(i), F.lit(CONTEXT_BEFORE))
                return F.substring(text_bytes, byte_start(i) - length + 1, length).cast(
                    "string"
                )

            def build_span(end: Column, i: Column) -> Column:
                context_after = F.substring(
                    text_bytes, byte_ends[i] + 1, CONTEXT_AFTER
                ).cast("string")
                context = F.concat_ws(
                    " ", context_before(list_heads[i]), context_before(i), context_after
                )
                return F.struct(
                    F.lit(recogniser.kind).alias("kind"),
                    _score_match(recogniser, matches[i], context).alias("score"),
                    (end - F.length(matches[i])).alias("start"),
                    end.alias("end"),
                    byte_start(i).alias("byte_start"),
                    byte_ends[i].alias("byte_end"),
                )

            return F.transform(end_offsets(F.length), build_span)

        list_starts = F.transform(
            matches,
            lambda _, i: F.when(F.octet_length(gaps[i]) > LIST_GAP, i).otherwise(0),
        )
        head_indices = _prefix_scan(list_starts, F.greatest)
        return let(
            end_offsets(F.octet_length),
            lambda byte_ends: let(head_indices, partial(build_spans, byte_ends)),
        )

    def locate_if_any_valid(matches: Column) -> Column:
        def locate_with_gaps(gaps: Column) -> Column:
            return let(text.cast("binary"), partial(locate_matches, matches, gaps))

        return F.when(
            F.exists(matches, recogniser.is_valid),
            let(F.split(text, recogniser.pattern), locate_with_gaps),
        )

    return F.when(
        text.rlike(recogniser.hint),
        let(
            F.regexp_extract_all(text, F.lit(recogniser.pattern), 0),
            locate_if_any_valid,
        ),
    )


def _score_match(recogniser: Recogniser, match: Column, context: Column) -> Column:
    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    adjustment = SUPPORT * has_keyword(
        recogniser.supporting_words
    ) - DOUBT * has_keyword(recogniser.doubting_words)
    return F.when(
        recogniser.is_valid(match), F.least(recogniser.score + adjustment, F.lit(100))
    )


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first one's placeholder."""
    byte_spans = F.transform(
        spans, lambda span: F.struct(span["byte_start"], span["byte_end"], span["kind"])
    )

    def replace_spans(
        text_bytes: Column, byte_spans: Column, max_ends: Column
    ) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = F.substring(text_bytes, prev_end + 1, span["start"] - prev_end).cast(
                "string"
            )
            return F.when(
                span["start"] >= prev_end,
                F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        suffix = F.substr(text_bytes, F.array_max(max_ends) + 1).cast("string")
        return F.concat(
            F.array_join(F.transform(byte_spans, render_segment), ""), suffix
        )

    def apply_redactions(byte_spans: Column) -> Column:
        # Slicing by byte offset takes constant time, whereas code points must be counted from the start.
        redacted = let(
            sanitise_text(text).cast("binary"),
            lambda text_bytes: let(
                _prefix_scan(byte_spans["end"], F.greatest),
                lambda max_ends: replace_spans(text_bytes, byte_spans, max_ends),
            ),
        )
        return F.coalesce(F.when(F.size(byte_spans) > 0, redacted), text)

    return let(
        F.sort_array(
            byte_spans.cast("array<struct<start: int, end: int, kind: string>>")
        ),
        apply_redactions,
    )


def redact_documents(documents: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Redact PII in ``text`` and recompute ``n_chars`` if that column exists.

    Texts without PII, NULL texts and all other columns are unchanged. Texts are searched in full
    regardless of length, duplicate rows are redacted identically, and empty input yields empty output.
    """
    redacted = documents.withColumn(
        "text", redact("text", find_spans("text", min_score=min_score))
    )
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in documents.columns
        else redacted
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: span counts and a digest for the four base kinds, and all spans as ``kind:start:end``."""
    base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    detections = read_documents(spark, data_dir).select(
        "doc_id", find_spans("text").alias("found")
    )
    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )

from __future__ import annotations

import math
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from courselake.functions.dates import load_timestamp, utc_date, utc_month
from courselake.functions.geo import EARTH_RADIUS_M, chord_to_arc_m, to_cartesian
from courselake.functions.identity import age_band, age_label, birth_year
from courselake.functions.payloads import json_text, json_type
from courselake.functions.readers import read_date, read_integer, read_number
from courselake.functions.text import fold_spelling, split_and_strip, strip, words
from tests.support import at, create_df, rows_of

AS_OF = date(2025, 6, 30)


def apply(spark, column_fn, inputs, data_type="string") -> dict:
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(rows_of(df.select("value", column_fn(F.col("value")).alias("result"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            read_number,
            {
                "12": 12.0,
                " -1.5 ": -1.5,
                "+.5": 0.5,
                "7.": 7.0,
                "1e3": 1000.0,
                "2.5E-1": 0.25,
            },
            [
                "nan",
                "NaN",
                "Infinity",
                "1e999",
                "1,200.00",
                "1d",
                "0x1p3",
                ".",
                "\t1",
                "1\n",
                "１",
            ],
        ),
        (
            read_integer,
            {
                "12": 12,
                "12.0": 12,
                " +007 ": 7,
                "-3.0 ": -3,
                str(2**63 - 1): 2**63 - 1,
                f"{-(2**63)}.0": -(2**63),
            },
            ["4.5", "12.00", "12.", "1e3", str(2**63), "None", "1 2", "12\n"],
        ),
        (
            read_date,
            dict.fromkeys(
                [
                    "2024-02-29",
                    "20240229",
                    " 20240229 ",
                    "2024-02-29T23:00:00-08:00",
                    "2024-02-29 any\nrest",
                ],
                date(2024, 2, 29),
            ),
            [
                "2025-02-29",
                "20251301",
                "2024-2-9",
                "2024",
                "2024-02-29x",
                "20240229T00",
                "0000-01-01",
                "TBA",
            ],
        ),
    ],
)
def test_readers_parse_valid_input_and_return_null_otherwise(
    spark, configure, ansi, reader, readable, unreadable
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {**readable, **dict.fromkeys([*unreadable, None, "", " "])}
    assert apply(spark, reader, expected) == expected


def test_strip_matches_python_str_strip(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    texts = [
        f"{char}a{char}b{char * 2}"
        for char in [*whitespace, "\u200b", "\ufeff", "\x00"]
    ] + ["", " "]
    assert apply(spark, strip, texts) == {text: text.strip() for text in texts}


def test_splits_lists_normalises_names_and_tokenises_words(spark):
    assert apply(spark, split_and_strip, ["A, ,B,,A", "", None]) == {
        "A, ,B,,A": ["A", "B", "A"],
        "": [],
        None: None,
    }
    assert set(
        apply(spark, fold_spelling, ["École One", " ÉCOLE \t one "]).values()
    ) == {"école one"}
    assert list(apply(spark, words, ["CAFÉ-bar_2 <b>数据</b>"]).values()) == [
        ["café", "bar", "2", "b", "数据", "b"]
    ]


def test_extracts_text_and_type_from_json_values(spark):
    expected = {
        '" 1.50 "': (" 1.50 ", "string"),
        '"null"': ("null", "string"),
        "null": (None, "null"),
        "1.50": ("1.5", "number"),
        "100.0": ("100", "number"),
        "1e3": ("1000", "number"),
        "-1.5E-7": ("-0.00000015", "number"),
        "12345678901234567890123": ("12345678901234567890123", "number"),
        "true": ("true", "boolean"),
        '[1, "a", null]': ('[1,"a",null]', "array"),
        '{"a": {}}': ('{"a":{}}', "object"),
        None: ("", None),
    }
    parsed_df = create_df(
        spark, "json string", [(text,) for text in expected]
    ).withColumn("leaf", F.parse_json("json"))
    result_df = parsed_df.select(
        "json", json_text("leaf").alias("text"), json_type(F.col("leaf")).alias("type")
    )
    assert {row[0]: row[1:] for row in rows_of(result_df)} == expected


def test_derives_birth_year_age_and_age_band_from_identity_number(spark):
    # These identity numbers are synthetic.
    expected = {
        "S80XXXXXX": ["1980", "45", "40 to 49"],
        "S68XXXXXX": ["1968", "57", "50 and over"],
        "s95XXXXXX": ["1995", "30", "30 to 39"],
        "t01XXXXXX": ["2001", "24", "under 30"],
        "T30XXXXXX": ["2030", "-5", "unknown"],
        **dict.fromkeys(["S67XXXXXX", "S50"], [None, "58 or older", "50 and over"]),
        **dict.fromkeys(
            ["s50XXXXXX", "S80", "F80XXXXXX", "TXXXXXXXX", "S-1XXXXXX", "", None],
            [None, "Unknown", "unknown"],
        ),
    }

    def derive_age_fields(id_number):
        return F.array(
            birth_year(id_number).cast("string"),
            age_label(id_number, AS_OF),
            age_band(id_number, AS_OF),
        )

    assert apply(spark, derive_age_fields, expected) == expected


def test_utc_date_and_month_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    month_end = at(31, -0.5)
    before_epoch = at(-20089, -0.5)
    dates = apply(
        spark,
        lambda ts: F.array(utc_date(ts), utc_month(ts)),
        [month_end, before_epoch],
        "timestamp",
    )
    assert dates[month_end] == [date(2025, 1, 31), date(2025, 1, 1)]
    assert dates[before_epoch] == [date(1969, 12, 31), date(1969, 12, 1)]


def test_load_timestamp_is_constant_and_truncated_to_seconds(spark):
    assert rows_of(spark.range(1).select(load_timestamp(at(0, 1.9)))) == [(at(0, 1),)]
    [(now,)] = rows_of(
        spark.range(50, numPartitions=5, end=100).select(load_timestamp()).distinct()
    )
    assert now.microsecond == 0


def test_distance_handles_antimeridian_poles_and_antipodes(spark):
    def make_point(latitude, longitude):
        return to_cartesian(
            F.struct(
                F.lit(latitude).alias("latitude"), F.lit(longitude).alias("longitude")
            )
        )

    def distance_m(point_a, point_b):
        return chord_to_arc_m(
            F.sqrt(sum((point_a[axis] - point_b[axis]) ** 2 for axis in "xyz"))
        )

    metres_per_degree = math.pi * EARTH_RADIUS_M / 180
    pairs = [
        ((0.0, 179.5), (0.0, -179.5)),
        ((89.0, 0.0), (89.0, 180.0)),
        ((10.0, 20.0), (-10.0, -160.0)),
    ]
    distances = (
        spark.range(1)
        .select(*[distance_m(make_point(*a), make_point(*b)) for a, b in pairs])
        .first()
    )
    assert list(distances) == pytest.approx(
        [metres_per_degree, 2 * metres_per_degree, 180 * metres_per_degree]
    )

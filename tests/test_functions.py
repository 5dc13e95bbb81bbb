from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quitanda.functions import arithmetic, csv_text, labels, parsing
from quitanda.functions.sampling import is_sampled
from tests.support.tables import rows


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return dict(rows(df.select("text", function("text").alias("value"))))


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.cents,
            {
                "0": 0,
                " 12.9 ": 1290,
                "-0.07": -7,
                "1.15": 115,
                "9999999999.99": 999_999_999_999,
            },
            [
                "12,90",
                "1e3",
                ".5",
                "5.",
                "+5",
                "1.005",
                "12345678901",
                "NaN",
                "3\n",
                "١٢",
            ],
        ),
        (
            parsing.whole,
            {"007": 7, " -3": -3, "999999999": 999_999_999},
            ["4.0", "1234567890", "1 2"],
        ),
        (
            parsing.degrees,
            {"-23.5489123": Decimal("-23.5489123"), "181": 181},
            ["1e1", "Infinity"],
        ),
        (parsing.zip_code, {"1310": "01310", " 20040 ": "20040"}, ["123456", "-1310"]),
        (
            parsing.month,
            {" 2016-02-29 23:59:59 ": "2016-02"},
            ["2018-02-29 10:00:00", "2018-13-01 10:00:00"],
        ),
        (
            parsing.clock_time,
            {" 2018-03-17 09:41:05": datetime(2018, 3, 17, 9, 41, 5)},
            [
                "2018-03-17",
                "2018-03-17T09:41:05",
                "2018-03-17 24:00:00",
                "2018-03-17 09:41:05.5",
                "17/03/2018 09:41",
            ],
        ),
    ],
    ids=["amount", "whole", "degrees", "zip", "month", "time"],
)
def test_parsers_accept_only_the_expected_format(spark, reader, readable, unreadable):
    expected = readable | dict.fromkeys([None, "", "\\N", *unreadable])
    assert apply_to_texts(spark, reader, expected) == expected


def test_timestamp_parsing_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    dst_gap_timestamps = {"2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30)}
    assert (
        apply_to_texts(spark, parsing.clock_time, dst_gap_timestamps)
        == dst_gap_timestamps
    )
    assert (
        apply_to_texts(spark, parsing.utc_time, dst_gap_timestamps)
        == dst_gap_timestamps
    )


def test_ratios_round_exact_halves_away_from_zero(spark):
    small_cases = [
        (numerator, denominator)
        for numerator in range(-210, 211)
        for denominator in (1, 3, 8, 200)
    ]
    high_precision_cases = [(2**60 + 2**57 + offset, 2**60) for offset in (-1, 0)]
    df = spark.createDataFrame(
        small_cases + high_precision_cases, "top BIGINT, bottom BIGINT"
    )
    for numerator, denominator, actual in df.select(
        "*", arithmetic.ratio("top", "bottom", 2)
    ).collect():
        expected = (Decimal(numerator) / denominator).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert actual == float(expected)


def test_ratio_with_zero_denominator_is_null(spark):
    assert spark.range(1).select(arithmetic.ratio("1", "0", 2)).first()[0] is None


def test_round_stable_removes_floating_point_error_before_rounding(spark):
    assert (
        spark.range(1)
        .select(arithmetic.round_stable("0.12344999999999999D"))
        .first()[0]
        == 0.1235
    )


def test_fields_are_unquoted_and_otherwise_unchanged(spark):
    expected = {
        'a,"b,c","d""e",': ["a", "b,c", 'd"e', ""],
        '" x ", y ,"\\"': [" x ", " y ", "\\"],
        '"two\r\nlines",""': ["two\r\nlines", ""],
    }
    assert apply_to_texts(spark, csv_text.fields, expected) == expected


def test_safe_line_has_no_newlines_backslashes_or_redundant_quotes(spark):
    expected = {
        '"a\r\nb ""c"" \\d","e\r\rf\n","g,h",': "a b 'c' /d,e  f ,\"g,h\",",
        '"a",b\\,""': "a,b/,",
    }
    assert apply_to_texts(spark, csv_text.safe_line, expected) == expected


def test_state_label_falls_back_to_state_code(spark):
    expected = {"SP": "SP - São Paulo", "DF": "DF - Distrito Federal", "sp": "sp - sp"}
    assert apply_to_texts(spark, labels.state_label, expected) == expected
    assert len(labels.STATE_NAMES) == 27


def test_sampling_depends_on_keys_and_seed_only(spark):
    def sample_rows(seed, num_partitions):
        return rows(
            spark.range(10_000, numPartitions=num_partitions).filter(
                is_sampled(0.2, seed, "id")
            )
        )

    assert sample_rows(42, 1) == sample_rows(42, 7) != sample_rows(43, 7)
    assert len(sample_rows(42, 1)) == pytest.approx(2_000, abs=150)

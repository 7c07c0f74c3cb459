import random
import time
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from claimlake.functions import cells, money, text, times
from tests.support import collect_rows, utc


def apply_to_inputs(spark, function, inputs, schema="value string"):
    """Apply a column function to each input and return a mapping of input to result."""
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in inputs], schema
    )
    results = collect_rows(df.select(function(*map(F.col, df.columns))))
    return {value: result for value, (result,) in zip(inputs, results)}


def test_nullify_missing_only_matches_exact_tokens(spark):
    non_missing = ["na", " NA", "NONE", " ", "0"]
    df = spark.createDataFrame(
        [(value, 1) for value in (*cells.MISSING_TOKENS, *non_missing)],
        ["odd `name.", "number"],
    )
    values = [value for value, _ in collect_rows(cells.nullify_missing(df))]
    assert values == [None] * len(cells.MISSING_TOKENS) + non_missing


def test_timestamps_parse_as_utc_in_any_session_timezone(spark, any_size):
    expected = {
        "2024-03-10": utc("2024-03-10T00:00:00"),
        "2024-03-10 02:30:00": utc("2024-03-10T02:30:00"),
        "2024-03-10T02:30:00.25Z": utc("2024-03-10T02:30:00.250"),
        "2024-03-10T02:30:00.000001+05:30": utc("2024-03-09T21:00:00.000001"),
        "1582-10-10T23:00:00-03:00": utc("1582-10-11T02:00:00"),
        "2024-02-29": utc("2024-02-29T00:00:00"),
    }
    assert apply_to_inputs(spark, cells.to_time, list(expected)) == expected


def test_malformed_timestamps_parse_to_null(spark):
    invalid_values = [
        None,
        "2024",
        "2024-3-10",
        "2023-02-29",
        "0000-01-01",
        "0000-01-01T00:00:00Z",
        " 2024-03-10",
        "2024-03-10\n",
        "2024-03-10Z",
        "2024-03-10T02:30",
        "2024-03-10T24:00:00Z",
        "2024-03-10T02:30:60Z",
        "2024-03-10T02:30:0 Z",
        "2024-03-10T02:30:0.Z",
        "2024-03-10T02:30:0ZZ",
        "2024-03-10T02:30:00 UTC",
        "2024-03-10T02:30:00.1234567",
        "２０２４-03-10",
        "today",
    ]
    assert apply_to_inputs(spark, cells.to_time, invalid_values) == dict.fromkeys(
        invalid_values
    )


def test_custom_time_format_parses_as_utc_alongside_iso(spark, any_size):
    expected = {
        "3/10/2024 2:30": utc("2024-03-10T02:30:00"),
        "11/03/2024 09:30": utc("2024-11-03T09:30:00"),
        "6/15/1930": utc("1930-06-15"),
        "2024-03-10T02:30:00+01:00": utc("2024-03-10T01:30:00"),
        **dict.fromkeys(["2/30/2024", "3/10/2024 noon", "junk", None]),
    }
    with cells.use_time_formats(spark, ["M/d/yyyy[ H:mm]"]):
        assert apply_to_inputs(spark, cells.to_time, expected) == expected
    assert apply_to_inputs(spark, cells.to_time, ["6/15/1930"]) == {"6/15/1930": None}


def test_time_format_detection_returns_first_full_match(spark):
    expected = {
        "01/02/2024": "MM/DD/YYYY",
        "13/02/2024": "DD/MM/YYYY",
        "2024-01-02": "ISO",
    }
    expected |= dict.fromkeys(
        [
            "1/2/2024",
            " 01/02/2024",
            "01/02/2024 ",
            "01/02/24",
            "01/02/0000",
            "01/02/+12024",
        ]
    )
    with cells.use_time_formats(spark, ["MM/DD/YYYY", "DD/MM/YYYY"]):
        assert apply_to_inputs(spark, cells.format_of_time, expected) == expected


def test_run_time_prefers_argument_then_env_var_then_current_time(monkeypatch):
    monkeypatch.setenv(times.RUN_TIME_VARIABLE, "2020-02-02")
    assert [times.run_time(utc("2001-01-01")), times.run_time()] == [
        utc("2001-01-01"),
        utc("2020-02-02"),
    ]
    monkeypatch.delenv(times.RUN_TIME_VARIABLE)
    assert abs(times.run_time().timestamp() - time.time()) < 60


def test_title_case_uses_unicode_titlecase_for_first_letter(spark):
    expected = {"ǆon": "ǅon", "ßa": "Ssa", "ﬁona": "Fiona"}
    assert apply_to_inputs(spark, text.title_case, expected) == expected


def test_parses_numbers_and_amounts(spark):
    numbers = {
        "5": 5.0,
        " -5.25 ": -5.25,
        "+.5": 0.5,
        "5.": 5.0,
        "1.5E+2": 150.0,
        "007": 7.0,
    }
    invalid_values = [
        None,
        "$5.00",
        "5,00",
        "5d",
        "5f",
        "inf",
        "Infinity",
        "NaN",
        "0x1p3",
        "1e",
        ".",
        "- 5",
        "\t5",
        "5\n",
        "1.2.3",
    ]
    assert apply_to_inputs(
        spark, cells.to_number, [*numbers, *invalid_values]
    ) == numbers | dict.fromkeys(invalid_values)
    assert apply_to_inputs(
        spark, cells.to_amount, [*numbers, *invalid_values]
    ) == numbers | dict.fromkeys(invalid_values, 0.0)


def test_whole_numbers_must_fit_64_bits(spark):
    expected = {
        " +007 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.0": None,
        "1e3": None,
    }
    assert apply_to_inputs(spark, cells.to_whole_number, list(expected)) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_match_decimal_arithmetic_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    groups = {
        group: [f"{rng.uniform(-1e6, 1e6):.{rng.randrange(6)}f}" for _ in range(200)]
        for group in range(20)
    }
    groups |= {
        20: ["0.1", "0.2", "-0.3"],
        21: ["1e15", "0.0001", "-1e15"],
        22: ["0.00015", "-0.00005", "0.00004"],
    }
    rows = [
        (group, float(amount))
        for group, amounts in groups.items()
        for amount in amounts
    ]
    df = spark.createDataFrame(rows, "group int, amount double").repartition(partitions)
    expected = {
        group: float(
            sum(
                Decimal(amount).quantize(Decimal("0.0001"), ROUND_HALF_UP)
                for amount in amounts
            )
        )
        for group, amounts in groups.items()
    }
    assert (
        dict(collect_rows(df.groupBy("group").agg(money.total("amount")))) == expected
    )


def test_total_includes_extreme_amounts_without_overflow(spark):
    df = spark.createDataFrame([(1e60,), (2e60,), (None,)], "amount double")
    assert df.agg(money.total("amount")).first()[0] == pytest.approx(3e60)
    assert df.limit(0).agg(money.total("amount")).first()[0] == 0


def test_safe_ratio(spark):
    expected = {
        (1.0, 4.0): 0.25,
        (1.0, 0.0): 0,
        (0.0, 0.0): 0,
        (None, 1.0): 0,
        (float("-inf"), 1.0): 0,
    }
    assert (
        apply_to_inputs(spark, money.safe_ratio, list(expected), "a double, b double")
        == expected
    )


def test_stay_days_counts_whole_days_and_is_never_negative(spark):
    start = utc("2024-01-01T23:00:00")
    expected = {
        (start, utc("2024-01-02T01:00:00")): 0,
        (start, utc("2024-01-03T22:59:59.999999")): 1,
        (start, utc("2024-01-03T23:00:00")): 2,
        (start, utc("2023-01-01T00:00:00")): 0,
        (start, None): 0,
    }
    assert (
        apply_to_inputs(
            spark, times.stay_days, list(expected), "start timestamp, stop timestamp"
        )
        == expected
    )


def test_age_divides_days_by_mean_year_length_and_truncates(spark):
    as_of = utc("2026-01-01")
    expected = {
        (utc("2025-01-01"), as_of): 0,
        (utc("2024-12-31"), as_of): 1,
        (utc("2026-06-01"), as_of): 0,
    }
    expected |= {(utc("2030-05-05"), as_of): -4, (None, as_of): None}
    assert (
        apply_to_inputs(
            spark, times.age_years, list(expected), "born timestamp, at timestamp"
        )
        == expected
    )


def test_date_and_month_extraction_uses_utc(spark, any_size):
    timestamps = [utc("2025-01-01T00:00:00"), utc("1969-12-31T23:59:59.999999")]
    assert [
        *apply_to_inputs(spark, times.utc_date, timestamps, "at timestamp").values()
    ] == [date(2025, 1, 1), date(1969, 12, 31)]
    assert [
        *apply_to_inputs(spark, times.year_month, timestamps, "at timestamp").values()
    ] == ["2025-01", "1969-12"]


def test_title_case_capitalizes_after_uncased_characters(spark):
    names = [
        "o'brien",
        "MARY-JANE  ",
        "li2wei",
        "d’ÉLVARA",
        "зарвина ЁЖ",
        "岚x",
        "a\nb",
        "ΟΔΟΣ",
        "_",
        " x",
    ]
    assert apply_to_inputs(spark, text.title_case, [*names, None]) == {
        name: name.title() for name in names
    } | {None: None}


def test_recode_and_prefix_key_preserve_nulls(spark):
    recoded = apply_to_inputs(
        spark, lambda code: text.recode(code, {"M": "Male"}), ["M", "m", None]
    )
    assert recoded == {"M": "Male", "m": "m", None: None}
    assert apply_to_inputs(
        spark, lambda key: text.prefix_key(F.lit(7), key), ["abc", None]
    ) == {"abc": "7_abc", None: None}


@pytest.mark.parametrize(
    ("term", "threshold"), [("Banana", 0.3), ("ab", 0.1), ("a", 0.2), ("nanaban", 0.6)]
)
def test_find_closest_word_matches_brute_force(spark, term, threshold):
    def get_trigrams(word):
        return {f"  {word} "[i : i + 3] for i in range(len(word) + 1)}

    def find_best_match(sentence):
        term_trigrams = get_trigrams(term.lower())
        scores = {
            word: len(get_trigrams(word) & term_trigrams)
            / len(get_trigrams(word) | term_trigrams)
            for word in sentence.lower().split(", ")
        }
        best = max(sorted(scores), key=scores.get)
        return (
            {"word": best, "score": scores[best]} if scores[best] >= threshold else None
        )

    rng = random.Random(2)
    words = [
        "".join(rng.choices(["ba", "NA", "a", "n", "é", "𝐚"], k=rng.randint(1, 5)))
        for _ in range(200)
    ] + [term]
    sentences = [", ".join(rng.choices(words, k=3)) for _ in range(300)]
    actual = apply_to_inputs(
        spark, lambda value: text.find_closest_word(value, term, threshold), sentences
    )
    assert actual == {sentence: find_best_match(sentence) for sentence in sentences}

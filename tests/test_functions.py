"""Tests that compare column expressions with Python reference results. Malformed inputs are synthetic."""

import contextlib
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martforge.functions import distributions, numbers, text, times
from tests.support.tables import EDGE_CASE_TIMES


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function, given one list of values per argument."""

    def apply(column_fn, *args):
        columns = {f"argument{index}": values for index, values in enumerate(args)}
        return (
            spark.createDataFrame(pa.table(columns))
            .select(column_fn(*map(F.col, columns)))
            .toArrow()[0]
            .to_pylist()
        )

    return apply


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(evaluate):
    parsed = dict(zip(EDGE_CASE_TIMES, evaluate(times.parse_time, EDGE_CASE_TIMES)))
    assert {
        raw_value: timestamp for raw_value, timestamp in parsed.items() if timestamp
    } == {
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        "1582-10-10 12:00:00": datetime(1582, 10, 10, 12),
        "2015-12-31 23:59:59": datetime(2015, 12, 31, 23, 59, 59),
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
        "2027-01-01 00:00:00": datetime(2027, 1, 1),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }


def test_fuzzed_timestamps_parse_only_if_they_round_trip_in_python(evaluate):
    def parse_strict(raw_value: str) -> datetime | None:
        with contextlib.suppress(ValueError):
            timestamp = datetime.strptime(raw_value, "%Y-%m-%d %H:%M:%S")
            return timestamp if str(timestamp) == raw_value else None

    rng, fuzzed_values = random.Random(0), []
    for _ in range(20_000):
        characters = list("2024-02-29 23:59:59")
        for position in rng.sample(range(19), 2):
            characters[position] = rng.choice([*"0123456789" * 3, *"-: TZ+.", ""])
        fuzzed_values.append("".join(characters))
    assert evaluate(times.parse_time, fuzzed_values) == list(
        map(parse_strict, fuzzed_values)
    )


def test_days_between_rounds_half_to_even_and_ignores_dst(evaluate):
    start = datetime(2022, 3, 13)
    end_times = [
        str(start + timedelta(minutes=minutes))
        for minutes in (360, 504, -360, -1, 1440)
    ] + [None]
    days = evaluate(
        lambda end: times.days_between(
            times.parse_time(F.lit(str(start))), times.parse_time(end)
        ),
        end_times,
    )
    assert days == [0.2, 0.4, -0.2, 0.0, 1.0, None]
    assert math.copysign(1, days[3]) == 1


def test_time_comparisons_are_never_null(evaluate):
    left, right = [1, 2, 3, None], [2, 2, None, 2]
    assert evaluate(times.is_before, left, right) == [True, False, False, False]
    assert evaluate(times.is_not_after, left, right) == [True, True, False, False]


def test_parse_number_accepts_only_finite_decimal_literals(evaluate):
    valid = {"2.0": 2.0, " +3 ": 3.0, ".5": 0.5, "5.": 5.0, "-1.5e2": -150.0}
    invalid = [
        "",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "12,50",
        "1 2",
        "\t2",
        "2\n",
        "٢",
        None,
    ]
    assert evaluate(numbers.parse_number, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_parse_number_matches_python_for_all_short_strings_of_numeric_characters(
    evaluate,
):
    def parse_finite_float(raw_value: str) -> float | None:
        with contextlib.suppress(ValueError):
            return float(raw_value) if math.isfinite(float(raw_value)) else None

    raw_values = [
        "".join(characters)
        for length in range(6)
        for characters in product("09.e+- ", repeat=length)
    ]
    assert evaluate(numbers.parse_number, raw_values) == list(
        map(parse_finite_float, raw_values)
    )


def test_round_to_cents_matches_numpy(evaluate):
    amounts = [
        0.125,
        0.135,
        1.005,
        1.015,
        2.675,
        -0.125,
        1e300,
        *np.arange(2_000) / 200,
    ]
    assert evaluate(numbers.round_to_cents, amounts) == list(np.round(amounts, 2))


def test_percent_is_null_for_zero_denominator(evaluate):
    assert evaluate(numbers.percent, [1, 1, None], [8, 0, 8]) == [12.5, None, None]


def test_equal_means_get_equal_sort_keys(evaluate):
    sums = [Decimal("0.10"), Decimal("0.30"), Decimal("0.31")]
    base_key, equal_key, larger_key = (
        tuple(key.values()) for key in evaluate(numbers.mean_sort_key, sums, [3, 9, 9])
    )
    assert base_key == equal_key < larger_key


def test_trimming_strips_unicode_whitespace_but_not_zero_width_characters(evaluate):
    padded = [f"{space}a {space}b{space}" for space in text.WHITE_SPACE] + [
        "\u200ba\ufeff"
    ]
    assert evaluate(text.trimmed, padded) == [value.strip() for value in padded]
    assert evaluate(text.blank_to_null, ["\u3000\n", "", " x ", None]) == [
        None,
        None,
        "x",
        None,
    ]


def test_title_case_matches_python(evaluate):
    names = ["t'vel são-kirim 2A", "3rd  AVE", "", " a", "ÉVORA", "ßen straße"]
    names += ["ΟΔΟΣ-ΑΣ", "東ville", "a\xa0b", "ǆem", "e\u0301a"]
    names += [
        "".join(characters) for characters in product("aÉßªŉİ\u0301 |'-2東😀", repeat=4)
    ]
    assert evaluate(text.title_cased, names) == [name.title() for name in names]


def test_title_case_uses_final_sigma_before_apostrophe_unlike_python(evaluate):
    assert evaluate(text.title_cased, ["ΑΣ'ΤΟ"]) == ["Ας'Το"]


def test_tail_probabilities_match_closed_forms(evaluate):
    points = [0.0, 0.5, 1.96, 7.0]
    assert evaluate(distributions.normal_two_sided, points) == pytest.approx(
        [math.erfc(z / math.sqrt(2)) for z in points], rel=1e-9
    )
    assert evaluate(distributions.student_two_sided, points, [1] * 4) == pytest.approx(
        [1 - 2 * math.atan(t) / math.pi for t in points], rel=1e-9
    )
    assert evaluate(
        distributions.chi_square_upper_tail, points, [2] * 4
    ) == pytest.approx([math.exp(-x / 2) for x in points], rel=1e-9)
    assert evaluate(distributions.normal_two_sided, [None, 0.0]) == [None, 1.0]


@pytest.mark.parametrize("degrees", [1e9, 1e13])
def test_student_t_tail_converges_to_normal_for_large_dof(evaluate, degrees):
    points = [0.01, 1.0, 3.0]
    assert evaluate(
        distributions.student_two_sided, points, [degrees] * 3
    ) == pytest.approx([math.erfc(z / math.sqrt(2)) for z in points], rel=1e-6)


def test_student_t_tail_is_continuous_at_normal_approximation_threshold(evaluate):
    points = [0.1, 1.0, 3.0, 6.0]
    threshold = distributions.NORMAL_APPROX_DOF
    at_threshold, above_threshold = (
        evaluate(distributions.student_two_sided, points, [threshold + offset] * 4)
        for offset in (0, 1e-3)
    )
    assert above_threshold == pytest.approx(at_threshold, abs=1e-9)

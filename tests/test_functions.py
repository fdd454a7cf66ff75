"""Edge-case tests for column expressions. Malformed JSON is synthetic."""

import json
import math
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from reelworks import months
from reelworks.functions import dates, stats
from reelworks.functions import json as strict
from tests.rows import evaluate_expression, make_df


def assert_evaluates_to(spark, expression, input_type: str, expected: dict) -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, expression, input_type, list(expected)),
            )
        )
        == expected
    )


def test_month_key_requires_first_day_of_month():
    assert months.month_key("2024-02-01") == date(2024, 2, 1)
    with pytest.raises(ValueError, match="first day"):
        months.month_key("2024-02-02")


def test_month_range_is_inclusive_and_spans_years():
    assert months.month_range("2023-12-01", "2024-02-01") == [
        date(2023, 12, 1),
        date(2024, 1, 1),
        date(2024, 2, 1),
    ]
    with pytest.raises(ValueError, match="lies after"):
        months.month_range("2024-02-01", "2024-01-01")


def test_landing_file_names_handle_leap_years_in_spark_and_python(spark):
    file_names = {
        date(2024, 2, 1): "movies_2024-02-01_2024-02-29.json",
        date(2100, 2, 1): "movies_2100-02-01_2100-02-28.json",
        date(2025, 12, 1): "movies_2025-12-01_2025-12-31.json",
    }
    assert {month: months.file_name(month) for month in file_names} == file_names
    assert_evaluates_to(spark, dates.landing_name, "date", file_names)
    assert_evaluates_to(
        spark,
        dates.landing_month,
        "string",
        {name: month for month, name in file_names.items()},
    )


def test_landing_month_is_null_for_invalid_file_names(spark):
    invalid_names = [
        "movies_2024-02-01_2024-02-28.json",
        "movies_2024-02-02_2024-02-29.json",
        "movies_2024-13-01_2024-13-31.json",
        "Movies_2024-02-01_2024-02-29.json",
        "movies_2024-02-01_2024-02-29.json.tmp",
        "notes.txt",
        "",
        None,
    ]
    assert_evaluates_to(
        spark, dates.landing_month, "string", dict.fromkeys(invalid_names)
    )


def test_iso_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    invalid_dates = [
        "",
        "2025-02-30",
        "2025-2-3",
        "2025",
        " 2025-02-03",
        "2025-02-03\n",
        "2025-02-03T10:00",
        "0000-01-01",
    ]
    assert_evaluates_to(
        spark,
        dates.iso_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_strict_parsing_rejects_input_that_spark_tolerates(spark):
    invalid_inputs = [
        "[1] [2]",
        "[1], [2]",
        '[1], "more": 2',
        "[1]]",
        "[1,",
        "[1,]",
        "['1']",
        "[NaN]",
        "[01]",
        "1",
        "",
        " ",
    ]
    invalid_inputs += [
        '[1]],"x":[1',
        '[1]]},"x":{"y":[1',
        '[1]]},"sealed":{"y":[[2]',
        "[1]]}} more",
    ]
    expected = {
        " [1,\n 2] ": [1, 2],
        "[]": [],
        "null": None,
        None: None,
        **dict.fromkeys(invalid_inputs),
    }
    assert_evaluates_to(
        spark,
        lambda text: strict.parse_strictly(text, "array<int>"),
        "string",
        expected,
    )


def test_strict_parsing_rejects_body_truncated_at_any_offset(spark):
    body = json.dumps(
        {
            "results": [{"id": 1, "title": 'a "]}" b', "genre_ids": [1, 2]}],
            "total_pages": 3,
        }
    )
    truncated_bodies = [
        part
        for offset in range(1, len(body))
        for part in (body[:offset], body[offset:])
    ]

    def is_object(text):
        return strict.parse_strictly(text, "struct<total_pages variant>").isNotNull()

    assert_evaluates_to(
        spark,
        is_object,
        "string",
        {body: True, **dict.fromkeys(truncated_bodies, False)},
    )


def test_array_parsing_matches_python_json_on_fuzzed_input(spark):
    def get_array_length(text: str) -> int | None:
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return len(value) if isinstance(value, list) else None

    rng = Random(4)
    valid_json = json.dumps(
        [{"id": 10, "title": "é\\", "more": {"a": [1.5, None]}}, {"id": -1}, "x", 2]
    )
    spans = (sorted(rng.choices(range(len(valid_json) + 1), k=2)) for _ in range(4000))
    fuzzed_inputs = {
        valid_json[:start] + rng.choice(["", *'[]{},:"\\ \n0e-']) + valid_json[end:]
        for start, end in spans
    }
    assert_evaluates_to(
        spark,
        lambda text: F.array_size(strict.parse_object_array(text, ["id"])),
        "string",
        {t: get_array_length(t) for t in fuzzed_inputs},
    )


def test_array_elements_preserve_json_types(spark):
    values = [1, 1.0, "1", '{"a": 1}', None, True, {"a": [None]}, []]
    (elements,) = evaluate_expression(
        spark, strict.array_elements, "string", [json.dumps(values)]
    )
    assert [repr(json.loads(element)) for element in elements] == [
        repr(value) for value in values
    ]


@pytest.mark.parametrize(
    ("read", "accepted"),
    [
        (strict.as_integer, {"7": 7, "-9223372036854775808": -(2**63)}),
        (
            strict.as_number,
            {"7": 7.0, "7.5": 7.5, "1e3": 1000.0, "9223372036854775808": 2.0**63},
        ),
        (strict.as_text, {'"7"': "7", '""': ""}),
    ],
)
def test_variant_fields_are_not_coerced(spark, read, accepted):
    inputs = [
        "7",
        "7.5",
        "1e3",
        "9223372036854775808",
        '"7"',
        "true",
        "null",
        "[7]",
        "{}",
    ]
    assert_evaluates_to(
        spark,
        lambda text: read(F.parse_json(text)),
        "string",
        dict.fromkeys(inputs) | accepted,
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], None),
        ([(1.0, 2.0)], None),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)], None),
        ([(1.0, 5.0), (2.0, 5.0), (None, 6.0)], None),
        (
            [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (900.0, None), (None, 900.0)],
            pytest.approx(0.5),
        ),
    ],
)
def test_correlation_uses_complete_pairs_and_is_null_when_undefined(
    spark, points, expected
):
    assert (
        make_df(spark, points, x="double", y="double")
        .agg(stats.pearson("x", "y"))
        .first()[0]
        == expected
    )


def test_correlation_bands_are_signed_and_exclude_their_lower_bound(spark):
    bands = {
        0.71: "strong",
        0.7: "moderate",
        0.4: "weak",
        0.1: "very weak",
        -0.9: "very weak",
        None: "not computable",
    }
    assert_evaluates_to(spark, stats.correlation_band, "double", bands)


def test_safe_divide_is_null_unless_divisor_is_positive(spark):
    expected = {4.0: 2.5, 0.0: None, -1.0: None, None: None}
    assert_evaluates_to(
        spark, lambda divisor: stats.safe_divide(F.lit(10), divisor), "double", expected
    )


def test_floor_log2_is_exact_near_powers_of_two(spark):
    values = [
        math.nextafter(2.0**power, direction)
        for power in range(-80, 80)
        for direction in (0, 2.0**power, math.inf)
    ]
    assert_evaluates_to(
        spark,
        stats.floor_log2,
        "double",
        {0.0: None, -1.0: None} | {x: math.frexp(x)[1] - 1 for x in values},
    )


def test_integer_division_is_exact_beyond_double_precision(spark):
    assert_evaluates_to(
        spark,
        lambda value: stats.floor_div(value, 2),
        "bigint",
        {2**60 + 3: 2**59 + 1, 0: 0},
    )
    assert_evaluates_to(
        spark,
        lambda value: stats.ceil_div(value, 2),
        "bigint",
        {2**60 + 3: 2**59 + 2, 0: 0},
    )


def test_correlation_does_not_overflow_on_large_values(spark):
    df = make_df(
        spark, [(n * 1e150, n * 1e12) for n in (1, 2, 4)], x="double", y="double"
    )
    assert df.agg(stats.pearson("x", "y")).first()[0] == pytest.approx(1)


@pytest.mark.parametrize("first", range(3))
def test_correlation_of_close_large_revenues_is_order_independent(spark, first):
    points = [(1.0, 3_000_000_001), (1.0, 3_000_000_000), (4.0, 3_000_000_000)]
    df = make_df(
        spark, points[first:] + points[:first], x="double", y="bigint"
    ).coalesce(1)
    assert df.agg(stats.pearson("x", "y")).first()[0] == pytest.approx(-0.5, rel=1e-12)

"""Tests for the scalar cleaning functions. The mojibake samples are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tallyboard.functions import dates, numbers, text
from tallyboard.operators.literals import literal_table
from tests.tables import at, day

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
text_lists_strategy = st.lists(
    st.text("aZÉé_ \t\xa0 　\x85Ã©\x80€😀", max_size=8), min_size=30, max_size=60
)


def evaluate_column_function(spark, function, values, data_type="string"):
    df = literal_table(spark, [(value,) for value in values], f"`a.value` {data_type}")
    return [result for (result,) in df.select(function("a.value")).collect()]


def assert_function_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


@few_examples
@given(values=text_lists_strategy)
def test_normalize_key_trims_lowercases_and_is_idempotent(spark, values):
    expected = [value.strip().lower() for value in values]
    assert evaluate_column_function(spark, text.normalize_key, values) == expected
    assert evaluate_column_function(spark, text.normalize_key, expected) == expected


def test_trim_label_preserves_case_accents_and_inner_spaces(spark):
    assert_function_results(
        spark,
        text.trim_label,
        {
            "\xa0Fermée  en\t": "Fermée  en",
            " \t": "",
            "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
            None: None,
        },
    )


def test_first_token_splits_on_ascii_space_only(spark):
    assert_function_results(
        spark,
        text.first_token,
        {" ADT_A Alex M": "adt_a", "adt_b\xa0Sam": "adt_b\xa0sam", "": "", None: None},
    )


@few_examples
@given(values=text_lists_strategy)
def test_repair_text_fixes_one_mojibake_layer_and_preserves_other_text(spark, values):
    def reference_repair(value):
        try:
            return value.encode("latin-1").decode()
        except UnicodeError:
            return value

    assert (
        evaluate_column_function(
            spark,
            text.repair_text,
            [value.encode().decode("latin-1") for value in values],
        )
        == values
    )
    assert evaluate_column_function(spark, text.repair_text, values) == [
        reference_repair(value) for value in values
    ]


@pytest.mark.parametrize("label", ["E-mail", "Téléphone", "TÃ©lÃ©phone", "€"])
def test_equals_after_repair_is_consistent_with_repair_text(spark, label):
    mojibake = label.encode().decode("latin-1")
    values = [
        label,
        mojibake,
        mojibake.encode().decode("latin-1"),
        f"{label} ",
        "Téléphone",
        "",
    ]
    expected = [
        value == label
        for value in evaluate_column_function(spark, text.repair_text, values)
    ]
    assert (
        evaluate_column_function(
            spark, lambda column: text.equals_after_repair(column, label), values
        )
        == expected
    )


@pytest.mark.parametrize("value", ["Téléphone", "€"])
def test_strict_repair_raises_on_correctly_decoded_non_ascii_text(spark, value):
    def repair_strict(column):
        return text.repair_text(column, strict=True)

    assert_function_results(
        spark,
        repair_strict,
        {"TÃ©lÃ©phone": "Téléphone", "E-mail": "E-mail", None: None},
    )
    with pytest.raises(PySparkException, match=value):
        evaluate_column_function(spark, repair_strict, [value])


def test_normalize_date_parses_valid_dates_and_nulls_invalid_ones(spark):
    invalid_dates = [
        "31/02/2023",
        "2023-02-30",
        "2023-1-5",
        "0",
        "2023",
        "44927",
        "0000-01-01",
        "1/5/23",
        "٢٠٢٣-٠١-٠٥",
        "",
        None,
    ]
    invalid_times = [
        "2023-01-05 24:00",
        "2023-01-05 9:5",
        "2023-01-05  9:05",
        "2023-01-05T09:05",
        "2023-01-05 9:05:00.5",
    ]
    valid_cases = {
        "05/01/2023": day("2023-05-01"),
        "\xa02024-02-29 9:05\n": day("2024-02-29"),
        "1/5/2023 23:59:59": day("2023-01-05"),
    }
    assert_function_results(
        spark,
        dates.normalize_date,
        valid_cases | dict.fromkeys(invalid_dates + invalid_times),
    )


def test_normalize_date_with_custom_formats(spark):
    assert_function_results(
        spark,
        lambda column: dates.normalize_date(column, dates.DAY_FIRST),
        {"05/01/2023": day("2023-01-05"), "1/13/2023": None},
    )
    assert_function_results(
        spark,
        lambda column: dates.normalize_date(column, ["dd.MM.yyyy"]),
        {"05.01.2023": day("2023-01-05"), "05x01x2023": None},
    )
    with pytest.raises(ValueError, match="MM/yy"):
        dates.normalize_date("any", ["MM/yy"])


def test_normalize_timestamp_preserves_times_in_dst_gap(spark):
    assert_function_results(
        spark,
        dates.normalize_timestamp,
        {
            "10/2/2022 2:30": at("2022-10-02 02:30"),
            "2022-10-02": at("2022-10-02"),
            "2:30": None,
        },
    )


def test_day_number_to_date(spark):
    cases = {
        "1": day("2023-02-01"),
        "00000000000002": day("2023-02-02"),
        "28": day("2023-02-28"),
    }
    invalid_cases = dict.fromkeys(
        ["29", "0", "Total", " 1", "1.0", "1\n", "99999999999", None]
    )
    assert_function_results(
        spark,
        lambda column: dates.day_number_to_date(column, 2023, 2),
        cases | invalid_cases,
    )


def test_duration_to_seconds(spark):
    cases = {
        "00:05:30": 330,
        " 25:00:01.5\xa0": 90001.5,
        "1 days 00:00:01": 86401,
        "100:00:00": 360000,
    }
    assert_function_results(
        spark,
        dates.duration_to_seconds,
        cases | dict.fromkeys(["x", "330", "5:30", "0:60:00", "-1:00:00", "", None]),
    )


def test_parse_count_and_parse_decimal(spark):
    assert_function_results(
        spark,
        numbers.parse_count,
        {" 007\xa0": 7, "9" * 18: int("9" * 18)}
        | dict.fromkeys(["9" * 19, "-1", "1.0", "", None]),
    )
    assert_function_results(
        spark,
        numbers.parse_decimal,
        {"-7.25": -7.25, "8": 8}
        | dict.fromkeys(["7,5", "1e3", "NaN", " 8", "8d", "-", None]),
    )


def test_row_total_treats_null_as_zero(spark):
    assert_function_results(
        spark,
        lambda column: numbers.row_total([column, lit(None), lit(2.0)]),
        {1.5: 3.5, None: 2.0},
        "double",
    )

"""Test edge cases of column expressions. Phone numbers and malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.tables import make_df, epoch_ms
from tillflow.functions import entries, times, values
from tillflow.session import settings


def check(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
    assert dict(df.select("given", column_fn("given")).collect()) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_well_formed_numbers(spark, ansi):
    malformed = dict.fromkeys(
        ["", " 1", "1\n", "+1", "1e3", "１２", "1,5", "NaN", None]
    )
    valid_amounts = {
        "12.5": Decimal("12.50"),
        "-0.01": Decimal("-0.01"),
        "9" * 12: Decimal("9" * 12),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        invalid_amounts = dict.fromkeys(["1.234", "1.", ".5", "9" * 13])
        check(spark, values.parse_amount, valid_amounts | invalid_amounts | malformed)
        check(
            spark,
            values.parse_quantity,
            {"007": 7, "-1": None, "1234567": None} | malformed,
        )
        check(spark, values.parse_epoch_millis, {"0": 0, "1" * 14: None} | malformed)


def test_parses_only_valid_dates_and_timestamps(spark):
    invalid_times = dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-02-15 24:00:00",
            "2024-02-15 00:00:60",
            "0000-01-01 00:00:00",
            "2024-02-15T00:00:00",
            "2024-2-15 00:00:00",
            "2024-02-15",
        ]
    )
    end_of_day = "2024-02-15 23:59:59"
    check(spark, values.parse_time_day, {end_of_day: date(2024, 2, 15)} | invalid_times)
    check(
        spark,
        lambda text: F.unix_millis(values.parse_time(text)),
        {end_of_day: epoch_ms(86399)} | invalid_times,
    )
    check(
        spark,
        values.parse_day,
        {"2024-02-29": date(2024, 2, 29), "2024-02": None, end_of_day: None},
    )


def test_mask_phone_hides_length(spark):
    cases = {
        "00012345678": "0001*********",
        " 1": " 1*********",
        "": "*********",
        None: None,
    }
    check(spark, values.mask_phone, cases)


def test_day_and_hour_roll_over_at_utc_midnight_including_pre_epoch(spark):
    days = {
        epoch_ms(0): date(2024, 2, 15),
        epoch_ms(0) - 1: date(2024, 2, 14),
        -1: date(1969, 12, 31),
    }
    check(spark, times.day_of, days, "bigint")
    check(
        spark,
        times.hour_of,
        {epoch_ms(0): "00", epoch_ms(0) - 1: "23", -1: "23"},
        "bigint",
    )


def test_local_time_respects_daylight_saving(spark):
    cases = {epoch_ms(0): "01", epoch_ms(100 * 86400): "02"}
    check(
        spark,
        lambda ts: times.hour_of(times.to_local_millis(ts, "Europe/Berlin")),
        cases,
        "bigint",
    )


def test_age_uses_365_day_years(spark):
    cases = {
        date(2004, 2, 3): 20,
        date(2004, 2, 6): 19,
        date(2024, 6, 1): 0,
        date(2025, 6, 1): -1,
    }
    check(
        spark,
        lambda birth_date: times.age_on(F.lit(date(2024, 1, 31)), birth_date),
        cases,
        "date",
    )


def test_form_field_url_decodes_first_exact_match(spark):
    matching = {
        "log=a+b%2B%E4%B8%AD=": "a b+中=",
        "blog=1&x=%&log=2&log=3": "2",
        "&log=a\nb": "a\nb",
    }
    missing_or_malformed = dict.fromkeys(
        ["Log=1", "x=log=1", "log&log=1", "log=%+1", "log=%4&log=1", ""], ""
    )
    check(
        spark,
        lambda body: entries.form_field(body, "log"),
        matching | missing_or_malformed | {None: None},
    )


def test_duplicate_column_uses_last_value_even_if_null(spark):
    pairs = [("a", "1"), ("b", "1"), (None, "x"), ("a", "2"), ("b", None), ("c", "")]
    image = [{"col_name": name, "col_value": value} for name, value in pairs] + [None]
    df = make_df(
        spark,
        "image array<struct<col_name: string, col_value: string>>",
        [(image,), (None,)],
    )
    result_df = df.select(
        entries.image_map("image"), *(entries.image_value("image", n) for n in "abz")
    )
    assert result_df.collect() == [
        ({"a": "2", "c": ""}, "2", None, None),
        ({}, None, None, None),
    ]

"""Tests for parsing and daily features. All malformed values are synthetic."""

import datetime as dt
import itertools
import math
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from pricecast.functions.parsing import is_malformed, parse_price, parse_trade_date
from pricecast.operators.daily import (
    cast_prices,
    daily_features,
    project_ohlc,
    with_direction,
)
from pricecast.plans.daily import (
    daily_market_features,
    daily_symbol_features,
    price_field_quality,
)
from pricecast.sources.frames import create_small_df
from pricecast.sources.price_csv import scan_price_csv
from pricecast.sources.tables import Outputs
from tests.support import assert_rows, day, collect_rows, write_tables

DIRTY_CSV = """symbol,close,date,open,high,low
A,11,2020-01-02,10,12,9
B,19,2020-01-02,20,22,18
A,12,2020-01-03,,14,10
B,18,2020-01-03,20,22,16
A,12,2020-01-06,,13,11
A,13,2020-1-7,12,14,11
B,21,2020-01-07,NaN,22,19
B,5,,5,5,5
"""


def test_price_parsing_matches_regex_for_all_short_strings(spark):
    price_pattern = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    alphabet = "09.e-+ dx,\t"
    texts = [
        "".join(t)
        for size in range(5)
        for t in itertools.product(alphabet, repeat=size)
    ]
    texts += [
        "1e308",
        "1e309",
        "0x1p3",
        "1_000",
        "1" * 400,
        "0." + "1" * 400,
        "Infinity",
    ]

    def build_expected_row(text):
        is_valid = price_pattern.fullmatch(text) and math.isfinite(float(text))
        return (
            text,
            float(text) if is_valid else None,
            not is_valid and bool(text.strip(" ")),
        )

    df = create_small_df(spark, [(text,) for text in texts], "open string")
    parsed_df = df.select("open", parse_price(col("open")), is_malformed("open"))
    assert collect_rows(parsed_df) == [build_expected_row(text) for text in texts]


def test_date_parsing_requires_valid_date_but_not_zero_padding(spark):
    cases = {
        "2021-3-4": dt.date(2021, 3, 4),
        " 2020-02-29  ": dt.date(2020, 2, 29),
        "0001-01-01": dt.date(1, 1, 1),
        "1582-10-10": dt.date(1582, 10, 10),
        **dict.fromkeys(
            ["2021-02-29", "0000-01-01", "21-3-4", "2021-03-04\n", "2021-003-04"]
        ),
        **dict.fromkeys(["2021-03-04T", "+2021-03-04", "2021-03-04-1", "2021"]),
    }
    df = create_small_df(spark, [(text,) for text in cases], "text string")
    assert dict(collect_rows(df.select("text", parse_trade_date(col("text"))))) == cases


def test_means_skip_missing_prices_per_column(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(DIRTY_CSV)
    bars_df = cast_prices(
        project_ohlc(scan_price_csv(spark, str(tmp_path))), on_error="raise"
    )
    assert_rows(
        with_direction(daily_features(bars_df)),
        [
            (day(1), 15.0, 17.0, 13.5, 15.0, 0.0, 3.5, 1),
            (day(2), 20.0, 18.0, 13.0, 15.0, -5.0, 5.0, 0),
            (day(6), 12.0, 18.0, 15.0, 17.0, 5.0, 3.0, 1),
        ],
    )


def test_strict_cast_error_names_malformed_field(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(DIRTY_CSV + "A,abc,2020-01-08,1,1,1\n")
    with pytest.raises(PySparkException, match="malformed close: abc"):
        cast_prices(scan_price_csv(spark, str(tmp_path)), on_error="raise").collect()


def test_missing_column_fails_job(spark, odd_data, tmp_path):
    raw_df = spark.read.parquet(f"{odd_data}/price_rows.parquet")
    raw_df.withColumnRenamed("low", "Low").write.parquet(
        f"{tmp_path}/price_rows.parquet"
    )
    with pytest.raises(ValueError, match="missing column.*low"):
        daily_market_features(spark, str(tmp_path))


def test_malformed_rows_are_quarantined_and_fail_strict_run(spark, tmp_path, out_dir):
    valid_row = ("2020-01-01", "1", "2", "0", "1", "A")
    bad_price_row = ("2020-01-01", "3,5", "", "0", "x", "A")
    bad_date_row = ("01/02/2020", "1", "2", "0", "1", None)
    data_dir = write_tables(
        tmp_path, price_rows=[valid_row, bad_price_row, bad_price_row, bad_date_row]
    )
    outputs = Outputs(spark, out_dir)
    with pytest.raises(ValueError, match="malformed"):
        daily_market_features(spark, data_dir, out_dir, strict=True)
    assert not outputs.table("daily").exists()

    assert daily_market_features(spark, data_dir, out_dir).count() == 1
    expected = [(*bad_price_row, 2, ["open", "close"]), (*bad_date_row, 1, ["date"])]
    assert_rows(outputs.table("quarantine").read(), expected)


def test_daily_table_is_sorted_by_date_and_overwritten_on_rerun(
    spark, odd_data, out_dir
):
    first_run_rows = collect_rows(daily_market_features(spark, odd_data, out_dir))
    rerun_df = daily_market_features(spark, odd_data, out_dir)
    assert_rows(rerun_df, first_run_rows)
    files = sorted(rerun_df.inputFiles())
    dates = [row.date for file in files for row in spark.read.parquet(file).collect()]
    assert dates == sorted(dates)


def test_grouping_keys_are_configurable(spark, odd_data):
    no_keys_df = daily_symbol_features(spark, odd_data, keys=[]).drop("label")
    assert_rows(no_keys_df, collect_rows(daily_market_features(spark, odd_data)))


def test_field_quality_aggregates_without_sorting_input(spark, tmp_path, plans):
    closes = ["1", "2", "2", None, " ", "NaN", "x", "x", " y"]
    rows = [("2020-1-1", "1", "1", "1", close, None) for close in closes]
    report_df = price_field_quality(spark, write_tables(tmp_path, price_rows=rows))
    valid_field_counts = [
        (None, field, 9, 0, 0, None) for field in ("date", "open", "high", "low")
    ]
    assert_rows(report_df, [*valid_field_counts, (None, "close", 3, 3, 3, " y")])
    scan_stage = plans[-1].rpartition("Exchange")[2]
    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage

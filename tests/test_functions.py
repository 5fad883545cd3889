"""Tests for column expressions using hand-picked inputs."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import concat_ws, lit, when

from gantryflow.functions import clock, packed, values
from gantryflow.functions.sql_helpers import (
    register_key_helpers,
    register_packed_helpers,
)
from gantryflow.plans.roads import road_key_functions
from gantryflow.sources.frames import create_literal_df
from tests.support import collect_row_counts, run_sql


def assert_expression_results(
    spark, expression, expected: dict, input_type: str = "string"
) -> None:
    result_df = create_literal_df(
        spark, [(value,) for value in expected], f"x {input_type}"
    ).select(expression)
    assert dict(zip(expected, result_df.toArrow().column(0).to_pylist())) == expected


def test_timestamp_parsing_is_strict_but_allows_hour_rollover(spark):
    valid = {
        "2024-02-29 25:10:00": datetime(2024, 3, 1, 1, 10),
        "2023-12-31 99:59:59": datetime(2024, 1, 4, 3, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "2023-02-29 00:00:00",
        "2024-13-01 24:00:00",
        "2024-2-9 1:02:03.00",
    ]
    invalid += ["2024-02-29 00:00:60", " 2024-02-29 00:00:00", "2024-02-29 00:00:00\n"]
    assert_expression_results(
        spark,
        clock.timestamp(clock.parse_epoch_seconds("x")),
        valid | dict.fromkeys(invalid),
    )


def test_slots_are_start_inclusive_and_can_end_at_midnight(spark):
    slots = {
        "2024-02-29 08:04:59": "2024-02-29 08:00~2024-02-29 08:05",
        "2024-02-29 08:05:00": "2024-02-29 08:05~2024-02-29 08:10",
        "2024-02-29 23:57:00": "2024-02-29 23:55~2024-03-01 00:00",
    }
    assert_expression_results(
        spark, clock.format_slot(clock.parse_epoch_seconds("x")), slots
    )


def test_parse_partition_date_accepts_dashed_and_compact_formats(spark):
    leap_day = date(2024, 2, 29)
    dates = {
        "2024-02-29": leap_day,
        "20240229": leap_day,
        "20230229": None,
        "2024-2-29": None,
    }
    assert_expression_results(spark, clock.parse_partition_date("x"), dates)


def test_timestamp_round_trip_preserves_microseconds(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1960, 1, 1, 0, 0, 0, 999999),
        datetime.max,
    ]
    assert_expression_results(
        spark,
        clock.from_micros(clock.to_micros("x")),
        dict(zip(timestamps, timestamps)),
        "timestamp_ntz",
    )


def test_parse_int_accepts_only_plain_integers(spark):
    valid = {"+80": 80, "080": 80, "-1": -1, "-2147483648": -2147483648}
    invalid = ["", " 80", "80\n", "61.5", "2147483648", "８０", "+", None]
    assert_expression_results(
        spark, values.parse_int("x"), valid | dict.fromkeys(invalid)
    )


def test_speed_band_boundaries(spark):
    band = concat_ws(
        "+",
        *(when(values.in_speed_band("x", name), name) for name in values.SPEED_BANDS),
    )
    expected = {
        -1: "",
        0: "low",
        59: "low",
        60: "normal",
        89: "normal",
        90: "medium",
        119: "medium",
        120: "high",
    }
    assert_expression_results(spark, band, expected, "int")


def test_flow_level_boundaries(spark):
    levels = {150: "D", 151: "C", 160: "C", 161: "B", 170: "B", 171: "A"}
    assert_expression_results(
        spark,
        values.flow_level("x"),
        {n: f"{level} LEVEL" for n, level in levels.items()},
        "int",
    )


def test_zero_pad_does_not_truncate(spark):
    assert_expression_results(
        spark,
        values.zero_pad("x", 4),
        {"7": "0007", "0007": "0007", "12345": "12345", "": None},
    )


def test_ratio_rounds_half_up(spark):
    assert_expression_results(
        spark,
        values.half_up_ratio("x", lit(200)),
        {201: 1.01, 1: 0.01, 29: 0.15, 0: 0.0},
        "bigint",
    )
    assert_expression_results(
        spark, values.half_up_ratio(lit(1), "x"), {0: None, 3: 0.33}, "bigint"
    )


def test_get_field_matches_exact_name(spark):
    assert_expression_results(
        spark,
        packed.get_field("x", "a"),
        {"aa=1|a=|a=2=3|a=4|a=5": "4", "b=1": None, None: None},
    )


def test_set_field_preserves_other_fields(spark):
    expected = {
        "|a|a=2||": "|a=$1|a=2||",
        "aa=1|a=2=3": "aa=1|a=$1",
        "": "",
        None: None,
    }
    assert_expression_results(spark, packed.set_field("x", "a", "$1"), expected)


def test_to_map_keeps_last_value_for_duplicate_keys(spark):
    assert_expression_results(
        spark,
        packed.to_map("x"),
        {"b=9|a=2|b=1|a=|c": [("a", "2"), ("b", "1")], "": [], None: None},
    )


def test_key_helpers_accept_separator_and_salt_count(spark):
    register_key_helpers(spark)
    salted_df = spark.sql(
        "SELECT random_prefix(combine_key('a_b', NULL, '--'), 3) AS k FROM range(300)"
    )
    assert set(collect_row_counts(salted_df)) == {(f"{n}_a_b--null",) for n in range(3)}
    assert collect_row_counts(salted_df.selectExpr("remove_random_prefix(k)")) == {
        ("a_b--null",): 300
    }


def test_key_salting_is_uniform_and_reversible(spark, sample_dir):
    keys = road_key_functions(spark, sample_dir).toArrow()
    expected = run_sql(
        sample_dir,
        """SELECT monitor_id, coalesce(area_name, 'null') || ':' || coalesce(road_id, 'null')
           FROM passages JOIN areas USING (area_id)""",
    )
    assert collect_row_counts(keys, "monitor_id", "restored_key") == collect_row_counts(
        expected
    )
    keys_pdf = keys.to_pandas()
    assert (keys_pdf.prefixed_key.str[1:] == "_" + keys_pdf.road_key).all()
    hot_key_pdf = keys_pdf[keys_pdf.road_key == keys_pdf.road_key.mode()[0]]
    salt_frequencies = hot_key_pdf.prefixed_key.str[0].value_counts(normalize=True)
    assert len(salt_frequencies) == 10 and salt_frequencies.between(0.05, 0.15).all()


@pytest.mark.parametrize("delimiter", ["|", ".*", "\\E"])
def test_packed_helpers_accept_any_delimiter_in_python_and_sql(spark, delimiter):
    register_packed_helpers(spark)
    record = lit(delimiter.join(["ab=1", "a", "a=2", "", "a=3"]))
    df = spark.range(1).select(record.alias("r"), lit(delimiter).alias("d"))
    expected = ("2", "ab=1|a=0|a=2||a=3", {"ab": "1", "a": "3"})
    sql_exprs = (
        "packed_field(r, d, 'a')",
        "set_packed_field(r, d, 'a', '0')",
        "unpack_record(r, d)",
    )
    assert df.selectExpr(*sql_exprs).first() == expected
    assert (
        expected
        == df.select(
            packed.get_field("r", "a", delimiter),
            packed.set_field("r", "a", "0", delimiter),
            packed.to_map("r", delimiter),
        ).first()
    )

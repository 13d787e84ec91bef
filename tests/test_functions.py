from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from pickpace.functions import fiscal, money, times
from pickpace.functions.columns import safe_divide
from pickpace.functions.fulfilment import credited_work_measures, is_active
from tests.compare import collect_rows
from tests.extracts import at


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against cases of the form (*inputs, expected)."""

    def assert_expression(schema, expression, cases):
        actual = (
            spark.createDataFrame([case[:-1] for case in cases], schema)
            .select(expression)
            .collect()
        )
        assert [(*case[:-1], row[0]) for case, row in zip(cases, actual)] == cases

    return assert_expression


def test_due_time_around_noon_cutoff_for_each_day_of_week(check):
    # 4 March 2024 is a Monday.
    due_days = {
        4: (4, 5),
        5: (5, 6),
        6: (6, 7),
        7: (7, 8),
        8: (8, 11),
        9: (11, 11),
        10: (11, 11),
    }
    cases = [(None, None)]
    for day, (before_noon, from_noon) in due_days.items():
        cases.append(
            (
                datetime(2024, 3, day, 11, 59, 59, 999999),
                datetime(2024, 3, before_noon, 15),
            )
        )
        cases.append((datetime(2024, 3, day, 12), datetime(2024, 3, from_noon, 15)))
    check("sent timestamp_ntz", times.due_time("sent"), cases)


def test_minutes_between_counts_wall_clock_minute_boundaries(check):
    check(
        "a timestamp_ntz, b timestamp_ntz",
        times.minutes_between("a", "b"),
        [
            (at("2024-03-04 10:00:59.999999"), at("2024-03-04 10:01"), 1),
            (at("2024-03-04 10:00"), at("2024-03-04 10:00:59"), 0),
            (at("2024-03-04 10:01"), at("2024-03-04 10:00:59"), -1),
            (at("2023-10-01 01:30"), at("2023-10-01 02:30"), 60),
            (at("2023-04-02 01:30"), at("2023-04-02 03:30"), 120),
            (at("1969-12-31 23:59:30"), at("1970-01-01 00:00:10"), 1),
            (None, at("2024-03-04"), None),
        ],
    )


def test_store_local_time_handles_dst_transitions(check):
    check(
        "time timestamp_ntz, zone string",
        times.to_store_local_time("time", "zone"),
        [
            (at("2024-01-15 12:00"), "Australia/Perth", at("2024-01-15 09:00")),
            (at("2023-07-15 12:00"), "Australia/Adelaide", at("2023-07-15 11:30")),
            (at("2023-04-02 02:30"), "Australia/Brisbane", at("2023-04-02 01:30")),
            (at("2023-10-01 02:30"), "Australia/Brisbane", at("2023-10-01 02:30")),
            (at("2024-01-15 12:00"), None, None),
        ],
    )


def test_aware_datetime_is_converted_to_system_timezone():
    assert times.system_time(
        datetime(2024, 5, 12, 14, tzinfo=timezone.utc)
    ) == datetime(2024, 5, 13)


def test_is_active_uses_first_non_null_timestamp(check):
    inside = at("2024-03-31 23:59:59")
    before = at("2024-02-29 23:59:59")
    after = at("2024-04-01")
    check(
        "cancel_ts timestamp_ntz, packed_ts timestamp_ntz, picked_ts timestamp_ntz",
        is_active(date(2024, 3, 1), date(2024, 3, 31)).eqNullSafe(True),
        [
            (inside, before, before, True),
            (before, inside, inside, False),
            (None, after, inside, False),
            (None, None, inside, True),
            (None, None, None, False),
        ],
    )


def test_fiscal_level_labels_are_derived_from_week_label(check):
    levels = {
        "week": "FY2024P03W1",
        "period": "FY2024P03",
        "year": "FY2024",
        "all": None,
    }
    cases = [(2024, 3, 1, levels), (2024, None, 1, dict.fromkeys(levels))]
    check(
        "year int, period int, week int",
        fiscal.fiscal_level_labels(fiscal.week_label("year", "period", "week")),
        cases,
    )


def test_price_calculations_handle_invalid_divisors_and_nulls(check):
    zero = Decimal(0)
    ten = Decimal(10)
    fifty = Decimal(50)
    price_cases = [
        (ten, 4, 2.5),
        (ten, 0, 0.0),
        (ten, -1, 0.0),
        (ten, None, 0.0),
        (None, 4, None),
    ]
    check(
        "total decimal(18,2), units bigint",
        money.unit_price("total", "units"),
        price_cases,
    )
    check(
        "total decimal(18,2), units bigint, discounts decimal(18,2), subtotal decimal(18,2)",
        money.unit_discount("total", "units", "discounts", "subtotal"),
        [
            (ten, 4, ten, fifty, 0.5),
            (ten, 4, ten, zero, 0.0),
            (ten, 4, ten, None, 0.0),
            (ten, 4, None, ten, None),
        ],
    )
    check(
        "a int, b int",
        safe_divide("a", "b"),
        [(1, 4, 0.25), (1, 0, None), (None, 1, None)],
    )


def test_credited_work_by_type_status_and_chargeability(spark):
    cases = {
        ("INSTORE_PICKUP", "PACKED", True): (1, 10, 8),
        ("INSTORE_PICKUP", "PICKED", True): (1, 10, 8),
        ("INSTORE_PICKUP", "CANCELLED", True): (0, 10, 8),
        ("INSTORE_PICKUP", "CANCELLED", False): (0, 0, 0),
        ("EXPRESS", "PACKED", True): (1, 10, 8),
        ("EXPRESS", "PICKED", True): (0, 0, 0),
        ("EXPRESS", "CANCELLED", True): (0, 10, 0),
        ("EXPRESS", "PACKED", False): (0, 0, 0),
        (None, "PACKED", True): (0, 0, 0),
    }
    schema = "ofc_type string, status string, chargeable boolean, units_assigned bigint, units_completed bigint"
    df = spark.createDataFrame([(*case, 10, 8) for case in cases], schema)
    assert collect_rows(
        df.select(*credited_work_measures(df.chargeable).values())
    ) == list(cases.values())

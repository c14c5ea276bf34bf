"""Tests for marts against hand-computed results, declared data quality checks, and the build."""

from collections import Counter
from decimal import Decimal

import pytest

from orderloom.functions.numbers import rounded_ratio_sql
from orderloom.plans import marts
from orderloom.plans.quality import (
    ALL_CHECKS,
    MART_CHECKS,
    SOURCE_CHECKS,
    STAGING_CHECKS,
    check_marts,
    check_sources,
    failing_staging_values,
)
from orderloom.plans.staging import stg_sellers
from tests.support import row, collect_sorted

FAILURES_SQL = {
    "not_null": "SELECT count(*) FROM {relation} WHERE {column} IS NULL",
    "unique": """SELECT count({column})
                 FROM (SELECT {column} FROM {relation} GROUP BY 1 HAVING count(*) > 1)""",
    "relationships": "SELECT count({column}) FROM {relation} ANTI JOIN {parent} USING ({column})",
    "accepted_values": """SELECT count(DISTINCT {column}) FROM {relation}
                          WHERE {column} NOT IN {values}""",
}


def parse_decimals(text):
    return tuple(map(Decimal, text.split()))


def january_timestamps(*times):
    return [time and f"2018-01-{time}" for time in times]


def reference_failure_counts(connection, checks, prefix=""):
    for check in checks:
        table_names = {
            "relation": prefix + check.relation,
            "parent": f"{prefix}{check.parent}",
        }
        sql = FAILURES_SQL[check.test].format(**vars(check) | table_names)
        [(failures,)] = connection.sql(sql).fetchall()
        yield check.relation, check.column, check.test, failures, failures == 0


def test_orders_per_customer(spark, deliver):
    source_dir = deliver(
        customers=[
            row("c1", "U1", 1, "west", "AC"),
            row("c2", "U1", 1, "east", "SE"),
            row("c3", "U2", 1, "north", "RN"),
        ],
        orders=[
            row("1", "c1", "delivered"),
            row("2", "c2", "canceled"),
            row("3", "c2"),
        ],
    )
    marts.orders_per_customer(spark, source_dir)
    assert collect_sorted(spark.table("orders_per_customer")) == [
        ("U1", "WEST", "SE", 3, 1, Decimal("33.33")),
        ("U2", "NORTH", "RN", 0, None, None),
    ]


def test_delivery_performance(spark, deliver):
    complete_times = january_timestamps(
        "01", "01 12:00", "02 12:00", "05 12:00", "10 12:00"
    )
    partial_times = january_timestamps("01", None, "03", None, "10")
    # DST gap: the session time zone skipped from 00:00 to 01:00. 72 minutes is 0.05 days.
    rounding_tie_times = ["2017-10-15 00:30", "2017-10-15 01:42", "2017-10-15 00:30"]
    source_dir = deliver(
        customers=[row(city, "U", 1, city, "SP") for city in "abc"],
        orders=[
            row("1", "a", "delivered", *complete_times),
            row("2", "a", "delivered", *partial_times),
            row("3", "a", "canceled", *complete_times),
            row("4", "b", "delivered", *partial_times),
            row("5", "c", "delivered", *rounding_tie_times),
        ],
    )
    assert collect_sorted(marts.delivery_performance(spark, source_dir)) == [
        ("SP", "A", 2, *parse_decimals("0.5 1.0 3.0 4.5 5.0 50.0")),
        ("SP", "B", 1, None, None, None, None, None, 0),
        ("SP", "C", 1, *parse_decimals("0.1 -0.1"), None, None, None, 0),
    ]


def test_revenue_per_seller(spark, deliver):
    sales = [
        ("O1", 10, 1),
        ("O1", 20, 2),
        ("O1", 30, 3),
        ("O2", 5.55, 0.45),
        ("O3", 4.45, 0.55),
    ]
    source_dir = deliver(
        sellers=[row("S1"), row("S2"), row("idle")],
        orders=[
            row(
                "O1",
                None,
                "delivered",
                *january_timestamps("01", None, None, "03 12:00"),
            ),
            row("O2", None, "shipped", *january_timestamps("01")),
            row("O3", None, "delivered", *january_timestamps("01", None, None, "02")),
        ],
        order_items=[
            *(
                row(order, n, "p", "S1", None, *amounts)
                for n, (order, *amounts) in enumerate(sales)
            ),
            row("O2", 9, "p", "S2"),
        ],
    )
    assert collect_sorted(marts.revenue_per_seller(spark, source_dir)) == [
        ("S1", None, None, 3, 5, *parse_decimals("70 14 7 133.3 2.1")),
        ("S2", None, None, 1, 1, None, None, None, 0, 0),
    ]


def test_rounded_ratio_avoids_double_rounding(spark):
    just_below_half = rounded_ratio_sql("5024999.00", "5000000", 12, 2)
    assert spark.sql(f"SELECT {just_below_half}").first()[0] == Decimal("1.00")


def test_uppercase_is_locale_independent(spark, deliver):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        sellers_df = stg_sellers(spark, deliver(sellers=[row("s", 1, "ilhéu ")]))
        assert sellers_df.first().city == "ILHÉU "
    finally:
        locale.setDefault(original_locale)


def test_declared_quality_checks_are_complete():
    layers = SOURCE_CHECKS, STAGING_CHECKS, MART_CHECKS
    assert [len(set(checks)) for checks in layers] == [23, 43, 27]
    type_counts = Counter(check.test for check in ALL_CHECKS)
    assert type_counts == {
        "not_null": 68,
        "unique": 14,
        "relationships": 10,
        "accepted_values": 1,
    }


def test_failing_values_are_reported_with_row_counts(spark, deliver):
    reviews = [row("r1", "gone", 6), row("r2", "gone", 6), row("r3", None, 5)]
    assert collect_sorted(failing_staging_values(spark, deliver(reviews=reviews))) == [
        ("stg_reviews", "order_id", "not_null", None, 1),
        ("stg_reviews", "order_id", "relationships", "gone", 2),
        ("stg_reviews", "review_score", "accepted_values", "6", 2),
    ]

"""The three marts, defined in Spark SQL with `{name}` placeholders for the staging models.

Each mart first sums additive measures per group, then derives averages and percentages from those
totals. The incremental jobs store the same totals and share the same formulas.

Orders are pre-aggregated by customer, and line items by order and seller, before joining. This
avoids skewed join keys, so plain equi-joins suffice and bucketed customers and orders need no
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.numbers import MONEY_TOTAL, rounded_ratio_sql
from orderloom.functions.times import mean_days_sql, seconds_between_sql
from orderloom.operators.checks import RelationReader
from orderloom.operators.joins import skew_safe_condition_sql
from orderloom.plans.staging import Staging

# Start and end columns of each stage whose average duration the delivery mart reports.
DELIVERY_STAGES = {
    "to_approval": ("purchased_at", "approved_at"),
    "approval_to_carrier": ("approved_at", "delivered_carrier_at"),
    "carrier_to_customer": ("delivered_carrier_at", "delivered_customer_at"),
    "total": ("purchased_at", "delivered_customer_at"),
    "vs_estimate": ("delivered_customer_at", "estimated_delivery_at"),
}
# Limits how many line items of one order are shuffled to a single task without pre-aggregation.
LINE_NUMBER_THRESHOLD = 256


def _duration_measures(stage: str) -> dict[str, str]:
    start, end = DELIVERY_STAGES[stage]
    return {
        f"seconds_{stage}": seconds_between_sql(start, end),
        f"spans_{stage}": f"int({start} IS NOT NULL AND {end} IS NOT NULL)",
    }


# Additive measures per delivered order, and the metrics derived from their sums by state and city.
DELIVERY_MEASURES = {
    "qty_orders": "int(order_id IS NOT NULL)",
    "qty_on_time": "if(delivered_customer_at <= estimated_delivery_at, 1, 0)",
    **{
        measure: sql
        for stage in DELIVERY_STAGES
        for measure, sql in _duration_measures(stage).items()
    },
}
DELIVERY_METRICS = {
    "qty_orders": "qty_orders",
    **{
        f"avg_days_{stage}": mean_days_sql(f"seconds_{stage}", f"spans_{stage}")
        for stage in DELIVERY_STAGES
    },
    "pct_on_time": rounded_ratio_sql("100 * qty_on_time", "qty_orders", 12, 1),
}


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of column names to SQL."""
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def _order_measures_sql(
    key: str, measures: Mapping[str, str], where: str, merged: bool
) -> str:
    """Return SQL for the join `key` and measures of each order, summed per key if `merged`."""
    if merged:
        measures = {name: f"sum({sql})" for name, sql in measures.items()}
    query = f"SELECT {key}, {', '.join(to_select_exprs(measures))} FROM {{stg_orders}} WHERE {where}"
    return f"{query} GROUP BY {key}" if merged else query


def orders_per_customer_sql(repeated_keys: bool = False) -> str:
    join_condition = _join_condition_sql(
        "record.customer_id", "placed.customer_id", repeated_keys
    )
    return f"""
        WITH placed AS (
            SELECT customer_id, count(order_id) AS orders, sum(int(is_delivered)) AS delivered
            FROM {{stg_orders}}
            GROUP BY customer_id
        ), buyers AS (
            SELECT
                customer_unique_id,
                max(city) AS city,
                max(state) AS state,
                coalesce(sum(orders), 0) AS qty_orders,
                sum(delivered) AS qty_delivered
            FROM {{stg_customers}} AS record
            LEFT JOIN placed ON {join_condition}
            GROUP BY customer_unique_id
        )
        SELECT *, {rounded_ratio_sql("100 * qty_delivered", "qty_orders", 5, 2)} AS pct_delivered
        FROM buyers
    """


def _join_condition_sql(left: str, right: str, repeated_keys: bool) -> str:
    return (
        skew_safe_condition_sql(left, right) if repeated_keys else f"{left} = {right}"
    )


def _delivery_totals_sql(repeated_keys: bool) -> str:
    """Return SQL that sums `DELIVERY_MEASURES` by state and city."""
    orders_sql = _order_measures_sql(
        "customer_id", DELIVERY_MEASURES, "is_delivered", merged=True
    )
    return f"""
        SELECT state, city, {", ".join(f"sum({name}) AS {name}" for name in DELIVERY_MEASURES)}
        FROM ({orders_sql}) AS placed
        JOIN {{stg_customers}} AS record
            ON {_join_condition_sql("placed.customer_id", "record.customer_id", repeated_keys)}
        GROUP BY state, city
    """


def delivery_performance_sql(repeated_keys: bool = False) -> str:
    metrics = ", ".join(to_select_exprs(DELIVERY_METRICS))
    return f"SELECT state, city, {metrics} FROM ({_delivery_totals_sql(repeated_keys)})"


def _line_totals_sql(where: str = "true") -> str:
    """Return SQL that aggregates line items by order and seller."""
    return f"""
        SELECT
            order_id,
            seller_id,
            count(*) AS lines,
            count(order_item_id) AS items,
            sum(price) AS revenue,
            count(price) AS prices,
            sum(freight_value) AS freight,
            count(freight_value) AS freights
        FROM {{stg_order_items}}
        WHERE {where}
        GROUP BY order_id, seller_id
    """


def _line_totals_by_order_sql() -> str:
    """Like `_line_totals_sql`, but partitioned by order so the orders join reuses the shuffle.

    Line numbers are unique within an order, so few of its rows can fall within the threshold.
    Only the remaining rows are pre-aggregated.
    """
    within_threshold = f"order_item_id BETWEEN 0 AND {LINE_NUMBER_THRESHOLD}"
    return f"""
        SELECT
            order_id,
            seller_id,
            sum(lines) AS lines,
            sum(items) AS items,
            sum(revenue) AS revenue,
            sum(prices) AS prices,
            sum(freight) AS freight,
            sum(freights) AS freights
        FROM (
            {_line_totals_sql(f"order_item_id IS NULL OR NOT ({within_threshold})")}
            UNION ALL
            SELECT
                order_id, seller_id, 1, 1,
                price, int(price IS NOT NULL), freight_value, int(freight_value IS NOT NULL)
            FROM {{stg_order_items}}
            WHERE {within_threshold}
            DISTRIBUTE BY order_id
        )
        GROUP BY order_id, seller_id
    """


def seller_totals_sql(repeated_keys: bool = False, stored: bool = False) -> str:
    """Return SQL for the seller mart's totals per seller_id, including unknown sellers.

    All totals are additive across orders. If line items are `stored`, and therefore cheap to scan
    twice, they are shuffled once instead of twice.
    """
    measures = {
        "copies": "1",
        "delivered": "if(is_delivered, 1, 0)",
        **_duration_measures("total"),
    }
    return f"""
        WITH sold AS ({_line_totals_by_order_sql() if stored else _line_totals_sql()})
        SELECT
            seller_id,
            count(*) AS orders,
            sum(items * copies) AS items,
            sum(revenue * copies) AS revenue,
            sum(prices * copies) AS prices,
            sum(freight * copies) AS freight,
            sum(freights * copies) AS freights,
            sum(lines * delivered) AS delivered_lines,
            sum(lines * seconds_total) AS seconds,
            sum(lines * spans_total) AS spans
        FROM sold
        JOIN ({_order_measures_sql("order_id", measures, "true", repeated_keys)}) AS placed
            ON {_join_condition_sql("sold.order_id", "placed.order_id", repeated_keys)}
        GROUP BY seller_id
    """


def seller_metrics_sql(totals: str) -> str:
    """Return SQL for the seller mart over a relation with the columns of `seller_totals_sql`."""
    return f"""
        WITH places AS (
            SELECT seller_id, city, state, count(*) AS copies FROM {{stg_sellers}} GROUP BY ALL
        )
        SELECT
            seller_id,
            city,
            state,
            orders AS qty_orders,
            items * copies AS qty_items_sold,
            CAST(if(prices > 0, revenue * copies, NULL) AS {MONEY_TOTAL}) AS total_revenue,
            {rounded_ratio_sql("revenue", "prices", 12, 2)} AS avg_ticket,
            CAST(if(freights > 0, freight * copies, NULL) AS {MONEY_TOTAL}) AS total_freight,
            {rounded_ratio_sql("100 * delivered_lines * copies", "orders", 12, 1)} AS pct_delivered,
            coalesce({mean_days_sql("seconds", "spans")}, 0.0) AS avg_days_to_deliver
        FROM {totals} AS totals
        JOIN places USING (seller_id)
    """


def revenue_per_seller_sql(repeated_keys: bool = False, stored: bool = False) -> str:
    return seller_metrics_sql(f"({seller_totals_sql(repeated_keys, stored)})")


@dataclass(frozen=True, eq=False)
class Mart:
    """A mart definition: its name, its SQL and the columns it `reads` from each staging model.

    Use `sql(repeated_keys=True)` for tables without constraints. It returns the same rows, but
    pre-aggregates orders by join key, so duplicate keys on both sides multiply counts, not rows.
    """

    name: str
    sql: Callable[..., str]
    reads: Mapping[str, tuple[str, ...]]

    def over(
        self,
        spark: SparkSession,
        read_model: RelationReader,
        repeated_keys: bool = False,
    ) -> DataFrame:
        """Build the mart from the staging models returned by `read_model`."""
        inputs = {
            name: read_model(name, columns) for name, columns in self.reads.items()
        }
        return spark.sql(self.sql(repeated_keys), **inputs)


ORDERS_PER_CUSTOMER = Mart(
    "orders_per_customer",
    orders_per_customer_sql,
    {
        "stg_customers": ("customer_id", "customer_unique_id", "city", "state"),
        "stg_orders": ("order_id", "customer_id", "is_delivered"),
    },
)
DELIVERY_PERFORMANCE = Mart(
    "delivery_performance",
    delivery_performance_sql,
    {
        "stg_customers": ("customer_id", "city", "state"),
        "stg_orders": (
            "order_id",
            "customer_id",
            "is_delivered",
            *dict.fromkeys(
                column for bounds in DELIVERY_STAGES.values() for column in bounds
            ),
        ),
    },
)
REVENUE_PER_SELLER = Mart(
    "revenue_per_seller",
    revenue_per_seller_sql,
    {
        "stg_order_items": (
            "order_id",
            "order_item_id",
            "seller_id",
            "price",
            "freight_value",
        ),
        "stg_orders": ("order_id", "is_delivered", *DELIVERY_STAGES["total"]),
        "stg_sellers": ("seller_id", "city", "state"),
    },
)

MARTS = {
    m.name: m for m in (ORDERS_PER_CUSTOMER, DELIVERY_PERFORMANCE, REVENUE_PER_SELLER)
}


def _publish_mart(spark: SparkSession, folder: str, mart: Mart) -> DataFrame:
    mart_df = mart.over(spark, Staging(spark, folder).model)
    mart_df.createOrReplaceTempView(mart.name)
    return mart_df


def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count and delivery rate per unique customer, and register a temp view.

    City and state are each the maximum across the customer's records, so they may come from
    different records. `qty_delivered` is null, not 0, if no order has a known status.
    """
    return _publish_mart(spark, folder, ORDERS_PER_CUSTOMER)


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return lead times and on-time rate by state and city, and register a temp view.

    Covers delivered orders only. `avg_days_vs_estimate` is positive for early deliveries. An order
    with a missing timestamp is excluded from the averages that need it, and counts as late if its
    actual or estimated delivery time is missing.
    """
    return _publish_mart(spark, folder, DELIVERY_PERFORMANCE)


def revenue_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, volume, freight and delivery metrics per seller, and register a temp view.

    `pct_delivered` is delivered line items over distinct orders and can exceed 100; see the seller
    scorecard for the share of orders. `avg_days_to_deliver` is weighted by line item count, and is
    0 when no order has both timestamps.
    """
    return _publish_mart(spark, folder, REVENUE_PER_SELLER)

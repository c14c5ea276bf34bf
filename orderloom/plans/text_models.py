"""Models built on raw text tables. Staging casts the types, and no constraints are enforced.

A row with a value that fails to cast is excluded only from the models that use that value. For
example, a malformed shipping deadline drops an order item from staging but not from seller revenue.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from orderloom.functions.csv_text import convert
from orderloom.plans.build import BuildReport, run_all_checks, snapshot_marts
from orderloom.plans.marts import MARTS
from orderloom.plans.staging import STAGING_MODELS, StagingModel
from orderloom.plans.text_reload import get_text_tables
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import TABLES, TEXT, Table

# Numeric identifiers stay strings so that zip codes, for example, keep their leading zeros.
IDENTIFIER_COLUMNS = {
    "order_item_id",
    "payment_sequential",
    "customer_zip_code_prefix",
    "seller_zip_code_prefix",
}
UNCONVERTED_ROWS_TABLE = "unconverted_rows"


def build_text_models(warehouse: Warehouse, snapshot: bool = False) -> BuildReport:
    """Create the eleven views, write cast failures to `unconverted_rows` and run all checks.

    Any reload can change the schema, so it drops these views and they must be rebuilt.
    """
    spark = warehouse.spark
    text_tables = get_text_tables(warehouse)
    headers = {name: table.properties["header"] for name, table in text_tables.items()}
    source_queries = {
        name: _source_sql(table, headers.get(name, []))
        for name, table in TABLES.items()
    }

    views = {
        name: _staging_sql(model, source_queries)
        for name, model in STAGING_MODELS.items()
    }
    for mart in MARTS.values():
        subqueries = {
            name: f"({_staging_sql(STAGING_MODELS[name], source_queries, columns)})"
            for name, columns in mart.reads.items()
        }
        views[mart.name] = mart.sql(repeated_keys=True).format(**subqueries)

    text_dfs = {name: table.read() for name, table in text_tables.items()}
    cast_failure_queries = (
        _unconverted_sql(m, source_queries)
        for m in STAGING_MODELS.values()
        if _cast_expressions(m)
    )
    cast_failures = spark.sql(" UNION ALL ".join(cast_failure_queries), **text_dfs)
    warehouse.store(UNCONVERTED_ROWS_TABLE, cast_failures.hint("rebalance"))
    tables = {name: spark.sql(sql, **text_dfs) for name, sql in source_queries.items()}
    models = warehouse.create_views(views)
    if snapshot:
        models |= snapshot_marts(warehouse, models)
    return run_all_checks(warehouse, tables, models)


def _source_sql(table: Table, header: Sequence[str | None]) -> str:
    """Build SQL that selects the table's declared columns by header name.

    Missing columns are null, and a missing table yields no rows.
    """
    select_list = ", ".join(
        (
            f"field_{header.index(column)} AS {column}"
            if column in header
            else f"string(NULL) AS {column}"
        )
        for column in table.columns
    )
    if not header:
        return f"SELECT {select_list} WHERE false"
    field_aliases = ", ".join(f"field_{n}" for n in range(len(header)))
    return f"SELECT {select_list} FROM {{{table.name}}} AS by_position({field_aliases})"


def _staging_sql(
    model: StagingModel, source_queries: Mapping[str, str], columns: Sequence[str] = ()
) -> str:
    """Build SQL for the model's `columns` (default: all), dropping rows where any fails to cast."""
    casts = _cast_expressions(model, columns)
    select_list = ", ".join(
        f"{casts.get(c, c)} AS {c}" for c in model.source_columns(columns)
    )
    typed_query = f"SELECT {select_list} FROM ({source_queries[model.table.name]}) WHERE {_first_failed_cast_sql(casts)} IS NULL"
    return f"SELECT {', '.join(model.expressions(columns))} FROM ({typed_query})"


def _unconverted_sql(model: StagingModel, source_queries: Mapping[str, str]) -> str:
    table = model.table
    failed_column_sql = _first_failed_cast_sql(_cast_expressions(model))
    return f"""
        SELECT '{table.name}' AS table_name, {failed_column_sql} AS column_name,
            array({", ".join(table.columns)}) AS row_values
        FROM ({source_queries[table.name]})
        WHERE {failed_column_sql} IS NOT NULL
    """


def _cast_expressions(
    model: StagingModel, columns: Sequence[str] = ()
) -> dict[str, str]:
    """Return the SQL cast expression for each source column of `columns` that needs one."""
    types = model.table.types
    columns_to_cast = (
        c
        for c in model.source_columns(columns)
        if types[c] != TEXT and c not in IDENTIFIER_COLUMNS
    )
    return {column: convert(column, types[column]) for column in columns_to_cast}


def _first_failed_cast_sql(casts: Mapping[str, str]) -> str:
    """Build SQL for the name of the first column that fails to cast, or null if none fails."""
    failure_exprs = (
        f"if({c} IS NOT NULL AND ({expr}) IS NULL, '{c}', NULL)"
        for c, expr in casts.items()
    )
    return f"coalesce({', '.join([*failure_exprs, 'string(NULL)'])})"

"""The registry of the eight warehouse tables: columns, keys, constraints and load order.

It drives all readers, loaders and audits, so adding a table only requires a new entry here.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

TEXT = "string"
INTEGER = "int"
MONEY = "decimal(12,2)"
MEASURE = "decimal(18,6)"
TIME = "timestamp_ntz"

# The source batch that a row arrived in, and the batch in which its key first appeared.
BATCH = "batch_no"
FIRST_BATCH = "first_batch"
# Load metadata stored with each row: its key's first batch, that value before the row's last write,
# the batch its current values came from, and the loads that inserted and last wrote it.
AUDIT_COLUMNS = (FIRST_BATCH, "former_batch", "last_batch", "first_load", "last_load")


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a warehouse table.

    `types` maps columns to data types, in file order. `parents` maps each foreign key to the table
    it references, whose key column has the same name. `also_after` lists additional load
    dependencies that have no foreign key. `file_words` lists aliases for the table that suppliers
    may use in file names.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    parents: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    also_after: tuple[str, ...] = ()
    file_words: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.types if column not in self.key]

    @property
    def uniform_key_sql(self) -> list[str]:
        """SQL expressions that alias the key as `key_id` and `key_no` for cross-table reports."""
        key_id, key_no = (*self.key, "int(NULL)")[:2]
        return [f"{key_id} AS key_id", f"{key_no} AS key_no"]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    @property
    def delivery_ddl(self) -> str:
        return f"{self.ddl}, {BATCH} int"

    @property
    def stored_ddl(self) -> str:
        return ", ".join([self.ddl, *(f"{column} int" for column in AUDIT_COLUMNS)])

    @property
    def waits_for(self) -> tuple[str, ...]:
        return (*self.parents.values(), *self.also_after)


CUSTOMERS = Table(
    "customers",
    {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": INTEGER,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    key=("customer_id",),
    max_lengths={"customer_state": 2},
)
SELLERS = Table(
    "sellers",
    {
        "seller_id": TEXT,
        "seller_zip_code_prefix": INTEGER,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    key=("seller_id",),
    max_lengths={"seller_state": 2},
)
# The "lenght" misspelling matches the source files.
PRODUCTS = Table(
    "products",
    {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": INTEGER,
        "product_description_lenght": INTEGER,
        "product_photos_qty": INTEGER,
        "product_weight_g": MEASURE,
        "product_length_cm": MEASURE,
        "product_height_cm": MEASURE,
        "product_width_cm": MEASURE,
    },
    key=("product_id",),
)
PRODUCTS_CATEGORY = Table(
    "products_category",
    {"product_category_name": TEXT, "product_category_name_english": TEXT},
    key=("product_category_name",),
    file_words=("category_name_translation",),
)
ORDERS = Table(
    "orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    key=("order_id",),
    parents={"customer_id": "customers"},
)
ORDER_ITEMS = Table(
    "order_items",
    {
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    key=("order_id", "order_item_id"),
    parents={"order_id": "orders"},
    also_after=("products", "sellers"),
)
PAYMENTS = Table(
    "payments",
    {
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": MONEY,
    },
    key=("order_id", "payment_sequential"),
    parents={"order_id": "orders"},
)
REVIEWS = Table(
    "reviews",
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INTEGER,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    key=("review_id",),
    parents={"order_id": "orders"},
)

# In topological order: every table is listed after its dependencies.
TABLES = {
    table.name: table
    for table in (
        CUSTOMERS,
        SELLERS,
        PRODUCTS,
        PRODUCTS_CATEGORY,
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        REVIEWS,
    )
}


def resolve_load_order(tables: Iterable[Table]) -> list[Table]:
    """Return the given tables and their transitive dependencies in load order."""
    required = {table.name for table in tables}
    for table in reversed(TABLES.values()):
        if table.name in required:
            required.update(table.waits_for)
    return [table for table in TABLES.values() if table.name in required]

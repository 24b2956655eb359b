"""Columns, types, keys and size limits of the five warehouse tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martforge.operators.rules import Rule, filled, never, numbered, unique

AMOUNT_TYPE = "decimal(10,2)"
AMOUNT_LIMIT = 10**8
DAYS_TYPE = "decimal(10,1)"


@dataclass(frozen=True)
class WarehouseTable:
    """Schema and constraints of a warehouse table.

    The first column is the primary key, which is a sequential surrogate key if the table is built from a
    ``clean_table``. Spark enforces no constraints on Parquet, so they are validated before publishing.
    """

    name: str
    columns: dict[str, str]
    natural_key: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)
    clean_table: str | None = None
    required: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key column."""
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        """All columns except the primary key."""
        return list(self.columns)[1:]

    @property
    def amounts(self) -> list[str]:
        """The decimal columns whose values must be below ``AMOUNT_LIMIT``."""
        return [
            name for name, data_type in self.columns.items() if data_type == AMOUNT_TYPE
        ]

    @property
    def constraints(self) -> list[Rule]:
        """Rules for non-null keys and ``required`` columns, key uniqueness, surrogate keys 1..n and string lengths."""
        primary_key_rule = numbered(self.key) if self.clean_table else unique(self.key)
        length_rules = [
            never(name, "length", f"length({name}) > {limit}")
            for name, limit in self.max_lengths.items()
        ]
        not_null_rules = filled(self.key, *self.natural_key, *self.required)
        return [
            *not_null_rules,
            primary_key_rule,
            unique(*self.natural_key),
            *length_rules,
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the table's columns in schema order. Values that overflow their type become null."""
        return self.typed(df.select(*self.columns))

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast columns defined in the table's schema to their declared types, leaving the others unchanged."""
        return df.selectExpr(
            *(
                (
                    f"try_cast({name} AS {self.columns[name]}) AS {name}"
                    if name in self.columns
                    else name
                )
                for name in df.columns
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.typed(
            spark.range(0).selectExpr(*(f"NULL AS {name}" for name in self.columns))
        )


DIM_DATE = WarehouseTable(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "quarter_name": "string",
        "month_num": "int",
        "month_name": "string",
        "week_of_year": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
        "is_holiday": "boolean",
    },
    natural_key=("full_date",),
    max_lengths={"quarter_name": 10, "month_name": 20, "day_name": 20},
    required=(
        "year",
        "quarter",
        "quarter_name",
        "month_num",
        "month_name",
        "week_of_year",
        "day_of_week",
        "day_name",
        "is_weekend",
    ),
)

DIM_CUSTOMER = WarehouseTable(
    "dim_customer",
    {
        "customer_key": "bigint",
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "int",
        "customer_city": "string",
        "customer_state": "string",
        "customer_city_state": "string",
    },
    natural_key=("customer_id",),
    max_lengths={
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_city": 100,
        "customer_state": 10,
        "customer_city_state": 120,
    },
    clean_table="customers",
)

DIM_PRODUCT = WarehouseTable(
    "dim_product",
    {
        "product_key": "bigint",
        "product_id": "string",
        "product_category_name": "string",
        "product_category_name_english": "string",
        "product_weight_g": AMOUNT_TYPE,
        "product_length_cm": AMOUNT_TYPE,
        "product_height_cm": AMOUNT_TYPE,
        "product_width_cm": AMOUNT_TYPE,
        "has_product_metadata": "boolean",
    },
    natural_key=("product_id",),
    max_lengths={
        "product_id": 50,
        "product_category_name": 100,
        "product_category_name_english": 100,
    },
    clean_table="products",
)

DIM_SELLER = WarehouseTable(
    "dim_seller",
    {
        "seller_key": "bigint",
        "seller_id": "string",
        "seller_zip_code_prefix": "int",
        "seller_city": "string",
        "seller_state": "string",
        "seller_city_state": "string",
    },
    natural_key=("seller_id",),
    max_lengths={
        "seller_id": 50,
        "seller_city": 100,
        "seller_state": 10,
        "seller_city_state": 120,
    },
    clean_table="sellers",
)

FACT = WarehouseTable(
    "fact_order_items",
    {
        "order_item_sk": "bigint",
        "order_id": "string",
        "order_item_id": "int",
        "customer_key": "bigint",
        "product_key": "bigint",
        "seller_key": "bigint",
        "purchase_date_key": "int",
        "delivery_date_key": "int",
        "price": AMOUNT_TYPE,
        "freight_value": AMOUNT_TYPE,
        "total_item_value": AMOUNT_TYPE,
        "days_to_deliver": DAYS_TYPE,
        "delivered_on_time": "boolean",
        "has_timeline_issue": "boolean",
    },
    natural_key=("order_id", "order_item_id"),
    max_lengths={"order_id": 50},
    clean_table="order_items",
)

# Dimensions built from clean tables, with sequential surrogate keys.
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER)
STAR = (DIM_DATE, *DIMENSIONS, FACT)
FOREIGN_KEYS = {
    "customer_key": DIM_CUSTOMER,
    "product_key": DIM_PRODUCT,
    "seller_key": DIM_SELLER,
    "purchase_date_key": DIM_DATE,
    "delivery_date_key": DIM_DATE,
}

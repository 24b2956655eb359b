"""Staging schemas for the marketplace exports.

Timestamps and numeric payment fields are staged as strings, so invalid values remain available for
profiling and only become null during cleaning. ``source_row`` is a row's position in its export and
determines which row comes first when deduplicating by key.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SOURCE_ROW = "source_row"
LOADED_AT = "_loaded_at"

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_COMMENTS = ("review_comment_title", "review_comment_message")
REVIEW_TIMES = ("review_creation_date", "review_answer_timestamp")
PAYMENT_NUMBERS = ("payment_sequential", "payment_installments", "payment_value")
PRODUCT_SIZES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
# The misspelling "lenght" matches the source export.
PRODUCT_COUNTS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)
TIME_COLUMNS = {
    "orders": ORDER_TIMES,
    "order_items": ("shipping_limit_date",),
    "reviews": REVIEW_TIMES,
}

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER = dict.fromkeys(("order_id", "customer_id", "order_status", *ORDER_TIMES), TEXT)

# The nine tables of a full export.
EXPORTS = {
    "customers": _schema(
        source_row=LONG,
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=INT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "geolocation": _schema(
        geolocation_zip_code_prefix=INT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "order_items": _schema(
        source_row=LONG,
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TEXT,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    "payments": _schema(
        source_row=LONG,
        order_id=TEXT,
        payment_sequential=TEXT,
        payment_type=TEXT,
        payment_installments=TEXT,
        payment_value=TEXT,
    ),
    "reviews": _schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        **dict.fromkeys(REVIEW_COMMENTS + REVIEW_TIMES, TEXT),
    ),
    "orders": _schema(source_row=LONG, **_ORDER),
    "products": _schema(
        source_row=LONG,
        product_id=TEXT,
        product_category_name=TEXT,
        **dict.fromkeys(PRODUCT_SIZES + PRODUCT_COUNTS, DOUBLE),
    ),
    "sellers": _schema(
        source_row=LONG,
        seller_id=TEXT,
        seller_zip_code_prefix=INT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "categories": _schema(
        source_row=LONG, product_category_name=TEXT, product_category_name_english=TEXT
    ),
}

# Incremental feeds that arrive between full exports.
FEEDS = {
    "order_updates": _schema(source_row=LONG, exported_at=TimestampNTZType(), **_ORDER),
    "review_csv": _schema(source_row=LONG, file_name=TEXT, record=TEXT),
}

SCHEMAS = EXPORTS | FEEDS


def business_columns(columns: list[str]) -> list[str]:
    """Return the column names, excluding ingestion metadata columns."""
    return [name for name in columns if name not in (SOURCE_ROW, LOADED_AT)]

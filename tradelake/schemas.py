"""Entity schemas and the cleaning rules of the silver layer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 18 order-item fields in the order the shop database and the topic use.
ORDER_ITEM_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("unit_price_after_discount", T.DoubleType()),
    ("line_total", T.DoubleType()),
    ("discount_percent", T.DoubleType()),
    ("commission_amount", T.DoubleType()),
    ("maintenance_amount", T.DoubleType()),
    ("shipping_fee_item", T.DoubleType()),
    ("estimated_delivery_start", T.StringType()),
    ("estimated_delivery_end", T.StringType()),
    ("item_status", T.StringType()),
    ("is_campaign", T.BooleanType()),
    ("product_campaign_id", T.DoubleType()),
    ("customer_id", T.StringType()),
    ("order_date", T.StringType()),
)

ORDER_ITEM_WIRE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_ITEM_FIELDS])

ORDER_ITEM_COLUMNS: tuple[str, ...] = tuple(n for n, _ in ORDER_ITEM_FIELDS)

SELLERS_SCHEMA = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("shop_name", T.StringType()),
        T.StructField("seller_type", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("contact_phone", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("fbs_standard", T.StringType()),
        T.StructField("use_logistics", T.IntegerType()),
        T.StructField("warehouse", T.IntegerType()),
    ]
)

# Message envelope of the order-item topic (the Kafka source schema).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class CleaningRule:
    """How one bronze entity becomes its silver table.

    Rows with a null in any ``required`` column are dropped, one row is kept
    per ``unique`` key, ``dropped`` columns are removed and ``dates`` are typed
    by the silver date rule.  Every other column passes through untouched.
    """

    entity: str
    required: tuple[str, ...]
    unique: tuple[str, ...]
    dropped: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()


CUSTOMERS_RULE = CleaningRule(
    "customers", ("customer_id",), ("customer_id",), ("province",), ("dob", "registration_date")
)
ORDER_ITEMS_RULE = CleaningRule(
    "order_items",
    ("order_id",),
    ("order_item_id",),
    ("is_campaign", "product_campaign_id"),
    ("estimated_delivery_start", "estimated_delivery_end", "order_date"),
)
PRODUCTS_RULE = CleaningRule("products", ("product_id",), ("product_id",), ("created_at",))
SELLERS_RULE = CleaningRule(
    "sellers", ("seller_id",), ("seller_id",), ("province", "fbs_standard"), ("join_date",)
)

SILVER_RULES: dict[str, CleaningRule] = {
    rule.entity: rule for rule in (CUSTOMERS_RULE, ORDER_ITEMS_RULE, PRODUCTS_RULE, SELLERS_RULE)
}

# Natural key of each entity, used by loads and audits.
ENTITY_KEYS: dict[str, str] = {
    "order_items": "order_item_id",
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
    "order_headers": "order_id",
    "campaigns": "campaign_id",
    "product_campaigns": "product_campaign_id",
    "users": "user_id",
}

# Columns a load must deliver for the reports to work.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_items": (
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "quantity",
        "line_total",
        "shipping_fee_item",
        "commission_amount",
        "item_status",
        "order_date",
    ),
    "customers": ("customer_id", "city"),
    "products": ("product_id", "product_name", "seller_id"),
    "sellers": ("seller_id", "shop_name"),
}

# Key whose null marks an unusable row, per table.
LOAD_KEYS: dict[str, str] = {
    "order_items": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
}

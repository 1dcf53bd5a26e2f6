"""Declared schemas of the order tables and the order fact.

Inputs are always read with these schemas and never inferred, so a changed
file layout fails loudly instead of silently shifting columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

ORDER_HEADERS = struct(("order_id", S), ("customer_id", S), ("order_status", S),
                       *[(c, TS) for c in ORDER_TIMESTAMPS])
ORDER_ITEMS = struct(("order_id", S), ("order_item_id", I), ("product_id", S),
                     ("seller_id", S), ("shipping_limit_date", TS),
                     ("price", MONEY), ("freight_value", MONEY))
ORDER_PAYMENTS = struct(("order_id", S), ("payment_sequential", I),
                        ("payment_type", S), ("payment_installments", I),
                        ("payment_value", MONEY))
ORDER_REVIEWS = struct(("review_id", S), ("order_id", S), ("review_score", I),
                       ("review_comment_title", S), ("review_comment_message", S),
                       ("review_creation_date", TS), ("review_answer_timestamp", TS))
CUSTOMERS = struct(("customer_id", S), ("customer_unique_id", S),
                   ("customer_zip_code_prefix", S), ("customer_city", S),
                   ("customer_state", S))
SELLERS = struct(("seller_id", S), ("seller_zip_code_prefix", S),
                 ("seller_city", S), ("seller_state", S))
PRODUCTS = struct(("product_id", S), ("product_category_name", S),
                  ("product_name_length", I), ("product_description_length", I),
                  ("product_photos_qty", I), ("product_weight_g", I),
                  ("product_length_cm", I), ("product_height_cm", I),
                  ("product_width_cm", I))
FEED_LINES = struct(("file_name", S), ("line_no", L), ("feed", S),
                    ("drop_date", T.DateType()), ("line", S))

TABLE_SCHEMAS = {
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "feed_lines": FEED_LINES,
}

# The item group key: one rollup row per order, product, seller and ship date.
ITEM_GROUP_KEY = ["order_id", "product_id", "seller_id", "shipping_limit_date"]

# Output columns of the order fact, in order.
ORDER_FACT = struct(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", MONEY), ("order_status", S),
    *[(c, TS) for c in ORDER_TIMESTAMPS],
    ("review_score", I), ("shipping_limit_date", TS), ("itens_count", L),
    ("price", MONEY_SUM), ("freight_value", MONEY_SUM), ("seller_id", S),
    ("seller_city", S), ("seller_state", S), ("product_id", S),
    ("product_category_name", S), ("customer_id", S), ("customer_city", S),
    ("customer_state", S), ("load_date", T.DateType()),
)
ORDER_FACT_COLUMNS = ORDER_FACT.fieldNames()

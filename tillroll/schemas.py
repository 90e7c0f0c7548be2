"""Declared schemas: raw landing tables, staged models and mart contracts."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(18, 4)
#: Ratios kept at six places before a mart rounds them once more.
WIDE = T.DecimalType(38, 6)


#: Column types that appear in the declared schemas, by their Spark SQL names.
TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def column_type(name: str) -> T.DataType:
    """A column type from its Spark SQL name, ``decimal(p,s)`` included."""
    name = name.strip().lower()
    if name.startswith("decimal(") and name.endswith(")"):
        precision, scale = (int(x) for x in name[len("decimal("):-1].split(","))
        return T.DecimalType(precision, scale)
    return TYPES[name]


def ddl(text: str) -> T.StructType:
    """A StructType from a ``name type, name type, ...`` column list (nullable columns).

    Built in Python, so schemas exist before any Spark session starts.
    """
    fields = []
    for part in text.replace(", ", ",").split(","):
        if not part.strip():
            continue
        if part.strip()[0].isdigit():
            # The scale of a decimal(p,s) split off by the comma: rejoin it.
            name, typ = fields.pop()
            fields.append((name, f"{typ},{part.strip()}"))
            continue
        name, typ = part.strip().split(None, 1)
        fields.append((name, typ))
    return T.StructType([T.StructField(n, column_type(t)) for n, t in fields])


# Raw landing tables, as they arrive.
RAW = {
    "order_headers": ddl(
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz, ingested_at timestamp_ntz"
    ),
    "order_items": ddl(
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2), "
        "ingested_at timestamp_ntz"
    ),
    "customers": ddl(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "products": ddl(
        "product_id string, product_category_name string, product_photos_qty int, "
        "product_weight_g decimal(18,2), product_length_cm decimal(18,2), "
        "product_height_cm decimal(18,2), product_width_cm decimal(18,2)"
    ),
    "sellers": ddl(
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
    ),
    "payments": ddl(
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(18,2)"
    ),
    "order_reviews": ddl(
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz, ingested_at timestamp_ntz"
    ),
    "category_names": ddl("product_category_name string, product_category_name_english string"),
    "yoy_params": ddl("yoy_floor decimal(18,4), yoy_cap decimal(18,4), min_base decimal(18,2)"),
    "kpi_definitions": ddl(
        "kpi string, definition string, formula string, grain string, owner string, acceptable_range string"
    ),
}

#: The seven landing tables that grow with the business.
LANDING = ("order_headers", "order_items", "customers", "products", "sellers", "payments", "order_reviews")

# Output contracts of the three derived marts: names, order and types are fixed.
MONTHLY_KPIS = ddl(
    "month date, orders bigint, items bigint, revenue decimal(18,2), freight decimal(18,2), "
    "aov decimal(18,2), price_per_item decimal(18,4), items_per_order decimal(18,4), "
    "revenue_ma_3m decimal(18,2)"
)
MONTHLY_GROWTH = ddl(
    "month date, revenue decimal(18,2), revenue_ma_3m decimal(18,2), mom_pct decimal(18,4), "
    "yoy_ma3_pct decimal(18,4)"
)
YOY_ANOMALIES = ddl(
    "month date, revenue decimal(18,2), revenue_ma_3m decimal(18,2), prev12_ma3 decimal(18,2), "
    "yoy_raw decimal(18,4), yoy_capped decimal(18,4), was_base_small boolean, "
    "was_capped_low boolean, was_capped_high boolean"
)
SALES_DAILY = ddl(
    "order_date date, orders bigint, items bigint, revenue decimal(18,2), freight decimal(18,2), "
    "aov decimal(38,6)"
)
SALES_MONTHLY = ddl(
    "month date, orders bigint, items bigint, revenue decimal(18,2), freight decimal(18,2), "
    "aov decimal(38,6), price_per_item decimal(38,6), items_per_order decimal(38,6)"
)

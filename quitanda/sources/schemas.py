"""Source table schemas. Columns that come from CSV are all strings; nothing is inferred."""

from dataclasses import dataclass
from enum import Enum


class ColumnType(Enum):
    """The logical type of a string column."""

    TEXT = "text"
    TIME = "time"
    AMOUNT = "amount"
    WHOLE = "whole"
    DEGREES = "degrees"


@dataclass(frozen=True)
class Entity:
    """A marketplace record type: its name in deliveries, its table, and its columns in file order.

    Rows with the same ``key`` are versions of one record. The key and ``also_required`` columns must be populated.
    """

    name: str
    table: str
    columns: dict[str, ColumnType]
    key: tuple[str, ...] = ()
    also_required: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} STRING" for column in self.columns)


ORDERS = Entity(
    "orders",
    "shop_orders",
    {
        "order_id": ColumnType.TEXT,
        "customer_id": ColumnType.TEXT,
        "order_status": ColumnType.TEXT,
        "order_purchase_timestamp": ColumnType.TIME,
        "order_approved_at": ColumnType.TIME,
        "order_delivered_carrier_date": ColumnType.TIME,
        "order_delivered_customer_date": ColumnType.TIME,
        "order_estimated_delivery_date": ColumnType.TIME,
    },
    key=("order_id",),
    also_required=("customer_id",),
)
ITEMS = Entity(
    "order_items",
    "order_items",
    {
        "order_id": ColumnType.TEXT,
        "order_item_id": ColumnType.WHOLE,
        "product_id": ColumnType.TEXT,
        "seller_id": ColumnType.TEXT,
        "shipping_limit_date": ColumnType.TIME,
        "price": ColumnType.AMOUNT,
        "freight_value": ColumnType.AMOUNT,
    },
    key=("order_id", "order_item_id"),
    also_required=("product_id", "seller_id"),
)
PAYMENTS = Entity(
    "payments",
    "order_payments",
    {
        "order_id": ColumnType.TEXT,
        "payment_sequential": ColumnType.WHOLE,
        "payment_type": ColumnType.TEXT,
        "payment_installments": ColumnType.WHOLE,
        "payment_value": ColumnType.AMOUNT,
    },
    key=("order_id", "payment_sequential"),
)
REVIEWS = Entity(
    "reviews",
    "order_reviews",
    {
        "review_id": ColumnType.TEXT,
        "order_id": ColumnType.TEXT,
        "review_score": ColumnType.WHOLE,
        "review_comment_title": ColumnType.TEXT,
        "review_comment_message": ColumnType.TEXT,
        "review_creation_date": ColumnType.TIME,
        "review_answer_timestamp": ColumnType.TIME,
    },
    key=("order_id", "review_id"),
)
CUSTOMERS = Entity(
    "customers",
    "shop_customers",
    {
        "customer_id": ColumnType.TEXT,
        "customer_unique_id": ColumnType.TEXT,
        "customer_zip_code_prefix": ColumnType.TEXT,
        "customer_city": ColumnType.TEXT,
        "customer_state": ColumnType.TEXT,
    },
    key=("customer_id",),
    also_required=("customer_unique_id",),
)
# "lenght" is how the source system spells these columns.
PRODUCTS = Entity(
    "products",
    "shop_products",
    {
        "product_id": ColumnType.TEXT,
        "product_category_name": ColumnType.TEXT,
        "product_name_lenght": ColumnType.WHOLE,
        "product_description_lenght": ColumnType.WHOLE,
        "product_photos_qty": ColumnType.WHOLE,
        "product_weight_g": ColumnType.WHOLE,
        "product_length_cm": ColumnType.WHOLE,
        "product_height_cm": ColumnType.WHOLE,
        "product_width_cm": ColumnType.WHOLE,
    },
    key=("product_id",),
)
SELLERS = Entity(
    "sellers",
    "shop_sellers",
    {
        "seller_id": ColumnType.TEXT,
        "seller_zip_code_prefix": ColumnType.TEXT,
        "seller_city": ColumnType.TEXT,
        "seller_state": ColumnType.TEXT,
    },
    key=("seller_id",),
)
GEOLOCATION = Entity(
    "geolocation",
    "geolocation",
    {
        "geolocation_zip_code_prefix": ColumnType.TEXT,
        "geolocation_lat": ColumnType.DEGREES,
        "geolocation_lng": ColumnType.DEGREES,
        "geolocation_city": ColumnType.TEXT,
        "geolocation_state": ColumnType.TEXT,
    },
    also_required=("geolocation_zip_code_prefix",),
)
TRANSLATION = Entity(
    "category_translation",
    "category_translation",
    {
        "product_category_name": ColumnType.TEXT,
        "product_category_name_english": ColumnType.TEXT,
    },
    key=("product_category_name",),
)

ENTITIES = (
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    TRANSLATION,
)

LEXICON_TABLE = "sentiment_lexicon"
LANDING_TABLE = "landing_files"

TABLE_SCHEMAS = {
    **{entity.table: entity.schema for entity in ENTITIES},
    LEXICON_TABLE: "term STRING, kind STRING",
    LANDING_TABLE: "file_path STRING, entity STRING, landed_at TIMESTAMP, content STRING, listed_sha256 STRING",
}

"""Explicit schemas for the shop's sources, since streams and text files lack schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from strongroom.plans import shop


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_LINE = {
    "order_id": LongType(),
    "customer_id": LongType(),
    "product_id": LongType(),
    "store_key": StringType(),
    "order_date": DateType(),
    "total_price": DecimalType(12, 2),
    "order_state": StringType(),
}
_CUSTOMER = {
    "customer_id": LongType(),
    **dict.fromkeys(shop.CUSTOMER_DETAILS, StringType()),
    "created_date": DateType(),
}

ORDER_LINE = _schema(**_ORDER_LINE)

SCHEMAS = {
    shop.ORDERS: _schema(**_ORDER_LINE, landed_at=TimestampNTZType()),
    shop.CUSTOMERS: _schema(**_CUSTOMER, landed_at=TimestampNTZType()),
    shop.PRODUCTS: _schema(
        product_id=LongType(),
        supplier_id=LongType(),
        product_name=StringType(),
        category=StringType(),
        list_price=DecimalType(12, 2),
        description=StringType(),
        landed_at=TimestampNTZType(),
    ),
    shop.CUSTOMER_CHANGES: _schema(
        change_id=LongType(),
        op=StringType(),
        **_CUSTOMER,
        changed_at=TimestampNTZType(),
        landed_at=TimestampNTZType(),
    ),
    shop.ORDER_FEED: _schema(
        line_id=LongType(),
        file_name=StringType(),
        line_text=StringType(),
        landed_at=TimestampNTZType(),
    ),
}

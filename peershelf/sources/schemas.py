"""Declared schemas of the warehouse tables."""

from pyspark.sql import DataFrame

_RECEIPT_KEY_SCHEMA = {
    "store_id": "string",
    "oper_date": "date",
    "pos_no": "string",
    "sale_seq": "bigint",
}

SCHEMAS = {
    "pos_lines": {
        **_RECEIPT_KEY_SCHEMA,
        "item_id": "string",
        "qty": "double",
        "price": "double",
        "member_disc": "double",
        "vat": "double",
        "promo_disc": "double",
        "sale_kind": "string",
        "deal_kind": "string",
        "cancelled": "string",
        "loaded_at": "timestamp_ntz",
    },
    "pos_headers": {**_RECEIPT_KEY_SCHEMA, "loaded_at": "timestamp_ntz"},
    "stock_days": {
        "store_code": "string",
        "item_id": "string",
        "stock_date": "date",
        "buy_qty": "double",
        "stock_qty": "double",
        "sold_qty": "double",
    },
    "store_history": {
        "store_id": "string",
        "store_name": "string",
        "region_id": "string",
        "open_date": "date",
        "close_date": "date",
    },
    "store_types": {"store_type": "string", "store_id": "string", "line_id": "string"},
    "extra_labels": {
        "store_id": "string",
        "item_id": "string",
        "period_start": "date",
        "label2": "int",
        "label3": "int",
        "label4": "int",
    },
    "item_catalog": {
        "item_id": "string",
        "item_name": "string",
        "large_id": "string",
        "large_name": "string",
        "line_id": "string",
        "line_name": "string",
        "class_id": "string",
        "class_name": "string",
        "subclass_id": "string",
        "subclass": "string",
        "business_unit": "string",
    },
    "set_components": {
        "item_id": "string",
        "region_id": "string",
        "component_id": "string",
        "factor": "double",
    },
    "promotions": {
        "item_id": "string",
        "yyyymm": "string",
        "b2g1": "double",
        "b1g1": "double",
        "disc": "double",
        "event_day": "double",
    },
    "item_detail": {
        "item_id": "string",
        "region_id": "string",
        "price": "double",
        "cost": "double",
        "inserted_at": "timestamp_ntz",
    },
    "item_status": {
        "item_id": "string",
        "class_date": "date",
        "organize_kind": "string",
    },
    "target_items": {"item_id": "string", "target_market": "string"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns from `df`. Raises `SchemaError` with the table and column on any mismatch."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = [
        f"{table}.{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in SCHEMAS[table].items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(*SCHEMAS[table])

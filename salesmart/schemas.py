"""Fixed schemas of the order-line feed and of the star-schema warehouse.

Every reader in the package applies these schemas explicitly, so a file with
a different shape fails at read time instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PRICE = T.DecimalType(10, 2)
RATE = T.DecimalType(4, 2)

# The 19 fields of one extract line, in file order.
EXTRACT_FIELDS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", RATE),
        T.StructField("profit", MONEY),
        T.StructField("unit_price", PRICE),
    ]
)
EXTRACT_COLUMNS = [f.name for f in EXTRACT_FIELDS.fields]

# Landed feed: where each line came from, then the extract fields.
ORDER_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
    + EXTRACT_FIELDS.fields
)
LINE_KEY = ["source_file", "source_row"]

# Manifest of expected extract files.
EXTRACT_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("declared_rows", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

# Records of files landed as CSV text, each with the header line of its file.
CSV_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# Extract fields a line cannot be loaded without.
LINE_REQUIRED = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "sales",
    "quantity",
]

# Declared maximum lengths, in characters, of the extract's string fields.
LINE_LENGTHS = {
    "order_id": 30,
    "ship_mode": 30,
    "customer_id": 20,
    "customer_name": 100,
    "segment": 30,
    "city": 100,
    "state": 100,
    "region": 20,
    "product_id": 30,
    "product_name": 200,
    "category": 50,
    "sub_category": 50,
}

DW_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("day_num", T.IntegerType()),
        T.StructField("week_num", T.IntegerType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_month_end", T.BooleanType()),
    ]
)

DW_CUSTOMER = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

DW_PRODUCT = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
    ]
)

DW_SHIPMENT = T.StructType(
    [
        T.StructField("shipment_key", T.LongType()),
        T.StructField("ship_mode", T.StringType()),
    ]
)

DW_SALES = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date_key", T.IntegerType()),
        T.StructField("ship_date_key", T.IntegerType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("shipment_key", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", PRICE),
        T.StructField("discount", RATE),
        T.StructField("sales", MONEY),
        T.StructField("profit", MONEY),
        T.StructField("ship_days", T.IntegerType()),
    ]
)

STAR_SCHEMAS = {
    "dw_date": DW_DATE,
    "dw_customer": DW_CUSTOMER,
    "dw_product": DW_PRODUCT,
    "dw_shipment": DW_SHIPMENT,
    "dw_sales": DW_SALES,
}

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "extract_files": EXTRACT_FILES,
    "csv_records": CSV_RECORDS,
    **STAR_SCHEMAS,
}

# Primary key of each warehouse table.
STAR_PRIMARY_KEYS = {
    "dw_date": "date_key",
    "dw_customer": "customer_key",
    "dw_product": "product_key",
    "dw_shipment": "shipment_key",
    "dw_sales": "sale_id",
}

# Natural keys declared unique.
STAR_UNIQUE = {
    "dw_customer": "customer_id",
    "dw_product": "product_id",
    "dw_shipment": "ship_mode",
}

# Foreign keys of the fact: column -> (parent table, parent column).
STAR_FOREIGN_KEYS = {
    "order_date_key": ("dw_date", "date_key"),
    "ship_date_key": ("dw_date", "date_key"),
    "customer_key": ("dw_customer", "customer_key"),
    "product_key": ("dw_product", "product_key"),
    "shipment_key": ("dw_shipment", "shipment_key"),
}

# Columns declared NOT NULL, besides the primary keys.
STAR_NOT_NULL = {
    "dw_date": ["full_date"],
    "dw_customer": ["customer_id"],
    "dw_product": ["product_id"],
    "dw_shipment": ["ship_mode"],
    "dw_sales": [
        "order_id",
        "order_date_key",
        "ship_date_key",
        "customer_key",
        "product_key",
        "shipment_key",
        "quantity",
        "sales",
    ],
}

# Declared maximum lengths, in characters, of the warehouse string columns.
STAR_LENGTHS = {
    "dw_date": {"day_of_week": 10, "month_name": 10},
    "dw_customer": {
        "customer_id": 20,
        "customer_name": 100,
        "segment": 30,
        "city": 100,
        "state": 100,
        "region": 20,
    },
    "dw_product": {
        "product_id": 30,
        "product_name": 200,
        "category": 50,
        "sub_category": 50,
    },
    "dw_shipment": {"ship_mode": 30},
    "dw_sales": {"order_id": 30},
}


def ddl(schema: T.StructType) -> str:
    """Column list of a schema in SQL DDL form."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

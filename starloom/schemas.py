"""Table names and explicit schemas for the warehouse.

Schemas are never inferred. Every column is nullable and no table has a primary key, because the
source systems enforce no constraints; integrity is validated by the data quality checks.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# The six feeds, in load order. Each has a bronze and a silver table of the same name.
FEEDS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

RESENDS = "crm_sales_resends"
FEED_LINES = "feed_lines"

LOAD_TIMESTAMP_COLUMN = "dwh_create_date"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE, _DATE = DoubleType(), DateType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _append_field(schema: StructType, name: str, data_type: DataType) -> StructType:
    return StructType([*schema, StructField(name, data_type)])


def _product_schema(**key_columns: DataType) -> StructType:
    return _build_schema(
        prd_id=_LONG,
        **key_columns,
        prd_nm=_TEXT,
        prd_cost=_DOUBLE,
        prd_line=_TEXT,
        prd_start_dt=_DATE,
        prd_end_dt=_DATE,
    )


def _sales_schema(date_type: DataType) -> StructType:
    return _build_schema(
        sls_ord_num=_TEXT,
        sls_prd_key=_TEXT,
        sls_cust_id=_TEXT,
        sls_order_dt=date_type,
        sls_ship_dt=date_type,
        sls_due_dt=date_type,
        sls_sales=_DOUBLE,
        sls_quantity=_INT,
        sls_price=_DOUBLE,
    )


BRONZE: dict[str, StructType] = {
    CUSTOMERS: _build_schema(
        cst_id=_LONG,
        cst_key=_TEXT,
        cst_firstname=_TEXT,
        cst_lastname=_TEXT,
        cst_material_status=_TEXT,
        cst_gndr=_TEXT,
        cst_create_date=_DATE,
    ),
    PRODUCTS: _product_schema(prd_key=_TEXT),
    SALES: _sales_schema(date_type=_INT),
    DEMOGRAPHICS: _build_schema(cid=_TEXT, bdate=_DATE, gen=_TEXT),
    LOCATIONS: _build_schema(cid=_TEXT, cntry=_TEXT),
    CATEGORIES: _build_schema(id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT),
}

_CLEANED_SCHEMAS = BRONZE | {
    PRODUCTS: _product_schema(cat_key=_TEXT, prd_key=_TEXT),
    SALES: _sales_schema(date_type=_DATE),
}

SILVER: dict[str, StructType] = {
    name: _append_field(schema, LOAD_TIMESTAMP_COLUMN, TimestampNTZType())
    for name, schema in _CLEANED_SCHEMAS.items()
}

# All tables an extract folder may contain: the feeds, resent orders and the CSV line archive.
EXTRACTS: dict[str, StructType] = BRONZE | {
    RESENDS: _append_field(BRONZE[SALES], "sent_at", TimestampType()),
    FEED_LINES: _build_schema(
        delivery_date=_DATE, feed=_TEXT, file_no=_LONG, line_no=_LONG, line_text=_TEXT
    ),
}

"""Source feed schemas and column descriptions for the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
ERP_CUSTOMERS = "erp_cust_az12"
ERP_LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"

# Delivery date of a row in a daily extract.
EXTRACT_DT = "extract_dt"

# Audit columns: when a row was inserted and last updated, and which daily extract it came from.
CREATED_AT = "dwh_create_date"
UPDATED_AT = "dwh_update_date"
DELIVERED_ON = "dwh_extract_dt"

# Partition column for sales and fact tables that are partitioned by month.
ORDER_MONTH = "order_month"


@dataclass(frozen=True)
class Field:
    """A source column definition. String columns also declare a maximum length in characters."""

    name: str
    type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Feed:
    """A source feed definition: target table, CSV file pattern, columns and optional daily extract name."""

    table: str
    files: str
    fields: tuple[Field, ...]
    updates: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def updates_schema(self) -> StructType:
        return self.schema.add(EXTRACT_DT, DateType())


def _text_field(name: str, max_length: int) -> Field:
    return Field(name, StringType(), max_length)


# The six feeds in load order. File names, column order and string lengths match the source systems.
FEEDS = {
    feed.table: feed
    for feed in (
        Feed(
            CUSTOMERS,
            "source_crm/cust_info*.csv",
            (
                Field("cst_id", LongType()),
                _text_field("cst_key", 15),
                _text_field("cst_firstname", 20),
                _text_field("cst_lastname", 20),
                _text_field("cst_marital_status", 10),
                _text_field("cst_gndr", 10),
                Field("cst_create_date", DateType()),
            ),
            updates="crm_cust_updates",
        ),
        Feed(
            PRODUCTS,
            "source_crm/prd_info*.csv",
            (
                Field("prd_id", LongType()),
                _text_field("prd_key", 50),
                _text_field("prd_nm", 50),
                Field("prd_cost", IntegerType()),
                _text_field("prd_line", 50),
                Field("prd_start_dt", DateType()),
                Field("prd_end_dt", DateType()),
            ),
            updates="crm_prd_updates",
        ),
        Feed(
            SALES,
            "source_crm/sales_details*.csv",
            (
                _text_field("sls_ord_num", 50),
                _text_field("sls_prd_key", 50),
                Field("sls_cust_id", LongType()),
                Field("sls_order_dt", IntegerType()),
                Field("sls_ship_dt", IntegerType()),
                Field("sls_due_dt", IntegerType()),
                Field("sls_sales", IntegerType()),
                Field("sls_quantity", IntegerType()),
                Field("sls_price", IntegerType()),
            ),
            updates="crm_sales_updates",
        ),
        Feed(
            ERP_CUSTOMERS,
            "source_erp/cust_az12*.csv",
            (
                _text_field("cid", 50),
                Field("bdate", DateType()),
                _text_field("gen", 10),
            ),
        ),
        Feed(
            ERP_LOCATIONS,
            "source_erp/loc_a101*.csv",
            (_text_field("cid", 50), _text_field("cntry", 50)),
        ),
        Feed(
            CATEGORIES,
            "source_erp/px_cat_g1v2*.csv",
            (
                _text_field("id", 50),
                _text_field("cat", 50),
                _text_field("subcat", 50),
                _text_field("maintenance", 50),
            ),
        ),
    )
}

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

# The gold columns in table order, with the descriptions that are stored as column comments.
GOLD_COLUMNS = {
    DIM_CUSTOMERS: {
        "customer_key": "Surrogate key: 1, 2, 3, ... by customer id; a rebuild renumbers unless told not to",
        "customer_id": "The CRM's id; occurs more than once if an ERP list repeats the customer",
        "customer_number": "The number by which the ERP knows the customer",
        "first_name": "Given name without surrounding spaces",
        "last_name": "Family name without surrounding spaces",
        "country": "Country from the ERP; n/a if left blank there, null if the ERP lacks the customer",
        "marital_status": "Married, Single or n/a",
        "gender": "The CRM's gender or, where the CRM has none, the ERP's",
        "birth_date": "Birth date from the ERP; null if unknown or in the future",
        "create_date": "Day on which the CRM saved the customer's newest record",
    },
    DIM_PRODUCTS: {
        "product_key": "Surrogate key: 1, 2, 3, ... by start date and number; a rebuild renumbers unless told not to",
        "product_id": "The CRM's id of the product's current version",
        "product_number": "The number under which sales lines refer to the product",
        "product_name": "Name of the current version",
        "category_id": "Link to the ERP's category map, taken from the front of the CRM's product key",
        "category": "Top level of the category map; null if the map lacks the category id",
        "subcategory": "Second level of the category map",
        "maintenance": "Whether goods of this subcategory need servicing",
        "cost": "Unit cost of the current version in whole currency units; 0 if the CRM gave none",
        "product_line": "Mountain, Road, Touring, Other Sales or n/a",
        "start_date": "First day of the current version",
        "end_date": "Always null, since only current versions are listed",
    },
    FACT_SALES: {
        "order_number": "The order to which this line belongs",
        "customer_key": "Key into dim_customers; null if the buyer is unknown",
        "product_key": "Key into dim_products; null if no current product has the line's number",
        "order_date": "Day of the order; null if the source gave no real date",
        "ship_date": "Day of shipment; null if the source gave no real date",
        "due_date": "Last day for payment; null if the source gave no real date",
        "sales": "Line amount after repair, in whole currency units",
        "quantity": "Units ordered",
        "price": "Unit price after repair, in whole currency units",
    },
}

# Analyst-facing aliases that the data catalog uses for some gold columns.
DOCUMENTED_NAMES = {
    "birth_date": "birthdate",
    "maintenance": "maintenance_required",
    "ship_date": "shipping_date",
    "sales": "sales_amount",
}

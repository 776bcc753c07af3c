"""The four retail entities as configuration.

Every generic job (file checks, loading, row rules, history upserts) is
written once and driven by these specs, so adding an entity or a rule is a
data change rather than a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

LINEAGE_COLUMNS = ("source_file_name", "batch_id", "pipeline_run_id", "load_timestamp")

# Source and rule names used by the threshold table and the audit tables.
SOURCES = ("customers", "products", "stores", "sales")

# Domain lists checked after trimming and upper-casing.
LOAD_TYPES = ("FULL", "DELTA")
STORE_REGIONS = ("NORTH", "SOUTH", "EAST", "WEST")
PAYMENT_METHODS = ("UPI", "CARD", "CASH", "NETBANKING")

# Email shape a trimmed, lower-cased address must have.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$"

# Landing file name: <entity>_<full|delta>_<yyyyMMdd>.csv, case ignored.
FILE_NAME_PATTERN = r"(?i)^(customers|products|stores|sales)_(full|delta)_(\d{8})\.csv$"

# Column names the loader accepts in a header.
COLUMN_NAME_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]*$"


@dataclass(frozen=True)
class Rule:
    """One row rule.

    ``kind`` selects how the failing condition is built (see
    ``ledgerlake.operators.quality``); ``column`` is the column it reads and
    ``check_type`` the label reported in per-check validation results.
    """

    code: str
    kind: str
    column: str
    check_type: str | None = None
    values: tuple[str, ...] = ()
    master: str | None = None
    message: str = ""


@dataclass(frozen=True)
class EntitySpec:
    name: str
    key: str
    business: tuple[str, ...]
    drift: tuple[str, ...]
    typed: dict[str, str] = field(default_factory=dict)
    rank_column: str = "rn"
    rules: tuple[Rule, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def all_columns(self) -> tuple[str, ...]:
        return self.business + self.drift


CUSTOMERS = EntitySpec(
    name="customers",
    key="customer_id",
    business=("customer_id", "customer_name", "email", "city", "state", "created_date", "load_type"),
    drift=("loyalty_tier", "customer_segment"),
    typed={"created_date_dt": "date:created_date"},
    rank_column="rn",
    rules=(
        Rule("NULL_OR_BLANK_CUSTOMER_ID", "blank", "customer_id", "NULL_CHECK", message="customer_id is null or blank"),
        Rule("DUPLICATE_CUSTOMER_ID", "duplicate", "customer_id", "DUPLICATE_CHECK", message="customer_id repeats within the run"),
        Rule("NULL_OR_BLANK_CUSTOMER_NAME", "blank", "customer_name", "MANDATORY_CHECK", message="customer_name is null or blank"),
        Rule("NULL_OR_BLANK_EMAIL", "blank", "email", "MANDATORY_CHECK", message="email is null or blank"),
        Rule("INVALID_EMAIL_FORMAT", "email_format", "email", "FORMAT_CHECK", message="email is not a valid address"),
        Rule("NULL_OR_BLANK_CITY", "blank", "city", "MANDATORY_CHECK", message="city is null or blank"),
        Rule("NULL_OR_BLANK_STATE", "blank", "state", "MANDATORY_CHECK", message="state is null or blank"),
        Rule("INVALID_CREATED_DATE", "unparsed", "created_date_dt", "DATE_CHECK", message="created_date is not a date"),
        Rule("FUTURE_CREATED_DATE", "future", "created_date_dt", "DATE_CHECK", message="created_date is after the business date"),
        Rule("NULL_OR_BLANK_LOAD_TYPE", "blank", "load_type", "NULL_CHECK", message="load_type is null or blank"),
        Rule("INVALID_LOAD_TYPE", "domain_nonblank", "load_type", "DOMAIN_CHECK", LOAD_TYPES, message="load_type is not FULL or DELTA"),
        Rule("NULL_SOURCE_FILE_NAME", "blank", "source_file_name", "METADATA_CHECK", message="source_file_name is missing"),
        Rule("NULL_BATCH_ID", "blank", "batch_id", "METADATA_CHECK", message="batch_id is missing"),
        Rule("NULL_LOAD_TIMESTAMP", "null", "load_timestamp", "METADATA_CHECK", message="load_timestamp is missing"),
    ),
)

PRODUCTS = EntitySpec(
    name="products",
    key="product_id",
    business=("product_id", "product_name", "category", "brand", "price", "created_date", "load_type"),
    drift=("supplier_id", "product_status"),
    typed={"price_num": "decimal:price", "created_date_dt": "date:created_date"},
    rank_column="rn",
    rules=(
        Rule("NULL_OR_BLANK_PRODUCT_ID", "blank", "product_id", "NULL_CHECK", message="product_id is null or blank"),
        Rule("DUPLICATE_PRODUCT_ID", "duplicate", "product_id", "DUPLICATE_CHECK", message="product_id repeats within the run"),
        Rule("NULL_OR_BLANK_PRODUCT_NAME", "blank", "product_name", "MANDATORY_CHECK", message="product_name is null or blank"),
        Rule("NULL_OR_BLANK_CATEGORY", "blank", "category", "MANDATORY_CHECK", message="category is null or blank"),
        Rule("NULL_OR_BLANK_BRAND", "blank", "brand", "MANDATORY_CHECK", message="brand is null or blank"),
        Rule("INVALID_PRICE", "unparsed", "price_num", "TYPE_CHECK", message="price is not a number"),
        Rule("PRICE_LESS_THAN_EQUAL_ZERO", "nonpositive", "price_num", "BUSINESS_RULE_CHECK", message="price is not above zero"),
        Rule("INVALID_CREATED_DATE", "unparsed", "created_date_dt", "DATE_CHECK", message="created_date is not a date"),
        Rule("FUTURE_CREATED_DATE", "future", "created_date_dt", "DATE_CHECK", message="created_date is after the business date"),
        Rule("NULL_OR_BLANK_LOAD_TYPE", "blank", "load_type", "NULL_CHECK", message="load_type is null or blank"),
        Rule("INVALID_LOAD_TYPE", "domain_nonblank", "load_type", "DOMAIN_CHECK", LOAD_TYPES, message="load_type is not FULL or DELTA"),
        Rule("NULL_SOURCE_FILE_NAME", "blank", "source_file_name", "METADATA_CHECK", message="source_file_name is missing"),
        Rule("NULL_BATCH_ID", "blank", "batch_id", "METADATA_CHECK", message="batch_id is missing"),
        Rule("NULL_LOAD_TIMESTAMP", "null", "load_timestamp", "METADATA_CHECK", message="load_timestamp is missing"),
    ),
)

STORES = EntitySpec(
    name="stores",
    key="store_id",
    business=("store_id", "store_name", "city", "state", "region", "created_date", "load_type"),
    drift=("store_type", "manager_name"),
    typed={"created_date_dt": "date:created_date"},
    rank_column="duplicate_rank",
    rules=(
        Rule("NULL_OR_BLANK_STORE_ID", "blank", "store_id"),
        Rule("DUPLICATE_STORE_ID", "duplicate", "store_id"),
        Rule("NULL_OR_BLANK_STORE_NAME", "blank", "store_name"),
        Rule("INVALID_REGION", "domain", "region", values=STORE_REGIONS),
        Rule("FUTURE_CREATED_DATE", "unparsed_or_future", "created_date_dt"),
    ),
)

SALES = EntitySpec(
    name="sales",
    key="order_id",
    business=(
        "order_id", "customer_id", "product_id", "store_id", "quantity", "unit_price",
        "discount_amount", "tax_amount", "sale_amount", "sale_date", "payment_method", "load_type",
    ),
    drift=("coupon_code", "sale_channel", "delivery_type"),
    typed={
        "quantity_int": "int:quantity",
        "sale_amount_num": "decimal:sale_amount",
        "sale_date_dt": "date:sale_date",
    },
    rank_column="duplicate_rank",
    rules=(
        Rule("INVALID_ORDER_ID", "blank", "order_id"),
        Rule("DUPLICATE_ORDER_ID", "duplicate", "order_id", "DUPLICATE_CHECK"),
        Rule("INVALID_QUANTITY", "unparsed_or_nonpositive", "quantity_int", "BUSINESS_RULE_CHECK"),
        Rule("INVALID_SALE_AMOUNT", "unparsed_or_nonpositive", "sale_amount_num", "BUSINESS_RULE_CHECK"),
        Rule("INVALID_SALE_DATE", "unparsed_or_future", "sale_date_dt"),
        Rule("INVALID_PAYMENT_METHOD", "domain", "payment_method", values=PAYMENT_METHODS),
        Rule("INVALID_CUSTOMER_FK", "fk", "customer_id", "FK_CHECK", master="customers"),
        Rule("INVALID_PRODUCT_FK", "fk", "product_id", "FK_CHECK", master="products"),
        Rule("INVALID_STORE_FK", "fk", "store_id", "FK_CHECK", master="stores"),
    ),
)

# The older sales check: six rules over all rows, ranked over the whole table.
SALES_LEGACY_RULES = (
    Rule("DUPLICATE_ORDER_ID", "duplicate", "order_id", "DUPLICATE_CHECK", message="order_id repeats"),
    Rule("INVALID_QUANTITY", "unparsed_or_nonpositive", "quantity_int", "BUSINESS_RULE_CHECK", message="quantity is not a positive whole number"),
    Rule("INVALID_SALE_AMOUNT", "unparsed_or_nonpositive", "sale_amount_num", "BUSINESS_RULE_CHECK", message="sale_amount is not a positive number"),
    Rule("INVALID_CUSTOMER_FK", "fk", "customer_id", "FK_CHECK", master="customers", message="customer_id matches no loaded customer"),
    Rule("INVALID_PRODUCT_FK", "fk", "product_id", "FK_CHECK", master="products", message="product_id matches no loaded product"),
    Rule("INVALID_STORE_FK", "fk", "store_id", "FK_CHECK", master="stores", message="store_id matches no loaded store"),
)

ENTITIES = {spec.name: spec for spec in (CUSTOMERS, PRODUCTS, STORES, SALES)}
MASTERS = ("customers", "products", "stores")

# Seeded limit rows for the threshold table: source, rule, severity, warning %,
# failure %, maximum failed rows. Every seeded row is active with the actions
# QUARANTINE_AND_CONTINUE and FAIL_PIPELINE.
SEEDED_THRESHOLDS = (
    ("customers", "NULL_OR_BLANK_CUSTOMER_ID", "CRITICAL", "0.10", "2", 20),
    ("customers", "DUPLICATE_CUSTOMER_ID", "CRITICAL", "0.10", "2", 20),
    ("customers", "NULL_OR_BLANK_CUSTOMER_NAME", "MEDIUM", "1", "5", 100),
    ("customers", "INVALID_EMAIL_FORMAT", "MEDIUM", "1", "5", 100),
    ("customers", "FUTURE_CREATED_DATE", "HIGH", "0.10", "2", 20),
    ("products", "NULL_OR_BLANK_PRODUCT_ID", "CRITICAL", "0.50", "5", 10),
    ("products", "DUPLICATE_PRODUCT_ID", "CRITICAL", "0.50", "5", 10),
    ("products", "NULL_OR_BLANK_CATEGORY", "MEDIUM", "1", "10", 20),
    ("products", "PRICE_LESS_THAN_EQUAL_ZERO", "CRITICAL", "0.50", "5", 10),
    ("products", "FUTURE_CREATED_DATE", "HIGH", "0.50", "5", 10),
    ("stores", "NULL_OR_BLANK_STORE_ID", "CRITICAL", "5", "25", 5),
    ("stores", "DUPLICATE_STORE_ID", "CRITICAL", "5", "25", 5),
    ("stores", "NULL_OR_BLANK_STORE_NAME", "MEDIUM", "5", "25", 5),
    ("stores", "INVALID_REGION", "HIGH", "5", "25", 5),
    ("stores", "FUTURE_CREATED_DATE", "HIGH", "5", "25", 5),
    ("sales", "INVALID_ORDER_ID", "CRITICAL", "0", "0.10", 5),
    ("sales", "DUPLICATE_ORDER_ID", "CRITICAL", "0", "0.20", 10),
    ("sales", "INVALID_QUANTITY", "CRITICAL", "0.01", "0.20", 20),
    ("sales", "INVALID_SALE_AMOUNT", "CRITICAL", "0.01", "0.20", 20),
    ("sales", "INVALID_SALE_DATE", "HIGH", "0.01", "0.20", 20),
    ("sales", "INVALID_PAYMENT_METHOD", "HIGH", "0.01", "0.50", 50),
    ("sales", "INVALID_CUSTOMER_FK", "HIGH", "0.05", "1", 100),
    ("sales", "INVALID_PRODUCT_FK", "HIGH", "0.05", "1", 100),
    ("sales", "INVALID_STORE_FK", "HIGH", "0.05", "1", 100),
)

# Money and percentages are exact decimals.
DECIMAL_TYPE = "decimal(38,9)"
MONEY_TYPE = "decimal(38,2)"

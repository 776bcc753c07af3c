"""DuckDB statements of what several jobs return, used to check the Spark jobs.

Each constant is one SQL query over the input tables registered as views
under their own names (``sales_raw``, ``customers_raw``, ...). They restate
the rules independently of the Spark code, in plain SQL.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_trim(x)} = '')"


def _date(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({_trim(x)}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$') "
        f"THEN CAST(try_strptime({_trim(x)}, '%Y-%m-%d') AS DATE) END"
    )


def _int(x: str) -> str:
    return f"CASE WHEN regexp_matches({_trim(x)}, '^[+-]?\\d+$') THEN TRY_CAST({_trim(x)} AS BIGINT) END"


def _dec(x: str) -> str:
    return f"CASE WHEN regexp_matches({_trim(x)}, '^[+-]?\\d+(\\.\\d+)?$') THEN TRY_CAST({_trim(x)} AS DECIMAL(38,9)) END"


def _upper_in(x: str, values: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"upper({_trim(x)}) IN ({listed})"


AS_OF = "DATE '2026-05-01'"

_SALES_TAGGED = f"""
sales AS (
  SELECT *,
    {_int('quantity')} AS quantity_int,
    {_dec('sale_amount')} AS sale_amount_num,
    {_date('sale_date')} AS sale_date_dt,
    {_dec('unit_price')} AS unit_price_num,
    {_dec('discount_amount')} AS discount_num,
    {_dec('tax_amount')} AS tax_num,
    row_number() OVER (
      PARTITION BY pipeline_run_id, order_id
      ORDER BY load_timestamp DESC NULLS LAST, source_file_name DESC NULLS LAST,
        customer_id DESC NULLS LAST, product_id DESC NULLS LAST, store_id DESC NULLS LAST,
        quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amount DESC NULLS LAST,
        tax_amount DESC NULLS LAST, sale_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
        payment_method DESC NULLS LAST, load_type DESC NULLS LAST, coupon_code DESC NULLS LAST,
        sale_channel DESC NULLS LAST, delivery_type DESC NULLS LAST, batch_id DESC NULLS LAST
    ) AS duplicate_rank
  FROM sales_raw
),
ck AS (SELECT DISTINCT customer_id AS k FROM customers_raw WHERE NOT {_blank('customer_id')}),
pk AS (SELECT DISTINCT product_id AS k FROM products_raw WHERE NOT {_blank('product_id')}),
sk AS (SELECT DISTINCT store_id AS k FROM stores_raw WHERE NOT {_blank('store_id')}),
sales_flags AS (
  SELECT s.*,
    ck.k IS NULL AS bad_customer, pk.k IS NULL AS bad_product, sk.k IS NULL AS bad_store
  FROM sales s
  LEFT JOIN ck ON s.customer_id = ck.k
  LEFT JOIN pk ON s.product_id = pk.k
  LEFT JOIN sk ON s.store_id = sk.k
),
sales_tagged AS (
  SELECT *,
    CASE WHEN {_blank('order_id')} THEN 'INVALID_ORDER_ID|' ELSE '' END
    || CASE WHEN duplicate_rank > 1 THEN 'DUPLICATE_ORDER_ID|' ELSE '' END
    || CASE WHEN quantity_int IS NULL OR quantity_int <= 0 THEN 'INVALID_QUANTITY|' ELSE '' END
    || CASE WHEN sale_amount_num IS NULL OR sale_amount_num <= 0 THEN 'INVALID_SALE_AMOUNT|' ELSE '' END
    || CASE WHEN sale_date_dt IS NULL OR sale_date_dt > {AS_OF} THEN 'INVALID_SALE_DATE|' ELSE '' END
    || CASE WHEN coalesce({_upper_in('payment_method', ('UPI', 'CARD', 'CASH', 'NETBANKING'))}, false) THEN '' ELSE 'INVALID_PAYMENT_METHOD|' END
    || CASE WHEN bad_customer THEN 'INVALID_CUSTOMER_FK|' ELSE '' END
    || CASE WHEN bad_product THEN 'INVALID_PRODUCT_FK|' ELSE '' END
    || CASE WHEN bad_store THEN 'INVALID_STORE_FK|' ELSE '' END
    AS dq_reason
  FROM sales_flags
)"""

_LOAD_TYPE_OK = f"coalesce({_upper_in('load_type', ('FULL', 'DELTA'))}, false)"
_LINEAGE_OK = f"NOT {_blank('source_file_name')} AND NOT {_blank('batch_id')} AND load_timestamp IS NOT NULL"

_SALES_HISTORY = _SALES_TAGGED + f""",
sales_admitted AS (
  SELECT *, md5(concat_ws('|', coalesce(order_id, ''), coalesce(customer_id, ''), coalesce(product_id, ''),
    coalesce(store_id, ''), coalesce(quantity, ''), coalesce(unit_price, ''), coalesce(discount_amount, ''),
    coalesce(tax_amount, ''), coalesce(sale_amount, ''), coalesce(sale_date, ''), coalesce(payment_method, ''),
    coalesce(load_type, ''), coalesce(coupon_code, ''), coalesce(sale_channel, ''), coalesce(delivery_type, ''))) AS row_key
  FROM sales_tagged
  WHERE dq_reason = '' AND coalesce(unit_price_num > 0, false) AND coalesce(discount_num >= 0, false)
    AND coalesce(tax_num >= 0, false) AND {_LOAD_TYPE_OK} AND {_LINEAGE_OK}
),
sales_history AS (
  SELECT order_id,
    arg_max_null(customer_id, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS customer_id,
    arg_max_null(product_id, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS product_id,
    arg_max_null(store_id, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS store_id,
    arg_max_null(quantity_int, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS quantity,
    arg_max_null(unit_price_num, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS unit_price,
    arg_max_null(discount_num, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS discount_amount,
    arg_max_null(tax_num, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS tax_amount,
    arg_max_null(sale_amount_num, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS sale_amount,
    arg_max_null(sale_date_dt, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS sale_date,
    arg_max_null(payment_method, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS payment_method,
    arg_max_null(load_type, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS load_type,
    arg_max_null(coupon_code, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS coupon_code,
    arg_max_null(sale_channel, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS sale_channel,
    arg_max_null(source_file_name, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS source_file_name,
    arg_max_null(batch_id, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS batch_id,
    max(load_timestamp) AS load_timestamp,
    min(load_timestamp) AS history_created_at,
    max(load_timestamp) AS history_updated_at
  FROM sales_admitted GROUP BY order_id
)"""


def _master_history(entity: str, key: str, rank_cols: list[str], reason: str, extra_filter: str, values: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rank_cols)
    return f"""
{entity}_ranked AS (
  SELECT *, {_date('created_date')} AS created_date_dt, {_dec('price') if entity == 'products' else 'NULL'} AS price_num,
    row_number() OVER (PARTITION BY pipeline_run_id, {key} ORDER BY load_timestamp DESC NULLS LAST,
      source_file_name DESC NULLS LAST, {order}) AS rn
  FROM {entity}_raw
),
{entity}_tagged AS (
  SELECT *, {reason} AS dq_reason,
    md5(concat_ws('|', {", ".join(f"coalesce({c}, '')" for c in [key] + rank_cols[:-1])})) AS row_key
  FROM {entity}_ranked
),
{entity}_history AS (
  SELECT {key}, {values},
    min(load_timestamp) AS history_created_at, max(load_timestamp) AS history_updated_at
  FROM {entity}_tagged WHERE dq_reason = '' {extra_filter} GROUP BY {key}
)"""


def _argmax(col: str, alias: str | None = None) -> str:
    return f"arg_max_null({col}, (load_timestamp, source_file_name, batch_id, coalesce(pipeline_run_id, ''), row_key)) AS {alias or col}"


_CUSTOMER_REASON = " || ".join([
    f"CASE WHEN {_blank('customer_id')} THEN 'NULL_OR_BLANK_CUSTOMER_ID|' ELSE '' END",
    "CASE WHEN rn > 1 THEN 'DUPLICATE_CUSTOMER_ID|' ELSE '' END",
    f"CASE WHEN {_blank('customer_name')} THEN 'NULL_OR_BLANK_CUSTOMER_NAME|' ELSE '' END",
    f"CASE WHEN {_blank('email')} THEN 'NULL_OR_BLANK_EMAIL|' ELSE '' END",
    f"CASE WHEN NOT {_blank('email')} AND NOT regexp_matches(lower({_trim('email')}), '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{{2,}}$') THEN 'INVALID_EMAIL_FORMAT|' ELSE '' END",
    f"CASE WHEN {_blank('city')} THEN 'NULL_OR_BLANK_CITY|' ELSE '' END",
    f"CASE WHEN {_blank('state')} THEN 'NULL_OR_BLANK_STATE|' ELSE '' END",
    "CASE WHEN created_date_dt IS NULL THEN 'INVALID_CREATED_DATE|' ELSE '' END",
    f"CASE WHEN created_date_dt > {AS_OF} THEN 'FUTURE_CREATED_DATE|' ELSE '' END",
    f"CASE WHEN {_blank('load_type')} THEN 'NULL_OR_BLANK_LOAD_TYPE|' ELSE '' END",
    f"CASE WHEN NOT {_blank('load_type')} AND NOT {_upper_in('load_type', ('FULL', 'DELTA'))} THEN 'INVALID_LOAD_TYPE|' ELSE '' END",
    f"CASE WHEN {_blank('source_file_name')} THEN 'NULL_SOURCE_FILE_NAME|' ELSE '' END",
    f"CASE WHEN {_blank('batch_id')} THEN 'NULL_BATCH_ID|' ELSE '' END",
    "CASE WHEN load_timestamp IS NULL THEN 'NULL_LOAD_TIMESTAMP|' ELSE '' END",
])

_PRODUCT_REASON = " || ".join([
    f"CASE WHEN {_blank('product_id')} THEN 'NULL_OR_BLANK_PRODUCT_ID|' ELSE '' END",
    "CASE WHEN rn > 1 THEN 'DUPLICATE_PRODUCT_ID|' ELSE '' END",
    f"CASE WHEN {_blank('product_name')} THEN 'NULL_OR_BLANK_PRODUCT_NAME|' ELSE '' END",
    f"CASE WHEN {_blank('category')} THEN 'NULL_OR_BLANK_CATEGORY|' ELSE '' END",
    f"CASE WHEN {_blank('brand')} THEN 'NULL_OR_BLANK_BRAND|' ELSE '' END",
    "CASE WHEN price_num IS NULL THEN 'INVALID_PRICE|' ELSE '' END",
    "CASE WHEN price_num <= 0 THEN 'PRICE_LESS_THAN_EQUAL_ZERO|' ELSE '' END",
    "CASE WHEN created_date_dt IS NULL THEN 'INVALID_CREATED_DATE|' ELSE '' END",
    f"CASE WHEN created_date_dt > {AS_OF} THEN 'FUTURE_CREATED_DATE|' ELSE '' END",
    f"CASE WHEN {_blank('load_type')} THEN 'NULL_OR_BLANK_LOAD_TYPE|' ELSE '' END",
    f"CASE WHEN NOT {_blank('load_type')} AND NOT {_upper_in('load_type', ('FULL', 'DELTA'))} THEN 'INVALID_LOAD_TYPE|' ELSE '' END",
    f"CASE WHEN {_blank('source_file_name')} THEN 'NULL_SOURCE_FILE_NAME|' ELSE '' END",
    f"CASE WHEN {_blank('batch_id')} THEN 'NULL_BATCH_ID|' ELSE '' END",
    "CASE WHEN load_timestamp IS NULL THEN 'NULL_LOAD_TIMESTAMP|' ELSE '' END",
])

_STORE_REASON = " || ".join([
    f"CASE WHEN {_blank('store_id')} THEN 'NULL_OR_BLANK_STORE_ID|' ELSE '' END",
    "CASE WHEN rn > 1 THEN 'DUPLICATE_STORE_ID|' ELSE '' END",
    f"CASE WHEN {_blank('store_name')} THEN 'NULL_OR_BLANK_STORE_NAME|' ELSE '' END",
    f"CASE WHEN coalesce({_upper_in('region', ('NORTH', 'SOUTH', 'EAST', 'WEST'))}, false) THEN '' ELSE 'INVALID_REGION|' END",
    f"CASE WHEN created_date_dt IS NULL OR created_date_dt > {AS_OF} THEN 'FUTURE_CREATED_DATE|' ELSE '' END",
])

_MASTERS = ",".join([
    _master_history(
        "customers", "customer_id",
        ["customer_name", "email", "city", "state", "created_date", "load_type", "loyalty_tier", "customer_segment", "batch_id"],
        _CUSTOMER_REASON, "",
        ", ".join([_argmax("customer_name"), _argmax("email"), _argmax("city"), _argmax("state"), _argmax("created_date_dt", "created_date")]),
    ),
    _master_history(
        "products", "product_id",
        ["product_name", "category", "brand", "price", "created_date", "load_type", "supplier_id", "product_status", "batch_id"],
        _PRODUCT_REASON, "",
        ", ".join([_argmax("product_name"), _argmax("category"), _argmax("brand"), _argmax("price_num", "price"), _argmax("created_date_dt", "created_date")]),
    ),
    _master_history(
        "stores", "store_id",
        ["store_name", "city", "state", "region", "created_date", "load_type", "store_type", "manager_name", "batch_id"],
        _STORE_REASON,
        f"AND NOT {_blank('city')} AND NOT {_blank('state')} AND {_LOAD_TYPE_OK} AND {_LINEAGE_OK}",
        ", ".join([_argmax("store_name"), _argmax("city"), _argmax("state"), _argmax("region"), _argmax("created_date_dt", "created_date")]),
    ),
])


def _sk(col: str) -> str:
    high, low = (f"CAST(('0x' || substr(md5({col}), {start}, 8)) AS BIGINT)" for start in (1, 9))
    return f"(({high} << 31) | ({low} & 2147483647))"


_FACT = f"""WITH {_MASTERS}, {_SALES_HISTORY.strip()},
fact AS (
  SELECT {_sk('h.order_id')} AS sales_sk, h.order_id,
    {_sk('h.customer_id')} AS customer_sk, {_sk('h.product_id')} AS product_sk, {_sk('h.store_id')} AS store_sk,
    h.customer_id, h.product_id, h.store_id, h.quantity, h.unit_price, h.discount_amount, h.tax_amount,
    h.sale_amount, h.sale_date, h.payment_method, h.coupon_code, h.sale_channel
  FROM sales_history h
  WHERE NOT {_blank('h.order_id')} AND NOT {_blank('h.customer_id')} AND NOT {_blank('h.product_id')}
    AND NOT {_blank('h.store_id')} AND coalesce(h.quantity > 0, false) AND coalesce(h.sale_amount > 0, false)
    AND h.sale_date IS NOT NULL
    AND h.customer_id IN (SELECT customer_id FROM customers_history)
    AND h.product_id IN (SELECT product_id FROM products_history)
    AND h.store_id IN (SELECT store_id FROM stores_history)
)"""

def _per(sum_expr: str, n_expr: str) -> str:
    """round(sum / n, 2) half away from zero, exactly, for non-negative sums."""
    s = f"CAST({sum_expr} AS DECIMAL(38,9))"
    units = f"(CAST(floor({s}) AS HUGEINT) * 1000000000 + CAST(({s} - floor({s})) * 1000000000 AS HUGEINT))"
    cents = f"((200 * {units} + 1000000000 * {n_expr}) // (2000000000 * {n_expr}))"
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2))"


_KPIS = """count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
  count(DISTINCT product_id) AS total_products, count(DISTINCT store_id) AS total_stores,
  CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
  CAST(round(sum(sale_amount), 2) AS DECIMAL(38,2)) AS total_sales_amount,
  CAST(round(sum(discount_amount), 2) AS DECIMAL(38,2)) AS total_discount_amount,
  CAST(round(sum(tax_amount), 2) AS DECIMAL(38,2)) AS total_tax_amount,
  """ + _per("sum(sale_amount)", "count(*)") + """ AS avg_order_value,
  """ + _per("sum(sale_amount)", "count(DISTINCT order_id)") + """ AS sales_per_order"""

SALES_RULE_TAGS_SQL = f"""WITH {_SALES_TAGGED.strip()}
SELECT order_id, source_file_name, batch_id, pipeline_run_id, CAST(load_timestamp AS TIMESTAMP) AS load_timestamp,
  quantity_int, sale_amount_num, sale_date_dt, duplicate_rank, dq_reason
FROM sales_tagged"""

SALES_FK_FLAGS_SQL = f"""WITH {_SALES_TAGGED.strip()}
SELECT order_id, batch_id, customer_id, product_id, store_id, bad_customer, bad_product, bad_store
FROM sales_flags"""

SALES_FAILURES_PER_RUN_SQL = f"""WITH {_SALES_TAGGED.strip()},
codes AS (SELECT pipeline_run_id, unnest(string_split(dq_reason, '|')) AS reason FROM sales_tagged)
SELECT pipeline_run_id, reason, count(*) AS failed_records FROM codes WHERE reason <> ''
GROUP BY pipeline_run_id, reason"""

SALES_HISTORY_SQL = f"""WITH {_SALES_HISTORY.strip()}
SELECT order_id, customer_id, product_id, store_id, quantity, unit_price, discount_amount, tax_amount, sale_amount,
  sale_date, payment_method, load_type, coupon_code, sale_channel, source_file_name, batch_id,
  CAST(load_timestamp AS TIMESTAMP) AS load_timestamp, CAST(history_created_at AS TIMESTAMP) AS history_created_at,
  CAST(history_updated_at AS TIMESTAMP) AS history_updated_at
FROM sales_history"""

CUSTOMER_DIMENSION_SQL = f"""WITH {_MASTERS}
SELECT {_sk('customer_id')} AS customer_sk, customer_id, customer_name, email, city, state, created_date
FROM customers_history"""

STORE_DIMENSION_SQL = f"""WITH {_MASTERS}
SELECT {_sk('store_id')} AS store_sk, store_id, store_name, city, state, region, created_date
FROM stores_history"""

SALES_FACT_SQL = f"""{_FACT}
SELECT * FROM fact"""

DAILY_SALES_KPIS_SQL = f"""{_FACT}
SELECT sale_date, {_KPIS} FROM fact GROUP BY sale_date"""

PAYMENT_METHOD_KPIS_SQL = f"""{_FACT}
SELECT payment_method, {_KPIS} FROM fact GROUP BY payment_method"""

STATE_KPIS_SQL = f"""{_FACT}
SELECT c.state AS customer_state, {_KPIS.replace('customer_id)', 'f.customer_id)')}
FROM fact f LEFT JOIN customers_history c ON f.customer_id = c.customer_id GROUP BY c.state"""

DAILY_ROLLUP_SQL = f"""{_FACT}
SELECT sale_date, count(*) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(sale_amount) AS DECIMAL(38,9)) AS total_sales_amount,
  CAST(sum(discount_amount) AS DECIMAL(38,9)) AS total_discount_amount,
  CAST(sum(tax_amount) AS DECIMAL(38,9)) AS total_tax_amount
FROM fact GROUP BY sale_date"""

CHANNEL_TOTALS_SQL = f"""{_FACT}
SELECT sale_date, sale_channel, payment_method, count(DISTINCT order_id) AS total_orders,
  CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, CAST(round(sum(sale_amount), 2) AS DECIMAL(38,2)) AS total_sales_amount
FROM fact GROUP BY sale_date, sale_channel, payment_method"""

REPEATED_ORDER_IDS_SQL = """SELECT order_id, count(*) AS occurrences, count(DISTINCT batch_id) AS batches
FROM sales_raw WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

LATE_SALES_SQL = f"""SELECT store_id, CAST(CAST(load_timestamp AS DATE) - {_date('sale_date')} AS INTEGER) AS lag_days,
  count(*) AS late_rows
FROM sales_raw WHERE {_date('sale_date')} IS NOT NULL AND CAST(load_timestamp AS DATE) - {_date('sale_date')} >= 2
GROUP BY 1, 2"""

MASTER_KEYS_SQL = f"""SELECT 'customers' AS entity, customer_id AS key_value, CAST(min(load_timestamp) AS TIMESTAMP) AS first_loaded_at
FROM customers_raw WHERE NOT {_blank('customer_id')} GROUP BY customer_id
UNION ALL
SELECT 'products', product_id, CAST(min(load_timestamp) AS TIMESTAMP) FROM products_raw WHERE NOT {_blank('product_id')} GROUP BY product_id
UNION ALL
SELECT 'stores', store_id, CAST(min(load_timestamp) AS TIMESTAMP) FROM stores_raw WHERE NOT {_blank('store_id')} GROUP BY store_id"""

FILE_NAME_PARTS_SQL = """SELECT file_uri,
  regexp_matches(file_name, '^(customers|products|stores|sales)_(full|delta)_(\\d{8})\\.csv$', 'i') AS pattern_ok,
  CASE WHEN regexp_matches(file_name, '^(customers|products|stores|sales)_(full|delta)_(\\d{8})\\.csv$', 'i')
    THEN lower(regexp_extract(file_name, '^([A-Za-z]+)_', 1)) END AS entity,
  CASE WHEN regexp_matches(file_name, '^(customers|products|stores|sales)_(full|delta)_(\\d{8})\\.csv$', 'i')
    THEN upper(regexp_extract(file_name, '^[A-Za-z]+_([A-Za-z]+)_', 1)) END AS load_type,
  CASE WHEN regexp_matches(file_name, '^(customers|products|stores|sales)_(full|delta)_(\\d{8})\\.csv$', 'i')
    THEN CAST(try_strptime(regexp_extract(file_name, '_(\\d{8})\\.', 1), '%Y%m%d') AS DATE) END AS load_date,
  CASE WHEN NOT regexp_matches(file_name, '^(customers|products|stores|sales)_(full|delta)_(\\d{8})\\.csv$', 'i')
    THEN 'INVALID_FILE_NAME_PATTERN'
    WHEN try_strptime(regexp_extract(file_name, '_(\\d{8})\\.', 1), '%Y%m%d') IS NULL THEN 'INVALID_LOAD_DATE' END AS error
FROM landing_files"""

LEDGER_STATE_SQL = """SELECT file_uri,
  arg_max_null(source_name, (processed_timestamp, batch_id IS NOT NULL, batch_id)) AS source_name,
  count(*) AS attempts, count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
  arg_max_null(status, (processed_timestamp, batch_id IS NOT NULL, batch_id)) AS last_status,
  arg_max_null(batch_id, (processed_timestamp, batch_id IS NOT NULL, batch_id)) AS last_batch_id,
  CAST(min(processed_timestamp) FILTER (WHERE status = 'SUCCESS') AS TIMESTAMP) AS first_success_at,
  CAST(sum(row_count) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS rows_loaded
FROM processed_files GROUP BY file_uri"""

LATEST_FILE_BATCHES_SQL = """WITH batches AS (
  SELECT source_file_name, batch_id, max(load_timestamp) AS t FROM sales_raw GROUP BY 1, 2
), keep AS (
  SELECT source_file_name, arg_max_null(batch_id, (t, batch_id)) AS batch_id FROM batches GROUP BY 1
)
SELECT r.* REPLACE (CAST(r.load_timestamp AS TIMESTAMP) AS load_timestamp)
FROM sales_raw r JOIN keep k ON r.source_file_name = k.source_file_name AND r.batch_id = k.batch_id"""


def _pct(part: str, whole: str) -> str:
    """round(100 * part / whole, 4) half away from zero, exactly; 0 when whole is 0."""
    units = f"((2 * CAST({part} AS HUGEINT) * 1000000 + {whole}) // (2 * {whole}))"
    return (
        f"CASE WHEN {whole} > 0 THEN CAST(CAST({units} AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,9)) "
        f"ELSE CAST(0 AS DECIMAL(38,9)) END"
    )


_ALL_TAGGED = f"""WITH {_MASTERS}, {_SALES_TAGGED.strip()}"""

CUSTOMER_RULE_TAGS_SQL = f"""{_ALL_TAGGED}
SELECT customer_id, source_file_name, batch_id, pipeline_run_id, CAST(load_timestamp AS TIMESTAMP) AS load_timestamp,
  created_date_dt, rn, dq_reason FROM customers_tagged"""

PRODUCT_RULE_TAGS_SQL = f"""{_ALL_TAGGED}
SELECT product_id, source_file_name, batch_id, pipeline_run_id, CAST(load_timestamp AS TIMESTAMP) AS load_timestamp,
  price_num, created_date_dt, rn, dq_reason FROM products_tagged"""

STORE_RULE_TAGS_SQL = f"""{_ALL_TAGGED}
SELECT store_id, source_file_name, batch_id, pipeline_run_id, CAST(load_timestamp AS TIMESTAMP) AS load_timestamp,
  created_date_dt, rn AS duplicate_rank, dq_reason FROM stores_tagged"""

SALES_QUARANTINE_SQL = f"""WITH {_SALES_TAGGED.strip()}
SELECT order_id AS sale_id, customer_id, product_id, store_id, quantity_int AS quantity, sale_amount_num AS sale_amount,
  sale_date_dt AS sale_date, regexp_replace(dq_reason, '\\|$', '') AS quarantine_reason, 'sales_raw' AS source_table,
  sale_date_dt AS load_date, source_file_name, batch_id, pipeline_run_id, CAST(load_timestamp AS TIMESTAMP) AS load_timestamp
FROM sales_tagged WHERE dq_reason <> ''"""

CUSTOMER_QUARANTINE_SQL = f"""{_ALL_TAGGED}
SELECT customer_id, customer_name, email, CAST(NULL AS VARCHAR) AS phone, city,
  regexp_replace(dq_reason, '\\|$', '') AS quarantine_reason, 'customers_raw' AS source_table,
  created_date_dt AS load_date, pipeline_run_id
FROM customers_tagged WHERE dq_reason <> ''"""


def _source_rules(source: str, tagged: str) -> str:
    """Per run and active threshold of ``source``: counts, percentage, status."""
    return f"""
{source}_totals AS (
  SELECT pipeline_run_id, count(*) AS total_records, max(source_file_name) AS source_file_name,
    count(*) FILTER (WHERE dq_reason <> '') AS invalid_records
  FROM {tagged} GROUP BY pipeline_run_id
),
{source}_codes AS (
  SELECT pipeline_run_id, reason, count(*) AS n
  FROM (SELECT pipeline_run_id, unnest(string_split(dq_reason, '|')) AS reason FROM {tagged})
  WHERE reason <> '' GROUP BY pipeline_run_id, reason
),
{source}_limits AS (
  SELECT rule_name, arg_max_null(severity, updated_at) AS severity,
    arg_max_null(warning_percentage, updated_at) AS warning_percentage,
    arg_max_null(failure_percentage, updated_at) AS failure_percentage,
    arg_max_null(max_failed_records, updated_at) AS max_failed_records
  FROM dq_rule_thresholds WHERE active_flag AND source_name = '{source}' GROUP BY rule_name
),
{source}_rules AS (
  SELECT t.pipeline_run_id, l.rule_name, t.source_file_name, l.severity, t.total_records,
    coalesce(c.n, 0) AS failed_records, {_pct('coalesce(c.n, 0)', 't.total_records')} AS failed_percentage,
    l.warning_percentage, l.failure_percentage, l.max_failed_records
  FROM {source}_totals t CROSS JOIN {source}_limits l
  LEFT JOIN {source}_codes c ON c.pipeline_run_id IS NOT DISTINCT FROM t.pipeline_run_id AND c.reason = l.rule_name
),
{source}_status AS (
  SELECT *, CASE
      WHEN total_records = 0 OR (max_failed_records IS NOT NULL AND failed_records > max_failed_records)
        OR failed_percentage > failure_percentage THEN 'FAIL'
      WHEN failed_percentage > warning_percentage THEN 'PASS_WITH_QUARANTINE'
      ELSE 'PASS' END AS dq_status
  FROM {source}_rules
),
{source}_summary AS (
  SELECT t.pipeline_run_id, '{source}' AS source_name, t.total_records, t.total_records - t.invalid_records AS valid_records,
    t.invalid_records, {_pct('t.invalid_records', 't.total_records')} AS invalid_percentage,
    count(s.rule_name) FILTER (WHERE s.dq_status = 'PASS') AS passed_rule_count,
    count(s.rule_name) FILTER (WHERE s.dq_status = 'PASS_WITH_QUARANTINE') AS warning_rule_count,
    count(s.rule_name) FILTER (WHERE s.dq_status = 'FAIL') AS failed_rule_count
  FROM {source}_totals t LEFT JOIN {source}_status s ON s.pipeline_run_id IS NOT DISTINCT FROM t.pipeline_run_id
  GROUP BY t.pipeline_run_id, t.total_records, t.invalid_records
)"""


_SUMMARIES = ",".join(_source_rules(s, f"{s}_tagged") for s in ("customers", "products", "stores", "sales"))

_ALL_SUMMARIES = f"""{_ALL_TAGGED}, {_SUMMARIES.strip()},
summaries AS (
  SELECT *, CASE WHEN total_records = 0 OR failed_rule_count > 0 THEN 'FAIL'
    WHEN warning_rule_count > 0 THEN 'PASS_WITH_QUARANTINE' ELSE 'PASS' END AS batch_status
  FROM (SELECT * FROM customers_summary UNION ALL SELECT * FROM products_summary
        UNION ALL SELECT * FROM stores_summary UNION ALL SELECT * FROM sales_summary)
)"""

SALES_RULE_RESULTS_SQL = f"""{_ALL_TAGGED}, {_source_rules('sales', 'sales_tagged').strip()}
SELECT pipeline_run_id, rule_name, source_file_name, severity, total_records, failed_records, failed_percentage, dq_status
FROM sales_status
UNION ALL
SELECT pipeline_run_id, rule_name, 'NO_FILE_FOR_RUN', severity, 0, 0, 0, 'FAIL'
FROM (
  SELECT pipeline_run_id FROM customers_raw UNION SELECT pipeline_run_id FROM products_raw
  UNION SELECT pipeline_run_id FROM stores_raw EXCEPT SELECT pipeline_run_id FROM sales_raw
) CROSS JOIN (SELECT DISTINCT rule_name, severity FROM dq_rule_thresholds WHERE source_name = 'sales' AND active_flag)"""

BATCH_SUMMARY_SQL = f"""{_ALL_SUMMARIES}
SELECT * FROM summaries"""

RUN_GATE_SQL = f"""{_ALL_SUMMARIES},
runs AS (
  SELECT DISTINCT pipeline_run_id FROM (
    SELECT pipeline_run_id FROM customers_raw UNION ALL SELECT pipeline_run_id FROM products_raw
    UNION ALL SELECT pipeline_run_id FROM stores_raw UNION ALL SELECT pipeline_run_id FROM sales_raw)
)
SELECT r.pipeline_run_id, count(DISTINCT s.source_name) AS sources_present,
  count(s.source_name) FILTER (WHERE s.batch_status = 'FAIL') AS failed_sources,
  count(DISTINCT s.source_name) = 4 AND count(s.source_name) FILTER (WHERE s.batch_status = 'FAIL') = 0 AS passed
FROM runs r LEFT JOIN summaries s ON s.pipeline_run_id IS NOT DISTINCT FROM r.pipeline_run_id
GROUP BY r.pipeline_run_id"""

PRODUCT_DIMENSION_SQL = f"""WITH {_MASTERS}
SELECT {_sk('product_id')} AS product_sk, product_id, product_name, category, brand, price, created_date
FROM products_history"""

_DETAIL = f"""{_FACT},
detail AS (
  SELECT f.sales_sk, f.order_id, f.sale_date, f.customer_sk, c.customer_id, c.customer_name, c.email AS customer_email,
    c.city AS customer_city, c.state AS customer_state, f.product_sk, p.product_id, p.product_name,
    p.category AS product_category, p.brand AS product_brand, p.price AS product_price, f.store_sk, s.store_id,
    s.store_name, s.city AS store_city, s.state AS store_state, s.region AS store_region, f.quantity, f.unit_price,
    f.discount_amount, f.tax_amount, f.sale_amount, f.payment_method, f.coupon_code, f.sale_channel
  FROM fact f
  LEFT JOIN customers_history c ON f.customer_id = c.customer_id
  LEFT JOIN products_history p ON f.product_id = p.product_id
  LEFT JOIN stores_history s ON f.store_id = s.store_id
)"""

SALES_DETAIL_SQL = f"""{_DETAIL}
SELECT * FROM detail"""

STORE_KPIS_SQL = f"""{_DETAIL}
SELECT store_id, store_name, store_city, store_state, store_region,
  {_KPIS.replace("count(DISTINCT store_id) AS total_stores,", "")}
FROM detail GROUP BY store_id, store_name, store_city, store_state, store_region"""

CATEGORY_KPIS_SQL = f"""{_DETAIL}
SELECT product_category, {_KPIS} FROM detail GROUP BY product_category"""

DAILY_PRODUCT_ROLLUP_SQL = f"""{_FACT}
SELECT sale_date, product_sk, count(*) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(sale_amount) AS DECIMAL(38,9)) AS total_sales_amount,
  CAST(sum(discount_amount) AS DECIMAL(38,9)) AS total_discount_amount,
  CAST(sum(tax_amount) AS DECIMAL(38,9)) AS total_tax_amount
FROM fact GROUP BY sale_date, product_sk"""

DAILY_CUSTOMER_ROLLUP_SQL = f"""{_FACT}
SELECT sale_date, customer_id, count(*) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(sale_amount) AS DECIMAL(38,9)) AS total_sales_amount
FROM fact GROUP BY sale_date, customer_id"""

DAILY_STORE_ENRICHED_SQL = f"""{_FACT}
SELECT f.sale_date, s.store_id, s.store_name, s.city, s.state, s.region, count(*) AS total_orders,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity, CAST(sum(f.sale_amount) AS DECIMAL(38,9)) AS total_sales_amount
FROM fact f LEFT JOIN stores_history s ON f.store_id = s.store_id
GROUP BY f.sale_date, f.store_sk, s.store_id, s.store_name, s.city, s.state, s.region"""

PENDING_FILES_SQL = """SELECT l.file_uri, l.file_name, count(p.file_uri) AS attempts,
  arg_max_null(p.status, p.processed_timestamp) AS last_status
FROM landing_files l LEFT JOIN processed_files p ON p.file_uri = l.file_uri
WHERE l.file_name <> '' AND lower(l.file_name) LIKE '%.csv'
GROUP BY l.file_uri, l.file_name
HAVING count(p.file_uri) FILTER (WHERE p.status = 'SUCCESS') = 0"""

DRIFT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(min(load_timestamp) FILTER (WHERE {c} IS NOT NULL) AS TIMESTAMP) AS first_seen_at, "
    f"count({c}) AS filled_rows, count(*) AS total_rows FROM {t}"
    for t, cols in (
        ("customers_raw", ("loyalty_tier", "customer_segment")),
        ("products_raw", ("supplier_id", "product_status")),
        ("stores_raw", ("store_type", "manager_name")),
        ("sales_raw", ("coupon_code", "sale_channel", "delivery_type")),
    )
    for c in cols
)


def _mask_name(x: str) -> str:
    return f"CASE WHEN {_blank(x)} THEN NULL ELSE substr({x}, 1, 1) || '***' END"


def _mask_email(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN strpos({x}, '@') = 0 THEN 'INVALID_EMAIL' "
        f"ELSE regexp_replace({x}, '^(.).*(@[^@]*)$', '\\1***\\2', 's') END"
    )


CUSTOMER_MASKED_SQL = f"""WITH {_MASTERS}
SELECT {_sk('customer_id')} AS customer_sk, customer_id, {_mask_name('customer_name')} AS customer_name_masked,
  {_mask_email('email')} AS email_masked, city, state, created_date
FROM customers_history"""

SECURE_DETAIL_SQL = f"""{_DETAIL}
SELECT order_id, sale_date, customer_id, {_mask_name('customer_name')} AS customer_name,
  {_mask_email('customer_email')} AS customer_email, customer_city, customer_state, product_id, product_name,
  product_category, product_brand, store_id, store_name, store_city, store_state, store_region, quantity, unit_price,
  discount_amount, tax_amount, sale_amount, payment_method
FROM detail"""

SECURE_DAILY_TOTALS_SQL = f"""{_FACT}
SELECT sale_date, payment_method, count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(round(sum(sale_amount), 2) AS DECIMAL(38,2)) AS total_sales_amount,
  {_per('sum(sale_amount)', 'count(*)')} AS average_order_value
FROM fact GROUP BY sale_date, payment_method"""

DAILY_STORE_ROLLUP_SQL = f"""{_FACT}
SELECT sale_date, store_sk, count(*) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(sale_amount) AS DECIMAL(38,9)) AS total_sales_amount,
  CAST(sum(discount_amount) AS DECIMAL(38,9)) AS total_discount_amount,
  CAST(sum(tax_amount) AS DECIMAL(38,9)) AS total_tax_amount
FROM fact GROUP BY sale_date, store_sk"""

DAILY_PRODUCT_ENRICHED_SQL = f"""{_FACT}
SELECT f.sale_date, p.product_id, p.product_name, p.category, p.brand, count(*) AS total_orders,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity, CAST(sum(f.sale_amount) AS DECIMAL(38,9)) AS total_sales_amount
FROM fact f LEFT JOIN products_history p ON f.product_id = p.product_id
GROUP BY f.sale_date, f.product_sk, p.product_id, p.product_name, p.category, p.brand"""

STAR_ROW_COUNTS_SQL = f"""{_FACT}
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM customers_history
UNION ALL SELECT 'dim_product', count(*) FROM products_history
UNION ALL SELECT 'dim_store', count(*) FROM stores_history
UNION ALL SELECT 'fact_sales', count(*) FROM fact"""

STAR_CHECKS_SQL = f"""{_FACT},
counts AS (
  SELECT (SELECT count(*) FROM customers_history) AS c, (SELECT count(*) FROM products_history) AS p,
    (SELECT count(*) FROM stores_history) AS s, (SELECT count(*) FROM fact) AS f,
    (SELECT count(*) FROM fact WHERE customer_sk IS NULL OR product_sk IS NULL OR store_sk IS NULL) AS null_sk,
    (SELECT count(*) FROM fact WHERE quantity <= 0 OR sale_amount <= 0 OR sale_date IS NULL) AS bad,
    (SELECT count(*) FROM (SELECT order_id FROM fact GROUP BY order_id HAVING count(*) > 1)) AS dup
),
checks AS (
  SELECT 'DIM_CUSTOMER_NOT_EMPTY' AS check_name, CAST(CASE WHEN c = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM counts
  UNION ALL SELECT 'DIM_PRODUCT_NOT_EMPTY', CASE WHEN p = 0 THEN 1 ELSE 0 END FROM counts
  UNION ALL SELECT 'DIM_STORE_NOT_EMPTY', CASE WHEN s = 0 THEN 1 ELSE 0 END FROM counts
  UNION ALL SELECT 'FACT_NOT_EMPTY', CASE WHEN f = 0 THEN 1 ELSE 0 END FROM counts
  UNION ALL SELECT 'NULL_DIMENSION_SK', null_sk FROM counts
  UNION ALL SELECT 'BAD_MEASURES', bad FROM counts
  UNION ALL SELECT 'DUPLICATE_ORDER_ID', dup FROM counts
)
SELECT check_name, violations, violations = 0 AS passed FROM checks"""

SALES_RANKS_SQL = f"""WITH {_SALES_TAGGED.strip()}
SELECT order_id, pipeline_run_id, source_file_name, CAST(load_timestamp AS TIMESTAMP) AS load_timestamp, duplicate_rank
FROM sales"""

_CUSTOMER_CHECK_TYPES = (
    ("NULL_OR_BLANK_CUSTOMER_ID", "NULL_CHECK"), ("DUPLICATE_CUSTOMER_ID", "DUPLICATE_CHECK"),
    ("NULL_OR_BLANK_CUSTOMER_NAME", "MANDATORY_CHECK"), ("NULL_OR_BLANK_EMAIL", "MANDATORY_CHECK"),
    ("INVALID_EMAIL_FORMAT", "FORMAT_CHECK"), ("NULL_OR_BLANK_CITY", "MANDATORY_CHECK"),
    ("NULL_OR_BLANK_STATE", "MANDATORY_CHECK"), ("INVALID_CREATED_DATE", "DATE_CHECK"),
    ("FUTURE_CREATED_DATE", "DATE_CHECK"), ("NULL_OR_BLANK_LOAD_TYPE", "NULL_CHECK"),
    ("INVALID_LOAD_TYPE", "DOMAIN_CHECK"), ("NULL_SOURCE_FILE_NAME", "METADATA_CHECK"),
    ("NULL_BATCH_ID", "METADATA_CHECK"), ("NULL_LOAD_TIMESTAMP", "METADATA_CHECK"),
)

CUSTOMER_CHECKS_SQL = f"""{_ALL_TAGGED},
checks(check_name, check_type) AS (VALUES {", ".join(f"('{c}', '{t}')" for c, t in _CUSTOMER_CHECK_TYPES)}),
totals AS (SELECT pipeline_run_id, count(*) AS total_record_count FROM customers_tagged GROUP BY pipeline_run_id),
codes AS (
  SELECT pipeline_run_id, reason, count(*) AS n
  FROM (SELECT pipeline_run_id, unnest(string_split(dq_reason, '|')) AS reason FROM customers_tagged)
  WHERE reason <> '' GROUP BY pipeline_run_id, reason
)
SELECT t.pipeline_run_id, k.check_name, k.check_type,
  CASE WHEN coalesce(c.n, 0) > 0 THEN 'FAILED' ELSE 'PASSED' END AS status,
  coalesce(c.n, 0) AS failed_record_count, t.total_record_count
FROM totals t CROSS JOIN checks k
LEFT JOIN codes c ON c.pipeline_run_id IS NOT DISTINCT FROM t.pipeline_run_id AND c.reason = k.check_name"""

QUALITY_TREND_SQL = f"""{_ALL_TAGGED},
tagged AS (
  SELECT 'customers' AS source_name, load_timestamp, dq_reason FROM customers_tagged
  UNION ALL SELECT 'products', load_timestamp, dq_reason FROM products_tagged
  UNION ALL SELECT 'stores', load_timestamp, dq_reason FROM stores_tagged
  UNION ALL SELECT 'sales', load_timestamp, dq_reason FROM sales_tagged
),
days AS (
  SELECT source_name, CAST(load_timestamp AS DATE) AS load_day, count(*) AS total_records,
    count(*) FILTER (WHERE dq_reason <> '') AS invalid_records
  FROM tagged GROUP BY 1, 2
)
SELECT source_name, load_day, total_records, invalid_records, {_pct('invalid_records', 'total_records')} AS invalid_percentage
FROM days"""

LEGACY_SALES_TAGS_SQL = f"""WITH {_SALES_TAGGED.strip()},
legacy AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY load_timestamp DESC NULLS LAST, source_file_name DESC NULLS LAST,
        customer_id DESC NULLS LAST, product_id DESC NULLS LAST, store_id DESC NULLS LAST,
        quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amount DESC NULLS LAST,
        tax_amount DESC NULLS LAST, sale_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
        payment_method DESC NULLS LAST, load_type DESC NULLS LAST, coupon_code DESC NULLS LAST,
        sale_channel DESC NULLS LAST, delivery_type DESC NULLS LAST, batch_id DESC NULLS LAST
    ) AS legacy_rank
  FROM sales_flags
)
SELECT order_id, source_file_name, batch_id, CAST(load_timestamp AS TIMESTAMP) AS load_timestamp,
  legacy_rank AS duplicate_rank,
  CASE WHEN legacy_rank > 1 THEN 'DUPLICATE_ORDER_ID|' ELSE '' END
  || CASE WHEN quantity_int IS NULL OR quantity_int <= 0 THEN 'INVALID_QUANTITY|' ELSE '' END
  || CASE WHEN sale_amount_num IS NULL OR sale_amount_num <= 0 THEN 'INVALID_SALE_AMOUNT|' ELSE '' END
  || CASE WHEN bad_customer THEN 'INVALID_CUSTOMER_FK|' ELSE '' END
  || CASE WHEN bad_product THEN 'INVALID_PRODUCT_FK|' ELSE '' END
  || CASE WHEN bad_store THEN 'INVALID_STORE_FK|' ELSE '' END AS dq_reason
FROM legacy"""


def _entity_list(kind: str, col: str) -> str:
    """CASE mapping an entity name to its mandatory or drift column list."""
    lists = {
        "mandatory": {
            "customers": ["customer_id", "customer_name", "email", "city", "state", "created_date", "load_type"],
            "products": ["product_id", "product_name", "category", "brand", "price", "created_date", "load_type"],
            "stores": ["store_id", "store_name", "city", "state", "region", "created_date", "load_type"],
            "sales": ["order_id", "customer_id", "product_id", "store_id", "quantity", "unit_price", "discount_amount",
                      "tax_amount", "sale_amount", "sale_date", "payment_method", "load_type"],
        },
        "drift": {
            "customers": ["loyalty_tier", "customer_segment"],
            "products": ["supplier_id", "product_status"],
            "stores": ["store_type", "manager_name"],
            "sales": ["coupon_code", "sale_channel", "delivery_type"],
        },
    }[kind]
    whens = " ".join(
        f"WHEN {col} = '{e}' THEN [{', '.join(repr(c) for c in cols)}]" for e, cols in lists.items()
    )
    return f"CASE {whens} ELSE CAST([] AS VARCHAR[]) END"


_NAME_RE = "'^(customers|products|stores|sales)_(full|delta)_(\\d{8})\\.csv$'"
_FIELD_RE = "'(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)'"

_FILES = f"""files AS (
  SELECT file_uri, file_name, content,
    coalesce(regexp_matches(file_name, {_NAME_RE}, 'i'), false) AS pattern_ok,
    lower(split_part(file_name, '_', 1)) AS prefix,
    list_transform(string_split(regexp_replace(split_part(content, chr(10), 1), '\\r$', ''), ','),
      lambda x: lower({_trim('x')})) AS header,
    list_filter(list_transform(string_split(content, chr(10))[2:], lambda l: regexp_replace(l, '\\r$', '')),
      lambda l: l <> '') AS data
  FROM landing_files
),
facts AS (
  SELECT *,
    CASE WHEN pattern_ok THEN lower(regexp_extract(file_name, {_NAME_RE}, 1, 'i')) END AS entity,
    CASE WHEN pattern_ok THEN upper(regexp_extract(file_name, {_NAME_RE}, 2, 'i')) END AS load_type,
    CASE WHEN pattern_ok THEN CAST(try_strptime(regexp_extract(file_name, {_NAME_RE}, 3, 'i'), '%Y%m%d') AS DATE) END AS load_date,
    content = '' AS empty,
    len(list_filter(data, lambda l: len(regexp_extract_all(l, {_FIELD_RE}, 1)) > len(header))) > 0 AS long_row,
    len(list_distinct(header)) < len(header) AS has_dup,
    len(list_filter(header, lambda x: NOT regexp_matches(x, '^[A-Za-z_][A-Za-z0-9_]*$'))) > 0 AS bad_name
  FROM files
)"""


def _missing(entity_col: str) -> str:
    return f"list_filter({_entity_list('mandatory', entity_col)}, lambda m: NOT list_contains(header, m))"


FILE_CHECKS_SQL = f"""WITH {_FILES}
SELECT file_uri, entity, load_type, load_date,
  CASE WHEN load_date IS NOT NULL AND NOT (empty OR long_row) THEN CAST(len(data) AS BIGINT) END AS row_count,
  CASE WHEN load_date IS NOT NULL AND NOT (empty OR long_row) THEN CAST(len(header) AS BIGINT) END AS column_count,
  CASE WHEN len(errors) = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
  errors AS error_codes,
  CASE WHEN load_date IS NOT NULL AND NOT (empty OR long_row) THEN list_concat(
      CASE WHEN len(list_filter(header, lambda x: list_contains({_entity_list('drift', 'entity')}, x))) > 0
        THEN ['ALLOWED_SCHEMA_DRIFT_COLUMNS'] ELSE CAST([] AS VARCHAR[]) END,
      CASE WHEN len(list_filter(header, lambda x: NOT list_contains({_entity_list('mandatory', 'entity')}, x)
                                 AND NOT list_contains({_entity_list('drift', 'entity')}, x))) > 0
        THEN ['UNEXPECTED_EXTRA_COLUMNS'] ELSE CAST([] AS VARCHAR[]) END)
    ELSE CAST([] AS VARCHAR[]) END AS warning_codes
FROM (
  SELECT *, CASE WHEN NOT pattern_ok THEN ['INVALID_FILE_NAME_PATTERN'] WHEN load_date IS NULL THEN ['INVALID_LOAD_DATE'] ELSE
      CASE WHEN empty OR long_row THEN ['FILE_READ_ERROR'] ELSE list_concat(
        CASE WHEN has_dup THEN ['DUPLICATE_COLUMNS'] ELSE CAST([] AS VARCHAR[]) END,
        CASE WHEN len({_missing('entity')}) > 0 THEN ['MISSING_MANDATORY_COLUMNS'] ELSE CAST([] AS VARCHAR[]) END,
        CASE WHEN len(data) = 0 THEN ['EMPTY_DATAFRAME', 'ROW_COUNT_LESS_THAN_1'] ELSE CAST([] AS VARCHAR[]) END)
      END END AS errors
  FROM facts
)"""

_LOADER = f"""WITH {_FILES},
done AS (SELECT DISTINCT file_uri FROM processed_files WHERE status = 'SUCCESS'),
outcome AS (
  SELECT f.file_uri, f.prefix AS source_name,
    CASE WHEN f.prefix NOT IN ('customers', 'products', 'stores', 'sales') OR d.file_uri IS NOT NULL THEN 'SKIPPED'
      WHEN f.empty THEN 'FAILED'
      WHEN f.has_dup OR f.bad_name OR len({_missing('f.prefix')}) > 0 THEN 'REJECTED'
      WHEN f.long_row THEN 'FAILED'
      ELSE 'SUCCESS' END AS status,
    len(f.data) AS data_rows
  FROM facts f LEFT JOIN done d ON d.file_uri = f.file_uri
  WHERE f.file_name <> '' AND lower(f.file_name) LIKE '%.csv'
)"""

LOADER_OUTCOME_SQL = f"""{_LOADER}
SELECT file_uri, source_name, status, CASE WHEN status = 'SUCCESS' THEN CAST(data_rows AS BIGINT) END AS rows_loaded
FROM outcome"""

LOADER_TOTALS_SQL = f"""{_LOADER},
statuses(status) AS (VALUES ('SUCCESS'), ('FAILED'), ('REJECTED'), ('SKIPPED'))
SELECT s.status, count(o.file_uri) AS files,
  CAST(coalesce(sum(CASE WHEN o.status = 'SUCCESS' THEN o.data_rows END), 0) AS BIGINT) AS rows_loaded
FROM statuses s LEFT JOIN outcome o ON o.status = s.status GROUP BY s.status"""

REGISTRY_VERDICT_SQL = f"""WITH {_FILES}
SELECT file_uri, prefix AS source_name, result,
  CASE WHEN result = 'OK' THEN list_filter(header, lambda x: NOT list_contains({_entity_list('mandatory', 'prefix')}, x)) END AS new_columns
FROM (
  SELECT *, CASE WHEN prefix NOT IN ('customers', 'products', 'stores', 'sales') THEN 'UNKNOWN_SOURCE'
      WHEN has_dup THEN 'DUPLICATE_COLUMNS' WHEN bad_name THEN 'INVALID_COLUMN_NAME'
      WHEN len({_missing('prefix')}) > 0 THEN 'MISSING_COLUMNS' ELSE 'OK' END AS result
  FROM facts WHERE content <> '' AND file_name <> '' AND lower(file_name) LIKE '%.csv'
)"""

HEADER_REPORT_SQL = f"""WITH {_FILES}
SELECT file_uri, entity, header,
  list_sort(list_distinct(list_filter(header, lambda x: len(list_filter(header, lambda y: y = x)) > 1))) AS duplicate_columns,
  list_sort({_missing('entity')}) AS missing_columns,
  list_sort(list_distinct(list_filter(header, lambda x: list_contains({_entity_list('drift', 'entity')}, x)))) AS drift_columns,
  list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains({_entity_list('mandatory', 'entity')}, x)
    AND NOT list_contains({_entity_list('drift', 'entity')}, x)))) AS extra_columns,
  len(list_distinct(header)) = len(header) AND len({_missing('entity')}) = 0 AS ok
FROM facts WHERE pattern_ok AND content <> ''"""


def _full_history(entity: str, key: str, values: list[tuple[str, str]], extra_filter: str = "") -> str:
    """Every history column of a master: the newest clean row's values."""
    picked = ", ".join(_argmax(src, out) for out, src in values)
    return f"""{_ALL_TAGGED}
SELECT {key}, {picked},
  CAST(max(load_timestamp) AS TIMESTAMP) AS load_timestamp,
  CAST(min(load_timestamp) AS TIMESTAMP) AS history_created_at,
  CAST(max(load_timestamp) AS TIMESTAMP) AS history_updated_at
FROM {entity}_tagged WHERE dq_reason = '' {extra_filter} GROUP BY {key}"""


CUSTOMER_HISTORY_SQL = _full_history("customers", "customer_id", [
    ("customer_name", "customer_name"), ("email", "email"), ("city", "city"), ("state", "state"),
    ("created_date", "created_date_dt"), ("load_type", "load_type"),
    ("source_file_name", "source_file_name"), ("batch_id", "batch_id"),
])

PRODUCT_HISTORY_SQL = _full_history("products", "product_id", [
    ("product_name", "product_name"), ("category", "category"), ("brand", "brand"), ("price", "price_num"),
    ("created_date", "created_date_dt"), ("load_type", "load_type"), ("pipeline_run_id", "pipeline_run_id"),
    ("source_file_name", "source_file_name"), ("batch_id", "batch_id"),
])

STORE_HISTORY_SQL = _full_history("stores", "store_id", [
    ("store_name", "store_name"), ("city", "city"), ("state", "state"), ("region", "region"),
    ("created_date", "created_date_dt"), ("load_type", "load_type"),
    ("source_file_name", "source_file_name"), ("batch_id", "batch_id"),
], f"AND NOT {_blank('city')} AND NOT {_blank('state')} AND {_LOAD_TYPE_OK} AND {_LINEAGE_OK}")

GATE_REPORT_SQL = f"""{_ALL_SUMMARIES}
SELECT pipeline_run_id, source_name, total_records, invalid_records, batch_status FROM summaries"""


def _code_count(code: str, tagged_reason: str = "dq_reason") -> str:
    return f"count(*) FILTER (WHERE '|' || {tagged_reason} LIKE '%|{code}|%')"


CUSTOMER_CHECK_COUNTS_SQL = f"""{_ALL_TAGGED}
SELECT pipeline_run_id, count(*) AS total_records,
  MAP([{", ".join(f"'{c}'" for c, _ in _CUSTOMER_CHECK_TYPES)}],
      [{", ".join(_code_count(c) for c, _ in _CUSTOMER_CHECK_TYPES)}]) AS failures
FROM customers_tagged GROUP BY pipeline_run_id"""

RUN_REPLAY_SQL = f"""WITH {_MASTERS}, {_SALES_HISTORY.strip()},
firsts AS (
  SELECT pipeline_run_id, min(load_timestamp) AS t FROM (
    SELECT pipeline_run_id, load_timestamp FROM customers_raw UNION ALL SELECT pipeline_run_id, load_timestamp FROM products_raw
    UNION ALL SELECT pipeline_run_id, load_timestamp FROM stores_raw UNION ALL SELECT pipeline_run_id, load_timestamp FROM sales_raw)
  GROUP BY pipeline_run_id
),
runs AS (SELECT pipeline_run_id, row_number() OVER (ORDER BY t ASC NULLS LAST, pipeline_run_id ASC NULLS FIRST) AS seq FROM firsts),
present AS (
  SELECT DISTINCT 'customers' AS entity, pipeline_run_id FROM customers_raw
  UNION ALL SELECT DISTINCT 'products', pipeline_run_id FROM products_raw
  UNION ALL SELECT DISTINCT 'stores', pipeline_run_id FROM stores_raw
  UNION ALL SELECT DISTINCT 'sales', pipeline_run_id FROM sales_raw
),
admitted AS (
  SELECT DISTINCT 'customers' AS entity, pipeline_run_id, customer_id AS k FROM customers_tagged WHERE dq_reason = ''
  UNION ALL SELECT DISTINCT 'products', pipeline_run_id, product_id FROM products_tagged WHERE dq_reason = ''
  UNION ALL SELECT DISTINCT 'stores', pipeline_run_id, store_id FROM stores_tagged
    WHERE dq_reason = '' AND NOT {_blank('city')} AND NOT {_blank('state')} AND {_LOAD_TYPE_OK} AND {_LINEAGE_OK}
  UNION ALL SELECT DISTINCT 'sales', pipeline_run_id, order_id FROM sales_admitted
),
keyed AS (
  SELECT a.entity, r.seq, a.k, min(r.seq) OVER (PARTITION BY a.entity, a.k) AS first_seq
  FROM admitted a JOIN runs r ON r.pipeline_run_id IS NOT DISTINCT FROM a.pipeline_run_id
),
per_run AS (
  SELECT entity, seq, count(*) FILTER (WHERE seq = first_seq) AS inserted, count(*) FILTER (WHERE seq > first_seq) AS updated
  FROM keyed GROUP BY entity, seq
)
SELECT p.pipeline_run_id, p.entity, coalesce(c.inserted, 0) AS inserted, coalesce(c.updated, 0) AS updated,
  CAST(sum(coalesce(c.inserted, 0)) OVER (PARTITION BY p.entity ORDER BY r.seq) AS BIGINT) AS keys_after
FROM present p JOIN runs r ON r.pipeline_run_id IS NOT DISTINCT FROM p.pipeline_run_id
LEFT JOIN per_run c ON c.entity = p.entity AND c.seq = r.seq"""

SILENT_DROPS_SQL = f"""{_FACT},
clean AS (
  SELECT order_id, batch_id, load_timestamp, source_file_name,
    coalesce(unit_price_num > 0, false) AND coalesce(discount_num >= 0, false) AND coalesce(tax_num >= 0, false)
      AND {_LOAD_TYPE_OK} AND {_LINEAGE_OK} AS admitted
  FROM sales_tagged WHERE dq_reason = ''
),
fact_ok AS (
  SELECT order_id FROM sales_history h
  WHERE NOT {_blank('h.order_id')} AND NOT {_blank('h.customer_id')} AND NOT {_blank('h.product_id')}
    AND NOT {_blank('h.store_id')} AND coalesce(h.quantity > 0, false) AND coalesce(h.sale_amount > 0, false)
    AND h.sale_date IS NOT NULL
),
staged AS (
  SELECT c.order_id, c.batch_id, c.load_timestamp,
    CASE WHEN NOT c.admitted THEN 'HISTORY_FILTER'
      WHEN NOT (h.batch_id IS NOT DISTINCT FROM c.batch_id AND h.load_timestamp IS NOT DISTINCT FROM c.load_timestamp
                AND h.source_file_name IS NOT DISTINCT FROM c.source_file_name) THEN 'SUPERSEDED'
      WHEN o.order_id IS NULL THEN 'FACT_FILTER'
      WHEN f.order_id IS NULL THEN 'DIMENSION_MISSING' END AS stage
  FROM clean c
  LEFT JOIN sales_history h ON h.order_id = c.order_id
  LEFT JOIN fact_ok o ON o.order_id = c.order_id
  LEFT JOIN fact f ON f.order_id = c.order_id
)
SELECT order_id, batch_id, CAST(load_timestamp AS TIMESTAMP) AS load_timestamp, stage FROM staged WHERE stage IS NOT NULL"""


def _unquote(f: str) -> str:
    inner = f"CASE WHEN len({f}) >= 2 AND {f} LIKE '\"%\"' THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END"
    return f"nullif({inner}, '')"


CSV_ROWS_SQL = f"""WITH {_FILES},
admissible AS (
  SELECT * FROM facts
  WHERE pattern_ok AND NOT empty AND NOT has_dup AND NOT bad_name AND len({_missing('entity')}) = 0 AND NOT long_row
),
lines AS (
  SELECT file_uri, entity, header, unnest(data) AS line, generate_subscripts(data, 1) AS line_no FROM admissible
)
SELECT file_uri, CAST(line_no AS BIGINT) AS line, entity,
  MAP(header, list_transform(header, lambda h, i: {_unquote(f"regexp_extract_all(line, {_FIELD_RE}, 1)[i]")})) AS fields
FROM lines"""


_VERSION_KEY = "(load_timestamp, source_file_name, batch_id, customer_id, quantity, sale_amount, sale_date)"

NEWEST_ORDER_VERSIONS_SQL = f"""WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp DESC NULLS LAST,
    source_file_name DESC NULLS LAST, batch_id DESC NULLS LAST, customer_id DESC NULLS LAST,
    quantity DESC NULLS LAST, sale_amount DESC NULLS LAST, sale_date DESC NULLS LAST) AS r
  FROM sales_raw WHERE order_id IS NOT NULL
)
SELECT order_id, customer_id, quantity, sale_amount, sale_date, source_file_name, batch_id,
  CAST(load_timestamp AS TIMESTAMP) AS load_timestamp
FROM ranked WHERE r = 1"""

STREAMED_DAILY_TOTALS_SQL = f"""WITH latest AS ({NEWEST_ORDER_VERSIONS_SQL}),
valid AS (
  SELECT {_date('sale_date')} AS d, {_int('quantity')} AS q, {_dec('sale_amount')} AS a FROM latest
)
SELECT d AS sale_date, count(*) AS orders, CAST(sum(q) AS BIGINT) AS quantity, CAST(sum(a) AS DECIMAL(38,9)) AS sales_amount
FROM valid WHERE d IS NOT NULL AND q IS NOT NULL AND a IS NOT NULL GROUP BY d"""

TOP_PRODUCTS_SQL = f"""{_FACT},
totals AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS est_quantity FROM fact GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY est_quantity DESC, product_id ASC) AS INTEGER) AS rank, product_id, est_quantity
FROM totals ORDER BY est_quantity DESC, product_id ASC LIMIT 20"""


_PRODUCT_CODES = (
    "NULL_OR_BLANK_PRODUCT_ID", "DUPLICATE_PRODUCT_ID", "NULL_OR_BLANK_PRODUCT_NAME", "NULL_OR_BLANK_CATEGORY",
    "NULL_OR_BLANK_BRAND", "INVALID_PRICE", "PRICE_LESS_THAN_EQUAL_ZERO", "INVALID_CREATED_DATE",
    "FUTURE_CREATED_DATE", "NULL_OR_BLANK_LOAD_TYPE", "INVALID_LOAD_TYPE", "NULL_SOURCE_FILE_NAME",
    "NULL_BATCH_ID", "NULL_LOAD_TIMESTAMP",
)


def _check_summary(table: str, tagged: str, codes: tuple[str, ...]) -> str:
    failed = " + ".join(f"CASE WHEN {_code_count(c)} > 0 THEN 1 ELSE 0 END" for c in codes)
    return f"""SELECT '{table}' AS table_name, pipeline_run_id, {len(codes)} AS total_checks,
    {len(codes)} - ({failed}) AS passed_checks, {failed} AS failed_checks,
    CASE WHEN ({failed}) > 0 THEN 'FAILED' ELSE 'PASSED' END AS overall_status,
    CAST(max(load_timestamp) AS TIMESTAMP) AS created_at
  FROM {tagged} GROUP BY pipeline_run_id"""


QUALITY_DASHBOARD_SQL = f"""{_ALL_TAGGED}
{_check_summary('customers_raw', 'customers_tagged', tuple(c for c, _ in _CUSTOMER_CHECK_TYPES))}
UNION ALL
{_check_summary('products_raw', 'products_tagged', _PRODUCT_CODES)}"""

CUSTOMER_COHORTS_SQL = f"""{_FACT},
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(sale_date)) AS DATE) AS cohort_month FROM fact GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, sale_date) AS INTEGER) AS months_since, any_value(cohort_customers) AS cohort_customers,
  count(DISTINCT customer_id) AS active_customers, count(*) AS total_orders, CAST(sum(sale_amount) AS DECIMAL(38,9)) AS total_sales_amount
FROM fact JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

_HISTORIES = {"customers": CUSTOMER_HISTORY_SQL, "products": PRODUCT_HISTORY_SQL, "stores": STORE_HISTORY_SQL, "sales": SALES_HISTORY_SQL}

BATCH_TRACE_SQL = f"""{_ALL_TAGGED},
promised AS (
  SELECT source_name, batch_id, CAST(sum(coalesce(row_count, 0)) AS BIGINT) AS ledger_rows FROM processed_files
  WHERE status = 'SUCCESS' AND batch_id IS NOT NULL AND source_name IN ('customers', 'products', 'stores', 'sales') GROUP BY ALL
),
checked AS ({" UNION ALL ".join(
    f"SELECT '{s}' AS source_name, batch_id, count(*) AS n, count(*) FILTER (dq_reason <> '') AS bad FROM {s}_tagged GROUP BY batch_id"
    for s in _HISTORIES)}),
kept AS ({" UNION ALL ".join(
    f"SELECT '{s}' AS source_name, batch_id, count(*) AS n FROM ({sql}) GROUP BY batch_id" for s, sql in _HISTORIES.items())})
SELECT source_name, batch_id, ledger_rows, coalesce(c.n, 0) AS raw_rows, coalesce(c.bad, 0) AS invalid_rows, coalesce(k.n, 0) AS history_rows,
  CASE WHEN ledger_rows IS NULL THEN 'NOT_IN_LEDGER' WHEN coalesce(c.n, 0) < ledger_rows THEN 'ROWS_MISSING'
    WHEN coalesce(c.n, 0) > ledger_rows THEN 'ROWS_EXTRA' ELSE 'MATCH' END AS status
FROM promised p FULL JOIN checked c USING (source_name, batch_id) LEFT JOIN kept k USING (source_name, batch_id)"""


ALSO_BOUGHT_SQL = f"""{_FACT},
bought AS (SELECT DISTINCT customer_id, product_id FROM fact WHERE customer_id <> 'CUST0000000000'),
shared AS (
  SELECT a.product_id, b.product_id AS also_product_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, also_product_id) AS rank FROM shared)
SELECT product_id, rank, also_product_id, shared_buyers,
  (SELECT count(*) FROM bought b WHERE b.product_id = ranked.product_id) AS buyers
FROM ranked WHERE rank <= 10"""


def _versions(entity: str, key: str, extra_filter: str = "") -> str:
    """Clean rows of a master, numbered from the newest of their load day, with the next day's start."""
    return f"""{entity}_days AS (
  SELECT *, CAST(load_timestamp AS DATE) AS day, row_number() OVER (PARTITION BY {key}, CAST(load_timestamp AS DATE)
    ORDER BY load_timestamp DESC, source_file_name DESC, batch_id DESC, coalesce(pipeline_run_id, '') DESC, row_key DESC) AS place
  FROM {entity}_tagged WHERE dq_reason = '' {extra_filter}
),
{entity}_versions AS (
  SELECT *, lag(day) OVER w IS NULL AS is_first, lead(day) OVER w AS next_day
  FROM {entity}_days WHERE place = 1 WINDOW w AS (PARTITION BY {key} ORDER BY day)
)"""


def _in_force(v: str) -> str:
    return f"(f.sale_date >= {v}.day OR {v}.is_first) AND (f.sale_date < {v}.next_day OR {v}.next_day IS NULL)"


SALES_AS_SOLD_SQL = f"""{_FACT}, {_versions('customers', 'customer_id')}, {_versions('products', 'product_id')},
{_versions('stores', 'store_id', f"AND NOT {_blank('city')} AND NOT {_blank('state')} AND {_LOAD_TYPE_OK} AND {_LINEAGE_OK}")}
SELECT f.order_id, f.sale_date, f.customer_id, c.city AS customer_city, c.state AS customer_state, f.product_id,
  p.category AS product_category, p.price_num AS product_price, f.store_id, s.store_name, s.region AS store_region, f.sale_amount
FROM fact f
JOIN customers_versions c ON c.customer_id = f.customer_id AND {_in_force('c')}
JOIN products_versions p ON p.product_id = f.product_id AND {_in_force('p')}
JOIN stores_versions s ON s.store_id = f.store_id AND {_in_force('s')}"""

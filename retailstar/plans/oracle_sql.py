"""Independent SQL statements of what the jobs in :mod:`retailstar.plans.jobs` return.

Each constant restates one job directly in SQL (DuckDB dialect) over the raw
tables registered as views under their own names. They share no code with
the library, so the tests can compare the two.
"""

# Orders, lines, sessions and answers once per id (repeated rows are copies).
_ORDERS = "(SELECT DISTINCT * FROM sales_order)"
_LINES = "(SELECT DISTINCT * FROM sales_order_item)"
_SESSIONS = "(SELECT DISTINCT * FROM web_session)"
_ANSWERS = "(SELECT DISTINCT * FROM nps_response)"

# Dense keys in natural-id order.
_CUSTOMER_KEYS = "(SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key " \
                 "FROM customer_account)"
_PROVINCE_KEYS = "(SELECT province_id, name, CAST(row_number() OVER (ORDER BY province_id) AS INTEGER) AS province_key " \
                 "FROM province)"
_PRODUCT_KEYS = "(SELECT product_id, name, CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS product_key " \
                "FROM product)"
_STORE_KEYS = "(SELECT store_id, CAST(row_number() OVER (ORDER BY store_id) AS INTEGER) AS store_key FROM retail_store)"

_DATE_KEY = "CAST(strftime(CAST({c} AS DATE), '%Y%m%d') AS INTEGER)"

FACT_ORDER = f"""
SELECT o.order_id, ck.customer_key, CAST(o.channel_id AS INTEGER) AS channel_key,
       {_DATE_KEY.format(c='o.order_date')} AS date_key, sk.store_key, pk.province_key,
       o.status, o.currency_code, o.subtotal, o.tax_amount, o.shipping_fee, o.total_amount,
       CAST(o.total_amount - o.shipping_fee AS DECIMAL(12,2)) AS amount_with_tax_without_shipping
FROM {_ORDERS} o
LEFT JOIN {_CUSTOMER_KEYS} ck ON ck.customer_id = o.customer_id
LEFT JOIN {_STORE_KEYS} sk ON sk.store_id = o.store_id
LEFT JOIN address a ON a.address_id = o.shipping_address_id
LEFT JOIN {_PROVINCE_KEYS} pk ON pk.province_id = a.province_id
"""

TOTAL_SALES = f"""
SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales
FROM {_ORDERS} WHERE status IN ('PAID', 'FULFILLED')
"""

AVERAGE_TICKET = f"""
WITH s AS (SELECT count(*) AS orders, sum(total_amount) AS sales
           FROM {_ORDERS} WHERE status IN ('PAID', 'FULFILLED'))
SELECT orders, CAST(sales AS DECIMAL(22,2)) AS sales,
       CASE WHEN orders = 0 THEN NULL
            ELSE CAST((2 * CAST(sales * 100 AS HUGEINT) + orders) // (2 * orders) AS DOUBLE) / 100 END AS avg_ticket
FROM s
"""

ACTIVE_USERS = f"""
WITH s AS (SELECT DISTINCT session_id, customer_id FROM web_session),
     k AS (SELECT s.session_id, c.customer_id FROM s LEFT JOIN customer_account c ON c.customer_id = s.customer_id)
SELECT count(DISTINCT customer_id) AS identified_customers,
       count(*) FILTER (WHERE customer_id IS NULL) AS anonymous_sessions,
       count(DISTINCT customer_id) + count(*) FILTER (WHERE customer_id IS NULL) AS active_users
FROM k
"""

DAILY_ACTIVE_USERS = f"""
WITH s AS (SELECT DISTINCT session_id, customer_id, CAST(started_at AS DATE) AS d FROM web_session),
     k AS (SELECT s.d, c.customer_id FROM s LEFT JOIN customer_account c ON c.customer_id = s.customer_id)
SELECT d AS calendar_date, count(DISTINCT customer_id) AS identified_customers,
       count(*) FILTER (WHERE customer_id IS NULL) AS anonymous_sessions,
       count(DISTINCT customer_id) + count(*) FILTER (WHERE customer_id IS NULL) AS active_users
FROM k GROUP BY d
"""

NPS_OVERALL = f"""
WITH a AS (SELECT count(*) AS responses, count(*) FILTER (WHERE score >= 9) AS promoters,
                  count(*) FILTER (WHERE score <= 6) AS detractors FROM {_ANSWERS})
SELECT responses, promoters, detractors,
       CASE WHEN responses = 0 THEN NULL ELSE
         CAST(sign(promoters - detractors) * ((2 * abs(promoters - detractors) * 10000 + responses) // (2 * responses))
              AS DOUBLE) / 100 END AS nps
FROM a
"""

DAILY_NPS_BY_CHANNEL = f"""
WITH a AS (SELECT CAST(responded_at AS DATE) AS d, CASE channel_id WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS ch,
                  count(*) AS responses, count(*) FILTER (WHERE score >= 9) AS promoters,
                  count(*) FILTER (WHERE score <= 6) AS detractors
           FROM {_ANSWERS} GROUP BY 1, 2)
SELECT d AS calendar_date, ch AS channel, responses, promoters, detractors,
       CAST(sign(promoters - detractors) * ((2 * abs(promoters - detractors) * 10000 + responses) // (2 * responses))
            AS DOUBLE) / 100 AS nps
FROM a
"""

DAILY_SALES = f"""
SELECT CAST(order_date AS DATE) AS calendar_date, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales
FROM {_ORDERS} WHERE status IN ('PAID', 'FULFILLED') GROUP BY 1
"""

SALES_BY_PROVINCE = f"""
SELECT p.name AS province, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS sales
FROM {_ORDERS} o JOIN address a ON a.address_id = o.shipping_address_id JOIN province p ON p.province_id = a.province_id
WHERE o.status IN ('PAID', 'FULFILLED') GROUP BY p.name
"""

MONTHLY_PRODUCT_RANKING = f"""
WITH s AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, pk.product_key, pk.name AS product,
         CAST(sum(l.line_total) AS DECIMAL(22,2)) AS product_sales
  FROM {_LINES} l JOIN {_ORDERS} o ON o.order_id = l.order_id JOIN {_PRODUCT_KEYS} pk ON pk.product_id = l.product_id
  WHERE o.status IN ('PAID', 'FULFILLED') GROUP BY 1, 2, 3)
SELECT month, product_key, product, product_sales,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY product_sales DESC) AS INTEGER) AS rank
FROM s
"""

MART_DAILY_SALES = f"""
SELECT date_key, channel_key, province_key, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales_gross,
       CAST(sum(total_amount - shipping_fee) AS DECIMAL(22,2)) AS sales_ex_shipping,
       CAST(sum(subtotal) AS DECIMAL(22,2)) AS sales_net
FROM ({FACT_ORDER}) f WHERE status IN ('PAID', 'FULFILLED') GROUP BY 1, 2, 3
"""

MART_DAILY_PRODUCT_SALES = f"""
SELECT f.date_key, pk.product_key, f.channel_key, f.province_key, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.line_total) AS DECIMAL(22,2)) AS product_sales
FROM {_LINES} l JOIN ({FACT_ORDER}) f ON f.order_id = l.order_id JOIN {_PRODUCT_KEYS} pk ON pk.product_id = l.product_id
WHERE f.status IN ('PAID', 'FULFILLED') GROUP BY 1, 2, 3, 4
"""

MART_DAILY_SESSIONS_BY_SOURCE = f"""
SELECT {_DATE_KEY.format(c='started_at')} AS date_key, source, count(*) AS sessions FROM {_SESSIONS} GROUP BY 1, 2
"""

MART_TICKET_CUBE = f"""
WITH f AS (SELECT strftime(CAST(o.order_date AS DATE), '%Y-%m') AS p,
                  CASE o.channel_id WHEN 1 THEN 'Online store' ELSE 'Physical stores' END AS c,
                  pr.name AS v, o.total_amount
           FROM {_ORDERS} o LEFT JOIN address a ON a.address_id = o.shipping_address_id
           LEFT JOIN province pr ON pr.province_id = a.province_id
           WHERE o.status IN ('PAID', 'FULFILLED'))
SELECT CASE WHEN grouping(p) = 1 THEN 'All periods' ELSE p END AS period,
       CASE WHEN grouping(c) = 1 THEN 'All channels' ELSE c END AS channel,
       CASE WHEN grouping(v) = 1 THEN 'All provinces' ELSE v END AS province,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_ticket
FROM f GROUP BY CUBE (p, c, v)
"""

_MONTH_NAMES = "['January','February','March','April','May','June','July','August','September','October'," \
               "'November','December']"

MART_NPS_CUBE = f"""
WITH f AS (SELECT strftime(CAST(responded_at AS DATE), '%Y-%m') AS p,
                  CASE channel_id WHEN 1 THEN 'Online store' ELSE 'Physical stores' END AS c, score
           FROM {_ANSWERS}),
g AS (SELECT CASE WHEN grouping(p) = 1 THEN 'All periods' ELSE p END AS period,
             CASE WHEN grouping(c) = 1 THEN 'All channels' ELSE c END AS channel,
             count(*) AS responses, count(*) FILTER (WHERE score >= 9) AS promoters,
             count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives,
             count(*) FILTER (WHERE score <= 6) AS detractors
      FROM f GROUP BY CUBE (p, c))
SELECT period, channel,
       CASE WHEN period <> 'All periods' THEN CAST(substr(period, 1, 4) AS INTEGER) END AS year,
       CASE WHEN period <> 'All periods' THEN CAST(substr(period, 6, 2) AS INTEGER) END AS month,
       CASE WHEN period <> 'All periods' THEN {_MONTH_NAMES}[CAST(substr(period, 6, 2) AS INTEGER)] END AS month_name,
       responses, promoters, passives, detractors,
       100.0 * promoters / responses AS pct_promoters, 100.0 * passives / responses AS pct_passives,
       100.0 * detractors / responses AS pct_detractors, 100.0 * (promoters - detractors) / responses AS nps
FROM g
"""

MART_ACTIVE_USERS = f"""
WITH s AS (SELECT DISTINCT session_id, customer_id, strftime(CAST(started_at AS DATE), '%Y-%m') AS p FROM web_session),
k AS (SELECT s.p, c.customer_id FROM s LEFT JOIN customer_account c ON c.customer_id = s.customer_id),
g AS (SELECT CASE WHEN grouping(p) = 1 THEN 'All periods' ELSE p END AS period,
             count(DISTINCT customer_id) AS identified_customers,
             count(*) FILTER (WHERE customer_id IS NULL) AS anonymous_sessions
      FROM k GROUP BY GROUPING SETS ((p), ()))
SELECT period,
       CASE WHEN period <> 'All periods' THEN CAST(substr(period, 1, 4) AS INTEGER) END AS year,
       CASE WHEN period <> 'All periods' THEN CAST(substr(period, 6, 2) AS INTEGER) END AS month,
       CASE WHEN period <> 'All periods' THEN {_MONTH_NAMES}[CAST(substr(period, 6, 2) AS INTEGER)] END AS month_name,
       identified_customers, anonymous_sessions, identified_customers + anonymous_sessions AS active_users
FROM g
"""

DIM_PROVINCE = f"SELECT province_key, province_id, name, (SELECT code FROM province p2 WHERE p2.province_id = pk.province_id) AS code FROM {_PROVINCE_KEYS} pk"

DIM_PRODUCT = """
SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS INTEGER) AS product_key, p.product_id, p.sku, p.name,
       c.name AS category, par.name AS family, p.list_price
FROM product p LEFT JOIN product_category c ON c.category_id = p.category_id
LEFT JOIN product_category par ON par.category_id = c.parent_id
"""

DIM_CUSTOMER = """
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key, customer_id, email, first_name,
       last_name, phone, status, created_at
FROM customer_account
"""

DIM_STORE = """
SELECT CAST(row_number() OVER (ORDER BY s.store_id) AS INTEGER) AS store_key, s.store_id, s.name, a.city,
       p.name AS province, a.postal_code
FROM retail_store s LEFT JOIN address a ON a.address_id = s.address_id LEFT JOIN province p ON p.province_id = a.province_id
"""

DIM_DATE = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS calendar_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(quarter(d) AS INTEGER) AS quarter
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-09-30', INTERVAL 1 DAY)) AS d)
"""

DIM_CHANNEL = """
SELECT * FROM (VALUES (1, CAST(1 AS BIGINT), 'ONLINE', 'Online store'), (2, CAST(2 AS BIGINT), 'OFFLINE', 'Physical stores'))
  t(channel_key, channel_id, code, name)
"""

FACT_ORDER_ITEM = f"""
SELECT l.order_item_id, l.order_id, pk.product_key, f.customer_key, f.channel_key, f.date_key, f.store_key,
       f.status AS order_status, l.quantity, l.unit_price, l.discount_amount, l.line_total
FROM {_LINES} l JOIN ({FACT_ORDER}) f ON f.order_id = l.order_id JOIN {_PRODUCT_KEYS} pk ON pk.product_id = l.product_id
"""

FACT_PAYMENT = f"""
SELECT p.payment_id, p.order_id, f.customer_key, f.channel_key, f.store_key,
       CASE WHEN CAST(p.paid_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-09-30'
            THEN {_DATE_KEY.format(c='p.paid_at')} END AS payment_date_key,
       p.method, p.status, p.amount, p.paid_at, p.transaction_ref
FROM (SELECT DISTINCT * FROM payment) p JOIN ({FACT_ORDER}) f ON f.order_id = p.order_id
"""

FACT_SHIPMENT = f"""
SELECT s.shipment_id, s.order_id, f.customer_key, f.channel_key, f.store_key,
       CASE WHEN CAST(s.shipped_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-09-30'
            THEN {_DATE_KEY.format(c='s.shipped_at')} END AS shipped_date_key,
       CASE WHEN CAST(s.delivered_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-09-30'
            THEN {_DATE_KEY.format(c='s.delivered_at')} END AS delivered_date_key,
       s.carrier, s.tracking_number, s.status, s.shipped_at, s.delivered_at
FROM (SELECT DISTINCT * FROM shipment) s JOIN ({FACT_ORDER}) f ON f.order_id = s.order_id
"""

FACT_WEB_SESSION = f"""
SELECT s.session_id, ck.customer_key, {_DATE_KEY.format(c='s.started_at')} AS date_key, s.started_at, s.ended_at,
       s.source, s.device
FROM {_SESSIONS} s LEFT JOIN {_CUSTOMER_KEYS} ck ON ck.customer_id = s.customer_id
"""

FACT_NPS_RESPONSE = f"""
SELECT a.nps_id, ck.customer_key, CAST(a.channel_id AS INTEGER) AS channel_key,
       {_DATE_KEY.format(c='a.responded_at')} AS date_key, a.score, a.comment, a.responded_at
FROM {_ANSWERS} a LEFT JOIN {_CUSTOMER_KEYS} ck ON ck.customer_id = a.customer_id
"""

# Source rules ---------------------------------------------------------------------------------

NON_ASCII_EMAILS = """
SELECT DISTINCT 'ascii_email' AS rule, 'customer_account' AS table_name, CAST(customer_id AS VARCHAR) AS key
FROM customer_account WHERE regexp_matches(email, '[^\\x00-\\x7F]')
"""

DUPLICATE_NATURAL_KEYS = """
SELECT 'unique:customer_account.email' AS rule, 'customer_account' AS table_name, email AS key
FROM (SELECT DISTINCT * FROM customer_account) GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'unique:product.sku', 'product', sku FROM (SELECT DISTINCT * FROM product) GROUP BY sku HAVING count(*) > 1
UNION ALL
SELECT 'unique:province.code', 'province', code FROM (SELECT DISTINCT * FROM province) GROUP BY code HAVING count(*) > 1
"""

STORE_HOURS_VIOLATIONS = """
SELECT DISTINCT 'store_opening_hours' AS rule, 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS key
FROM sales_order
WHERE channel_id = 2 AND (dayofweek(order_date) = 0 OR hour(order_date) < 10 OR hour(order_date) > 20
      OR CAST(order_date AS DATE) IN (DATE '2024-01-01', DATE '2024-05-01', DATE '2024-12-25', DATE '2025-01-01',
                                      DATE '2025-05-01', DATE '2025-12-25'))
"""

ORDER_AMOUNT_VIOLATIONS = """
SELECT DISTINCT 'tax_matches_rate' AS rule, 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS key
FROM sales_order WHERE coalesce(abs(tax_amount - round(subtotal * 0.21, 2)) > 0.01, true)
UNION ALL
SELECT DISTINCT 'total_formula', 'sales_order', CAST(order_id AS VARCHAR)
FROM sales_order WHERE coalesce(abs(total_amount - (subtotal + tax_amount + shipping_fee)) > 0.01, true)
"""

LINE_AMOUNT_VIOLATIONS = """
SELECT DISTINCT 'line_total_formula' AS rule, 'sales_order_item' AS table_name, CAST(order_item_id AS VARCHAR) AS key
FROM sales_order_item WHERE coalesce(abs(line_total - (quantity * unit_price - discount_amount)) > 0.01, true)
UNION ALL
SELECT DISTINCT 'price_matches_list', 'sales_order_item', CAST(l.order_item_id AS VARCHAR)
FROM sales_order_item l JOIN product p ON p.product_id = l.product_id
WHERE NOT coalesce(l.unit_price = p.list_price, false)
"""

INACTIVE_CUSTOMERS_WITH_RECENT_ORDERS = """
SELECT DISTINCT 'inactive_has_no_recent_order' AS rule, 'customer_account' AS table_name,
       CAST(c.customer_id AS VARCHAR) AS key
FROM customer_account c
WHERE c.status = 'I' AND EXISTS (SELECT 1 FROM sales_order o WHERE o.customer_id = c.customer_id
                                 AND o.order_date > TIMESTAMP '2025-07-02 23:59:59')
"""

SHARED_CUSTOMER_ADDRESSES = """
WITH r AS (SELECT customer_id, billing_address_id AS a FROM sales_order
           UNION ALL SELECT customer_id, shipping_address_id FROM sales_order)
SELECT 'address_single_owner' AS rule, 'address' AS table_name, CAST(a AS VARCHAR) AS key
FROM r WHERE a > 1000 AND customer_id IS NOT NULL GROUP BY a HAVING count(DISTINCT customer_id) > 1
"""

ONLINE_ORDERS_WITHOUT_SESSION = """
SELECT DISTINCT 'online_order_in_session' AS rule, 'sales_order' AS table_name, CAST(o.order_id AS VARCHAR) AS key
FROM sales_order o
WHERE o.channel_id = 1 AND NOT EXISTS (
  SELECT 1 FROM web_session s WHERE s.customer_id = o.customer_id AND s.started_at <= o.order_date
    AND (s.ended_at IS NULL OR o.order_date <= s.ended_at))
"""

PAYMENT_COUNT_VIOLATIONS = """
SELECT DISTINCT 'one_payment_per_order' AS rule, 'sales_order' AS table_name, CAST(o.order_id AS VARCHAR) AS key
FROM sales_order o WHERE (SELECT count(DISTINCT payment_id) FROM payment p WHERE p.order_id = o.order_id) <> 1
UNION ALL
SELECT 'at_most_one_shipment', 'shipment', CAST(order_id AS VARCHAR) FROM shipment GROUP BY order_id
HAVING count(DISTINCT shipment_id) > 1
UNION ALL
SELECT DISTINCT 'payment_matches_total', 'payment', CAST(p.payment_id AS VARCHAR)
FROM payment p JOIN sales_order o ON o.order_id = p.order_id WHERE NOT coalesce(p.amount = o.total_amount, false)
"""

DORMANT_CUSTOMERS = """
WITH c AS (SELECT DISTINCT customer_id, created_at FROM customer_account),
l AS (SELECT customer_id, max(order_date) AS last_order_at FROM sales_order GROUP BY customer_id)
SELECT c.customer_id, l.last_order_at FROM c LEFT JOIN l ON l.customer_id = c.customer_id
WHERE l.last_order_at < TIMESTAMP '2025-06-02 23:59:59'
   OR (l.last_order_at IS NULL AND c.created_at < TIMESTAMP '2025-04-03 23:59:59')
"""

SURVEY_SCHEDULE = """
WITH o AS (SELECT DISTINCT order_id, status, order_date FROM sales_order),
fp AS (SELECT order_id, arg_min_null(paid_at, payment_id) AS paid_at FROM (SELECT DISTINCT * FROM payment) GROUP BY order_id),
fs AS (SELECT order_id, arg_min_null(delivered_at, shipment_id) AS delivered_at FROM (SELECT DISTINCT * FROM shipment)
       GROUP BY order_id)
SELECT o.order_id,
       CASE WHEN fs.order_id IS NOT NULL THEN CAST(CAST(fs.delivered_at AS DATE) + 7 AS TIMESTAMP) + INTERVAL 10 HOUR
            ELSE CAST(CAST(o.order_date AS DATE) + 1 AS TIMESTAMP) + INTERVAL 10 HOUR END AS survey_at
FROM o JOIN fp ON fp.order_id = o.order_id LEFT JOIN fs ON fs.order_id = o.order_id
WHERE o.status <> 'CANCELLED' AND fp.paid_at IS NOT NULL AND (fs.order_id IS NULL OR fs.delivered_at IS NOT NULL)
"""


SALES_SLICE = f"""
SELECT * FROM ({MART_DAILY_SALES}) m WHERE date_key BETWEEN 20241101 AND 20241130 AND channel_key = 1
"""

MONTHLY_SALES_SERIES = f"""
SELECT substr(CAST(date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(date_key AS VARCHAR), 5, 2) AS month,
       CAST(sum(sales_net) AS DECIMAL(22,2)) AS amount
FROM ({MART_DAILY_SALES}) m WHERE province_key = 1 GROUP BY 1
"""

PROVINCE_BREAKDOWN = f"""
SELECT m.province_key, coalesce(p.name, 'No province') AS province, CAST(sum(m.sales_gross) AS DECIMAL(22,2)) AS amount
FROM ({MART_DAILY_SALES}) m LEFT JOIN {_PROVINCE_KEYS} p ON p.province_key = m.province_key
GROUP BY m.province_key, p.name
"""

ACTIVITY_SERIES = f"""
SELECT period, identified_customers, anonymous_sessions, active_users FROM ({MART_ACTIVE_USERS}) a
WHERE period <> 'All periods'
"""

NPS_SERIES = f"""
SELECT period, responses, nps FROM ({MART_NPS_CUBE}) c WHERE channel = 'Online store' AND period <> 'All periods'
"""

NPS_DISTRIBUTION = f"""
WITH c AS (SELECT * FROM ({MART_NPS_CUBE}) x WHERE period = '2025-01' AND channel = 'All channels' AND responses > 0)
SELECT 'detractors' AS bucket, detractors AS answers, pct_detractors AS pct FROM c
UNION ALL SELECT 'passives', passives, pct_passives FROM c
UNION ALL SELECT 'promoters', promoters, pct_promoters FROM c
"""

KPI_CARDS = f"""
SELECT (SELECT CAST(coalesce(sum(sales_gross), 0) AS DECIMAL(22,2)) FROM ({MART_DAILY_SALES}) m
          WHERE date_key BETWEEN 20250501 AND 20250531 AND channel_key = 2) AS sales,
       (SELECT CAST(coalesce(sum(orders), 0) AS BIGINT) FROM ({MART_DAILY_SALES}) m
          WHERE date_key BETWEEN 20250501 AND 20250531 AND channel_key = 2) AS orders,
       (SELECT max(avg_ticket) FROM ({MART_TICKET_CUBE}) t
          WHERE period = '2025-05' AND channel = 'Physical stores' AND province = 'All provinces') AS avg_ticket,
       (SELECT max(active_users) FROM ({MART_ACTIVE_USERS}) a WHERE period = '2025-05') AS active_users,
       (SELECT max(nps) FROM ({MART_NPS_CUBE}) c WHERE period = '2025-05' AND channel = 'Physical stores') AS nps
"""

FILTER_OPTIONS = f"""
SELECT 'period' AS filter, period AS value, period AS label FROM ({MART_ACTIVE_USERS}) a WHERE period <> 'All periods'
UNION ALL SELECT 'channel', '1', 'Online store'
UNION ALL SELECT 'channel', '2', 'Physical stores'
UNION ALL SELECT 'province', CAST(province_key AS VARCHAR), name FROM {_PROVINCE_KEYS}
UNION ALL SELECT 'product', CAST(product_key AS VARCHAR), name FROM {_PRODUCT_KEYS}
"""

MISSING_PROVINCE_BY_CHANNEL = f"""
SELECT CASE channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel, count(*) AS orders,
       count(*) FILTER (WHERE province_key IS NULL) AS orders_without_province
FROM ({FACT_ORDER}) f GROUP BY 1
"""

AMOUNT_IDENTITIES = f"""
SELECT (SELECT count(*) FROM ({FACT_ORDER}) f
          WHERE NOT coalesce(total_amount = subtotal + tax_amount + shipping_fee, false)) AS order_mismatches,
       (SELECT count(*) FROM ({FACT_ORDER_ITEM}) i
          WHERE NOT coalesce(line_total = quantity * unit_price - discount_amount, false)) AS line_mismatches
"""

HEADER_VS_LINES = f"""
WITH l AS (SELECT order_id, sum(line_total) AS s FROM ({FACT_ORDER_ITEM}) i GROUP BY order_id)
SELECT count(*) FILTER (WHERE l.order_id IS NULL) AS orders_without_lines,
       count(*) FILTER (WHERE l.order_id IS NOT NULL AND f.subtotal IS DISTINCT FROM l.s) AS subtotal_mismatches
FROM ({FACT_ORDER}) f LEFT JOIN l ON l.order_id = f.order_id
"""

SALES_PARITY = f"""
WITH r AS (SELECT count(*) AS n, CAST(sum(total_amount) AS DECIMAL(22,2)) AS s FROM {_ORDERS}
           WHERE status IN ('PAID', 'FULFILLED')),
w AS (SELECT count(*) AS n, CAST(sum(total_amount) AS DECIMAL(22,2)) AS s FROM ({FACT_ORDER}) f
      WHERE status IN ('PAID', 'FULFILLED'))
SELECT r.n AS raw_orders, w.n AS warehouse_orders, w.n - r.n AS diff_orders, r.s AS raw_sales, w.s AS warehouse_sales,
       CAST(w.s - r.s AS DECIMAL(22,2)) AS diff_sales,
       CASE WHEN r.n > 0 THEN CAST(r.s AS DOUBLE) / r.n END AS raw_ticket,
       CASE WHEN w.n > 0 THEN CAST(w.s AS DOUBLE) / w.n END AS warehouse_ticket,
       round(CASE WHEN w.n > 0 THEN CAST(w.s AS DOUBLE) / w.n END - CASE WHEN r.n > 0 THEN CAST(r.s AS DOUBLE) / r.n END, 2)
         AS diff_ticket
FROM r, w
"""

REPRICE_ORDERS = f"""
WITH l AS (
  SELECT l.order_id, o.channel_id, o.order_date, o.shipping_address_id,
         l.quantity * p.list_price - round(l.quantity * p.list_price *
           CASE WHEN CAST(o.order_date AS DATE) BETWEEN DATE '2024-05-13' AND DATE '2024-05-15' THEN 20
                WHEN CAST(o.order_date AS DATE) BETWEEN DATE '2025-05-12' AND DATE '2025-05-14' THEN 20
                WHEN CAST(o.order_date AS DATE) BETWEEN DATE '2024-11-04' AND DATE '2024-11-06' THEN 15
                WHEN CAST(o.order_date AS DATE) BETWEEN DATE '2024-11-29' AND DATE '2024-12-01' THEN 15
                ELSE 0 END / 100.0, 2) AS line
  FROM {_LINES} l JOIN {_ORDERS} o ON o.order_id = l.order_id LEFT JOIN product p ON p.product_id = l.product_id),
s AS (SELECT order_id, any_value(channel_id) AS channel_id, any_value(order_date) AS order_date,
             any_value(shipping_address_id) AS shipping_address_id,
             CASE WHEN count(*) FILTER (WHERE line IS NULL) > 0 THEN NULL ELSE CAST(sum(line) AS DECIMAL(22,2)) END AS sub
      FROM l GROUP BY order_id),
f AS (SELECT s.*, CAST(round(sub * 0.21, 2) AS DECIMAL(22,2)) AS tax,
             CAST(CASE WHEN channel_id = 2 THEN 0
                  WHEN CAST(order_date AS DATE) BETWEEN DATE '2024-05-13' AND DATE '2024-05-15'
                    OR CAST(order_date AS DATE) BETWEEN DATE '2025-05-12' AND DATE '2025-05-14'
                    OR CAST(order_date AS DATE) BETWEEN DATE '2024-11-04' AND DATE '2024-11-06' THEN 0
                  WHEN sub IS NULL THEN NULL
                  WHEN sub >= 45000 THEN 0
                  ELSE CASE a.province_id WHEN 1 THEN 1200 WHEN 2 THEN 1500 WHEN 3 THEN 1500 WHEN 4 THEN 1800 END
                  END AS DECIMAL(12,2)) AS fee
      FROM s LEFT JOIN address a ON a.address_id = s.shipping_address_id)
SELECT order_id, sub AS expected_subtotal, tax AS expected_tax, fee AS expected_shipping_fee,
       CAST(sub + tax + fee AS DECIMAL(22,2)) AS expected_total
FROM f
"""

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"SELECT 'primary_key' AS rule, '{t}' AS table_name, CAST({k} AS VARCHAR) AS key FROM {t} "
    f"GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in (("province", "province_id"), ("product_category", "category_id"), ("product", "product_id"),
                 ("retail_store", "store_id"), ("customer_account", "customer_id"), ("address", "address_id"),
                 ("sales_order", "order_id"), ("sales_order_item", "order_item_id"), ("payment", "payment_id"),
                 ("shipment", "shipment_id"), ("web_session", "session_id"), ("nps_response", "nps_id")))

MONTHLY_SCORECARD = f"""
WITH s AS (SELECT strftime(CAST(order_date AS DATE), '%Y-%m') AS month, count(*) AS orders,
                  CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales
           FROM {_ORDERS} WHERE status IN ('PAID', 'FULFILLED') GROUP BY 1),
n AS (SELECT strftime(CAST(responded_at AS DATE), '%Y-%m') AS month,
             100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
      FROM {_ANSWERS} GROUP BY 1),
a AS (SELECT strftime(CAST(started_at AS DATE), '%Y-%m') AS month, count(DISTINCT customer_id) AS ic,
             count(*) FILTER (WHERE customer_id IS NULL) AS an FROM {_SESSIONS} GROUP BY 1),
p AS (SELECT strftime(CAST(o.order_date AS DATE), '%Y-%m') AS month, pr.name, sum(l.line_total) AS t
      FROM {_LINES} l JOIN {_ORDERS} o ON o.order_id = l.order_id JOIN product pr ON pr.product_id = l.product_id
      WHERE o.status IN ('PAID', 'FULFILLED') GROUP BY 1, 2),
t AS (SELECT month, name FROM (SELECT month, name, row_number() OVER (PARTITION BY month ORDER BY t DESC, name) AS r
                               FROM p) WHERE r = 1),
m AS (SELECT month FROM s UNION SELECT month FROM n)
SELECT m.month, CAST(coalesce(s.orders, 0) AS BIGINT) AS orders, CAST(coalesce(s.sales, 0) AS DECIMAL(22,2)) AS sales,
       coalesce(CAST(s.sales AS DOUBLE) / s.orders, 0.0) AS avg_ticket,
       CAST(coalesce(a.ic, 0) AS BIGINT) AS identified_customers, CAST(coalesce(a.an, 0) AS BIGINT) AS anonymous_sessions,
       coalesce(n.nps, 0.0) AS nps, coalesce(t.name, '-') AS top_product
FROM m LEFT JOIN s ON s.month = m.month LEFT JOIN n ON n.month = m.month LEFT JOIN a ON a.month = m.month
LEFT JOIN t ON t.month = m.month
"""

_FK_LINKS = (
    ("sales_order", "order_id", "customer_id", "customer_account", "customer_id"),
    ("web_session", "session_id", "customer_id", "customer_account", "customer_id"),
    ("nps_response", "nps_id", "customer_id", "customer_account", "customer_id"),
    ("sales_order", "order_id", "store_id", "retail_store", "store_id"),
    ("sales_order", "order_id", "billing_address_id", "address", "address_id"),
    ("sales_order", "order_id", "shipping_address_id", "address", "address_id"),
    ("retail_store", "store_id", "address_id", "address", "address_id"),
    ("sales_order_item", "order_item_id", "order_id", "sales_order", "order_id"),
    ("payment", "payment_id", "order_id", "sales_order", "order_id"),
    ("shipment", "shipment_id", "order_id", "sales_order", "order_id"),
    ("sales_order_item", "order_item_id", "product_id", "product", "product_id"),
    ("product", "product_id", "category_id", "product_category", "category_id"),
    ("product_category", "category_id", "parent_id", "product_category", "category_id"),
    ("address", "address_id", "province_id", "province", "province_id"),
)

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    [f"SELECT DISTINCT 'foreign_key:{c}.{col}' AS rule, '{c}' AS table_name, CAST(x.{k} AS VARCHAR) AS key "
     f"FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{col})"
     for c, k, col, p, pc in _FK_LINKS]
    + [f"SELECT DISTINCT 'foreign_key:{c}.channel_id', '{c}', CAST({k} AS VARCHAR) FROM {c} "
       f"WHERE channel_id IS NOT NULL AND channel_id NOT IN (1, 2)"
       for c, k in (("sales_order", "order_id"), ("nps_response", "nps_id"))])

ACCEPTED_VALUE_VIOLATIONS = " UNION ALL ".join(
    [f"SELECT DISTINCT 'accepted_values:{t}.{c}' AS rule, '{t}' AS table_name, CAST({k} AS VARCHAR) AS key "
     f"FROM {t} WHERE NOT coalesce({c} IN ({v}), false)"
     for t, k, c, v in (
         ("customer_account", "customer_id", "status", "'A', 'I'"), ("product", "product_id", "status", "'A', 'I'"),
         ("sales_order", "order_id", "status", "'CREATED', 'PAID', 'CANCELLED', 'FULFILLED', 'REFUNDED'"),
         ("sales_order", "order_id", "currency_code", "'ARS'"), ("address", "address_id", "country_code", "'AR'"),
         ("payment", "payment_id", "method", "'CASH', 'CARD', 'TRANSFER', 'GATEWAY'"),
         ("payment", "payment_id", "status", "'PENDING', 'PAID', 'FAILED', 'REFUNDED'"),
         ("shipment", "shipment_id", "status", "'READY', 'SHIPPED', 'DELIVERED', 'CANCELLED'"))]
    + ["SELECT DISTINCT 'score_range', 'nps_response', CAST(nps_id AS VARCHAR) FROM nps_response "
       "WHERE score IS NULL OR score NOT BETWEEN 0 AND 10",
       "SELECT DISTINCT 'positive_quantity', 'sales_order_item', CAST(order_item_id AS VARCHAR) FROM sales_order_item "
       "WHERE quantity IS NULL OR quantity <= 0"])

ORDER_LINE_STRUCTURE_VIOLATIONS = f"""
WITH l AS (SELECT DISTINCT order_item_id, order_id, product_id, line_total FROM sales_order_item),
o AS (SELECT DISTINCT order_id, subtotal FROM sales_order),
s AS (SELECT order_id, sum(line_total) AS t, count(*) FILTER (WHERE line_total IS NULL) AS nulls FROM l GROUP BY order_id)
SELECT DISTINCT 'one_line_per_product' AS rule, 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS key
FROM (SELECT order_id FROM l GROUP BY order_id, product_id HAVING count(DISTINCT order_item_id) > 1)
UNION ALL
SELECT DISTINCT 'order_has_lines', 'sales_order', CAST(o.order_id AS VARCHAR) FROM o
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.order_id = o.order_id)
UNION ALL
SELECT DISTINCT 'subtotal_matches_lines', 'sales_order', CAST(o.order_id AS VARCHAR)
FROM o LEFT JOIN s ON s.order_id = o.order_id
WHERE coalesce(s.nulls, 0) > 0 OR coalesce(abs(o.subtotal - coalesce(s.t, 0)) > 0.01, true)
"""

_CARRY_OUT = """(SELECT o.order_id FROM sales_order o JOIN retail_store st ON st.store_id = o.store_id
                  WHERE o.shipping_address_id = st.address_id)"""

CHANNEL_RULE_VIOLATIONS = f"""
SELECT DISTINCT 'store_null_iff_online' AS rule, 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS key
FROM sales_order WHERE (channel_id = 1) <> (store_id IS NULL)
UNION ALL
SELECT DISTINCT 'carry_out_not_shipped', 'sales_order', CAST(o.order_id AS VARCHAR) FROM sales_order o
WHERE o.order_id IN {_CARRY_OUT}
  AND (NOT coalesce(o.shipping_fee = 0, false) OR EXISTS (SELECT 1 FROM shipment s WHERE s.order_id = o.order_id))
UNION ALL
SELECT DISTINCT 'online_not_sent_to_store', 'sales_order', CAST(order_id AS VARCHAR) FROM sales_order
WHERE channel_id = 1 AND shipping_address_id IN (SELECT address_id FROM retail_store)
"""

SHIPPING_FEE_VIOLATIONS = f"""
SELECT DISTINCT 'shipping_fee_tariff' AS rule, 'sales_order' AS table_name, CAST(o.order_id AS VARCHAR) AS key
FROM sales_order o LEFT JOIN address a ON a.address_id = o.shipping_address_id
WHERE o.order_id NOT IN {_CARRY_OUT}
  AND NOT coalesce(o.shipping_fee = 0, false)
  AND coalesce(o.shipping_fee IS NULL
      OR (CASE a.province_id WHEN 1 THEN 1200 WHEN 2 THEN 1500 WHEN 3 THEN 1500 WHEN 4 THEN 1800 END) IS NULL
      OR o.shipping_fee <> (CASE a.province_id WHEN 1 THEN 1200 WHEN 2 THEN 1500 WHEN 3 THEN 1500 WHEN 4 THEN 1800 END)
      OR o.subtotal >= 45000, true)
"""

_FIRST_PAYMENT = """(SELECT order_id, arg_min_null(status, payment_id) AS pstatus, arg_min_null(paid_at, payment_id) AS paid_at
                      FROM (SELECT DISTINCT * FROM payment) GROUP BY order_id)"""
_FIRST_SHIPMENT = """(SELECT order_id, arg_min_null(status, shipment_id) AS sstatus,
                             arg_min_null(delivered_at, shipment_id) AS delivered_at
                      FROM (SELECT DISTINCT * FROM shipment) GROUP BY order_id)"""

ORDER_STATE_VIOLATIONS = f"""
WITH o AS (SELECT DISTINCT order_id, channel_id, status FROM sales_order),
v(os, ps, ss) AS (VALUES ('CREATED', 'PENDING', NULL), ('CANCELLED', 'FAILED', NULL), ('CANCELLED', 'REFUNDED', 'CANCELLED'),
                         ('PAID', 'PAID', 'READY'), ('PAID', 'PAID', 'SHIPPED'), ('FULFILLED', 'PAID', 'DELIVERED'),
                         ('FULFILLED', 'PAID', NULL), ('REFUNDED', 'REFUNDED', 'DELIVERED'), ('REFUNDED', 'REFUNDED', NULL))
SELECT DISTINCT 'valid_state_combination' AS rule, 'sales_order' AS table_name, CAST(o.order_id AS VARCHAR) AS key
FROM o JOIN {_FIRST_PAYMENT} p ON p.order_id = o.order_id LEFT JOIN {_FIRST_SHIPMENT} s ON s.order_id = o.order_id
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.os = o.status AND v.ps = p.pstatus AND v.ss IS NOT DISTINCT FROM s.sstatus)
UNION ALL
SELECT DISTINCT 'paid_online_has_shipment', 'sales_order', CAST(o.order_id AS VARCHAR) FROM o
WHERE o.channel_id = 1 AND o.status IN ('PAID', 'FULFILLED', 'REFUNDED')
  AND NOT EXISTS (SELECT 1 FROM shipment s WHERE s.order_id = o.order_id)
"""

PAYMENT_FIELD_VIOLATIONS = f"""
WITH p AS (SELECT DISTINCT * FROM payment),
j AS (SELECT p.*, o.channel_id, o.order_date FROM p JOIN (SELECT DISTINCT order_id, channel_id, order_date FROM sales_order) o
      ON o.order_id = p.order_id)
SELECT DISTINCT 'payment_fields_match_status' AS rule, 'payment' AS table_name, CAST(payment_id AS VARCHAR) AS key FROM p
WHERE (paid_at IS NOT NULL) <> coalesce(status IN ('PAID', 'REFUNDED'), false)
   OR (coalesce(length(transaction_ref) > 0, false) AND paid_at IS NULL)
   OR (paid_at IS NOT NULL AND NOT coalesce(method = 'CASH', false) AND NOT coalesce(length(transaction_ref) > 0, false))
UNION ALL
SELECT DISTINCT 'method_allowed_for_channel', 'payment', CAST(payment_id AS VARCHAR) FROM j
WHERE NOT coalesce((channel_id = 1 AND method IN ('CARD', 'GATEWAY')) OR (channel_id = 2 AND method IN ('CASH', 'CARD', 'TRANSFER')), false)
UNION ALL
SELECT DISTINCT 'paid_after_order', 'payment', CAST(payment_id AS VARCHAR) FROM j WHERE paid_at < order_date
UNION ALL
SELECT DISTINCT 'store_payment_immediate', 'payment', CAST(payment_id AS VARCHAR) FROM j
WHERE channel_id = 2 AND paid_at > order_date + INTERVAL 5 MINUTE
"""

SHIPMENT_FIELD_VIOLATIONS = f"""
SELECT DISTINCT 'shipment_fields_match_status' AS rule, 'shipment' AS table_name, CAST(s.shipment_id AS VARCHAR) AS key
FROM (SELECT DISTINCT * FROM shipment) s LEFT JOIN {_FIRST_PAYMENT} p ON p.order_id = s.order_id
WHERE coalesce(
     (s.status IN ('READY', 'CANCELLED') AND (s.shipped_at IS NOT NULL OR s.delivered_at IS NOT NULL))
  OR (s.status = 'SHIPPED' AND (s.shipped_at IS NULL OR s.delivered_at IS NOT NULL))
  OR (s.status = 'DELIVERED' AND (s.shipped_at IS NULL OR s.delivered_at IS NULL))
  OR (coalesce(length(s.tracking_number) > 0, false) <> (s.shipped_at IS NOT NULL))
  OR coalesce(s.shipped_at < p.paid_at, false)
  OR coalesce(s.delivered_at <= s.shipped_at, false), false)
"""

PERIOD_AND_CUTOFF_VIOLATIONS = " UNION ALL ".join(
    [f"SELECT DISTINCT 'nothing_after_cutoff:{c}' AS rule, '{t}' AS table_name, CAST({k} AS VARCHAR) AS key "
     f"FROM {t} WHERE {c} > TIMESTAMP '2025-09-30 23:59:59'"
     for t, k, c in (("customer_account", "customer_id", "created_at"), ("address", "address_id", "created_at"),
                     ("sales_order", "order_id", "order_date"), ("payment", "payment_id", "paid_at"),
                     ("shipment", "shipment_id", "shipped_at"), ("shipment", "shipment_id", "delivered_at"),
                     ("web_session", "session_id", "started_at"), ("web_session", "session_id", "ended_at"),
                     ("nps_response", "nps_id", "responded_at"))]
    + ["SELECT DISTINCT 'order_in_period', 'sales_order', CAST(order_id AS VARCHAR) FROM sales_order "
       "WHERE order_date IS NULL OR order_date < TIMESTAMP '2024-01-01 00:00:00' "
       "OR order_date > TIMESTAMP '2025-09-30 23:59:59'"])

SIGNUP_AND_SESSION_TIME_VIOLATIONS = """
SELECT DISTINCT 'order_after_signup' AS rule, 'sales_order' AS table_name, CAST(o.order_id AS VARCHAR) AS key
FROM sales_order o JOIN customer_account c ON c.customer_id = o.customer_id WHERE o.order_date < c.created_at
UNION ALL
SELECT DISTINCT 'address_before_order:billing', 'sales_order', CAST(o.order_id AS VARCHAR)
FROM sales_order o JOIN address a ON a.address_id = o.billing_address_id WHERE a.created_at > o.order_date
UNION ALL
SELECT DISTINCT 'address_before_order:shipping', 'sales_order', CAST(o.order_id AS VARCHAR)
FROM sales_order o JOIN address a ON a.address_id = o.shipping_address_id WHERE a.created_at > o.order_date
UNION ALL
SELECT DISTINCT 'session_after_signup', 'web_session', CAST(s.session_id AS VARCHAR)
FROM web_session s JOIN customer_account c ON c.customer_id = s.customer_id WHERE s.started_at < c.created_at
UNION ALL
SELECT DISTINCT 'session_end_after_start', 'web_session', CAST(session_id AS VARCHAR) FROM web_session
WHERE ended_at < started_at
"""

NPS_WITHOUT_ELIGIBLE_ORDER = f"""
WITH e AS (
  SELECT o.customer_id, o.channel_id,
         min(CASE WHEN s.order_id IS NOT NULL THEN CAST(s.delivered_at AS DATE) + 7 ELSE CAST(o.order_date AS DATE) + 1 END)
           AS eligible
  FROM (SELECT DISTINCT order_id, customer_id, channel_id, status, order_date FROM sales_order) o
  LEFT JOIN {_FIRST_SHIPMENT} s ON s.order_id = o.order_id
  WHERE o.status IN ('FULFILLED', 'REFUNDED') GROUP BY 1, 2)
SELECT DISTINCT 'nps_after_eligible_order' AS rule, 'nps_response' AS table_name, CAST(a.nps_id AS VARCHAR) AS key
FROM nps_response a LEFT JOIN e ON e.customer_id = a.customer_id AND e.channel_id = a.channel_id
WHERE a.customer_id IS NOT NULL AND (e.eligible IS NULL OR CAST(a.responded_at AS DATE) < e.eligible)
"""

CONTROL_TOTALS = f"""
WITH r AS (
  SELECT 'order_total' AS measure, (SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) FROM {_ORDERS}) AS raw_total,
         (SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) FROM ({FACT_ORDER}) f) AS warehouse_total
  UNION ALL
  SELECT 'line_total', (SELECT CAST(sum(line_total) AS DECIMAL(22,2)) FROM {_LINES}),
         (SELECT CAST(sum(line_total) AS DECIMAL(22,2)) FROM ({FACT_ORDER_ITEM}) i)
  UNION ALL
  SELECT 'payment_amount', (SELECT CAST(sum(amount) AS DECIMAL(22,2)) FROM (SELECT DISTINCT * FROM payment)),
         (SELECT CAST(sum(amount) AS DECIMAL(22,2)) FROM ({FACT_PAYMENT}) p))
SELECT measure, raw_total, warehouse_total,
       CAST(coalesce(warehouse_total, 0) - coalesce(raw_total, 0) AS DECIMAL(22,2)) AS difference FROM r
"""

FACT_KEY_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{f}' AS fact, count(r.id) AS raw_ids, count(w.id) AS warehouse_ids,
               count(*) FILTER (WHERE w.id IS NULL) AS missing_in_warehouse,
               count(*) FILTER (WHERE r.id IS NULL) AS without_source
        FROM (SELECT DISTINCT {k} AS id FROM {t} WHERE {k} IS NOT NULL) r
        FULL JOIN (SELECT DISTINCT {k} AS id FROM ({sql}) x) w ON w.id = r.id"""
    for f, t, k, sql in (("fact_order", "sales_order", "order_id", FACT_ORDER),
                         ("fact_order_item", "sales_order_item", "order_item_id", FACT_ORDER_ITEM),
                         ("fact_payment", "payment", "payment_id", FACT_PAYMENT),
                         ("fact_shipment", "shipment", "shipment_id", FACT_SHIPMENT),
                         ("fact_web_session", "web_session", "session_id", FACT_WEB_SESSION),
                         ("fact_nps_response", "nps_response", "nps_id", FACT_NPS_RESPONSE)))

ORDER_AMOUNT_DIFFS = f"""
SELECT count(*) AS matched_orders,
       count(*) FILTER (WHERE r.subtotal IS DISTINCT FROM f.subtotal) AS subtotal_diffs,
       count(*) FILTER (WHERE r.tax_amount IS DISTINCT FROM f.tax_amount) AS tax_diffs,
       count(*) FILTER (WHERE r.shipping_fee IS DISTINCT FROM f.shipping_fee) AS fee_diffs,
       count(*) FILTER (WHERE r.total_amount IS DISTINCT FROM f.total_amount) AS total_diffs,
       count(*) FILTER (WHERE f.amount_with_tax_without_shipping IS DISTINCT FROM r.total_amount - r.shipping_fee)
         AS derived_diffs
FROM {_ORDERS} r JOIN ({FACT_ORDER}) f ON f.order_id = r.order_id
"""

LOST_ORDER_KEYS = f"""
SELECT count(*) FILTER (WHERE r.customer_id IS NOT NULL AND f.customer_key IS NULL) AS lost_customer,
       count(*) FILTER (WHERE r.channel_id IS NOT NULL AND f.channel_key IS NULL) AS lost_channel,
       count(*) FILTER (WHERE r.order_date IS NOT NULL AND f.date_key IS NULL) AS lost_date,
       count(*) FILTER (WHERE r.store_id IS NOT NULL AND f.store_key IS NULL) AS lost_store,
       count(*) FILTER (WHERE a.address_id IS NOT NULL AND a.province_id IS NOT NULL AND f.province_key IS NULL)
         AS lost_province
FROM {_ORDERS} r JOIN ({FACT_ORDER}) f ON f.order_id = r.order_id LEFT JOIN address a ON a.address_id = r.shipping_address_id
"""

LOST_CUSTOMER_KEYS = f"""
SELECT 'web_session' AS source, count(*) FILTER (WHERE r.customer_id IS NOT NULL AND f.customer_key IS NULL) AS lost
FROM {_SESSIONS} r JOIN ({FACT_WEB_SESSION}) f ON f.session_id = r.session_id
UNION ALL
SELECT 'nps_response', count(*) FILTER (WHERE r.customer_id IS NOT NULL AND f.customer_key IS NULL)
FROM {_ANSWERS} r JOIN ({FACT_NPS_RESPONSE}) f ON f.nps_id = r.nps_id
"""

DATE_AND_SCORE_DIFFS = f"""
SELECT 'order_date' AS "check", count(*) FILTER (WHERE CAST(r.order_date AS DATE) IS DISTINCT FROM
         strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')::DATE) AS mismatches
FROM {_ORDERS} r JOIN ({FACT_ORDER}) f ON f.order_id = r.order_id
UNION ALL
SELECT 'session_date', count(*) FILTER (WHERE CAST(r.started_at AS DATE) IS DISTINCT FROM
         strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')::DATE)
FROM {_SESSIONS} r JOIN ({FACT_WEB_SESSION}) f ON f.session_id = r.session_id
UNION ALL
SELECT 'nps_date', count(*) FILTER (WHERE CAST(r.responded_at AS DATE) IS DISTINCT FROM
         strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')::DATE)
FROM {_ANSWERS} r JOIN ({FACT_NPS_RESPONSE}) f ON f.nps_id = r.nps_id
UNION ALL
SELECT 'nps_score', count(*) FILTER (WHERE r.score IS DISTINCT FROM f.score)
FROM {_ANSWERS} r JOIN ({FACT_NPS_RESPONSE}) f ON f.nps_id = r.nps_id
"""

ACTIVITY_NPS_PARITY = f"""
WITH r AS (SELECT CAST(count(DISTINCT customer_id) AS DOUBLE) AS ic,
                  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) AS an
           FROM (SELECT DISTINCT session_id, customer_id FROM web_session)),
w AS (SELECT CAST(count(DISTINCT customer_key) AS DOUBLE) AS ic,
             CAST(count(*) FILTER (WHERE customer_key IS NULL) AS DOUBLE) AS an FROM ({FACT_WEB_SESSION}) f),
rn AS (SELECT 100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS v
       FROM (SELECT DISTINCT nps_id, score FROM nps_response)),
wn AS (SELECT 100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS v
       FROM ({FACT_NPS_RESPONSE}) f)
SELECT 'identified_customers' AS metric, r.ic AS raw_value, w.ic AS warehouse_value, w.ic - r.ic AS difference FROM r, w
UNION ALL SELECT 'anonymous_sessions', r.an, w.an, w.an - r.an FROM r, w
UNION ALL SELECT 'nps', rn.v, wn.v, wn.v - rn.v FROM rn, wn
"""

PROVINCE_SALES_PARITY = f"""
WITH r AS (SELECT a.province_id AS pid, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS s
           FROM {_ORDERS} o LEFT JOIN address a ON a.address_id = o.shipping_address_id
           WHERE o.status IN ('PAID', 'FULFILLED') GROUP BY 1),
w AS (SELECT p.province_id AS pid, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS s
      FROM ({FACT_ORDER}) f LEFT JOIN {_PROVINCE_KEYS} p ON p.province_key = f.province_key
      WHERE f.status IN ('PAID', 'FULFILLED') GROUP BY 1)
SELECT coalesce(r.pid, w.pid) AS province_id, r.s AS raw_sales, w.s AS warehouse_sales,
       CAST(coalesce(w.s, 0) - coalesce(r.s, 0) AS DECIMAL(22,2)) AS difference,
       CASE WHEN coalesce(w.s, 0) - coalesce(r.s, 0) = 0 THEN 'OK' ELSE 'REVIEW' END AS status
FROM r FULL JOIN w ON r.pid IS NOT DISTINCT FROM w.pid
"""

RANKING_PARITY = f"""
WITH r AS (SELECT month, product_id, s, CAST(dense_rank() OVER (PARTITION BY month ORDER BY s DESC) AS INTEGER) AS rk
           FROM (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, l.product_id,
                        CAST(sum(l.line_total) AS DECIMAL(22,2)) AS s
                 FROM {_LINES} l JOIN {_ORDERS} o ON o.order_id = l.order_id
                 WHERE o.status IN ('PAID', 'FULFILLED') GROUP BY 1, 2)),
w AS (SELECT month, product_id, s, CAST(dense_rank() OVER (PARTITION BY month ORDER BY s DESC) AS INTEGER) AS rk
      FROM (SELECT CAST(date_trunc('month', strptime(CAST(i.date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
                   p.product_id, CAST(sum(i.line_total) AS DECIMAL(22,2)) AS s
            FROM ({FACT_ORDER_ITEM}) i JOIN {_PRODUCT_KEYS} pk ON pk.product_key = i.product_key
            JOIN product p ON p.product_id = pk.product_id
            WHERE i.order_status IN ('PAID', 'FULFILLED') GROUP BY 1, 2))
SELECT coalesce(r.month, w.month) AS month, coalesce(r.product_id, w.product_id) AS product_id, r.s AS raw_sales,
       w.s AS warehouse_sales, r.rk AS raw_rank, w.rk AS warehouse_rank
FROM r FULL JOIN w ON r.month = w.month AND r.product_id = w.product_id
WHERE r.s IS NULL OR w.s IS NULL OR r.s <> w.s OR r.rk <> w.rk
"""

_HOLIDAYS = ("DATE '2024-01-01', DATE '2024-05-01', DATE '2024-12-25', DATE '2025-01-01', DATE '2025-05-01', "
             "DATE '2025-12-25'")
_BUSINESS = "(isodow({d}) <= 5 AND {d} NOT IN (" + _HOLIDAYS + "))"

DISPATCH_DUE_DATES = f"""
WITH p AS (SELECT DISTINCT p.payment_id, p.order_id, p.paid_at FROM payment p
           WHERE p.paid_at IS NOT NULL AND p.order_id IN (SELECT order_id FROM sales_order WHERE channel_id = 1)),
c AS (SELECT CAST(unnest(generate_series(DATE '2023-12-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS d),
b AS (SELECT d FROM c WHERE {_BUSINESS.format(d='d')})
SELECT p.payment_id, p.order_id, p.paid_at,
       CASE WHEN {_BUSINESS.format(d='CAST(p.paid_at AS DATE)')} AND hour(p.paid_at) < 13 THEN CAST(p.paid_at AS DATE)
            ELSE (SELECT min(d) FROM b WHERE b.d > CAST(p.paid_at AS DATE)) END AS due_date
FROM p
"""

BUSINESS_DAY_OFFSETS = f"""
WITH c AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-09-30', INTERVAL 1 DAY)) AS DATE) AS d),
x AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
b AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM x WHERE {_BUSINESS.format(d='d')}),
n AS (SELECT unnest(range(0, 6)) AS n)
SELECT c.d AS calendar_date, CAST(n.n AS INTEGER) AS n,
       CASE WHEN n.n = 0 THEN c.d
            ELSE (SELECT b2.d FROM b b2 WHERE b2.i = (SELECT count(*) FROM b b1 WHERE b1.d <= c.d) + n.n) END AS result_date
FROM c, n
"""

COMMERCIAL_CALENDAR = f"""
WITH c AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-09-30', INTERVAL 1 DAY)) AS DATE) AS d),
t AS (SELECT d, year(d) AS y,
             (make_date(year(d), 6, 1) + CAST((7 - isodow(make_date(year(d), 6, 1))) % 7 AS INTEGER) + 14) AS jun,
             (make_date(year(d), 8, 1) + CAST((7 - isodow(make_date(year(d), 8, 1))) % 7 AS INTEGER) + 14) AS aug,
             (make_date(year(d), 10, 1) + CAST((7 - isodow(make_date(year(d), 10, 1))) % 7 AS INTEGER) + 14) AS oct
      FROM c)
SELECT d AS calendar_date, d IN ({_HOLIDAYS}) AS is_holiday, {_BUSINESS.format(d='d')} AS is_business_day,
       CAST(CASE WHEN d BETWEEN DATE '2024-05-13' AND DATE '2024-05-15' OR d BETWEEN DATE '2025-05-12' AND DATE '2025-05-14'
                 THEN 20
                 WHEN d BETWEEN DATE '2024-11-04' AND DATE '2024-11-06' OR d BETWEEN DATE '2024-11-29' AND DATE '2024-12-01'
                 THEN 15 ELSE 0 END AS INTEGER) AS discount_pct,
       (d BETWEEN DATE '2024-05-13' AND DATE '2024-05-15' OR d BETWEEN DATE '2025-05-12' AND DATE '2025-05-14'
        OR d BETWEEN DATE '2024-11-04' AND DATE '2024-11-06') AS free_shipping,
       CASE WHEN d BETWEEN jun - 10 AND jun THEN 'june' WHEN d BETWEEN aug - 7 AND aug THEN 'august'
            WHEN d BETWEEN oct - 10 AND oct THEN 'october' END AS runup,
       CASE WHEN month(d) * 100 + day(d) BETWEEN 215 AND 310 THEN 'back_to_school'
            WHEN month(d) * 100 + day(d) BETWEEN 1210 AND 1224 THEN 'festive'
            WHEN month(d) * 100 + day(d) BETWEEN 1226 AND 1231 THEN 'year_end' END AS season,
       d BETWEEN DATE '2024-07-01' AND DATE '2024-08-31' AS carrier_delay,
       (isodow(d) = 2 AND (day(d) BETWEEN 8 AND 14 OR day(d) BETWEEN 22 AND 28)) AS newsletter_day
FROM t
"""

ORDER_STREAM_DAILY_SALES = f"""
SELECT CAST(order_date AS DATE) AS calendar_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales
FROM {_ORDERS} WHERE status IN ('PAID', 'FULFILLED') GROUP BY 1
"""

_RULE_QUERIES = (PRIMARY_KEY_VIOLATIONS, FOREIGN_KEY_VIOLATIONS, ACCEPTED_VALUE_VIOLATIONS, DUPLICATE_NATURAL_KEYS,
                 NON_ASCII_EMAILS, LINE_AMOUNT_VIOLATIONS, ORDER_LINE_STRUCTURE_VIOLATIONS, ORDER_AMOUNT_VIOLATIONS,
                 CHANNEL_RULE_VIOLATIONS, SHIPPING_FEE_VIOLATIONS, PAYMENT_COUNT_VIOLATIONS, ORDER_STATE_VIOLATIONS,
                 PAYMENT_FIELD_VIOLATIONS, SHIPMENT_FIELD_VIOLATIONS, PERIOD_AND_CUTOFF_VIOLATIONS,
                 SIGNUP_AND_SESSION_TIME_VIOLATIONS, STORE_HOURS_VIOLATIONS, SHARED_CUSTOMER_ADDRESSES,
                 ONLINE_ORDERS_WITHOUT_SESSION, NPS_WITHOUT_ELIGIBLE_ORDER, INACTIVE_CUSTOMERS_WITH_RECENT_ORDERS)

_RULE_PAIRS = (
    [("primary_key", t) for t in ("province", "product_category", "product", "retail_store", "customer_account",
                                  "address", "sales_order", "sales_order_item", "payment", "shipment", "web_session",
                                  "nps_response")]
    + [(f"foreign_key:{c}.{col}", c) for c, _, col, _, _ in _FK_LINKS]
    + [("foreign_key:sales_order.channel_id", "sales_order"), ("foreign_key:nps_response.channel_id", "nps_response")]
    + [(f"accepted_values:{t}.{c}", t) for t, c in (
        ("customer_account", "status"), ("product", "status"), ("sales_order", "status"),
        ("sales_order", "currency_code"), ("address", "country_code"), ("payment", "method"), ("payment", "status"),
        ("shipment", "status"))]
    + [("score_range", "nps_response"), ("positive_quantity", "sales_order_item"),
       ("unique:customer_account.email", "customer_account"), ("unique:product.sku", "product"),
       ("unique:province.code", "province"), ("ascii_email", "customer_account"),
       ("line_total_formula", "sales_order_item"), ("price_matches_list", "sales_order_item"),
       ("one_line_per_product", "sales_order"), ("order_has_lines", "sales_order"),
       ("subtotal_matches_lines", "sales_order"), ("tax_matches_rate", "sales_order"), ("total_formula", "sales_order"),
       ("store_null_iff_online", "sales_order"), ("carry_out_not_shipped", "sales_order"),
       ("online_not_sent_to_store", "sales_order"), ("shipping_fee_tariff", "sales_order"),
       ("one_payment_per_order", "sales_order"), ("at_most_one_shipment", "shipment"),
       ("payment_matches_total", "payment"), ("valid_state_combination", "sales_order"),
       ("paid_online_has_shipment", "sales_order"), ("payment_fields_match_status", "payment"),
       ("method_allowed_for_channel", "payment"), ("paid_after_order", "payment"),
       ("store_payment_immediate", "payment"), ("shipment_fields_match_status", "shipment")]
    + [(f"nothing_after_cutoff:{c}", t) for t, c in (
        ("customer_account", "created_at"), ("address", "created_at"), ("sales_order", "order_date"),
        ("payment", "paid_at"), ("shipment", "shipped_at"), ("shipment", "delivered_at"), ("web_session", "started_at"),
        ("web_session", "ended_at"), ("nps_response", "responded_at"))]
    + [("order_in_period", "sales_order"), ("order_after_signup", "sales_order"),
       ("address_before_order:billing", "sales_order"), ("address_before_order:shipping", "sales_order"),
       ("session_after_signup", "web_session"), ("session_end_after_start", "web_session"),
       ("store_opening_hours", "sales_order"), ("address_single_owner", "address"),
       ("online_order_in_session", "sales_order"), ("nps_after_eligible_order", "nps_response"),
       ("inactive_has_no_recent_order", "customer_account")])

SOURCE_QUALITY_AUDIT = (
    "WITH v AS (" + " UNION ALL ".join(f"SELECT * FROM ({q})" for q in _RULE_QUERIES) + "), "
    "cat(rule, table_name) AS (VALUES " + ", ".join(f"('{r}', '{t}')" for r, t in _RULE_PAIRS) + "), "
    "c AS (SELECT rule, table_name, count(*) AS n, "
    "list(key ORDER BY key) FILTER (WHERE key IS NOT NULL) AS ks FROM v GROUP BY rule, table_name) "
    "SELECT cat.rule, cat.table_name, CAST(coalesce(c.n, 0) AS BIGINT) AS cases, coalesce(c.n, 0) = 0 AS passed, "
    "coalesce(list_slice(c.ks, 1, 5), CAST([] AS VARCHAR[])) AS sample_keys "
    "FROM cat LEFT JOIN c ON c.rule = cat.rule AND c.table_name = cat.table_name")

PRODUCT_RANKING_POSITIONS = f"""
WITH s AS (SELECT m.product_key, coalesce(p.name, 'Unknown product') AS product,
                  CAST(sum(m.product_sales) AS DECIMAL(22,2)) AS product_sales
           FROM ({MART_DAILY_PRODUCT_SALES}) m LEFT JOIN {_PRODUCT_KEYS} p ON p.product_key = m.product_key
           WHERE m.channel_key = 1 GROUP BY m.product_key, p.name)
SELECT product_key, product, product_sales,
       CAST(row_number() OVER (ORDER BY product_sales DESC, product COLLATE NOCASE.NOACCENT, product_key) AS INTEGER)
         AS position
FROM s
"""

RAW_EXTRACT_LANDING = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_landed, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
    f"(SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys, "
    f"(SELECT count(*) FROM {t} WHERE {k} IS NULL) AS null_keys"
    for t, k in (("province", "province_id"), ("product_category", "category_id"), ("product", "product_id"),
                 ("retail_store", "store_id"), ("customer_account", "customer_id"), ("address", "address_id"),
                 ("sales_order", "order_id"), ("sales_order_item", "order_item_id"), ("payment", "payment_id"),
                 ("shipment", "shipment_id"), ("web_session", "session_id"), ("nps_response", "nps_id")))

_TABLE_SQL = (("dim_product", DIM_PRODUCT), ("dim_customer", DIM_CUSTOMER), ("dim_channel", DIM_CHANNEL),
              ("dim_province", DIM_PROVINCE), ("dim_store", DIM_STORE), ("dim_date", DIM_DATE),
              ("fact_order", FACT_ORDER), ("fact_order_item", FACT_ORDER_ITEM), ("fact_payment", FACT_PAYMENT),
              ("fact_shipment", FACT_SHIPMENT), ("fact_web_session", FACT_WEB_SESSION),
              ("fact_nps_response", FACT_NPS_RESPONSE), ("mart_daily_sales", MART_DAILY_SALES),
              ("mart_daily_product_sales", MART_DAILY_PRODUCT_SALES), ("mart_ticket_cube", MART_TICKET_CUBE),
              ("mart_nps_cube", MART_NPS_CUBE), ("mart_active_users", MART_ACTIVE_USERS),
              ("mart_daily_sessions_by_source", MART_DAILY_SESSIONS_BY_SOURCE))

WAREHOUSE_FULL_REFRESH = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM ({q}) x) AS row_count" for n, q in _TABLE_SQL)

MART_EXPORT_ROUNDTRIP = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM ({q}) x) AS rows_written, "
    + (f"(SELECT count(*) FROM ({q}) x) AS rows_read_back" if n.startswith("mart_")
       else "CAST(NULL AS BIGINT) AS rows_read_back")
    for n, q in _TABLE_SQL)

ORACLE_SQL: dict[str, str] = {
    "total_sales": TOTAL_SALES,
    "average_ticket": AVERAGE_TICKET,
    "active_users": ACTIVE_USERS,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "nps_overall": NPS_OVERALL,
    "daily_nps_by_channel": DAILY_NPS_BY_CHANNEL,
    "daily_sales": DAILY_SALES,
    "sales_by_province": SALES_BY_PROVINCE,
    "monthly_product_ranking": MONTHLY_PRODUCT_RANKING,
    "mart_daily_sales": MART_DAILY_SALES,
    "mart_daily_product_sales": MART_DAILY_PRODUCT_SALES,
    "mart_daily_sessions_by_source": MART_DAILY_SESSIONS_BY_SOURCE,
    "mart_ticket_cube": MART_TICKET_CUBE,
    "mart_nps_cube": MART_NPS_CUBE,
    "mart_active_users": MART_ACTIVE_USERS,
    "dim_province": DIM_PROVINCE,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_store": DIM_STORE,
    "dim_date": DIM_DATE,
    "dim_channel": DIM_CHANNEL,
    "fact_order": FACT_ORDER,
    "fact_order_item": FACT_ORDER_ITEM,
    "fact_payment": FACT_PAYMENT,
    "fact_shipment": FACT_SHIPMENT,
    "fact_web_session": FACT_WEB_SESSION,
    "fact_nps_response": FACT_NPS_RESPONSE,
    "non_ascii_emails": NON_ASCII_EMAILS,
    "duplicate_natural_keys": DUPLICATE_NATURAL_KEYS,
    "store_hours_violations": STORE_HOURS_VIOLATIONS,
    "order_amount_violations": ORDER_AMOUNT_VIOLATIONS,
    "line_amount_violations": LINE_AMOUNT_VIOLATIONS,
    "inactive_customers_with_recent_orders": INACTIVE_CUSTOMERS_WITH_RECENT_ORDERS,
    "shared_customer_addresses": SHARED_CUSTOMER_ADDRESSES,
    "online_orders_without_session": ONLINE_ORDERS_WITHOUT_SESSION,
    "payment_count_violations": PAYMENT_COUNT_VIOLATIONS,
    "dormant_customers": DORMANT_CUSTOMERS,
    "survey_schedule": SURVEY_SCHEDULE,
    "sales_slice": SALES_SLICE,
    "monthly_sales_series": MONTHLY_SALES_SERIES,
    "province_breakdown": PROVINCE_BREAKDOWN,
    "activity_series": ACTIVITY_SERIES,
    "nps_series": NPS_SERIES,
    "nps_distribution": NPS_DISTRIBUTION,
    "kpi_cards": KPI_CARDS,
    "filter_options": FILTER_OPTIONS,
    "missing_province_by_channel": MISSING_PROVINCE_BY_CHANNEL,
    "amount_identities": AMOUNT_IDENTITIES,
    "header_vs_lines": HEADER_VS_LINES,
    "sales_parity": SALES_PARITY,
    "reprice_orders": REPRICE_ORDERS,
    "primary_key_violations": PRIMARY_KEY_VIOLATIONS,
    "monthly_scorecard": MONTHLY_SCORECARD,
    "foreign_key_violations": FOREIGN_KEY_VIOLATIONS,
    "accepted_value_violations": ACCEPTED_VALUE_VIOLATIONS,
    "order_line_structure_violations": ORDER_LINE_STRUCTURE_VIOLATIONS,
    "channel_rule_violations": CHANNEL_RULE_VIOLATIONS,
    "shipping_fee_violations": SHIPPING_FEE_VIOLATIONS,
    "order_state_violations": ORDER_STATE_VIOLATIONS,
    "payment_field_violations": PAYMENT_FIELD_VIOLATIONS,
    "shipment_field_violations": SHIPMENT_FIELD_VIOLATIONS,
    "period_and_cutoff_violations": PERIOD_AND_CUTOFF_VIOLATIONS,
    "signup_and_session_time_violations": SIGNUP_AND_SESSION_TIME_VIOLATIONS,
    "nps_without_eligible_order": NPS_WITHOUT_ELIGIBLE_ORDER,
    "control_totals": CONTROL_TOTALS,
    "fact_key_coverage": FACT_KEY_COVERAGE,
    "order_amount_diffs": ORDER_AMOUNT_DIFFS,
    "lost_order_keys": LOST_ORDER_KEYS,
    "lost_customer_keys": LOST_CUSTOMER_KEYS,
    "date_and_score_diffs": DATE_AND_SCORE_DIFFS,
    "activity_nps_parity": ACTIVITY_NPS_PARITY,
    "province_sales_parity": PROVINCE_SALES_PARITY,
    "ranking_parity": RANKING_PARITY,
    "dispatch_due_dates": DISPATCH_DUE_DATES,
    "business_day_offsets": BUSINESS_DAY_OFFSETS,
    "commercial_calendar": COMMERCIAL_CALENDAR,
    "order_stream_daily_sales": ORDER_STREAM_DAILY_SALES,
    "session_activity_stream": DAILY_ACTIVE_USERS,
    "source_quality_audit": SOURCE_QUALITY_AUDIT,
    "product_ranking_positions": PRODUCT_RANKING_POSITIONS,
    "raw_extract_landing": RAW_EXTRACT_LANDING,
    "warehouse_full_refresh": WAREHOUSE_FULL_REFRESH,
    "mart_export_roundtrip": MART_EXPORT_ROUNDTRIP,
}

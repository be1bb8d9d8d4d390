"""DuckDB SQL equivalents of the sales and customer reports."""

from ordertide.queries import common_sql as sql

_SALES = f"""{sql.CURRENT_ORDERS},
sales AS (SELECT * FROM current_orders WHERE status <> 'cancelled'),
product_sales AS (SELECT * FROM sales WHERE product_id IS NOT NULL)"""

DAILY_REVENUE_TREND = f"""
WITH {_SALES}, days AS (
    SELECT order_date, count(*) AS orders, sum(amount) AS revenue, avg(amount) AS mean,
        row_number() OVER (ORDER BY order_date) AS place
    FROM sales WHERE order_date BETWEEN DATE '2024-12-16' AND DATE '2026-01-14' GROUP BY order_date)
SELECT order_date, strftime(order_date, '%a') AS day_name, orders AS total_orders,
    revenue::DOUBLE AS daily_revenue, mean::DOUBLE AS avg_order_value,
    (SELECT sum(e.revenue) FROM days e WHERE days.place - e.place BETWEEN 0 AND 6)::DOUBLE
        AS revenue_7d_rolling
FROM days
"""

TOP_PRODUCTS = f"""
WITH {_SALES}
SELECT product_id, product_category, count(*) AS total_orders,
    sum(quantity)::BIGINT AS total_units_sold, sum(amount)::DOUBLE AS total_revenue,
    avg(unit_price)::DOUBLE AS avg_unit_price,
    {sql.rounded_quotient("100 * sum(amount)", "SELECT sum(amount) FROM product_sales")} AS revenue_share_pct
FROM product_sales GROUP BY product_id, product_category
ORDER BY sum(amount) DESC NULLS LAST, product_id LIMIT 10
"""

PRODUCT_ABC_CLASSES = f"""
WITH {sql.CURRENT_ORDERS}, products AS (
    SELECT product_id, {sql.CATEGORY} AS product_category,
        coalesce(sum(amount) FILTER (status <> 'cancelled'), 0) AS revenue
    FROM current_orders WHERE product_id IS NOT NULL GROUP BY product_id
), placed AS (
    SELECT *, sum(greatest(revenue, 0)) OVER () AS total,
        total - sum(greatest(revenue, 0)) OVER (ORDER BY revenue) AS above
    FROM products)
SELECT product_id, product_category, revenue::DOUBLE AS total_revenue,
    {sql.rounded_quotient("100 * above", "total")} AS pct_above,
    CASE WHEN above < 0.8 * total THEN 'A' WHEN above < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM placed
"""

STATUS_FUNNEL = f"""
WITH {sql.CURRENT_ORDERS}
SELECT status, list_position(list_value{sql.STATUSES}, status)::INTEGER AS funnel_position,
    count(*) AS order_count, sum(amount)::DOUBLE AS total_revenue,
    {sql.rounded_quotient("100 * count(*)", "SELECT count(*) FROM current_orders")} AS pct_of_total,
    avg({sql.hours_between("date_trunc('hour', created_at)", "date_trunc('hour', updated_at)")})
        AS avg_hours_in_status
FROM current_orders GROUP BY status
"""

CATEGORY_WEEK_OVER_WEEK = f"""
WITH {_SALES}, weeks AS (
    SELECT product_category, order_date - (isodow(order_date) - 1)::INTEGER AS week_start,
        sum(amount) AS revenue
    FROM product_sales WHERE order_date >= DATE '2024-12-18' GROUP BY ALL)
SELECT this.product_category, this.week_start, this.revenue::DOUBLE AS weekly_revenue,
    prior.revenue::DOUBLE AS prev_week_revenue,
    {sql.rounded_quotient("100 * (this.revenue - prior.revenue)", "prior.revenue")} AS wow_change_pct
FROM weeks this ASOF LEFT JOIN weeks prior
    ON this.product_category = prior.product_category AND this.week_start > prior.week_start
"""

SALES_OVERVIEW_ROLLUP = f"""
WITH {_SALES}, cells AS (
    SELECT * REPLACE (isodow(order_date) >= 6 AS is_weekend),
        date_trunc('month', order_date)::DATE AS order_month
    FROM product_sales WHERE order_date IS NOT NULL)
SELECT order_month, product_category, is_weekend, count(*) AS total_orders,
    count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DOUBLE AS revenue
FROM cells GROUP BY CUBE (order_month, product_category, is_weekend) HAVING count(*) > 0
"""

REVENUE_PERIOD_TO_DATE = f"""
WITH {_SALES}, dated AS (
    SELECT product_category, order_date AS date_id, amount FROM product_sales
    WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2025-01-15'
), calendar AS (
    SELECT product_category,
        unnest(generate_series(min(date_id), DATE '2025-01-15', INTERVAL 1 DAY))::DATE AS date_id
    FROM dated GROUP BY product_category
), days AS (
    SELECT product_category, date_id, coalesce(sum(amount), 0) AS revenue
    FROM calendar LEFT JOIN dated USING (product_category, date_id) GROUP BY ALL)
SELECT d.product_category, d.date_id, d.revenue::DOUBLE AS daily_revenue,
    (sum(e.revenue) FILTER (month(e.date_id) = month(d.date_id)))::DOUBLE AS revenue_mtd,
    (sum(e.revenue) FILTER (quarter(e.date_id) = quarter(d.date_id)))::DOUBLE AS revenue_qtd,
    sum(e.revenue)::DOUBLE AS revenue_ytd
FROM days d JOIN days e ON e.product_category = d.product_category
    AND year(e.date_id) = year(d.date_id) AND e.date_id <= d.date_id
GROUP BY d.product_category, d.date_id, d.revenue
"""

FULFILLMENT_PERFORMANCE = f"""
WITH {sql.CURRENT_ORDERS}, fulfilled AS (
    SELECT product_category, date_trunc('month', order_date)::DATE AS order_month,
        {sql.FULFILLMENT_DAYS} AS days
    FROM current_orders WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND days IS NOT NULL
), placed AS (
    SELECT *, cume_dist() OVER (PARTITION BY product_category, order_month ORDER BY days) AS share
    FROM fulfilled)
SELECT product_category, order_month, count(*) AS fulfilled_orders, avg(days) AS avg_days,
    min(days) FILTER (share >= 0.5) AS median_days, min(days) FILTER (share >= 0.9) AS p90_days,
    max(days) AS max_days
FROM placed GROUP BY ALL
"""

CUSTOMER_SEGMENTS = f"""
WITH {_SALES}, customers AS (
    SELECT customer_id, count(*) AS orders, sum(amount) AS total, avg(amount) AS mean
    FROM sales GROUP BY customer_id)
SELECT customer_segment, count(customer_id) AS customer_count,
    {sql.rounded_quotient("fsum(mean)", "count(mean)")} AS avg_order_value,
    {sql.rounded_quotient("sum(total)", "count(total)")} AS avg_lifetime_value,
    {sql.rounded_quotient("sum(orders)", "count(*)", 1)} AS avg_orders_per_customer
FROM customers ASOF JOIN (
    VALUES (1, '1 order (one-time)'), (2, '2-3 orders (occasional)'), (4, '4-7 orders (regular)'),
        (8, '8+ orders (loyal)')) AS bands(fewest, customer_segment) ON orders >= fewest
GROUP BY customer_segment
"""

CUSTOMER_LIFETIME_STATS = f"""
WITH {_SALES}
SELECT customer_id, count(*) AS total_orders, sum(amount)::DOUBLE AS lifetime_value,
    avg(amount)::DOUBLE AS avg_order_value, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    if(sum(amount) IS NULL, NULL, rank() OVER (ORDER BY sum(amount) DESC NULLS LAST)) AS value_rank
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {_SALES}, dated AS (
    SELECT customer_id, amount, order_date,
        date_trunc('week', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_week, ((order_date - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    100 * count(DISTINCT customer_id) / cohort_size AS retention_pct,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM dated JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3
"""

"""DuckDB reference SQL for the lifecycle queries."""

from ordertide.queries import common_sql as sql

_VERSION_TRANSITIONS = f"""{sql.VERSIONS}, steps AS (
    SELECT *, lag(status) OVER timeline AS prev_status,
        lag(updated_at) OVER timeline AS prev_updated_at,
        lead(updated_at, 1, TIMESTAMP '9999-12-31') OVER timeline AS next_updated_at
    FROM versions WINDOW timeline AS (PARTITION BY order_id ORDER BY updated_at))"""

_STATUS_INTERVALS = f"""{_VERSION_TRANSITIONS}, spells AS (
    SELECT order_id, spell_no, status, min(updated_at) AS valid_from, count(*) AS version_count
    FROM (SELECT *, (count(*) FILTER (status IS DISTINCT FROM prev_status)
            OVER (PARTITION BY order_id ORDER BY updated_at))::INTEGER AS spell_no FROM steps)
    GROUP BY ALL)"""

ORDER_STATUS_HISTORY = f"""
WITH {_STATUS_INTERVALS}
SELECT s.order_id, s.spell_no, s.status, s.valid_from, n.valid_from AS valid_to,
    n.order_id IS NULL AS is_current, s.version_count
FROM spells s LEFT JOIN spells n ON n.order_id = s.order_id AND n.spell_no = s.spell_no + 1
"""

STATUS_TRANSITION_VIOLATIONS = f"""
WITH {_VERSION_TRANSITIONS}
SELECT order_id, updated_at, status, prev_status, prev_updated_at,
    if(prev_status || ' ' || status
            IN ('pending shipped', 'pending delivered', 'processing delivered'),
        'skipped_step', 'illegal') AS violation
FROM steps
WHERE status <> prev_status AND prev_status || ' ' || status NOT IN ('pending processing',
    'pending cancelled', 'processing shipped', 'processing cancelled', 'shipped delivered')
"""

STATUS_TRANSITION_TIMES = f"""
WITH {_STATUS_INTERVALS}, moves AS (
    SELECT s.status AS from_status, n.status AS to_status,
        {sql.hours_between("s.valid_from", "n.valid_from")} AS wait
    FROM spells s JOIN spells n ON n.order_id = s.order_id AND n.spell_no = s.spell_no + 1)
SELECT from_status, to_status, count(*) AS change_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share_of_exits,
    avg(wait) AS avg_wait_hours, median(wait) AS median_wait_hours
FROM moves GROUP BY from_status, to_status
"""

STALLED_ORDERS = f"""
WITH {_STATUS_INTERVALS}, stays AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY spell_no) AS valid_to,
        epoch_us((SELECT max(batch_ts) FROM order_changes)) - epoch_us(valid_from) AS waiting
    FROM spells
), medians AS (
    SELECT status, median(epoch_us(valid_to) - epoch_us(valid_from)) AS usual FROM stays
    WHERE status IN ('pending', 'processing', 'shipped') GROUP BY status)
SELECT order_id, status, valid_from AS waiting_since, waiting / 3600e6 AS hours_waiting,
    usual / 3600e6 AS median_hours
FROM stays JOIN medians USING (status) WHERE valid_to IS NULL AND waiting > 3 * usual
"""

ORDER_AMENDMENTS = f"WITH {_VERSION_TRANSITIONS}\n" + "\nUNION ALL\n".join(
    f"""SELECT n.order_id, n.updated_at, o.status AS status_before, '{name}' AS column_name,
        o.{name}::VARCHAR AS old_value, n.{name}::VARCHAR AS new_value
    FROM steps n JOIN steps o ON o.order_id = n.order_id AND o.updated_at = n.prev_updated_at
    WHERE o.{name} IS DISTINCT FROM n.{name}"""
    for name in ("customer_id", "product_id", "quantity", "unit_price")
)

DAILY_OPEN_BACKLOG = f"""
WITH {_VERSION_TRANSITIONS}, days AS (
    SELECT unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE,
        INTERVAL 1 DAY))::DATE AS backlog_date
    FROM versions
), grid AS (SELECT backlog_date, unnest(['pending', 'processing', 'shipped']) AS status FROM days)
SELECT backlog_date, grid.status, count(order_id) AS open_orders,
    coalesce(sum({sql.AMOUNT}), 0)::DOUBLE AS open_amount
FROM grid LEFT JOIN steps ON steps.status = grid.status
    AND updated_at::DATE <= backlog_date AND backlog_date < next_updated_at::DATE
GROUP BY backlog_date, grid.status
"""

ORDERS_AS_OF = f"""
WITH {_VERSION_TRANSITIONS}
SELECT as_of, order_id, status, updated_at, {sql.AMOUNT}::DOUBLE AS total_amount,
    EXISTS (SELECT 1 FROM valid v WHERE v.order_id = steps.order_id
        AND v.updated_at = steps.updated_at AND v.batch_ts <= as_of) AS was_known
FROM (VALUES (TIMESTAMP '2025-02-01'), (TIMESTAMP '2025-03-01'), (TIMESTAMP '2025-04-01'))
    AS moments(as_of)
JOIN steps ON updated_at <= as_of AND as_of < next_updated_at
"""

REVENUE_RESTATEMENTS = f"""
WITH {sql.VALID_CHANGES}, seen AS (
    SELECT b.as_of, created_at::DATE AS order_date, {sql.AMOUNT} AS amount, status,
        row_number() OVER (PARTITION BY b.as_of, order_id ORDER BY {sql.LATEST_CHANGE_ORDERING}) = 1
            AS stands
    FROM (SELECT DISTINCT batch_ts AS as_of FROM valid) b JOIN valid ON batch_ts <= b.as_of
), revenues AS (
    SELECT as_of, order_date,
        coalesce(sum(amount) FILTER (stands AND status <> 'cancelled'), 0) AS revenue
    FROM seen WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT as_of AS batch_ts, order_date,
    (revenue - lag(revenue, 1, 0) OVER (PARTITION BY order_date ORDER BY as_of))::DOUBLE
        AS revenue_change,
    revenue::DOUBLE AS revenue_after
FROM revenues QUALIFY revenue_change <> 0
"""

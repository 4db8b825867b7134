"""DuckDB reference queries for the historical demand reports."""

from branchcast.plans.defaults_sql import (
    DEMAND,
    HORIZON_DAYS,
    MEMBERS,
    PAST_DAYS,
    RUN_DATE,
    SINCE,
)
from branchcast.plans.forecast_sql import stage_ctes

_BRANCH_DAYS = f"""{DEMAND}, {PAST_DAYS},
branch_days AS (
    SELECT branch_id, ready_date, count(order_id) AS demand
    FROM (SELECT DISTINCT branch_id FROM demand WHERE ready_date < {RUN_DATE}) CROSS JOIN past_days
    LEFT JOIN demand USING (branch_id, ready_date) GROUP BY ALL
)"""

DEMAND_GAPS = f"""
WITH {_BRANCH_DAYS}
SELECT branch_id, min(ready_date) AS first_date, max(ready_date) AS last_date,
       count(*)::INT AS n_days,
       CASE WHEN first_date = {SINCE} THEN 'before_first_order'
            WHEN last_date = {RUN_DATE} - 1 THEN 'after_last_order' ELSE 'pause' END AS kind
FROM (
    SELECT *, sum(demand) OVER (PARTITION BY branch_id ORDER BY ready_date) AS so_far
    FROM branch_days
) WHERE demand = 0 GROUP BY branch_id, so_far HAVING count(*) >= 3
"""

DEMAND_ANOMALIES = f"""
WITH {_BRANCH_DAYS}
SELECT *, (demand - expected) / sqrt(greatest(expected, 1)) AS score FROM (
    SELECT *, median(demand) OVER (
        PARTITION BY branch_id, isodow(ready_date) ORDER BY ready_date
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS expected
    FROM branch_days
) WHERE ready_date >= {SINCE} + 28 AND abs(score) > 4
"""

BOOKING_CURVE = f"""
WITH {DEMAND}
SELECT service_type_id, isodow(ready_date)::INT AS weekday, n::INT AS days_ahead, count(*) AS total,
       count(*) FILTER (ready_date - created_ts::DATE >= n) AS booked,
       booked / total AS booked_share
FROM demand, range(22) AS t(n) WHERE ready_date < {RUN_DATE} AND created_ts IS NOT NULL
GROUP BY 1, 2, 3
"""

NEW_BRANCH_FORECAST = f"""
WITH {DEMAND}, {MEMBERS}, {HORIZON_DAYS},
ages AS (SELECT branch_id, min(ready_date) >= {RUN_DATE} - 28 AS is_new FROM demand GROUP BY ALL),
neighbours AS (
    SELECT DISTINCT a.branch_id, b.branch_id AS peer
    FROM members AS a JOIN members AS b USING (city)
),
peers AS (
    SELECT a.branch_id, b.branch_id AS peer, if(n.peer IS NULL, 'network', 'city') AS basis
    FROM ages AS a JOIN ages AS b ON a.is_new AND NOT b.is_new
    LEFT JOIN neighbours AS n ON n.branch_id = a.branch_id AND n.peer = b.branch_id
    QUALIFY basis = min(basis) OVER (PARTITION BY a.branch_id)
),
recent AS (
    SELECT branch_id AS peer, service_type_id, isodow(ready_date) AS weekday, count(*) AS orders
    FROM demand WHERE ready_date BETWEEN {RUN_DATE} - 28 AND {RUN_DATE} - 1 GROUP BY ALL
)
SELECT branch_id, service_type_id, forecast_date, basis, count(*) AS n_peers,
       coalesce(sum(orders), 0) / (4 * count(*)) AS forecast
FROM (
    SELECT *, isodow(forecast_date) AS weekday
    FROM peers, horizon_days, (SELECT DISTINCT service_type_id FROM demand)
) LEFT JOIN recent USING (peer, service_type_id, weekday) GROUP BY ALL
"""

LIKE_FOR_LIKE_DEMAND_INDEX = f"""
WITH RECURSIVE {_BRANCH_DAYS}, {MEMBERS},
fits AS (
    SELECT 0 AS step, city, branch_id, ready_date, demand, 1::DOUBLE AS day_index
    FROM (
        SELECT * FROM branch_days
        WINDOW branch AS (PARTITION BY branch_id)
        QUALIFY ready_date BETWEEN min(if(demand > 0, ready_date, NULL)) OVER branch
                               AND max(if(demand > 0, ready_date, NULL)) OVER branch
    ) JOIN members USING (branch_id)
    UNION ALL
    SELECT step + 1, city, branch_id, ready_date, demand,
           sum(demand) OVER (PARTITION BY city, ready_date)
           / sum(size) OVER (PARTITION BY city, ready_date)
    FROM (
        SELECT *, sum(demand) OVER (PARTITION BY city, branch_id)
                  / sum(day_index) OVER (PARTITION BY city, branch_id) AS size
        FROM fits WHERE step < 20
    )
)
SELECT city, ready_date, count(*) AS active_branches, sum(demand)::BIGINT AS demand,
       max(day_index) / avg(max(day_index)) OVER (PARTITION BY city) AS demand_index
FROM fits WHERE step = 20 GROUP BY city, ready_date
"""

EXACT_DISTINCT_ORDERS = f"""
WITH {DEMAND}
SELECT CASE grouping(city, week_start) WHEN 0 THEN 'city_week' WHEN 1 THEN 'city'
            WHEN 2 THEN 'week' ELSE 'network' END AS rollup_level,
       city, week_start, count(DISTINCT order_id) AS distinct_orders
FROM (SELECT *, date_trunc('week', ready_date)::DATE AS week_start FROM demand)
LEFT JOIN branch_cities USING (branch_id)
GROUP BY CUBE (city, week_start) HAVING count(*) > 0
"""

HOURLY_LOAD_QUANTILES = f"""{stage_ctes()}
SELECT city, service_type_id, len(loads) AS n_hours, loads[(50 * len(loads) + 99) // 100] AS p50,
       loads[(90 * len(loads) + 99) // 100] AS p90, loads[(99 * len(loads) + 99) // 100] AS p99,
       loads[-1] AS max_count
FROM (
    SELECT city, service_type_id, list(order_count ORDER BY order_count) AS loads
    FROM training GROUP BY ALL
)
"""

BUSIEST_SLOTS = f"""
WITH {DEMAND}
SELECT * FROM (
    SELECT branch_id, isodow(ready_ts)::INT AS weekday, hour(ready_ts)::INT AS hour,
           count(*) AS estimated_demand
    FROM demand GROUP BY ALL
), (SELECT count(*) AS total_demand FROM demand)
WHERE estimated_demand * 1000 >= total_demand
"""

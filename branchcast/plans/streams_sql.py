"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from branchcast.plans.defaults_sql import DEMAND, SINCE, demand_subquery
from branchcast.plans.orders_sql import ORDER_CHANGES_MERGE

HOURLY_DEMAND = f"""
WITH {DEMAND}
SELECT branch_id, service_type_id, hour_ts, count(*) AS order_count FROM demand GROUP BY ALL
"""

NET_DAILY_DEMAND = f"""
SELECT branch_id, service_type_id, ready_date, count(*) AS order_count
FROM {demand_subquery(f"({ORDER_CHANGES_MERGE})")} GROUP BY ALL
"""

ACTUAL_CITY_TRENDS = f"""
WITH {DEMAND},
located AS (
    SELECT city, service_type_id, order_id, (ready_date - {SINCE}) // 7 + 1 AS x
    FROM demand JOIN branch_cities USING (branch_id) WHERE city IS NOT NULL AND x <= 16
),
weekly AS (
    SELECT city, service_type_id, x, count(order_id) AS y
    FROM (SELECT DISTINCT city, service_type_id FROM located) CROSS JOIN range(1, 17) AS t(x)
    LEFT JOIN located USING (city, service_type_id, x) GROUP BY ALL
)
SELECT city, service_type_id, sum(y)::BIGINT AS total_orders,
       (16 * sum(x * y) - sum(x) * sum(y)) / (16 * sum(x * x) - sum(x) * sum(x)) AS slope,
       (sum(y) * sum(x * x) - sum(x) * sum(x * y)) / (16 * sum(x * x) - sum(x) * sum(x))
       AS intercept
FROM weekly GROUP BY ALL
"""

FORECAST_OVERRUNS = f"""
SELECT * FROM ({HOURLY_DEMAND}) JOIN (
    SELECT branch_id, service_type_id, forecast_date + to_hours(hour) AS hour_ts, forecast, run_date
    FROM forecast_history WHERE detail_level = 'hourly' AND hour BETWEEN 0 AND 23
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, service_type_id, forecast_date, hour
        ORDER BY run_date DESC, forecast DESC
    ) = 1
) USING (branch_id, service_type_id, hour_ts)
WHERE order_count >= 5 AND order_count > 2 * forecast
"""

"""DuckDB reference query for daily exponential smoothing, the only model expressible in SQL."""

from branchcast.plans.defaults_sql import DEMAND, HORIZON_DAYS, PAST_DAYS, RUN_DATE

SMOOTHED_DAILY_FORECAST = f"""
WITH RECURSIVE {DEMAND}, {PAST_DAYS}, {HORIZON_DAYS},
observed AS (
    SELECT branch_id, service_type_id, list(y ORDER BY ready_date) AS ys FROM (
        SELECT branch_id, service_type_id, ready_date, count(order_id)::DOUBLE AS y
        FROM (SELECT DISTINCT branch_id, service_type_id FROM demand WHERE ready_date < {RUN_DATE})
        CROSS JOIN past_days
        LEFT JOIN demand USING (branch_id, service_type_id, ready_date) GROUP BY ALL
    ) GROUP BY ALL
),
states AS (
    SELECT branch_id, service_type_id, ys[8:] AS rest, list_avg(ys[1:7]) AS level,
           0::DOUBLE AS trend, [y - list_avg(ys[1:7]) FOR y IN ys[1:7]] AS offsets
    FROM observed
    UNION ALL
    SELECT branch_id, service_type_id, rest[2:], new_level,
           0.02 * (new_level - level) + 0.98 * trend,
           list_append(offsets[2:], 0.1 * (rest[1] - new_level) + 0.9 * offsets[1])
    FROM (
        SELECT *, 0.2 * (rest[1] - offsets[1]) + 0.8 * (level + trend) AS new_level
        FROM states WHERE len(rest) > 0
    )
)
SELECT branch_id, service_type_id, forecast_date, if(estimate < 0.001, 0, estimate) AS forecast
FROM (
    SELECT *, forecast_date - {RUN_DATE} AS lead,
           level + (lead + 1) * trend + offsets[lead % 7 + 1] AS estimate
    FROM states, horizon_days WHERE len(rest) = 0
)
"""

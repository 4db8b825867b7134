"""DuckDB SQL reference queries for forecast history analytics."""

from branchcast.plans.defaults_sql import DEMAND, MEMBERS, RUN_DATE

_TABLES = f"""
WITH {DEMAND},
slots AS (
    SELECT branch_id, service_type_id, detail_level, forecast_date, hour,
           max(forecast) AS forecast, run_date
    FROM forecast_history GROUP BY ALL
),
hourly_slots AS (SELECT * FROM slots WHERE detail_level = 'hourly' AND hour BETWEEN 0 AND 23),
days AS (
    SELECT branch_id, service_type_id, forecast_date, run_date, sum(forecast)::BIGINT AS forecast
    FROM slots GROUP BY ALL
),
scored_days AS (
    SELECT days.*, coalesce(orders, 0) AS actual FROM days LEFT JOIN (
        SELECT branch_id, service_type_id, ready_date AS forecast_date, count(*) AS orders
        FROM demand GROUP BY ALL
    ) USING (branch_id, service_type_id, forecast_date)
)"""

_LATEST_RUN_FILTER = "QUALIFY run_date = max(run_date) OVER (PARTITION BY branch_id, service_type_id, forecast_date)"
_SERIES_JOIN_CONDITION = (
    "d.branch_id = f.branch_id AND d.service_type_id = f.service_type_id"
)

LATEST_FORECAST = f"{_TABLES} SELECT * FROM slots {_LATEST_RUN_FILTER}"

FORECAST_HISTORY_AUDIT = """
WITH placed AS (
    SELECT *, forecast_date - run_date AS lead,
           CASE WHEN detail_level = 'hourly' AND hour BETWEEN 0 AND 23 AND lead BETWEEN 0 AND 10
                THEN lead * 24 + hour
                WHEN detail_level = 'daily' AND hour IS NULL AND lead BETWEEN 11 AND 31
                THEN -lead END AS slot
    FROM forecast_history
)
SELECT run_date, branch_id, service_type_id, count(*) AS n_rows,
       264 - count(DISTINCT slot) FILTER (slot >= 0) AS missing_hourly,
       21 - count(DISTINCT slot) FILTER (slot < 0) AS missing_daily,
       count(slot) - count(DISTINCT slot) AS surplus_rows,
       count(DISTINCT slot) FILTER (forecast < largest) AS conflicting_slots,
       count(*) - count(slot) AS stray_rows, count(*) FILTER (forecast < 0) AS negative_rows
FROM (
    SELECT *,
           max(forecast) OVER (PARTITION BY run_date, branch_id, service_type_id, slot) AS largest
    FROM placed
) GROUP BY ALL
"""

FORECAST_ACCURACY_BY_LEAD = f"""{_TABLES}
SELECT service_type_id, (forecast_date - run_date)::INT AS lead_days, count(*) AS n_forecasts,
       sum(forecast)::BIGINT AS forecast_total, sum(actual)::BIGINT AS actual_total,
       avg(forecast - actual) AS bias, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) ** 2)) AS rmse,
       sum(abs(forecast - actual)) / nullif(sum(actual), 0) AS wape
FROM scored_days WHERE forecast_date < {RUN_DATE} GROUP BY ALL
"""

HOURLY_FORECAST_SKILL = f"""{_TABLES}
SELECT service_type_id, hour, count(*) AS n_forecasts, avg(abs(forecast - actual)) AS mae,
       avg(abs(naive - actual)) AS naive_mae, mae / nullif(naive_mae, 0) AS relative_mae
FROM (
    SELECT *,
           (SELECT count(*) FROM demand AS d WHERE {_SERIES_JOIN_CONDITION} AND hour(hour_ts) = f.hour
            AND ready_date = forecast_date) AS actual,
           (SELECT count(*) FROM demand AS d WHERE {_SERIES_JOIN_CONDITION} AND hour(hour_ts) = f.hour
            AND isodow(ready_date) = isodow(forecast_date)
            AND ready_date BETWEEN run_date - 7 AND run_date - 1) AS naive
    FROM hourly_slots AS f WHERE forecast_date < {RUN_DATE}
) GROUP BY service_type_id, hour
"""

WORST_FORECAST_BRANCHES = f"""{_TABLES}, {MEMBERS}
SELECT city,
       (row_number() OVER (PARTITION BY city ORDER BY abs_error DESC, branch_id))::INT
       AS error_rank,
       branch_id, n_forecasts, actual_total, abs_error
FROM members JOIN (
    SELECT branch_id, count(*) AS n_forecasts, sum(actual)::BIGINT AS actual_total,
           sum(abs(forecast - actual))::BIGINT AS abs_error
    FROM (
        SELECT * FROM scored_days
        WHERE forecast_date BETWEEN {RUN_DATE} - 28 AND {RUN_DATE} - 1 AND run_date < forecast_date
        {_LATEST_RUN_FILTER}
    ) GROUP BY ALL
) USING (branch_id)
QUALIFY error_rank <= 3
"""

FORECAST_REVISIONS = f"""{_TABLES}
SELECT f.branch_id, f.service_type_id, f.forecast_date, f.run_date,
       d.run_date AS previous_run_date, f.forecast, d.forecast AS previous_forecast,
       f.forecast - d.forecast AS revision,
       revision / nullif(abs(d.forecast), 0) AS relative_revision
FROM days AS f ASOF JOIN days AS d
ON {_SERIES_JOIN_CONDITION} AND d.forecast_date = f.forecast_date AND f.run_date > d.run_date
"""

FORECAST_CITY_ROLLUP = f"""{_TABLES}
SELECT CASE grouping(city, service_type_id) WHEN 0 THEN 'city_service' WHEN 1 THEN 'city'
            WHEN 2 THEN 'service' ELSE 'network' END AS rollup_level,
       city, service_type_id, forecast_date, sum(forecast)::BIGINT AS forecast,
       count(DISTINCT branch_id) AS n_branches
FROM (SELECT * FROM days WHERE forecast_date >= {RUN_DATE} {_LATEST_RUN_FILTER})
LEFT JOIN (SELECT branch_id, min(city) AS city FROM branch_cities GROUP BY ALL) USING (branch_id)
GROUP BY forecast_date, CUBE (city, service_type_id)
"""

BOOKINGS_ABOVE_FORECAST = f"""{_TABLES}
SELECT *, booked - forecast AS excess FROM (
    SELECT *, (SELECT count(*) FROM demand AS d WHERE {_SERIES_JOIN_CONDITION} AND ready_date = forecast_date
               AND (f.hour IS NULL OR hour(hour_ts) = f.hour)) AS booked
    FROM (SELECT * FROM slots WHERE forecast_date >= {RUN_DATE} {_LATEST_RUN_FILTER}) AS f
) WHERE booked > forecast AND booked > 0
"""

BOOKING_ADJUSTED_FORECAST = f"""{_TABLES},
current_days AS (SELECT * FROM days WHERE forecast_date >= {RUN_DATE} {_LATEST_RUN_FILTER}),
shares AS (
    SELECT service_type_id, forecast_date,
           avg((ready_date - created_ts::DATE > forecast_date - {RUN_DATE})::INT) AS share
    FROM (SELECT DISTINCT forecast_date FROM current_days WHERE forecast_date < {RUN_DATE} + 21)
    JOIN demand ON isodow(ready_date) = isodow(forecast_date) AND ready_date < {RUN_DATE}
    GROUP BY ALL
)
SELECT *, booked + (1 - usual_share) * greatest(forecast, 0) AS expected_orders FROM (
    SELECT branch_id, service_type_id, forecast_date, forecast,
           (SELECT count(*) FROM demand AS d WHERE {_SERIES_JOIN_CONDITION} AND ready_date = forecast_date
            AND coalesce(created_ts < {RUN_DATE}, true)) AS booked,
           coalesce(share, 0) AS usual_share
    FROM current_days AS f LEFT JOIN shares USING (service_type_id, forecast_date)
)
"""

FORECAST_PEAK_WINDOWS = f"""{_TABLES}
SELECT branch_id, forecast_date, start::INT AS peak_start,
       sum(if(hour BETWEEN start AND start + 2, forecast, 0))::BIGINT AS peak_forecast,
       sum(forecast)::BIGINT AS day_forecast,
       peak_forecast / nullif(day_forecast, 0) + 0.0 AS peak_share
FROM (SELECT * FROM hourly_slots WHERE forecast_date >= {RUN_DATE} {_LATEST_RUN_FILTER}),
     range(22) AS t(start)
GROUP BY branch_id, forecast_date, start
QUALIFY row_number()
        OVER (PARTITION BY branch_id, forecast_date ORDER BY peak_forecast DESC, start) = 1
"""

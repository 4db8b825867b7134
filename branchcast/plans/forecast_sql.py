"""DuckDB SQL reference queries for each forecast stage, computed naively over dense grids."""

from branchcast.plans.defaults_sql import IS_LIVE, RUN_DATE


def stage_ctes(run_date: str = RUN_DATE, orders_table: str = "delivery_orders") -> str:
    """Build a ``WITH`` clause with a CTE for each stage of a forecast run."""
    return f"""
WITH RECURSIVE live AS (SELECT * FROM {orders_table} WHERE {IS_LIVE}),
located AS (
    SELECT live.*, city, date_trunc('hour', ready_ts) AS hour_ts
    FROM live LEFT JOIN branch_cities USING (branch_id)
),
bounds AS (
    SELECT min(hour_ts)::DATE AS first_day, max(hour_ts) AS last_hour,
           date_trunc('week', min(hour_ts))::DATE AS first_monday
    FROM located
),
series AS (
    SELECT * FROM (SELECT DISTINCT branch_id, city FROM located),
                  (SELECT DISTINCT service_type_id FROM located)
),
calendar AS (
    SELECT hour_ts, isoyear(hour_ts)::INT AS iso_year, weekofyear(hour_ts)::INT AS iso_week,
           isodow(hour_ts)::INT AS weekday, hour(hour_ts)::INT AS hour,
           ((date_trunc('week', hour_ts)::DATE - first_monday) // 7 + 1)::INT AS week_index
    FROM bounds, unnest(generate_series(
        least(first_day, {run_date})::TIMESTAMP,
        greatest(last_hour, ({run_date} + 32)::TIMESTAMP),
        INTERVAL 1 HOUR
    )) AS t(hour_ts)
),
grid AS (
    SELECT series.*, calendar.* FROM series, calendar, bounds
    WHERE city IS NOT NULL AND hour_ts BETWEEN first_day AND last_hour
),
panel AS (
    SELECT grid.*, count(order_id) AS order_count
    FROM grid LEFT JOIN located USING (branch_id, city, service_type_id, hour_ts) GROUP BY ALL
),
training AS (SELECT * FROM panel WHERE hour_ts < {run_date}),
means AS (
    SELECT branch_id, service_type_id, weekday, hour, sum(order_count)::DOUBLE / count(*) AS mean
    FROM training GROUP BY ALL
),
predictions AS (
    SELECT horizon.*, coalesce(mean, 0) AS mean_count,
           round_even(coalesce(mean, 0), 0)::BIGINT AS predicted
    FROM (
        SELECT * FROM series, calendar WHERE hour_ts::DATE BETWEEN {run_date} AND {run_date} + 31
    ) AS horizon LEFT JOIN means USING (branch_id, service_type_id, weekday, hour)
),
weekly AS (
    SELECT city, service_type_id, week_index, sum(order_count)::BIGINT AS total_orders,
           count(DISTINCT weekday)::INT AS n_days, count(DISTINCT weekday) = 7 AS is_complete
    FROM (
        SELECT city, service_type_id, week_index, weekday, order_count FROM training
        UNION ALL
        SELECT city, service_type_id, week_index, weekday, predicted FROM predictions
        WHERE hour_ts < {run_date} + 7 AND city IS NOT NULL
    ) GROUP BY ALL
),
lines AS (
    SELECT city, service_type_id, count(*)::INT AS n_weeks,
           if(count(*) = 1, sum(y), sum(y) * sum(x * x) - sum(x) * sum(x * y)) AS a,
           count(*) * sum(x * y) - sum(x) * sum(y) AS b,
           if(count(*) = 1, 1, count(*) * sum(x * x) - sum(x) * sum(x))::DOUBLE AS divisor
    FROM (SELECT *, week_index::HUGEINT AS x, total_orders AS y FROM weekly WHERE is_complete)
    GROUP BY city, service_type_id
),
ratios AS (
    SELECT *, row_number() OVER weeks = 1 AS is_base, first_value(trend) OVER weeks AS base_trend,
           coalesce(trend / nullif(lag(trend) OVER weeks, 0), 0) + 0.0 AS ratio
    FROM (
        SELECT *, (a + b * week_index)::DOUBLE / divisor AS trend
        FROM lines, (SELECT DISTINCT week_index FROM predictions)
    ) WINDOW weeks AS (PARTITION BY city, service_type_id ORDER BY week_index)
),
factors AS (
    SELECT city, service_type_id, week_index, trend, ratio,
           CASE WHEN is_base THEN 0 WHEN base_trend = 0 AND b <> 0 THEN 1
                ELSE product(if(is_base, 1, ratio))
                     OVER (PARTITION BY city, service_type_id ORDER BY week_index) + 0.0
           END AS growth
    FROM ratios
),
outlook AS (
    SELECT branch_id, city, service_type_id, forecast_date, base_forecast,
           if(forecast_date <= {run_date} + 10, 1, coalesce(growth, 1)) AS factor,
           round_even(round(base_forecast * factor, 6), 0)::BIGINT AS forecast
    FROM (
        SELECT branch_id, city, service_type_id, week_index, hour_ts::DATE AS forecast_date,
               sum(predicted)::BIGINT AS base_forecast
        FROM predictions WHERE city IS NOT NULL GROUP BY ALL
    ) LEFT JOIN factors USING (city, service_type_id, week_index)
),
published AS (
    SELECT branch_id, service_type_id, 'hourly' AS detail_level, hour_ts::DATE AS forecast_date,
           hour, predicted AS forecast, {run_date} AS run_date
    FROM predictions WHERE hour_ts::DATE <= {run_date} + 10
    UNION ALL
    SELECT branch_id, service_type_id, 'daily', forecast_date, NULL, forecast, {run_date}
    FROM outlook WHERE forecast_date > {run_date} + 10
)"""


def orders_as_of(day: str) -> str:
    """Build a subquery for a point-in-time snapshot of the orders at 00:00 on ``day``."""
    return f"""(
        SELECT * REPLACE (if(cancel_ts < {day}, cancel_ts, NULL) AS cancel_ts)
        FROM delivery_orders WHERE created_ts IS NULL OR created_ts < {day}
    )"""


LIVE_ORDERS_WITH_CITY = f"""{stage_ctes()}
SELECT order_id, ready_ts, branch_id, city, service_type_id, hour_ts,
       iso_year, iso_week, weekday, hour
FROM located JOIN calendar USING (hour_ts)
"""

RUN_BOUNDS = f"""{stage_ctes()}
SELECT (SELECT count(*) FROM live) AS live_orders,
       first_day::TIMESTAMP AS history_start,
       last_hour AS history_end,
       if(last_hour >= {RUN_DATE}, {RUN_DATE} - 1, last_hour::DATE) + INTERVAL 23 HOUR AS cutoff,
       {RUN_DATE} + 6 + INTERVAL 23 HOUR AS blend_end,
       {RUN_DATE} + 10 + INTERVAL 23 HOUR AS hourly_end,
       {RUN_DATE} + 31 + INTERVAL 23 HOUR AS horizon_end,
       (SELECT week_index FROM calendar WHERE hour_ts = {RUN_DATE}) AS first_horizon_week,
       (SELECT week_index FROM calendar WHERE hour_ts = {RUN_DATE} + 31) AS last_horizon_week
FROM bounds
"""

SERIES_CATALOG = f"""{stage_ctes()}
SELECT series.*,
       count(*) FILTER (ready_ts < {RUN_DATE}) AS past_orders,
       count(*) FILTER (ready_ts >= {RUN_DATE}) AS booked_orders,
       min(ready_ts) AS first_ready_ts, max(ready_ts) AS last_ready_ts
FROM series
LEFT JOIN (SELECT * FROM live WHERE order_id IS NOT NULL) USING (branch_id, service_type_id)
GROUP BY ALL
"""

HOURLY_DEMAND_PANEL = f"""{stage_ctes()}
SELECT branch_id, city, service_type_id, hour_ts, order_count FROM panel
"""

TRAINING_TABLE = f"{stage_ctes()} SELECT * FROM training"

SEASONAL_MEAN_PREDICTIONS = f"""{stage_ctes()}
SELECT branch_id, city, service_type_id, hour_ts, week_index, mean_count, predicted
FROM predictions
"""

WEEKLY_CITY_TOTALS = f"{stage_ctes()} SELECT * FROM weekly"

CITY_TREND_LINES = f"""{stage_ctes()}
SELECT city, service_type_id, n_weeks,
       b::DOUBLE / divisor AS slope, a::DOUBLE / divisor AS intercept
FROM lines
"""

CITY_GROWTH_FACTORS = f"{stage_ctes()} SELECT * FROM factors"

DAILY_OUTLOOK = f"{stage_ctes()} SELECT * FROM outlook"

TREND_ADJUSTED_FORECAST = f"{stage_ctes()} SELECT * FROM published"

ROBUST_CITY_TRENDS = f"""{stage_ctes()},
points AS (
    SELECT city, service_type_id, week_index::DOUBLE AS x, total_orders::DOUBLE AS y
    FROM weekly WHERE is_complete
),
fits AS (
    SELECT 0 AS step, city, service_type_id, n_weeks,
           greatest(2 * median(abs(y - (a + b * x) / divisor)), 1) AS threshold,
           b::DOUBLE / divisor AS slope, a::DOUBLE / divisor AS intercept
    FROM lines JOIN points USING (city, service_type_id) GROUP BY ALL
    UNION ALL
    SELECT step + 1, city, service_type_id, n_weeks, threshold,
           if(n_weeks = 1, 0, (sw * sxy - sx * sy) / (sw * sxx - sx * sx)) AS next_slope,
           (sy - next_slope * sx) / sw
    FROM (
        SELECT step, city, service_type_id, n_weeks, threshold, sum(w) AS sw, sum(w * x) AS sx,
               sum(w * y) AS sy, sum(w * x * x) AS sxx, sum(w * x * y) AS sxy
        FROM (
            SELECT *, threshold / greatest(abs(y - slope * x - intercept), threshold) AS w
            FROM fits JOIN points USING (city, service_type_id) WHERE step < 20
        ) GROUP BY ALL
    )
)
SELECT city, service_type_id, n_weeks, threshold, if(abs(slope) > 1e-6, slope, 0) AS slope,
       if(abs(intercept) > 1e-6, intercept, 0) AS intercept
FROM fits WHERE step = 20
"""

TOP_DOWN_WEEKLY_FORECAST = f"""{stage_ctes()},
recent AS (
    SELECT branch_id, city, service_type_id,
           sum(if(hour_ts >= {RUN_DATE} - 28, order_count, 0))::BIGINT AS recent_orders
    FROM training GROUP BY ALL
),
weights AS (
    SELECT *, if(sum(recent_orders) OVER (PARTITION BY city, service_type_id) = 0, 1, recent_orders)
              AS weight
    FROM recent
),
quotas AS (
    SELECT *, greatest(round_even(round(trend, 6), 0), 0)::BIGINT AS city_total,
           sum(weight) OVER (PARTITION BY city, service_type_id, week_index) AS whole
    FROM weights JOIN factors USING (city, service_type_id)
),
floors AS (
    SELECT *, city_total::HUGEINT * weight // whole AS quota,
           city_total::HUGEINT * weight % whole AS remainder
    FROM quotas
)
SELECT branch_id, city, service_type_id, week_index, city_total, recent_orders,
       (quota + if(
           row_number() OVER (city_week ORDER BY remainder DESC, branch_id)
           <= city_total - sum(quota) OVER city_week, 1, 0
       ))::BIGINT AS forecast
FROM floors WINDOW city_week AS (PARTITION BY city, service_type_id, week_index)
"""

GROWTH_FACTOR_BACKTEST = f"""
WITH replayed AS (
    {stage_ctes(f"({RUN_DATE} - 35)")}
    SELECT * FROM outlook WHERE forecast_date > {RUN_DATE} - 35 + 10
),
actuals AS (
    {stage_ctes()}
    SELECT branch_id, city, service_type_id, hour_ts::DATE AS forecast_date,
           sum(order_count) AS orders
    FROM training GROUP BY ALL
),
errors AS (
    SELECT city, service_type_id, count(*) AS n_forecasts,
           sum(coalesce(orders, 0))::BIGINT AS actual_total,
           sum(abs(base_forecast - coalesce(orders, 0)))::BIGINT AS base_error,
           sum(abs(forecast - coalesce(orders, 0)))::BIGINT AS adjusted_error
    FROM replayed LEFT JOIN actuals USING (branch_id, city, service_type_id, forecast_date)
    GROUP BY ALL
)
SELECT *, adjusted_error < base_error AS trend_helped FROM errors
"""

HOURLY_ROUNDING_LOSS = f"""{stage_ctes()}
SELECT branch_id, city, service_type_id, sum(mean_count) AS unrounded_total,
       sum(predicted)::BIGINT AS rounded_total,
       sum(predicted) / nullif(sum(mean_count), 0) AS kept_share,
       count(*) FILTER (mean_count > 0 AND predicted = 0) AS zeroed_hours,
       sum(mean_count) > 0 AND sum(predicted) = 0 AS is_erased
FROM predictions WHERE city IS NOT NULL AND hour_ts < {RUN_DATE} + 7 GROUP BY ALL
"""

ISO_WEEK_DEMAND_CALENDAR = f"""{stage_ctes()}
SELECT branch_id, city, service_type_id, iso_year, iso_week, weekday, hour_ts::DATE AS ready_date,
       CASE iso_week WHEN weekofyear(hour_ts::DATE + 364) THEN hour_ts::DATE + 364
                     WHEN weekofyear(hour_ts::DATE + 371) THEN hour_ts::DATE + 371
       END AS next_year_date,
       sum(order_count)::BIGINT AS demand
FROM training GROUP BY ALL
"""

HOLIDAY_EFFECTS = f"""{stage_ctes()},
city_days AS (
    SELECT *, EXISTS (
        FROM holiday_calendar h WHERE holiday_date = day AND (h.city IS NULL OR h.city = d.city)
    ) AS is_holiday
    FROM (
        SELECT city, service_type_id, hour_ts::DATE AS day, sum(order_count)::DOUBLE AS demand
        FROM training GROUP BY ALL
    ) d
),
compared AS (
    SELECT city, service_type_id, a.day, b.day AS other_day, b.demand
    FROM city_days a JOIN city_days b USING (city, service_type_id)
    WHERE a.is_holiday AND NOT b.is_holiday AND abs(a.day - b.day) IN (7, 14, 21, 28)
),
baselines AS (
    SELECT city, service_type_id, day, avg(demand) AS baseline, count(*) AS n_days
    FROM compared GROUP BY ALL
),
usual AS (
    SELECT branch_id, city, service_type_id, day, hour, sum(order_count) AS usual_total
    FROM compared JOIN (SELECT *, hour_ts::DATE AS other_day FROM training)
         USING (city, service_type_id, other_day)
    GROUP BY ALL
),
adjusted AS (
    SELECT *, demand / nullif(baseline, 0) AS effect,
           CASE WHEN baseline IS NULL THEN order_count
                WHEN demand > 0 THEN order_count * baseline / demand
                ELSE coalesce(usual_total, 0) / n_days END AS adjusted_count
    FROM (SELECT *, hour_ts::DATE AS day FROM training)
    JOIN city_days USING (city, service_type_id, day)
    LEFT JOIN baselines USING (city, service_type_id, day)
    LEFT JOIN usual USING (branch_id, city, service_type_id, day, hour)
),
adjusted_weeks AS (
    SELECT city, service_type_id, week_index, sum(adjusted_count) AS total
    FROM (
        SELECT city, service_type_id, week_index, weekday, adjusted_count FROM adjusted
        UNION ALL
        SELECT city, service_type_id, week_index, weekday, round_even(coalesce(level, 0), 0)
        FROM predictions LEFT JOIN (
            SELECT branch_id, service_type_id, weekday, hour, round(avg(adjusted_count), 6) AS level
            FROM adjusted GROUP BY ALL
        ) USING (branch_id, service_type_id, weekday, hour)
        WHERE hour_ts < {RUN_DATE} + 7 AND city IS NOT NULL
    ) GROUP BY ALL HAVING count(DISTINCT weekday) = 7
),
adjusted_lines AS (
    SELECT city, service_type_id, if(count(*) = 1, 0, regr_slope(total, week_index)) AS rise,
           if(count(*) = 1, max(total), regr_intercept(total, week_index)) AS start
    FROM adjusted_weeks GROUP BY ALL
)
SELECT branch_id, city, service_type_id, hour_ts, order_count, is_holiday, baseline, effect,
       adjusted_count, if(abs(rise) <= 1e-6, 0, rise) AS slope,
       if(abs(start) <= 1e-6, 0, start) AS intercept
FROM adjusted LEFT JOIN adjusted_lines USING (city, service_type_id)
"""


def _outlook_as_of(day: str) -> str:
    return f"""({stage_ctes(day, orders_as_of(day))}
SELECT * FROM outlook LEFT JOIN (
    SELECT branch_id, city, service_type_id, max(order_count) > 0 AS has_history
    FROM training GROUP BY ALL
) USING (branch_id, city, service_type_id))"""


def _change_attribution_query(day: str) -> str:
    both_have_history = "(a.has_history AND b.has_history)"
    rescaled_forecast = "round_even(round(b.base_forecast * a.factor, 6), 0)::BIGINT"
    return f"""
SELECT {day} AS run_date, branch_id, city, service_type_id, forecast_date,
       a.forecast AS old_forecast, a.factor AS old_factor,
       b.forecast AS new_forecast, b.factor AS new_factor,
       coalesce(b.forecast, 0) - coalesce(a.forecast, 0) AS total_change,
       if({both_have_history}, 0, total_change) AS series_effect,
       if({both_have_history}, {rescaled_forecast} - a.forecast, 0) AS prediction_effect,
       if({both_have_history}, b.forecast - {rescaled_forecast}, 0) AS growth_effect
FROM {_outlook_as_of(f"({day} - 14)")} a
FULL JOIN {_outlook_as_of(day)} b USING (branch_id, city, service_type_id, forecast_date)
WHERE forecast_date BETWEEN {day} AND {day} + 17
"""


FORECAST_CHANGE_ATTRIBUTION = "UNION ALL".join(
    map(_change_attribution_query, [f"({RUN_DATE} - 56)", RUN_DATE])
)

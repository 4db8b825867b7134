"""DuckDB SQL for the expected output of the forecast history jobs."""

from branchcast.plans.defaults_sql import RUN_DATE
from branchcast.plans.forecast_sql import orders_as_of, stage_ctes


def _backfill_query(day: str) -> str:
    return f"""SELECT * FROM ({stage_ctes(day, orders_as_of(day))} SELECT * FROM published)
WHERE run_date NOT IN (SELECT run_date FROM forecast_history)"""


FORECAST_HISTORY_APPEND = f"""{stage_ctes()}
SELECT run_date, detail_level, count(*) AS n_rows,
       count(DISTINCT (branch_id, service_type_id, forecast_date, hour)) AS n_keys,
       min(forecast_date) AS first_date, max(forecast_date) AS last_date,
       sum(forecast)::BIGINT AS forecast_sum
FROM (FROM forecast_history UNION ALL FROM published UNION ALL FROM published) GROUP BY ALL
"""

FORECAST_RUN_RESTART = f"""{stage_ctes(f"({RUN_DATE} - 1)")}
SELECT * FROM forecast_history WHERE run_date <> {RUN_DATE} - 1 UNION ALL SELECT * FROM published
"""

FORECAST_BACKFILL = "\nUNION ALL\n".join(
    _backfill_query(f"({RUN_DATE} - {days_back})") for days_back in range(1, 12)
)

FORECAST_HISTORY_COMPACTION = """
SELECT branch_id, service_type_id, detail_level, forecast_date, hour, max(forecast) AS forecast,
       run_date, count(*) AS n_copies
FROM forecast_history GROUP BY ALL
"""


def _release_query(day: str) -> str:
    return f"""({stage_ctes(day)},
checks AS (
    SELECT *, forecast_total > 2 * recent_demand OR recent_demand > 2 * forecast_total AS is_suspect
    FROM (
        SELECT run_date, branch_id, count(*) AS n_rows,
               (sum(forecast) FILTER (forecast_date <= {day} + 6))::BIGINT AS forecast_total,
               (
                   SELECT count(order_id) FROM live
                   WHERE branch_id = p.branch_id AND ready_ts::DATE BETWEEN {day} - 7 AND {day} - 1
               ) AS recent_demand
        FROM published p GROUP BY run_date, branch_id
    )
)
SELECT * EXCLUDE (n_rows), if(is_released, n_rows, 0) + (
    SELECT count(*) FROM forecast_history WHERE branch_id = c.branch_id AND run_date = {day}
) AS stored_rows
FROM (SELECT *, avg(is_suspect::INT) OVER () <= 0.5 AS is_released FROM checks) c)
"""


SCHEDULED_FORECAST_RELEASE = "UNION ALL".join(
    map(_release_query, [RUN_DATE, f"({RUN_DATE} + 7)"])
)

"""DuckDB SQL reference queries for order validation, ingestion and incremental updates."""

from branchcast.plans.defaults_sql import (
    DEMAND,
    IS_LIVE,
    RUN_DATE,
    SINCE,
    demand_subquery,
)


def _parse_id(expr: str, sql_type: str) -> str:
    return (
        f"if(regexp_full_match({expr}, '[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"
    )


def _parse_timestamp(expr: str) -> str:
    return rf"""if(
        regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{{3}})?')
        AND {expr}[1:4] > '0000' AND {expr}[12:13] < '24' AND {expr}[18:19] < '60',
        try_cast({expr} AS TIMESTAMP), NULL)"""


ORDER_VALIDATION = f"""
SELECT branch_id,
       CASE WHEN cancel_ts IS NOT NULL THEN 'cancelled'
            WHEN ready_ts IS NULL THEN 'no_ready_time'
            WHEN ready_ts < {SINCE} THEN 'too_early'
            WHEN branch_id IS NULL THEN 'no_branch'
            WHEN service_type_id IS NULL THEN 'no_service'
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN coalesce(n_cities, 0) = 0 THEN 'no_city'
            WHEN ready_ts >= {RUN_DATE} THEN 'after_cutoff'
            ELSE 'trained' END AS status,
       count(*) AS n_rows, min(ready_ts) AS first_ready_ts, max(ready_ts) AS last_ready_ts
FROM delivery_orders
LEFT JOIN (SELECT branch_id, count(city) AS n_cities FROM branch_cities GROUP BY ALL)
USING (branch_id)
GROUP BY ALL
"""

BRANCH_LOOKUP_AUDIT = f"""
WITH {DEMAND},
clashes AS (
    SELECT a.branch_id FROM branch_cities AS a JOIN branch_cities AS b
    ON a.city <> b.city
       AND nfc_normalize(lower(trim(a.city, ' '))) = nfc_normalize(lower(trim(b.city, ' ')))
),
counted AS (
    SELECT branch_id,
           (SELECT count(*) FROM demand WHERE branch_id = b.branch_id) AS demand,
           (SELECT count(*) FROM branch_cities WHERE branch_id = b.branch_id) AS lookup_rows,
           (SELECT count(DISTINCT [city]) FROM branch_cities WHERE branch_id = b.branch_id)
           AS n_cities,
           (SELECT count(city) FROM branch_cities WHERE branch_id = b.branch_id) AS named,
           EXISTS (FROM clashes WHERE branch_id = b.branch_id) AS spelling_clash
    FROM (SELECT branch_id FROM delivery_orders UNION SELECT branch_id FROM branch_cities) AS b
    WHERE branch_id IS NOT NULL
)
SELECT branch_id, demand, lookup_rows, n_cities,
       CASE WHEN lookup_rows = 0 THEN 'unlisted' WHEN named = 0 THEN 'no_city'
            WHEN n_cities > 1 THEN 'several_cities' WHEN lookup_rows > 1 THEN 'repeated'
            WHEN demand = 0 THEN 'no_demand' ELSE 'ok' END AS status,
       spelling_clash
FROM counted
"""

REPEATED_ORDER_IDS = f"""
SELECT order_id, count(*) AS n_rows,
       count(DISTINCT (ready_ts, branch_id, service_type_id, cancel_ts)) AS n_versions,
       count(*) FILTER ({IS_LIVE}) AS live_rows, greatest(live_rows - 1, 0) AS overcount,
       bool_or(cancel_ts IS NULL) AND bool_or(cancel_ts IS NOT NULL) AS cancel_conflict
FROM delivery_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

DEMAND_RESTATEMENTS = f"""
SELECT branch_id, service_type_id, ready_date,
       count(*) FILTER (at_first) AS first_count, count(*) FILTER (at_last) AS final_count,
       count(*) FILTER (at_last AND NOT at_first) AS late_added,
       count(*) FILTER (at_first AND NOT at_last) AS later_cancelled
FROM (
    SELECT *, ready_ts::DATE AS ready_date, cancel_ts IS NULL AS at_last,
           (created_ts IS NULL OR created_ts < ready_date + 1)
           AND (cancel_ts IS NULL OR cancel_ts >= ready_date + 1) AS at_first
    FROM delivery_orders
    WHERE order_id IS NOT NULL AND branch_id IS NOT NULL AND service_type_id IS NOT NULL
      AND ready_ts >= {SINCE} AND ready_ts < {RUN_DATE}
) GROUP BY ALL HAVING late_added > 0 OR later_cancelled > 0
"""

ORDER_EXPORT_INGEST = f"""
WITH pieces AS (
    SELECT line_id, string_split(raw_line, ';') AS raw,
           [nullif(nullif(trim(piece, ' '), ''), 'NULL') FOR piece IN raw] AS f
    FROM order_export_lines WHERE raw_line <> '' AND NOT starts_with(raw_line, 'order_id;')
),
typed AS (
    SELECT line_id, {_parse_id("f[1]", "BIGINT")} AS order_id, {_parse_timestamp("f[2]")} AS ready_ts,
           {_parse_id("f[3]", "BIGINT")} AS branch_id, {_parse_id("f[4]", "INT")} AS service_type_id,
           {_parse_timestamp("f[5]")} AS cancel_ts, nullif(array_to_string(raw[6:], ';'), '') AS remark,
           CASE WHEN len(raw) < 6 THEN 'field_count'
                WHEN f[1] IS NOT NULL AND order_id IS NULL THEN 'order_id'
                WHEN f[2] IS NOT NULL AND ready_ts IS NULL THEN 'ready_ts'
                WHEN f[3] IS NOT NULL AND branch_id IS NULL THEN 'branch_id'
                WHEN f[4] IS NOT NULL AND service_type_id IS NULL THEN 'service_type_id'
                WHEN f[5] IS NOT NULL AND cancel_ts IS NULL THEN 'cancel_ts' END AS error
    FROM pieces
)
SELECT * FROM typed WHERE error IS NULL
UNION ALL BY NAME
SELECT line_id, error FROM typed WHERE error IS NOT NULL
"""

ORDER_CHANGES_MERGE = """
SELECT * FROM delivery_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT order_id, ready_ts, branch_id, service_type_id, cancel_ts, created_ts, remark
FROM order_changes WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1
        AND change_type <> 'delete'
"""

HOURLY_DEMAND_REFRESH = f"""
SELECT branch_id, service_type_id, hour_ts,
       count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
FROM (
    SELECT *, false AS is_new FROM {demand_subquery("delivery_orders")}
    UNION ALL
    SELECT *, true FROM {demand_subquery(f"({ORDER_CHANGES_MERGE})")}
) GROUP BY ALL HAVING old_count <> new_count
"""

"""Common table expressions shared by the DuckDB reference queries, using the default settings."""

from branchcast.plans.defaults import RUN

RUN_DATE = f"DATE '{RUN.run_date}'"
SINCE = f"DATE '{RUN.since}'"

IS_LIVE = f"""(
    cancel_ts IS NULL AND ready_ts >= {SINCE}
    AND branch_id IS NOT NULL AND service_type_id IS NOT NULL
)"""


def demand_subquery(orders_table: str) -> str:
    """Build a subquery selecting live orders with a non-null ID, adding their date and hour."""
    return f"""(
    SELECT *, ready_ts::DATE AS ready_date, date_trunc('hour', ready_ts) AS hour_ts
    FROM {orders_table} WHERE {IS_LIVE} AND order_id IS NOT NULL
)"""


DEMAND = f"demand AS {demand_subquery('delivery_orders')}"

MEMBERS = "members AS (SELECT DISTINCT branch_id, city FROM branch_cities WHERE city IS NOT NULL)"

PAST_DAYS = f"""past_days AS (
    SELECT {SINCE} + n::INT AS ready_date FROM range({RUN_DATE} - {SINCE}) AS t(n)
)"""

HORIZON_DAYS = f"""horizon_days AS (
    SELECT {RUN_DATE} + n::INT AS forecast_date FROM range(32) AS t(n)
)"""

"""Edge-case test data for a small branch network. All names and texts are synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import count

from tests.support import make_change_event, make_order

HUGE_ID = 2**62 + 1

# Branch ID -> (first day, last day, initial orders per day, final orders per day).
BRANCH_ACTIVITY = {
    -4: ("2020-09-23", "2021-01-20", 3, 4),
    1: ("2020-09-23", "2021-01-25", 8, 30),
    2: ("2020-09-25", "2021-01-16", 6, 6),
    3: ("2020-09-23", "2020-12-05", 40, 0),
    5: ("2020-10-01", "2021-01-18", 4, 9),
    6: ("2020-11-10", "2021-01-14", 5, 5),
    7: ("2020-09-24", "2021-01-17", 4, 4),
    8: ("2020-12-22", "2021-01-19", 3, 8),
    9: ("2021-01-16", "2021-01-22", 2, 2),
    10: ("2020-12-18", "2021-01-15", 2, 2),
    11: ("2020-10-05", "2020-10-30", 3, 3),
    12: ("2020-12-01", "2021-01-10", 3, 3),
    13: ("2021-01-02", "2021-01-15", 2, 2),
    HUGE_ID: ("2020-09-28", "2021-01-15", 2, 5),
}

LOOKUP = [
    (-4, ""),
    (1, "Arden"),
    (2, "Arden"),
    (2, "Arden"),
    (2, "Brook"),
    (3, "Fadewell"),
    (5, "Arden"),
    (5, "Brook"),
    (5, "Café"),
    (5, None),
    (6, None),
    (8, "Arden"),
    (8, "Brook"),
    (8, "Café"),
    (9, "Newfield " + "x" * 400),
    (11, "Gapton"),
    (12, "Gapton"),
    (13, "Brook"),
    (HUGE_ID, "Brook"),
    (HUGE_ID, "Café"),
    (90, "CAFE\u0301 "),
    (91, "Idle"),
    (None, " arden"),
    (None, None),
]

EDGE_CASE_ORDERS = [
    make_order(None, "2020-09-22 07:00", branch=14, service=7),
    make_order(None, "2021-02-03 14:20"),
    make_order(None, None, None, None),
    make_order(900001, None),
    make_order(900002, "2000-01-01 00:00"),
    make_order(900003, "2020-09-20 23:59:59.999"),
    make_order(900004, "2020-10-04 02:30", remark="line\nbreak"),
    make_order(900005, "2020-11-11 10:00", branch=None),
    make_order(900006, "2020-11-11 10:00", service=None),
    make_order(
        900007, "2020-11-11 10:00", branch=15, service=9, cancelled="2020-11-12 00:00"
    ),
    make_order(
        900008, "2020-12-30 10:00", branch=16, service=9, cancelled="2021-01-07 00:00"
    ),
    make_order(900009, "2021-01-03 23:00", created="2021-01-04 00:00"),
    make_order(900010, "2021-01-14 23:59:59.999", remark=""),
    make_order(900011, "2021-01-15 00:00"),
    make_order(900012, "2020-12-01 10:00"),
    make_order(900012, "2020-12-01 10:00", cancelled="2020-12-01 09:00"),
    make_order(900012, "2020-12-02 10:00", branch=2),
    *[make_order(900013, "2021-01-09 10:30", branch=2)] * 60,
]

EDGE_CASE_HISTORY = [
    (1, 1, "hourly", date(2021, 1, 16), None, 1, date(2021, 1, 14)),
    (1, 1, "hourly", date(2021, 1, 16), 24, -1, date(2021, 1, 14)),
    (1, 1, "hourly", date(2021, 1, 10), 34, 0, date(2021, 1, 14)),
    (1, 1, "hourly", date(2021, 1, 16), -1, -1, date(2021, 1, 14)),
    (1, 1, "Hourly", date(2021, 1, 16), 10, 0, date(2021, 1, 14)),
    (1, 1, "daily", date(2021, 1, 20), 10, 1, date(2021, 1, 14)),
    (1, 1, "hourly", date(2021, 1, 5), 10, 3, date(2021, 1, 8)),
    (1, 2, "", date(2021, 3, 1), None, 5, date(2021, 1, 8)),
    (77, 1, "hourly", date(2021, 1, 17), 23, 0, date(2021, 1, 8)),
    (78, 1, "hourly", date(2021, 1, 17), 0, -3, date(2021, 1, 8)),
]

# Synthetic export lines; most are intentionally malformed.
EXPORT_LINES = [
    "order_id;ready_ts;branch_id;service_type_id;cancel_ts;remark",
    "",
    " ",
    ";;;;;",
    "1;2020-10-04 02:30:00;2;3;NULL;",
    ' 007 ; 2020-02-29 23:59:59.120 ; 2 ; 3 ; NULL ; a;"b"; ',
    "9223372036854775807;0001-01-01 00:00:00;1;2147483647;9999-12-31 23:59:59;NULL",
    "000000000000000000000000001;1582-10-10 00:00:00;1;1;;двор",
    "9223372036854775808;2020-10-01 10:00:00;1;1;;",
    "+1;2020-10-01 10:00:00;1;1;;",
    "null;2020-10-01 10:00:00;1;1;;",
    "١;2020-10-01 10:00:00;1;1;;",
    "\t1;2020-10-01 10:00:00;1;1;;",
    "1;2021-02-29 10:00:00;x;1;;",
    "1;0000-01-01 10:00:00;1;1;;",
    "1;2020-10-01 24:00:00;1;1;;",
    "1;2020-10-01 10:00:60;1;1;;",
    "1;2020-10-01 10:00:00.5;1;1;;",
    "1;2020-10-01T10:00:00;1;1;;",
    "1;2020-10-01;1;1;;",
    "1;2020-10-01 10:00:00;1.0;1;;",
    "1;2020-10-01 10:00:00;1;2147483648;;",
    "1;2020-10-01 10:00:00;1;1;soon;kept?",
    "1;2020-10-01 10:00:00;1;1;",
    "order_id",
]


def _generate_orders(rng):
    ids, rows = count(1), []
    for branch, (first_day, last_day, start_rate, end_rate) in BRANCH_ACTIVITY.items():
        start_ts = datetime.fromisoformat(first_day)
        n_days = (datetime.fromisoformat(last_day) - start_ts).days + 1
        for offset in range(n_days):
            if branch == 2 and 40 <= offset < 49:
                continue
            daily_rate = start_rate + (end_rate - start_rate) * offset / n_days
            for _ in range(round(daily_rate * rng.uniform(0.5, 1.5))):
                hour = rng.choice([10, 10, 10, 18, 18, rng.randrange(24)])
                ready = start_ts + timedelta(
                    days=offset, hours=hour, minutes=rng.randrange(60)
                )
                created = ready - timedelta(
                    hours=rng.choice([1, 5, 30, 200, 600, -20, -100])
                )
                cancelled = ready + timedelta(hours=rng.randrange(-30, 90))
                rows.append(
                    make_order(
                        next(ids),
                        ready,
                        branch,
                        rng.choice([1, 1, 1, 2]) if branch != 3 else 1,
                        cancelled if rng.random() < 0.1 else None,
                        created if rng.random() < 0.97 else None,
                    )
                )
    return rows + rng.sample(rows, 80) + EDGE_CASE_ORDERS


def _generate_history(rng):
    rows = []
    for run_date, branches, n_slots in [
        (date(2020, 12, 11), [1, 3], 285),
        (date(2020, 12, 28), [1, 2, 3, 5, 8], 285),
        (date(2021, 1, 8), [1, 2, 5, 6, 7, 8], 285),
        (date(2021, 1, 8), [1, 2], 285),
        *[(date(2021, 1, day), [-4], 30) for day in (5, 6, 9, 10, 11, 13)],
        (date(2021, 1, 14), [1], 60),
    ]:
        slots = [
            ("hourly", lead_days, hour) for lead_days in range(11) for hour in range(24)
        ]
        slots += [("daily", lead_days, None) for lead_days in range(11, 32)]
        for branch in branches:
            for service in (1, 2):
                for granularity, lead_days, hour in slots[:n_slots]:
                    value = (
                        rng.randrange(-3, 12)
                        if hour is None
                        else rng.choice([0, 0, 0, 1, 4])
                    )
                    day = run_date + timedelta(lead_days)
                    rows.append(
                        (branch, service, granularity, day, hour, value, run_date)
                    )
    return rows + EDGE_CASE_HISTORY


def _generate_changes(rng, orders):
    ids = [row[0] for row in rng.sample(orders, 60)] + [
        900012,
        900013,
        990001,
        990002,
        None,
    ]
    rows = []
    for seq in range(200):
        operation = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        values = (
            (None,) * 6
            if operation == "delete"
            else rng.choice(orders + EDGE_CASE_ORDERS * 20)[1:]
        )
        rows.append(make_change_event(seq, operation, (ids[seq % len(ids)], *values)))
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def build_messy_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(11)
    orders = _generate_orders(rng)
    files = ["orders_1.txt", "orders_2.txt", "_late batch+1.gz", "orders_3.txt"]
    return {
        "delivery_orders": orders,
        "branch_cities": LOOKUP,
        "forecast_history": _generate_history(rng),
        "order_changes": _generate_changes(rng, orders),
        "holiday_calendar": [
            (None, None),
            *[(date(2021, 1, 1), None)] * 2,
            (date(2021, 1, 1), LOOKUP[0][1]),
            (date(2020, 12, 25), "Nowhere"),
            *[
                (date(2021, 1, 14) - timedelta(weeks=weeks_ago), LOOKUP[0][1])
                for weeks_ago in range(6)
            ],
        ],
        "order_export_lines": [
            (line_no, files[line_no % 4], line)
            for line_no, line in enumerate(EXPORT_LINES * 2)
        ],
    }

"""Generate a small random railway dataset that meets only the raw tables' minimal guarantees.

Values are drawn from short lists so that ties, shared keys and boundary values are common. All
names and contact details are synthetic, and the unusual strings are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from railmill.clock import DEFAULT_NOW
from railmill.sources.schemas import FEEDS
from tests import builders as make

MICROSECOND = timedelta(microseconds=1)

# Variants in case, spacing and Unicode form; the last two sort differently in UTF-16.
NAMES = [
    "Ana",
    "ana",
    "Ana ",
    "Ana\u00a0Li",
    "Ren\u00e9",
    "Rene\u0301",
    "",
    "\uff5e",
    "\U0001f686",
]
LONG_NAMES = ["\U0001f686" * 100, "x" * 101]
START_TIMES = [
    datetime(2026, 1, 1, 0, 0),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 4, 1) - MICROSECOND,
    datetime(2026, 4, 1),
    datetime(2026, 4, 15),
    datetime(2026, 4, 16, 23, 59, 59),
    datetime(2026, 4, 17) - MICROSECOND,
    DEFAULT_NOW - timedelta(hours=2),
    DEFAULT_NOW,
    DEFAULT_NOW + MICROSECOND,
    DEFAULT_NOW + timedelta(hours=2),
    datetime(2026, 5, 10, 0, 0),
    datetime(2027, 1, 1, 6, 0),
]
DURATIONS = [
    timedelta(seconds=seconds) for seconds in (7200, 7200, 7200, 18, 90000.5, 0, -18)
]
BOOKING_TIMES = [
    datetime(2026, 3, 8, 2, 10),
    datetime(2026, 3, 31, 23, 50),
    DEFAULT_NOW,
]
GAPS = [timedelta(minutes=minutes) for minutes in (0, 0, 1, 15, -15, 55)] + [
    timedelta(minutes=15) + MICROSECOND
]
BIRTH_DATES = [
    date(2008, 5, 3),
    date(2008, 5, 4),
    date(1991, 5, 3),
    date(1966, 5, 3),
    date(2030, 1, 1),
]
DAYS = [
    None,
    date(2025, 6, 1),
    *(date(2026, 3, day) for day in (28, 29, 31)),
    date(2026, 5, 10),
]
AMOUNTS = [
    Decimal(text) for text in ("0", "0.01", "0.05", "10.25", "100", "333.33", "-0.03")
]
COACH_TYPES = [
    "Sleeper",
    "AC Third",
    "AC Second",
    "Exec Class",
    "Chair Car",
    "sleeper",
    None,
]


def generate_edge_case_tables(seed=7):
    """Return randomly generated rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def perturb(default, *edge_cases):
        return pick(edge_cases) if rng.random() < 0.08 else default

    def random_list(factory, max_size):
        return [perturb(factory(), None) for _ in range(rng.randint(0, max_size))]

    def make_ids(prefix, count):
        return [f"{prefix}{number}" for number in range(1, count + 1)]

    station_ids = make_ids("S", 24)
    route_ids = make_ids("R", 14)
    train_ids = make_ids("T", 24)
    staff_ids = make_ids("E", 60)
    user_ids = make_ids("U", 60)
    division_ids = make_ids("D", 5)
    pnrs = [f"{number:03}" for number in range(400)]
    busy_trains = train_ids[:14]

    def random_station_id(*edge_cases):
        return perturb(pick(station_ids), "s1", "S1 ", *edge_cases)

    def random_train_id(*edge_cases):
        return perturb(pick(busy_trains), "T0", *edge_cases)

    def random_stop():
        stop_times = [None, 0, 600, 600, 43200, 86000]
        return make.stop(
            random_station_id(None),
            perturb(rng.randint(1, 8), None),
            perturb(rng.randint(0, 9) * 25, None, "-0.50"),
            pick(stop_times),
            pick(stop_times),
            halt_time=pick([None, 0, 600, 1000]),
        )

    def random_coach():
        return make.coach(
            pick(["A1", "A2", "A10", "a1", None]),
            pick([None, -1, 0, 9, 100, 108]),
            pick(COACH_TYPES),
            perturb(pick([Decimal("0.5"), Decimal("1.15")]), None, Decimal(0)),
        )

    def random_shed():
        return make.shed(
            perturb(pick(make_ids("H", 6)), None),
            shed_name=perturb(pick(NAMES), None),
            division_id=perturb(pick(division_ids), None, "D0"),
            capacity=pick([None, -1, 0, 3, 3, 7, 800]),
            inspection_flag=pick([None, False, False, False, True]),
        )

    def random_transfer_order():
        return {
            "ordered_at": pick([None, *START_TIMES[:2]]),
            "division_id": pick([*division_ids, None, "D0"]),
            "station_id": pick([random_station_id(), None]),
        }

    def maybe_assign_role(**fields):
        return fields if rng.random() < 0.3 else None

    stations = [
        make.station(
            station_id,
            station_name=pick(NAMES),
            city=pick(NAMES[:4]),
            is_junction=pick([True, False, None]),
            division_id=division_ids[index % 5],
            division_name=pick(NAMES),
            zone_id=perturb(f"Z{index % 5 % 2}", "Z2"),
            zone_name=perturb(f"Zone {index % 5 % 2}", "Other"),
        )
        for index, station_id in enumerate(station_ids)
    ]
    routes = [
        make.route(
            route_id,
            route_name=perturb(f"Route {route_id}", "Route R1"),
            total_distance=perturb(Decimal(pick([0, 100, 225])), Decimal(-1)),
            stops=random_list(random_stop, 14),
        )
        for route_id in route_ids
    ]
    trains = [
        make.train(
            train_id,
            train_name=pick(NAMES),
            train_status=pick(["Active", "Active", "active", "Withdrawn", "Withdrawn"]),
            route_id=perturb(pick(route_ids), "R0"),
            total_coaches=perturb(rng.randint(0, 5), -1),
            base_fare=pick(AMOUNTS),
            class_multiplier=perturb(Decimal("1.5"), Decimal(0)),
            loco_id=pick([f"L-{train_id}"] * 4 + ["L-shared"]),
            loco_class=pick(NAMES),
            shed=perturb(random_shed(), None),
            coaches=perturb([make.coach("B1", 12), *random_list(random_coach, 5)], []),
        )
        for train_id in train_ids
    ]
    staff = [
        make.employee(
            staff_id,
            staff_name=perturb(pick(NAMES), *LONG_NAMES),
            staff_role=pick(NAMES[:5]),
            phone=perturb(f"+999 {staff_id}", "+999 0"),
            email=perturb(f"{staff_id}@staff.example", "desk@staff.example"),
            salary=perturb(100000 + pick(AMOUNTS), Decimal(-1)),
            dept_id=f"P{index % 4}",
            dept_name=perturb(f"Department {index % 4}", "Other"),
            zone_id=perturb(pick(["Z0", "Z1"]), "Z9"),
            division_id=perturb(pick(division_ids[:4]), "D0"),
            station_id=random_station_id(None),
            checker=maybe_assign_role(
                station_id=random_station_id(None), fine_log=pick([None, *AMOUNTS])
            ),
            driver=maybe_assign_role(
                train_id=random_train_id(None),
                driving_license_no=pick([None, *make_ids("K", 30)]),
            ),
            guard=maybe_assign_role(
                train_id=random_train_id(None),
                security_clearance=perturb("Basic", None),
            ),
            transfer_orders=perturb(random_list(random_transfer_order, 4), None),
        )
        for index, staff_id in enumerate(staff_ids)
    ]
    addresses = [
        "",
        " padded ",
        'a "quoted", \\ road',
        "two\nlines",
        "two\r\nlines\r",
        "\\N",
        '""',
    ]
    users = [
        make.user(
            user_id,
            user_name=perturb(pick([*NAMES, user_id]), *LONG_NAMES),
            email=pick(
                [f"{user_id}@post.example"] * 9 + [None, "a@post.example", "", "U1"]
            ),
            dob=perturb(date(1980, 1, 1), None),
            address=perturb(pick(addresses), None),
            phone=pick([f"+999 {user_id}"] * 12 + [None, "+999 0", "+999 0", "9" * 21]),
        )
        for user_id in user_ids
    ]
    runs = [
        make.run(
            train_id,
            start,
            route_id=perturb(pick(route_ids), "R0"),
            source_station_id=random_station_id(),
            destination_station_id=perturb(pick(station_ids[:20]), "S0"),
            running_time=pick([None, 7200, 7200, 90000]),
            ending_ts=perturb(start + pick(DURATIONS), None),
        )
        for train_id in [*train_ids, "T0"]
        for start in rng.sample(START_TIMES, 6)
    ]
    booked_runs = rng.sample(
        [run for run in runs if run["train_id"] in busy_trains], 30
    )

    def make_run_key(run):
        return {
            "schedule_train_id": perturb(run["train_id"], "T0"),
            "schedule_starting_ts": perturb(run["starting_ts"], *START_TIMES),
        }

    tickets = [
        make.ticket(
            pnr,
            user_id=perturb(
                pick(["U1", pick(user_ids), pick(user_ids)]), None, "U0", ""
            ),
            transaction_id=perturb(f"X{pnr}", None, "X-none", "X000", "X001", "X001"),
            boarding_station=random_station_id(),
            destination_station=random_station_id(),
            passenger_count=perturb(rng.randint(1, 3), 0, -2),
            booking_ts=perturb(pick(BOOKING_TIMES) + pick(GAPS), None),
            **make_run_key(pick(booked_runs)),
        )
        for pnr in pnrs
    ]
    payments = [
        make.payment(
            f"X{ticket['pnr']}",
            amount=perturb(pick(AMOUNTS), None),
            payment_method=perturb(pick(NAMES[:4]), "m" * 41),
            payment_time=perturb(
                (ticket["booking_ts"] or DEFAULT_NOW) + pick(GAPS), None
            ),
        )
        for ticket in tickets
    ]
    passengers = [
        make.passenger(
            perturb(ticket["pnr"], f"0{ticket['pnr']}"),
            passenger_id,
            train_id=perturb(ticket["schedule_train_id"], "T1"),
            coach_code=pick(["B1"] * 8 + ["A1", "A10", None]),
            seat_number=perturb(
                str(rng.randint(1, 12)), None, "", "07", "0", "-1", "1 ", "101"
            ),
            passenger_name=pick(
                [*make_ids("Traveller ", 150), *NAMES, *LONG_NAMES]
                + ["Name To Follow"] * 9
            ),
            dob=perturb(pick(BIRTH_DATES), None),
        )
        for ticket in tickets
        for passenger_id in make_ids("N", rng.randint(0, 2))
    ]
    refunds = [
        make.refund(
            refund_id,
            pnr=perturb(pick(pnrs), "999"),
            reason_code=perturb(pick(NAMES), "\U0001f686" * 40, "r" * 41),
            refund_amount=pick(AMOUNTS),
            refund_date=pick(DAYS),
        )
        for refund_id in make_ids("V", 160)
    ]
    maintenance_records = [
        make.record(
            maintenance_id,
            train_id=perturb(pick(train_ids), "T0"),
            maintenance_date=pick(DAYS),
            maintenance_status=pick(
                ["Closed", "In Progress", "In Progress", "in progress"]
            ),
            staff_ids=perturb(
                random_list(lambda: pick([*staff_ids[:6], "E0"]), 4), None
            ),
        )
        for maintenance_id in make_ids("M", 40)
    ]
    reported_runs = rng.sample(runs, 60)
    reports = []
    for report_id in rng.sample(range(-50, 5000), 900):
        run = pick(reported_runs)
        reported_time = run["starting_ts"] + pick(GAPS)
        lag = pick(
            [timedelta(0)] * 4 + [timedelta(hours=2), timedelta(hours=2) + MICROSECOND]
        )
        reports.append(
            make.report(
                report_id,
                reported_time,
                station_id=pick(
                    [
                        run["source_station_id"],
                        run["destination_station_id"],
                        "S1",
                        random_station_id(),
                    ]
                ),
                delay_minutes=pick([None, -3, 0, 0, 1, 2, 5, 240]),
                delay_reason=pick([None, *NAMES[:3]]),
                received_time=reported_time + lag,
                live_status=perturb("Behind", "b" * 41),
                **make_run_key(run),
            )
        )

    tables = {
        "stations": stations,
        "routes": routes,
        "trains": trains,
        "staff": staff,
        "registered_users": users,
        "schedules": runs,
        "tickets": tickets,
        "payments": payments,
        "passengers": passengers,
        "ticket_refunds": refunds,
        "maintenance_records": maintenance_records,
        "live_train_status": reports,
    }
    for name, rows in tables.items():
        if name in FEEDS:
            rows.extend(rng.choices(rows, k=len(rows) // 4))
        rng.shuffle(rows)

    def get_distinct_values(rows, column):
        return sorted({row[column] for row in rows})

    return tables | {
        "zones": [
            *map(
                make.zone,
                [
                    *get_distinct_values(stations, "zone_id"),
                    "Planned",
                    "NPlanned",
                    "Z" * 20,
                ],
            )
        ],
        "divisions": [
            *map(make.division, get_distinct_values(stations, "division_id")),
            make.division("Planned", zone_id="Planned", division_headquarters=None),
        ],
        "departments": [*map(make.department, get_distinct_values(staff, "dept_id"))],
    }

"""The 25 tables of the railway database, with their keys, string lengths and value ranges.

Column names match the raw tables. Times of day and durations are stored as whole seconds.
"""

from railmill.database.rules import Field, ForeignKey, OnDelete, Relation
from railmill.sources.schemas import RUN_KEY, SCHEDULED_RUN_KEY

# In topological order: every table comes after the tables it references.
RELATIONS: dict[str, Relation] = {}


def _register_table(
    name: str,
    fields: dict[str, Field],
    *foreign_keys: ForeignKey,
    key: tuple[str, ...] = (),
    event_time: str | None = None,
    **storage_options: bool,
) -> Relation:
    """Add a table to the catalog. The primary key defaults to the first column."""
    types = {column: spec.kind for column, spec in fields.items()}
    key = key or (next(iter(fields)),)
    RELATIONS[name] = Relation(
        name, types, key, event_time, fields, foreign_keys, **storage_options
    )
    return RELATIONS[name]


def _string_field(max_length: int | None = None, **constraints: bool) -> Field:
    return Field("string", max_length=max_length, **constraints)


def _restrict_fk(
    parent: Relation, *columns: str, follows_key: bool = False
) -> ForeignKey:
    """Build an ON DELETE RESTRICT foreign key: a referenced parent row cannot be deleted."""
    return ForeignKey(columns or parent.key, parent, OnDelete.RESTRICT, follows_key)


def _cascade_fk(
    parent: Relation, *columns: str, follows_key: bool = False
) -> ForeignKey:
    """Build an ON DELETE CASCADE foreign key: child rows are deleted with their parent."""
    return ForeignKey(columns or parent.key, parent, OnDelete.CASCADE, follows_key)


_ID = _string_field(20)
_COUNT = Field("int", at_least=0)
_MONEY = Field("decimal(12,2)", at_least=0)
_DISTANCE = Field("decimal(10,2)", at_least=0)
_MULTIPLIER = Field("decimal(6,2)", above=0)

ZONE = _register_table(
    "zone",
    {
        "zone_id": _ID,
        "zone_name": _string_field(100, unique=True),
        "zone_headquarters": _string_field(100),
    },
)

DIVISION = _register_table(
    "division",
    {
        "division_id": _ID,
        "zone_id": _ID,
        "division_name": _string_field(100),
        "division_headquarters": _string_field(100),
    },
    _restrict_fk(ZONE, follows_key=True),
)

STATION = _register_table(
    "station",
    {
        "station_id": _ID,
        "division_id": _ID,
        "station_name": _string_field(120),
        "state_name": _string_field(60),
        "city": _string_field(60),
        "is_junction": Field("boolean", required=False),
    },
    _restrict_fk(DIVISION, follows_key=True),
)

ROUTE = _register_table(
    "route",
    {
        "route_id": _ID,
        "route_name": _string_field(120, unique=True),
        "total_distance": _DISTANCE,
    },
)

ROUTE_STATION = _register_table(
    "route_station",
    {
        "route_id": _ID,
        "station_id": _ID,
        "visiting_order": Field("int"),
        "arrival_time": Field("int", required=False),
        "departure_time": Field("int", required=False),
        "halt_time": Field("int", required=False),
        "distance_from_source": _DISTANCE,
    },
    _cascade_fk(ROUTE),
    _restrict_fk(STATION),
    key=("route_id", "station_id"),
    dense=True,
)

MAINTENANCE_SHED = _register_table(
    "maintenance_shed",
    {
        "shed_id": _ID,
        "division_id": _ID,
        "shed_name": _string_field(100),
        "shed_type": _string_field(50),
        "capacity": _COUNT,
        "inspection_flag": Field("boolean", required=False),
    },
    _restrict_fk(DIVISION, follows_key=True),
)

LOCOMOTIVE = _register_table(
    "locomotive",
    {
        "loco_id": _ID,
        "loco_class": _string_field(50),
        "shed_id": _string_field(20, required=False),
    },
    ForeignKey(("shed_id",), MAINTENANCE_SHED, OnDelete.SET_NULL, follows_key=True),
)

TRAIN_CLASS = _register_table(
    "train_class",
    {
        "class_id": _ID,
        "class_name": _string_field(60, unique=True),
        "class_multiplier": _MULTIPLIER,
    },
)

TRAIN = _register_table(
    "train",
    {
        "train_id": _ID,
        "route_id": _ID,
        "loco_id": _string_field(20, unique=True),
        "class_id": _ID,
        "train_name": _string_field(120),
        "train_type": _string_field(60),
        "train_status": _string_field(40),
        "total_coaches": _COUNT,
        "base_fare": Field("decimal(10,2)", at_least=0),
    },
    _restrict_fk(ROUTE, follows_key=True),
    _restrict_fk(LOCOMOTIVE, follows_key=True),
    _restrict_fk(TRAIN_CLASS, follows_key=True),
)

COACH = _register_table(
    "coach",
    {
        "train_id": _ID,
        "coach_code": _string_field(20),
        "coach_type": _string_field(60),
        "fare_multiplier": _MULTIPLIER,
        "total_seats": _COUNT,
    },
    _cascade_fk(TRAIN),
    key=("train_id", "coach_code"),
    dense=True,
)

SEAT = _register_table(
    "seat",
    {
        "train_id": _ID,
        "coach_code": _string_field(20),
        "seat_number": _string_field(20),
        "berth_type": _string_field(20),
    },
    _cascade_fk(COACH),
    key=("train_id", "coach_code", "seat_number"),
    dense=True,
)

DEPARTMENT = _register_table(
    "department",
    {
        "dept_id": _ID,
        "dept_name": _string_field(100, unique=True),
        "description": _string_field(required=False),
        "head_officer_title": _string_field(100),
    },
)

STAFF = _register_table(
    "staff",
    {
        "staff_id": _ID,
        "zone_id": _ID,
        "division_id": _ID,
        "station_id": _string_field(20, required=False),
        "dept_id": _ID,
        "staff_name": _string_field(100),
        "staff_role": _string_field(80),
        "phone": _string_field(20, unique=True),
        "email": _string_field(120, unique=True),
        "salary": _MONEY,
    },
    _restrict_fk(ZONE),
    _restrict_fk(DIVISION),
    _restrict_fk(STATION),
    _restrict_fk(DEPARTMENT),
)

TICKET_CHECKER = _register_table(
    "ticket_checker",
    {
        "staff_id": _ID,
        "station_id": _ID,
        "fine_log": Field("decimal(12,2)", required=False, at_least=0),
    },
    _cascade_fk(STAFF),
    _restrict_fk(STATION),
)

DRIVER = _register_table(
    "driver",
    {
        "staff_id": _ID,
        "train_id": _ID,
        "driving_license_no": _string_field(50, unique=True),
    },
    _cascade_fk(STAFF),
    _restrict_fk(TRAIN),
)

GUARD = _register_table(
    "guard",
    {"staff_id": _ID, "train_id": _ID, "security_clearance": _string_field(50)},
    _cascade_fk(STAFF),
    _restrict_fk(TRAIN),
)

MAINTENANCE_RECORD = _register_table(
    "maintenance_record",
    {
        "maintenance_id": _ID,
        "train_id": _ID,
        "maintenance_date": Field("date", defaulted=True),
        "maintenance_type": _string_field(80),
        "work_notes": _string_field(required=False),
        "maintenance_status": _string_field(50),
    },
    _cascade_fk(TRAIN, follows_key=True),
)

MAINTENANCE_STAFF = _register_table(
    "maintenance_staff",
    {"staff_id": _ID, "maintenance_id": _ID},
    _cascade_fk(STAFF),
    _cascade_fk(MAINTENANCE_RECORD),
    key=("staff_id", "maintenance_id"),
    dense=True,
)

SCHEDULE = _register_table(
    "schedule",
    {
        "train_id": _ID,
        "starting_ts": Field("timestamp_ntz"),
        "route_id": _ID,
        "source_station_id": _ID,
        "destination_station_id": _ID,
        "running_time": Field("bigint", required=False),
        "ending_ts": Field("timestamp_ntz", required=False),
    },
    _cascade_fk(TRAIN),
    _restrict_fk(ROUTE),
    _restrict_fk(STATION, "source_station_id"),
    _restrict_fk(STATION, "destination_station_id"),
    key=RUN_KEY,
)

LIVE_TRAIN_STATUS = _register_table(
    "live_train_status",
    {
        "schedule_train_id": _ID,
        "schedule_starting_ts": Field("timestamp_ntz"),
        "station_id": _ID,
        "report_id": Field("bigint"),
        "delay_minutes": Field("int", defaulted=True, at_least=0),
        "delay_reason": _string_field(required=False),
        "reported_time": Field("timestamp_ntz", defaulted=True),
        "live_status": _string_field(40),
    },
    _cascade_fk(SCHEDULE, *SCHEDULED_RUN_KEY),
    _restrict_fk(STATION),
    key=(*SCHEDULED_RUN_KEY, "station_id"),
    event_time="schedule_starting_ts",
    compact=True,
)

REGISTERED_USER = _register_table(
    "registered_user",
    {
        "user_id": _ID,
        "user_name": _string_field(100),
        "email": _string_field(120, unique=True),
        "password_hash": _string_field(200, secret=True),
        "dob": Field("date"),
        "address": _string_field(),
        "phone": _string_field(20, unique=True),
    },
)

PAYMENT = _register_table(
    "payment",
    {
        "transaction_id": _string_field(80),
        "amount": _MONEY,
        "payment_method": _string_field(40),
        "payment_time": Field("timestamp_ntz", defaulted=True),
    },
    compact=True,
)

TICKETS = _register_table(
    "tickets",
    {
        "pnr": _ID,
        "user_id": _ID,
        "transaction_id": _string_field(80, unique=True),
        "boarding_station": _ID,
        "destination_station": _ID,
        "schedule_train_id": _ID,
        "schedule_starting_ts": Field("timestamp_ntz"),
        "passenger_count": Field("int", above=0),
        "booking_ts": Field("timestamp_ntz", defaulted=True),
    },
    _restrict_fk(REGISTERED_USER),
    _restrict_fk(PAYMENT),
    _restrict_fk(STATION, "boarding_station"),
    _restrict_fk(STATION, "destination_station"),
    _restrict_fk(SCHEDULE, *SCHEDULED_RUN_KEY),
    compact=True,
)

PASSENGER = _register_table(
    "passenger",
    {
        "passenger_id": _ID,
        "pnr": _ID,
        "train_id": _ID,
        "coach_code": _string_field(20),
        "seat_number": _string_field(20),
        "passenger_name": _string_field(100),
        "gender": _string_field(20),
        "dob": Field("date"),
        "berth_pref": _string_field(30, required=False),
    },
    _cascade_fk(TICKETS),
    _restrict_fk(SEAT),
    key=("passenger_id", "pnr"),
    compact=True,
)

TICKET_REFUND = _register_table(
    "ticket_refund",
    {
        "refund_id": _ID,
        "pnr": _ID,
        "reason_code": _string_field(40),
        "refund_amount": _MONEY,
        "refund_date": Field("date", defaulted=True),
    },
    _cascade_fk(TICKETS),
)

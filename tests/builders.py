"""Builders for valid, mutually consistent raw table rows; tests override only what they vary.

All people, addresses and password hashes are synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

START = datetime(2026, 4, 15, 8, 0)


def zone(zone_id="Z1", **changes):
    return {
        "zone_id": zone_id,
        "zone_name": f"Zone {zone_id[1:]}",
        "zone_headquarters": "A",
    } | changes


def division(division_id="D1", **changes):
    return {
        "division_id": division_id,
        "zone_id": "Z1",
        "division_name": f"Division {division_id[1:]}",
        "division_headquarters": "A",
    } | changes


def department(dept_id="P1", **changes):
    return {
        "dept_id": dept_id,
        "dept_name": f"Department {dept_id}",
        "description": None,
        "head_officer_title": "Manager",
    } | changes


def station(station_id="A", **changes):
    return {
        "station_id": station_id,
        "station_name": f"Station {station_id}",
        "city": f"City {station_id}",
        "state_name": "State",
        "is_junction": False,
        "division_id": "D1",
        "division_name": "Division 1",
        "zone_id": "Z1",
        "zone_name": "Zone 1",
    } | changes


def stop(
    station_id, visiting_order, distance_km, arrival=None, departure=None, **changes
):
    return {
        "station_id": station_id,
        "visiting_order": visiting_order,
        "arrival_time": arrival,
        "departure_time": departure,
        "halt_time": None,
        "distance_from_source": None if distance_km is None else Decimal(distance_km),
    } | changes


def route(route_id="R1", **changes):
    return {
        "route_id": route_id,
        "route_name": f"Route {route_id}",
        "total_distance": Decimal(100),
        "stops": [stop("A", 1, 0), stop("B", 2, 100)],
    } | changes


def coach(
    coach_code="C1", total_seats=4, coach_type="Sleeper", fare_multiplier=Decimal(1)
):
    return {
        "coach_code": coach_code,
        "coach_type": coach_type,
        "fare_multiplier": fare_multiplier,
        "total_seats": total_seats,
    }


def shed(shed_id="H1", **changes):
    return {
        "shed_id": shed_id,
        "shed_name": f"Shed {shed_id}",
        "shed_type": "Electric",
        "division_id": "D1",
        "capacity": 10,
        "inspection_flag": False,
    } | changes


def train(train_id="T1", **changes):
    return {
        "train_id": train_id,
        "train_name": f"Train {train_id}",
        "train_type": "Regional",
        "train_status": "Active",
        "route_id": "R1",
        "total_coaches": 1,
        "base_fare": Decimal(100),
        "class_id": "F1",
        "class_name": "Plain",
        "class_multiplier": Decimal(1),
        "loco_id": f"L-{train_id}",
        "loco_class": "E-1",
        "shed": shed(),
        "coaches": [coach()],
    } | changes


def employee(staff_id="E1", **changes):
    return {
        "staff_id": staff_id,
        "staff_name": f"Employee {staff_id}",
        "staff_role": "Clerk",
        "phone": f"+999 {staff_id}",
        "email": f"{staff_id}@staff.example",
        "salary": Decimal(50000),
        "dept_id": "P1",
        "dept_name": "Operations",
        "zone_id": "Z1",
        "division_id": "D1",
        "station_id": "A",
        "checker": None,
        "driver": None,
        "guard": None,
        "transfer_orders": [],
    } | changes


def user(user_id="U1", **changes):
    return {
        "user_id": user_id,
        "user_name": f"User {user_id}",
        "email": f"{user_id}@post.example",
        "password_hash": "made-up-hash",
        "dob": date(1980, 1, 1),
        "address": "1 Test Road",
        "phone": f"+999 {user_id}",
    } | changes


def run(train_id="T1", starting_ts=START, **changes):
    return {
        "train_id": train_id,
        "starting_ts": starting_ts,
        "route_id": "R1",
        "source_station_id": "A",
        "destination_station_id": "B",
        "running_time": 7200,
        "ending_ts": starting_ts + timedelta(hours=2),
    } | changes


def ticket(pnr="1", **changes):
    return {
        "pnr": pnr,
        "user_id": "U1",
        "transaction_id": f"X{pnr}",
        "boarding_station": "A",
        "destination_station": "B",
        "schedule_train_id": "T1",
        "schedule_starting_ts": START,
        "passenger_count": 1,
        "booking_ts": datetime(2026, 4, 1, 9, 0),
    } | changes


def payment(transaction_id="X1", **changes):
    return {
        "transaction_id": transaction_id,
        "amount": Decimal(100),
        "payment_method": "Card",
        "payment_time": datetime(2026, 4, 1, 8, 59),
    } | changes


def passenger(pnr="1", passenger_id="N1", **changes):
    return {
        "passenger_id": passenger_id,
        "pnr": pnr,
        "train_id": "T1",
        "coach_code": "C1",
        "seat_number": "1",
        "passenger_name": f"Traveller {pnr}-{passenger_id}",
        "gender": "F",
        "dob": date(1990, 1, 1),
        "berth_pref": None,
    } | changes


def refund(refund_id="V1", **changes):
    return {
        "refund_id": refund_id,
        "pnr": "1",
        "reason_code": "PLAN_CHANGED",
        "refund_amount": Decimal(50),
        "refund_date": date(2026, 4, 2),
    } | changes


def record(maintenance_id="M1", **changes):
    return {
        "maintenance_id": maintenance_id,
        "train_id": "T1",
        "maintenance_date": date(2026, 4, 20),
        "maintenance_type": "Brake Test",
        "work_notes": None,
        "maintenance_status": "Closed",
        "staff_ids": ["E1"],
    } | changes


def report(report_id=1, reported_time=START, **changes):
    return {
        "report_id": report_id,
        "schedule_train_id": "T1",
        "schedule_starting_ts": START,
        "station_id": "A",
        "delay_minutes": 0,
        "delay_reason": None,
        "reported_time": reported_time,
        "received_time": reported_time,
        "live_status": "Punctual",
    } | changes


def valid_tables(**changes):
    """Return a valid dataset with one booking on one run, replacing the tables in ``changes``."""
    return {
        "zones": [zone()],
        "divisions": [division()],
        "departments": [department()],
        "stations": [station("A"), station("B")],
        "routes": [route()],
        "trains": [train()],
        "staff": [employee()],
        "registered_users": [user()],
        "schedules": [run()],
        "tickets": [ticket()],
        "payments": [payment()],
        "passengers": [passenger()],
        "ticket_refunds": [refund()],
        "maintenance_records": [record()],
        "live_train_status": [report()],
    } | changes

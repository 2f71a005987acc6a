"""A small hand-checked case: 8 zone rows and 17 trip rows, all made up for the tests.

Dates are in January 2023.  Amounts not listed are zero; every trip has
store-and-forward flag 'N' and file year/month 2023/1.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tripmart.schemas import RAW_TRIPS_SCHEMA

ZONES = [
    ("1", "Newark Airport", "EWR"),
    ("4", "Alphabet City", "Manhattan"),
    ("56", "Corona", "Queens"),
    ("56", "Corona", "Queens"),
    ("103", "Liberty Island", "Manhattan"),
    ("103", "Ellis Island", "Manhattan"),
    ("132", "JFK Airport", "Queens"),
    ("138", "LaGuardia Airport", "Queens"),
]

# vendor, pickup, dropoff, from, to, passengers, miles, rate, payment, fare, tip, total
TRIPS = [
    ("1", "01-01 10:00:00", "01-01 10:30:00", "132", "4", 2, "15.0", "2", "1", "50", "10", "60"),
    ("1", "01-01 10:00:00", "01-01 10:30:00", "132", "4", 2, "15.0", "2", "1", "55", "0", "55"),
    ("1", "01-01 10:00:00", "01-01 10:30:00", "132", "4", 2, "15.0", "2", "1", "-5", "10", "5"),
    ("2", "01-01 11:00:00", "01-01 11:10:59", "4", "56", 1, "2.0", "1", "2", "10", "0", "10"),
    ("2", "01-01 23:50:00", "01-02 04:49:59", "132", "103", 3, "29.9", "5", "1", "100", "0", "100"),
    (None, "01-02 09:00:00", "01-02 09:20:00", "999", "4", 1, "4.0", "99", "0", "20", "0", "20"),
    (None, "01-02 09:00:00", "01-02 09:20:00", "999", "4", 1, "4.0", "99", "0", "20", "1", "21"),
    ("1", "01-02 12:00:00", "01-02 12:15:00", "4", "999", 1, "3.0", "1", "1", "12", "-3", "9"),
    ("1", "01-01 12:00:59", "01-01 12:01:01", "4", "56", 1, "1.0", "1", "1", "5", "0", "5"),
    ("1", "01-01 13:00:00", "01-01 18:00:00", "4", "56", 1, "1.0", "1", "1", "5", "0", "5"),
    ("1", "01-01 14:00:00", "01-01 13:50:00", "4", "56", 1, "1.0", "1", "1", "5", "0", "5"),
    ("1", "01-01 15:00:00", "01-01 15:10:00", "4", "56", 1, "0.0", "1", "1", "5", "0", "5"),
    ("1", "01-01 16:00:00", "01-01 16:10:00", "4", "56", 0, "1.0", "1", "1", "5", "0", "5"),
    ("1", "01-01 17:00:00", "01-01 17:10:00", "4", "56", None, "1.0", "1", "1", "5", "0", "5"),
    ("1", "01-01 18:00:00", "01-01 18:10:00", "4", "56", 1, "1.0", "1", "1", "5", "0", "0"),
    ("1", "01-01 19:00:00", "01-01 19:10:00", None, "56", 1, "1.0", "1", "1", "5", "0", "5"),
    ("1", "01-01 20:00:00", "01-01 20:10:00", "4", None, 1, "1.0", "1", "1", "5", "0", "5"),
]

EXPECTED_DAILY = [
    (dt.date(2023, 1, 1), 2023, 1, 3, 6, 46.9, 15.63, 113.0, 16.0, 170.0, 56.67, 10.0, 10.0, 2, 1),
    (dt.date(2023, 1, 2), 2023, 1, 2, 2, 7.0, 3.5, 17.5, 12.0, 29.0, 14.5, -3.0, -25.0, 1, 0),
]

EXPECTED_ZONES = [
    ("132", "JFK Airport", "Queens", 2, 160.0, 80.0, 3.56, 22.45, 164.5, 18.0, 10.0, "Manhattan"),
    ("999", None, None, 1, 20.0, 20.0, 5.0, 4.0, 20.0, 12.0, None, "Manhattan"),
    ("4", "Alphabet City", "Manhattan", 2, 19.0, 9.5, 3.8, 2.5, 12.5, 12.0, -25.0, "Queens"),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(f"2023-{text}", "%Y-%m-%d %H:%M:%S")


def _money(text: str) -> Decimal:
    return Decimal(text).quantize(Decimal("0.000000001"))


def raw_trips(spark):
    zero = _money("0")
    rows = []
    for v, pu, do, src, dst, pax, miles, rate, pay, fare, tip, total in TRIPS:
        rows.append(
            (
                v, _ts(pu), _ts(do), pax, _money(miles), rate, "N", pay, _money(fare), zero, zero,
                _money(tip), zero, zero, _money(total), src, dst, 2023, 1,
            )
        )
    return spark.createDataFrame(rows, RAW_TRIPS_SCHEMA)


def raw_zones(spark):
    return spark.createDataFrame(ZONES, "zone_id string, zone_name string, borough string")

"""Hand-sized point-of-sale tables that exercise every summary rule.

All customers, stores and amounts here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tillroll.functions.dates import date_id_of
from tillroll.sources.schemas import TABLE_SCHEMAS


def _d(s: str) -> date:
    return date.fromisoformat(s)


# trx, date, customer, level, store, net flag
HEADERS = [
    (1, "2024-05-10", "A", 0, 1, "Yes"),
    (2, "2024-11-15", "A", 0, 1, "Yes"),
    (3, "2025-01-01", "A", 0, 2, "Yes"),
    (4, "2025-03-31", "A", 0, 2, "Yes"),
    (5, "2025-02-01", "B", 0, 1, "Yes"),
    (6, "2025-02-11", "B", 1, 1, "Yes"),
    (7, "2025-02-20", "B", 1, 2, "Yes"),
    (8, "2024-02-01", "C", 0, 1, "Yes"),
    (9, "2024-06-01", "D", None, 1, "Yes"),
    (10, "2024-06-02", "D", None, 2, "Yes"),
    (11, "2025-03-01", "", 0, 1, "Yes"),
    (12, "2025-03-02", "", 0, 2, "Yes"),
    (13, "2025-03-03", None, 0, 1, "Yes"),
    (14, "2025-03-04", "A", 0, 1, "No"),
    (15, "2025-04-01", "A", 0, 1, "Yes"),
    (16, "2025-03-05", "A", 0, 3, "Yes"),
]

# trx, item, amount, discount type, price type, net flag, date override
LINES = [
    (1, 1, "10.00", "No Discount", "REG", "Yes", None),
    (1, 2, "5.00", "No Discount", "SALE", "Yes", None),
    (2, 1, "20.00", "Fare Point", "REG", "Yes", None),
    (3, 1, "8.00", "Seniors Discount", "REG", "Yes", None),
    (4, 3, "7.00", "Coupon", "REG", "Yes", None),
    (4, 1, "99.00", "No Discount", "REG", "No", None),
    (4, 6417, "99.00", "No Discount", "REG", "Yes", None),
    (4, 29084, "99.00", "No Discount", "REG", "Yes", None),
    (4, 7, "99.00", "No Discount", "REG", "Yes", None),
    (4, 8, "99.00", "No Discount", "REG", "Yes", None),
    (4, 9, "99.00", "No Discount", "REG", "Yes", None),
    (4, 1, "99.00", "No Discount", "REG", "Yes", "2025-03-30"),
    (5, 1, "30.00", "No Discount", "REG", "Yes", None),
    (6, 1, "30.00", "No Discount", "REG", "Yes", None),
    (7, 1, "40.00", "No Discount", "REG", "Yes", None),
    (8, 1, "12.00", "No Discount", "REG", "Yes", None),
    (8, 1, "-12.00", "No Discount", "REG", "Yes", None),
    (9, 1, "9.00", None, "REG", "Yes", None),
    (10, 1, "9.00", "No Discount", None, "Yes", None),
    (11, 1, "4.00", "No Discount", "REG", "Yes", None),
    (12, 1, "6.00", "No Discount", "REG", "Yes", None),
    (13, 1, "99.00", "No Discount", "REG", "Yes", None),
    (14, 1, "99.00", "No Discount", "REG", "Yes", None),
    (15, 1, "99.00", "No Discount", "REG", "Yes", None),
    (16, 1, "99.00", "No Discount", "REG", "Yes", None),
]


def golden_rows() -> dict[str, list[tuple]]:
    loaded = datetime(2025, 4, 2, 3, 0, 0)
    headers = [(trx, date_id_of(_d(d)), store, 1, cust, level, net,
                datetime.combine(_d(d), datetime.min.time()) + timedelta(hours=10), loaded)
               for trx, d, cust, level, store, net in HEADERS]
    header_dates = {trx: d for trx, d, *_ in HEADERS}
    line_no: dict[int, int] = {}
    details = []
    for trx, item, amount, dt, pt, net, override in LINES:
        line_no[trx] = line_no.get(trx, 0) + 1
        d = _d(override or header_dates[trx])
        details.append((trx, date_id_of(d), line_no[trx], item, Decimal("1.000"),
                        Decimal(amount), dt, pt, net, loaded))
    day, days = _d("2024-01-01"), []
    while day <= _d("2025-04-30"):
        days.append((date_id_of(day), day, 2024, 1, 1, day.strftime("%a")))
        day += timedelta(days=1)
    return {
        "sales_header": headers,
        "sales_detail": details,
        "fiscal_calendar": days,
        "stores": [(1, "North", "East", _d("2000-01-01"), None),
                   (2, "South", "West", _d("2000-01-01"), None)],
        "item_detail": [(i, 10, f"item {i}", f"{i:012d}", None) for i in (1, 2, 3, 6417, 29084)]
                       + [(8, 20, "orphan dept", "000000000008", None),
                          (9, 30, "orphan subdept", "000000000009", None)],
        "subdepartment": [(10, 100, "Produce"), (20, 999, "Lost")],
        "department": [(100, "Fresh")],
    }


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    for name, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).coalesce(1) \
            .write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder


# The expected summary, in delivery order, for the columns that carry the rules.
GOLDEN_SUMMARY = {
    # id: (main_store, type, total, visits, full, full_pct, senior, loyalty, other, sale,
    #      last_visit, days_last, first_visit, days_first, tenure, gap, per_visit, diversity,
    #      l3, p3, l6, p6, l3v, p3v, g3, g6, gv)
    "B": ("South", "Staff", "100", 3, "100", 100.0, "0", "0", "0", "0", "2025-02-20", 40,
          "2025-02-01", 59, 19, 9.0, 100 / 3, 3, "100", "0", "100", "0", 3, 0, 1.0, 1.0, 1.0),
    "A": ("North", "FarePoint", "50", 4, "10", 20.0, "8", "20", "7", "5", "2025-03-31", 1,
          "2024-05-10", 326, 325, 108.0, 12.5, 4, "7", "28", "35", "15", 1, 2, -0.75, 35 / 15 - 1, -1.0),
    "D": ("North", "Staff", "18", 2, "0", 0.0, "0", "0", "0", "0", "2024-06-02", 303,
          "2024-06-01", 304, 1, 1.0, 9.0, 2, "0", "0", "0", "18", 0, 0, 0.0, -1.0, 0.0),
    ("", "South"): ("South", "NA", "6", 1, "6", 100.0, "0", "0", "0", "0", "2025-03-02", 30,
                    "2025-03-02", 30, 0, None, 6.0, 1, "6", "0", "6", "0", 1, 0, 1.0, 1.0, 1.0),
    ("", "North"): ("North", "NA", "4", 1, "4", 100.0, "0", "0", "0", "0", "2025-03-01", 31,
                    "2025-03-01", 31, 0, None, 4.0, 1, "4", "0", "4", "0", 1, 0, 1.0, 1.0, 1.0),
    "C": ("North", "FarePoint", "0", 1, "0", None, "0", "0", "0", "0", "2024-02-01", 425,
          "2024-02-01", 425, 0, None, 0.0, 1, "0", "0", "0", "0", 0, 0, 0.0, 0.0, 0.0),
}

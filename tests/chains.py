"""Small retail chain datasets for tests. All stores, values and malformed files are synthetic."""

import datetime
import math
import random

from tests.support import date, add_sequential_ids

SKEWED_STORE_ID = 1

STORE_COLUMNS = (
    "store",
    "store_type",
    "assortment",
    "competition_distance",
    "competition_open_since_month",
    "competition_open_since_year",
    "promo2",
    "promo2_since_week",
    "promo2_since_year",
    "promo_interval",
)

EDGE_CASE_STORES = [
    (1, "a", "a", 500.0, 6, 2014, 1, 1, 2014, "Jan,Apr,July,Dec"),
    (2, "a", "c", 1000.0, 13, 2015, 1, 52, 2013, " FEB , may,Sept,"),
    (3, "a ", "C", math.nan, None, 2014, 1, None, 2013, "Mar,Jun"),
    (4, "b", None, None, 3, None, 1, 10, 2014, None),
    (5, None, "b", 0.0, 2, 2015, 0, 1, 2013, "Jan"),
    (6, "a", "a", 4999.996, 1, 1901, None, None, None, ""),
    (7, "b", "b", 900.0, None, None, 2, 1, 2013, "Jan"),
    (8, "A", "a", 5000.0, 0, 10000, 1, 1, 2015, "Dec"),
    (9, "b", "", 75.5, 7, 0, 0, None, None, None),
    (10, "a", "a", 30.0, 4, 2016, 0, None, None, None),
    (11, "c", "a", 120.0, 1, 2014, 1, 1, 2013, "Jan"),
    (12, "d", "c", 800.0, 1, 2014, 0, None, None, None),
    (13, "e", "a", 60.0, 1, 2014, 0, None, None, None),
    (14, "a", "a", 10.0, 1, 2014, 0, None, None, None),
    (15, "b", "a", 7000.0, 5, 2015, 0, None, None, None),
]
NEVER_OPEN = 11
WITHOUT_FIGURES = 12
SINGLE_RECORD = 13
WITHOUT_RECORDS = 14
LATE_STARTER = 15
UNLISTED_STORE_ID = 99


def make_date_range(start, end, step=1):
    start, end = date(start), date(end)
    return [
        start + datetime.timedelta(offset)
        for offset in range(0, (end - start).days + 1, step)
    ]


def make_edge_case_inputs():
    """Build all inputs with nulls, duplicates, invalid flags, gaps and a store with a third of the rows."""
    rng = random.Random(7)

    def make_record(store, day):
        is_open = rng.choice([1] * 12 + [0, 0, 2, None])
        base_sales = 400 * store + (3000 if day.year == 2013 else 2500)
        sales = rng.choice(
            [rng.randint(base_sales, 2 * base_sales)] * 20
            + [0, -50, 17000, 25000, None]
        )
        return {
            "store": store,
            "date": day,
            "sales": sales if is_open else rng.choice([0] * 9 + [700]),
            "customers": rng.choice([rng.randint(200, 900)] * 20 + [0, -1, None]),
            "open": is_open,
            "promo": rng.choice([0, 0, 0, 1, 1, -1, None]),
            "state_holiday": rng.choice(["0"] * 12 + ["a", "c", None]),
            "school_holiday": rng.choice([0, 0, 0, 0, 1, 2, None]),
        }

    dates = make_date_range("2013-07-01", "2015-07-31")
    records = [
        make_record(SKEWED_STORE_ID, day)
        for day in dates[::2]
        for _ in range(rng.randint(1, 7))
    ]
    for store in [*range(2, 11), UNLISTED_STORE_ID]:
        gap_dates = (
            make_date_range("2013-10-01", "2014-02-10") if store in (3, 6) else []
        )
        records += [
            make_record(store, day)
            for day in dates
            if rng.random() < 0.35 and day not in gap_dates
        ]
    records += [
        make_record(NEVER_OPEN, day) | {"open": 0, "sales": 0} for day in dates[::20]
    ]
    null_metrics = {"sales": None, "customers": None}
    records += [make_record(WITHOUT_FIGURES, day) | null_metrics for day in dates[::20]]
    records += [
        make_record(SINGLE_RECORD, date("2014-03-03"))
        | {"open": 1, "sales": 70, "customers": 7}
    ]
    records += [
        make_record(LATE_STARTER, day)
        for day in make_date_range("2015-06-25", "2015-07-31")
    ]
    records += rng.sample(records, 40)
    rng.shuffle(records)
    records = add_sequential_ids(records)

    def make_timestamp():
        return datetime.datetime(2015, 8, rng.randint(1, 3))

    reports = []
    for record in rng.choices(
        records[:120] + [{"record_id": 10**6 + n} for n in range(30)], k=400
    ):
        store = rng.choice(
            [record.get("store", SKEWED_STORE_ID)] * 12 + [2, UNLISTED_STORE_ID]
        )
        day = rng.choice(
            [record.get("date", date("2015-08-02"))] * 5 + [rng.choice(dates)]
        )
        report = make_record(store, day) | rng.choice(
            [{}] * 12 + [{"store": None}, {"date": None}]
        )
        withdrawn = rng.choice([False] * 5 + [True, None])
        reports.append(
            report
            | {
                "record_id": record["record_id"],
                "sent_at": make_timestamp(),
                "withdrawn": withdrawn,
            }
        )
    single_record = next(
        record for record in records if record["store"] == SINGLE_RECORD
    )
    reports.append(
        single_record | {"sent_at": datetime.datetime(2015, 8, 9), "withdrawn": True}
    )
    reports = [
        report | {"remark": rng.choice([None, "Straße ✓ " * 500])}
        for report in add_sequential_ids(reports, "report_id")
    ]
    reports += rng.sample(reports, 80)
    rng.shuffle(reports)

    changes = [
        dict(zip(STORE_COLUMNS[:6], rng.choice(EDGE_CASE_STORES)))
        | {"store": store, "changed_at": make_timestamp()}
        for store in [
            1,
            1,
            1,
            2,
            2,
            3,
            4,
            4,
            6,
            7,
            7,
            UNLISTED_STORE_ID,
            UNLISTED_STORE_ID,
            100,
        ]
    ]
    changes = add_sequential_ids(changes, "change_id")
    changes += rng.sample(changes, 4)
    rng.shuffle(changes)

    planned_days = [
        make_record(store, day)
        for store in [*range(1, 16), UNLISTED_STORE_ID]
        for day in make_date_range("2015-08-15", "2015-08-28")
    ]
    estimates = [
        {
            "store": rng.choice(
                [
                    SKEWED_STORE_ID,
                    SKEWED_STORE_ID,
                    2,
                    3,
                    WITHOUT_FIGURES,
                    UNLISTED_STORE_ID,
                ]
            ),
            "date": rng.choice([*dates[-30:], None]),
            "issuer": rng.choice(["manager", "manager", "Manager", "budget", None]),
            "issued_on": rng.choice([*dates[-60:], None]),
            "estimate": rng.choice(
                [rng.uniform(1, 9000)] * 8 + [0, -5, math.nan, math.inf, None]
            ),
        }
        for _ in range(500)
    ]
    return {
        "store_days": records,
        "stores": [dict(zip(STORE_COLUMNS, store)) for store in EDGE_CASE_STORES],
        "day_reports": reports,
        "store_changes": changes,
        "planned_days": add_sequential_ids(planned_days + planned_days[:20], "plan_id"),
        "sales_estimates": estimates + estimates[:40],
        "sales_files": _make_corrupt_csv_files(
            rng, "days", SALES_FIELD_VALUES, lines=60
        ),
        "store_files": _make_corrupt_csv_files(
            rng, "stores", STORE_FIELD_VALUES, lines=5
        ),
    }


EDGE_CASE_NUMBER_STRINGS = [
    "",
    "NA",
    "NaN",
    " 12 ",
    "12.0",
    '" 7 "',
    "-3",
    "007",
    "1.5",
    "+4",
    "1e3",
    "٣",
]

SALES_FIELD_VALUES = {
    "Store": [str(store) for store in range(1, 9)] * 4 + ["", "x"],
    "Date": [str(day) for day in make_date_range("2013-08-01", "2014-06-01", 5)]
    + ["2014-02-30", "2014-1-5", "01.04.2014", ""],
    "Sales": [str(sales) for sales in range(0, 9000, 90)]
    + EDGE_CASE_NUMBER_STRINGS
    + ['"4,210"', "9" * 19],
    "Customers": [str(customers) for customers in range(100, 900, 10)]
    + EDGE_CASE_NUMBER_STRINGS,
    "Open": ["1"] * 20 + ["0", "1.0", "yes", "2147483648"],
    "Promo": ["0", "1", '"1"'],
    "SchoolHoliday": ["0", "1"],
    "Comment": ["", '"till, ""card"" 再集計"', "plain", '""'],
}

STORE_FIELD_VALUES = {
    "Store": [str(store) for store in range(2, 11)] * 2 + ["", "3.0"],
    "StoreType": ["a", '"b"', " A ", '"c, ""d"""', "NA"],
    "Assortment": ["a", "c", ""],
    "CompetitionDistance": ["570", "1270.25", "8000", "-1", "NaN", "far", "1."],
    "CompetitionOpenSinceMonth": ["1", "9.0", "13", "", "9.5"],
    "CompetitionOpenSinceYear": ["2014", "2014", "2008.0", "12345", ""],
    "PromoInterval": ['"Jan,Apr,July,Oct"', ""],
}


def _make_corrupt_csv_files(rng, prefix, field_values, lines):
    """Build deliberately malformed CSV files with shuffled, missing and quoted columns."""
    contents = [None, "", ",".join(field_values) + "\n"]
    for file_index in range(12):
        columns = rng.sample(
            list(field_values), len(field_values) - (file_index % 4 == 3)
        )
        header = ",".join(
            f'"{column}"' if file_index % 2 else column for column in columns
        )
        body = [
            ",".join(rng.choice(field_values[column]) for column in columns)
            for _ in range(lines)
        ]
        body += [
            "",
            " ",
            header,
            body[0],
            body[1] + ",1",
            body[2].partition(",")[0].strip('"'),
        ]
        rng.shuffle(body)
        line_ending = rng.choice(["\n", "\r\n"])
        preamble = rng.choice(["", "", "\N{BYTE ORDER MARK}", line_ending])
        contents.append(
            preamble + line_ending.join([header, *body]) + rng.choice(["", line_ending])
        )
    files = [
        {"file_name": f"{prefix} +[{file_index}]%.csv", "content": content}
        for file_index, content in enumerate(contents)
    ]
    return add_sequential_ids(files + files[-1:], "file_id")


WEEKLY_FACTORS = (1.25, 1.0, 0.9, 0.9, 1.1, 0.85, 1.0)
PROMO_FACTOR = 1.3


def make_synthetic_days(
    store, trend=lambda day: 1.0, noise=0.05, start="2013-01-01", end="2015-07-31"
):
    """Build records for a store closed on Sundays, with known weekly, seasonal and promotion effects."""
    rng = random.Random(store)
    records = []
    for day in make_date_range(start, end):
        is_open = int(day.weekday() < 6)
        promo = day.isocalendar().week % 2
        seasonal_factor = math.exp(
            0.1 * math.sin(2 * math.pi * day.timetuple().tm_yday / 365)
        )
        base_sales = (
            5000
            * WEEKLY_FACTORS[day.weekday()]
            * PROMO_FACTOR**promo
            * seasonal_factor
            * trend(day)
        )
        sales = round(is_open * base_sales * math.exp(rng.gauss(0, noise)))
        records.append(
            {
                "store": store,
                "date": day,
                "sales": sales,
                "open": is_open,
                "promo": promo,
            }
        )
    return records

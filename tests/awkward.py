"""A complete input dataset of edge cases. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime
from pathlib import Path

from tests.builders import NAN, make_trip, write_table
from tripmart.schemas import RAW_TRIP_TYPES
from tripmart.sources.tables import TABLE_TYPES

SOURCE_FILE_TYPES = {
    name: {"passenger_count": "int", "ratecodeid": "bigint"}.get(name, dtype)
    for name, dtype in reversed(RAW_TRIP_TYPES.items())
    if name != "airport_fee"
}

# Values at and around every boundary, rounding ties, and missing values.
EDGE_CASE_VALUES = {
    "pickup": [
        None,
        "2021-12-31 23:59:59",
        "2022-01-01 00:00:00",
        "2023-03-06 00:00:00",
        "2023-03-12 02:30:00",
        "2023-03-13 00:00:00",
        "2023-11-05 01:55:00",
        "2024-03-10 01:55:00",
        "2024-12-31 23:59:59.999999",
        "2025-01-01 00:00:00",
    ],
    "seconds": [
        None,
        -30,
        0,
        59.999999,
        60,
        60.3,
        90.5,
        18000,
        18000.000001,
        400 * 86400,
    ],
    "vendorid": [None, 0, 2, 6],
    "passenger_count": [None, NAN, -1.0, 0.0, 0.5, 3.9, 40000.0],
    "trip_distance": [
        None,
        NAN,
        -1.2,
        0.0,
        0.0009,
        0.001,
        0.995,
        2.995,
        4.9949,
        10.0,
        200.0,
        200.01,
        250000.0,
    ],
    "ratecodeid": [None, NAN, 0.5, 5.9, 6.0, 6.5, 99.0],
    "store_and_fwd_flag": [None, "", " N ", "n", 'Y, "sent"\nlate'],
    "pulocationid": [None, 0, 30, 56, 57, 190, 264, 265, 266],
    "dolocationid": [None, 0, 41, 264, 265, 999],
    "payment_type": [None, 0, 2, 6, 9],
    "fare_amount": [
        None,
        NAN,
        -75.0,
        -0.01,
        -0.0,
        0.0,
        0.004,
        0.01,
        1.005,
        2.675,
        499.995,
        500.0,
        500.01,
        9000.0,
    ],
    "tip_amount": [
        None,
        NAN,
        -6.0,
        -1.005,
        -0.004,
        0.0,
        0.125,
        50.0,
        50.01,
        2500.0,
        1e8,
    ],
    "extra": [None, NAN, -0.5, 999999.994, 999999.995, -1e6],
    "tolls_amount": [None, 6.555, 99999999.99, 99999999.995],
    "total_amount": [None, NAN, -16.5],
    "airport_fee": [None, NAN, 1.75],
}

_MONTHS = ("2022-01", "2022-06", "2022-12", "2023-03", "2023-06", "2024-01", "2024-06")

_HEADER = "VendorID,tpep_pickup_datetime,store_and_fwd_flag,PULocationID,fare_amount,Airport_fee"
_CSV_EXTRACTS = {
    "full.csv": [
        "\N{BYTE ORDER MARK}" + _HEADER,
        "1,2024-03-10 02:30:00,N,56,10.5,1.75",
        "1,2024-03-10 02:30:00,N,56,10.5,1.75",
        '"2","2023-01-05 23:00:00","Y, ""late""","264","-3",""',
        "two,2023-02-30 10:15:00, n ,999,12 usd,NaN",
        ",2023-1-5 7:00:00,,,1e2,",
        f'1,2023-01-05,"{"long, " * 5000}",265,,0',
        "",
        "1,2023-01-05 10:00:00,N",
        '1,2023-01-05 10:00:00,N,56,10.5,"1.7',
        "1,2023-01-05 10:00:00,N,56,10.5,01,2023-01-05 10:00:00,N,56,10.5,0",
    ],
    "reordered.csv": [
        '"Tip_Amount",payment_type,fare_amount,year',
        "1.5,1,8,2022",
        "x,9,,99999999999",
    ],
    "header only.csv": ["never_filled"],
}

_EXCHANGE_RATE_RESPONSES = [
    (
        "2022-03-01 00:00:00",
        '{"base": "USD", "date": "2022-03-01", "rates": {"MXN": 20, "EUR": 0.9, "A.B": 1e3}}',
    ),
    (
        "2022-06-10 09:00:00",
        '{"date": "2022-02-30", "rates": {"MXN": 19.25, "EUR": "high", "YEN": null}}',
    ),
    (
        "2022-06-10 09:00:00",
        '{"base": 5, "rates": {"MXN": 19.5, "EUR": [1], "YEN": true}}',
    ),
    ("2022-12-05 10:00:00", None),
    ("2022-12-06 10:00:00", '{"date": "2022-12-06", "rates": {"MXN": 18.5, "EUR"'),
    ("2022-12-07 10:00:00", '{"date": "2022-12-07", "rates": {"MXN": 18.5}} and more'),
    ("2023-03-06 00:00:00", '{"date": "2023-03-06", "rates": {"MXN": 18.125}}'),
    (
        "2023-03-07 10:00:00",
        '{"date": "2023-03-07", "rates": {"MXN": "18.5", "mxn": 3}}',
    ),
    ("2023-03-08 10:00:00", "<html><p>Closed</p></html>"),
    ("2023-03-09 10:00:00", '{"rates": [18.5]}'),
    ("2023-03-10 10:00:00", ""),
    (
        "2024-06-15 12:00:00",
        '{"base": "USD", "date": "2024-06-15", "rates": {"MXN": 17.33}}',
    ),
]

_ZONE_LINES = [
    "id,borough,zone,service_zone",
    '1,"North","Mill, Old ""Quarter""","Core"',
    "2,N/A,,Ring",
    "2,N/A,,Ring",
    f'002,"{"é" * 30}","{"x" * 61}"," {"y" * 30}"',
    f'tbd,"{"é" * 31}","N/A",""',
    ',"North","Docks ","Core"',
    '3.5,"North","Docks","Core"',
    "",
    '1,"North"',
    "4,a,b,c,d",
    '5,a,b,"open',
]


def generate_edge_case_trips(
    seed: int, months=_MONTHS, ordinary: int = 300
) -> list[dict]:
    """Generate typical trips, edge-case values singly and in random pairs, and duplicates within and across files."""
    rng = random.Random(seed)

    def make_random_trip(**overrides) -> dict:
        month = rng.choice(months)
        fare = rng.randrange(500, 4000, 25) / 100
        defaults = {
            "file_month": month,
            "pickup": f"{month}-{rng.randint(1, 28):02d} {rng.choice((7, 17, 18, 23)):02d}:15:00",
            "seconds": rng.randint(120, 3000),
            "vendorid": rng.randint(1, 2),
            "trip_distance": rng.randint(20, 1500) / 100,
            "pulocationid": rng.choice(
                (147, 147, 147, 56, 57, 30, 190, 264, 265, 1, 2, 3, 4, 5)
            ),
            "dolocationid": rng.randint(39, 43),
            "payment_type": rng.choice((1, 1, 1, 2)),
            "fare_amount": fare,
            "tip_amount": round(fare * rng.choice((0, 0.15, 0.2, 0.25)), 2),
        }
        return make_trip(**(defaults | overrides))

    edge_cases = [
        (name, value) for name, choices in EDGE_CASE_VALUES.items() for value in choices
    ]
    trips = [make_random_trip() for _ in range(ordinary)]
    trips += [make_random_trip(**{name: value}) for name, value in edge_cases]
    trips += [make_random_trip(**dict(rng.sample(edge_cases, 2))) for _ in range(100)]
    trips += [
        dict(row, file_month=rng.choice(months)) for row in rng.choices(trips, k=60)
    ]
    trips += [dict.fromkeys(RAW_TRIP_TYPES) | {"file_month": months[0]}] * 2
    rng.shuffle(trips)
    return trips


def write_edge_case_dataset(output_dir: Path) -> str:
    """Write every input table to ``output_dir`` and return its path."""
    names = {
        56: "Twin",
        57: "Twin",
        30: "Docks",
        190: "Docks",
        2: "docks",
        3: "Docks ",
        4: None,
        5: "",
        264: "N/A",
    }
    boroughs = {57: "South", 190: "Île", 1: None, 265: "N/A"}
    tables = {
        "raw_trips": [
            *generate_edge_case_trips(seed=1),
            make_trip("2023-09-01 10:00:00", fare_amount=None),
        ],
        "zone_lookup": [
            (
                zone,
                boroughs.get(zone, "North" if zone % 2 else "South"),
                names.get(zone, f"Zone {zone}"),
                "Core",
            )
            for zone in range(1, 266)
        ],
        "vendor_codes": [(code, f"Vendor {code}") for code in (1, 2)],
        "payment_codes": [(code, f"Payment {code}") for code in range(1, 7)],
        "rate_codes": [(code, f"Rate {code}") for code in range(1, 7)],
        "fx_snapshots": [
            (snapshot_id, datetime.fromisoformat(ts), body)
            for snapshot_id, (ts, body) in enumerate(_EXCHANGE_RATE_RESPONSES, 1)
        ],
        "zone_csv_lines": list(enumerate(_ZONE_LINES, 1)),
        "trip_csv_lines": [
            ("headless.csv", 2, "1,2,3"),
            *(
                (name, line_no, line)
                for name, lines in _CSV_EXTRACTS.items()
                for line_no, line in enumerate(lines, 1)
            ),
        ],
        "landing_files": [
            (month, f"raw/{month[:4]}/trips_{month}.parquet", *flags)
            for month, *flags in [
                ("2021-12", False, False, False),
                ("2022-01", True, True, False),
                ("2022-02", True, False, False),
                ("2022-06", True, False, False),
                ("2022-12", True, False, True),
                ("2023-03", False, True, False),
                ("2023-04", False, False, False),
                ("2023-06", False, False, True),
                ("2024-06", False, False, False),
            ]
        ],
    }
    for name, records in tables.items():
        write_table(output_dir / f"{name}.parquet", records, TABLE_TYPES[name])

    incoming_trips = generate_edge_case_trips(
        seed=2, months=("2023-06", "2023-09", "2024-03", "2022-03"), ordinary=100
    )
    incoming_trips.append(make_trip("2024-01-05 10:00:00", vendorid=7))
    for row in incoming_trips:
        for name in ("passenger_count", "ratecodeid"):
            row[name] = None if row[name] in (None, NAN) else int(row[name])
    write_table(
        output_dir / "incoming_trips.parquet", incoming_trips, SOURCE_FILE_TYPES
    )
    return str(output_dir)

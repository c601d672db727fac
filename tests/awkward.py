"""A small dataset of edge cases. All rows, names and corrupted lines are synthetic.

Rows are sampled from a small set of values, so ties, duplicates and near matches are common: at the
poles, on the antimeridian, on the equator, and across midnight, year boundaries and the leap day.
"""

import random
from datetime import date, timedelta

from tests.builders import HEADER, archive, make_csv_line, make_detection, utc

SPECIAL_CHARS_COUNTRY = "Sør+Øy 100% [old], {l'Île}"
COUNTRIES = [
    "United_States",
    "United States",
    "Russian_Federation",
    "Ardale",
    "North_Brill",
    "Éstmark",
    SPECIAL_CHARS_COUNTRY,
]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (45.0, 180.0),
    (45.0, -180.0),
    (90.0, 10.0),
    (89.99, -170.0),
    (-90.0, 0.0),
    (-33.25, 151.0),
]
DAYS = [
    date(2019, 2, 28),
    date(2020, 2, 28),
    date(2020, 12, 30),
    date(2022, 7, 1),
    date(2022, 12, 30),
]
FEED_DAYS = [date(2022, 7, 4), date(2022, 12, 30), date(2024, 2, 27), date(2024, 8, 29)]
INVALID_VALUES = {
    "latitude": [None, -999.0, 90.0001, 1e30],
    "longitude": [None, 180.0001, -1e30],
    "brightness": [None, 0.0],
    "scan": [None, 0.0, -1.0],
    "track": [None],
    "acq_date": [None],
    "acq_time": [None, 2400, 1260, -5, 2**31 - 1],
    "satellite": [None, "terra", "AQUA ", ""],
    "confidence": [None, -1, 255],
    "version": [None],
    "bright_t31": [None],
    "frp": [None, 0.0, -2.5],
    "daynight": [None, "n"],
    "type": [None, -1, 7],
}


def tables() -> dict[str, list[dict]]:
    """Generate the rows of all seven tables, keyed by table name."""
    rng = random.Random(7)
    detections = [_generate_detection(rng, DAYS) for _ in range(1500)]
    detections += [
        make_detection(type=step % 3, acq_date=date(2021, 1, 31) + timedelta(30 * step))
        for step in range(9)
    ]
    duplicates = rng.choices(detections[:80], k=200)
    detections += [
        {**row, "country": rng.choice(COUNTRIES), "version": 6.2} for row in duplicates
    ]
    detections += detections[:20] * 3
    return {
        "detections": detections,
        "detection_feed": _generate_feed(rng, detections),
        **archive(_build_archive_files()),
        "population_lookup": [
            {
                "location": "United States",
                "population": 2**33,
                "land_area_km2": 9e6,
                "density_km2": 36.0,
            },
            {"location": "Russia", "population": 0, "land_area_km2": 0.0},
            {"location": "Ardale", "population": 5000, "land_area_km2": 120.5},
            {"location": "Ardale", "population": None, "land_area_km2": 300.0},
            {"location": "north brill (Ardale) "},
            {"location": "North Brill "},
            {"location": "Estmarck"},
            {"location": 'The "Far", Isles', "land_area_mi2": 0.81},
            {"location": ""},
            {"location": None},
        ],
        "selected_years": [{"year": year} for year in (2021, 2022, 2022, None, 1999)],
        "selected_countries": [
            {"country": name}
            for name in ("Ardale", "Ardale", None, "ardale", *COUNTRIES[::6])
        ],
    }


def _generate_detection(rng: random.Random, days: list[date]) -> dict:
    latitude, longitude = rng.choice(EDGE_CASE_COORDINATES)
    offsets = [0.0, 0.0, 0.004, -0.004, 1 / 64, -1 / 64, 0.033, -0.033, -0.05, 0.07]
    row = make_detection(
        latitude=(latitude + rng.choice(offsets)) * rng.choice([1, 1, 1, -1]),
        longitude=longitude + rng.choice(offsets),
        acq_date=rng.choice(days) + timedelta(rng.choice([0, 0, 1, 1, 2, 4, 7])),
        acq_time=rng.choice([0, 5, 400, 401, 600, 1200, 1800, 2000, 2359]),
        satellite=rng.choice(["Terra", "Aqua"]),
        brightness=rng.choice([300.0, 310.5, 330.25, 480.0]),
        scan=rng.choice([1.0, 1.5, 4.75]),
        confidence=rng.choice([0, 30, 49, 80, 100]),
        frp=rng.choice([0.5, 25.0, 25.0, 700.0]),
        daynight=rng.choice("DN"),
        type=rng.choice([0] * 9 + [1, 2, 3]),
        country=rng.choice(COUNTRIES),
    )
    return row | {
        name: rng.choice(values)
        for name, values in INVALID_VALUES.items()
        if rng.random() < 0.03
    }


def _generate_feed(rng: random.Random, detections: list[dict]) -> list[dict]:
    pixels = detections[:120] + [
        _generate_detection(rng, FEED_DAYS) for _ in range(450)
    ]
    corrections = [
        {},
        {},
        {"frp": None},
        {"frp": 99.0},
        {"type": 2},
        {"type": 0},
        {"confidence": None},
    ]
    rows = pixels + [
        row | rng.choice(corrections) for row in rng.choices(pixels[60:260], k=400)
    ]
    messages = []
    for message_id, row in zip(
        rng.sample(range(-500, 5000), len(rows)), rows, strict=True
    ):
        midnight = utc(*(row["acq_date"] or DAYS[0]).timetuple()[:3])
        delay = timedelta(
            hours=rng.choice([-3, 12, 48, 48, 72, 2000]),
            microseconds=rng.choice([0, 0, -1, 1]),
        )
        messages.append(
            {"message_id": message_id, "received_at": midnight + delay, **row}
        )
    return messages + rng.choices(messages, k=60)


def _build_archive_files() -> dict[str, list[str | None]]:
    corrupted_lines = [
        "",
        " ",
        HEADER,
        make_csv_line() + ",",
        make_csv_line()[:30],
        make_csv_line() * 40,
        "," * 14,
        "<p>Try again – later</p>",
        *(
            make_csv_line(frp=text)
            for text in (
                "n/a",
                "1e3",
                "+1",
                ".5",
                "5.",
                " 5",
                "NaN",
                "-",
                "1.2.3",
                "٣",
                "5 ",
            )
        ),
        *(
            make_csv_line(acq_date=text)
            for text in (
                "2021-02-29",
                "2021-3-4",
                "2021-03-04 ",
                "15/07/2022",
                "0000-01-01",
            )
        ),
        *(
            make_csv_line(acq_time=text)
            for text in ("09:30", "2400", "1260", "-5", "5.0", "4294967301", None)
        ),
        *(
            make_csv_line(confidence=text)
            for text in ("nominal", "2147483648", "80.0", None)
        ),
        *(make_csv_line(type=text) for text in ("x", "0 ", "0\u0085", None)),
    ]
    edge_case_lines = [
        make_csv_line(
            acq_date="2020-02-29",
            acq_time="000000000005",
            confidence="-2147483648",
            type="-01",
        ),
        make_csv_line(
            acq_date="1969-12-31",
            acq_time="2359",
            latitude="-007.50",
            frp=None,
            satellite=None,
            daynight=" n",
        ),
        make_csv_line(acq_time="-0", satellite='"Terra', scan=None, brightness=None),
    ]
    reversed_header = ",".join(reversed(HEADER.split(",")))
    duplicate_columns_header = f"granule,{HEADER},frp,,granule"
    no_type_header = HEADER.removesuffix(",type")
    no_brightness_header = HEADER.replace("brightness,", "")
    return {
        "country=Ardale/modis_2022_Ardale.csv": [
            HEADER,
            make_csv_line(),
            *corrupted_lines,
            *edge_case_lines,
            make_csv_line(),
            HEADER,
            "",
        ],
        "country=Ardale/modis_2022_Ardale.csv.1": [
            HEADER,
            make_csv_line(),
            make_csv_line(),
            make_csv_line(),
            make_csv_line(frp=1),
            "",
        ],
        "country=Ardale/modis_2022_Ardale.csv.1.1": [HEADER],
        "country=Ardale/modis_2021_Ardale.csv": [
            reversed_header,
            make_csv_line(reversed_header),
            make_csv_line(),
        ],
        "country=Ardale/modis_2021_Ardale.csv.20": [
            reversed_header,
            make_csv_line(),
            make_csv_line(reversed_header),
        ],
        "country=Ardale/modis_2020_Ardale.CSV": [HEADER, make_csv_line()],
        "country=Ardale/_copy.csv": [HEADER, make_csv_line(type=2)],
        "country=Ardale/notescsv": [HEADER, make_csv_line(type=3)],
        "country=United_States/modis_2022_United_States.csv": [
            duplicate_columns_header,
            f"g,{make_csv_line()},oops,,g",
            make_csv_line(),
        ],
        "country=United_States/modis_2021_United_States.csv": [
            None,
            make_csv_line(),
            "",
            "text",
        ],
        "country=United_States/modis_1999_United_States.csv": [None],
        "country=United_States/modis_1999_United_States.csv.1": [None],
        "country=North_Brill/modis_2022_North_Brill.csv": [
            no_type_header,
            make_csv_line(no_type_header),
        ],
        "country=North_Brill/modis_2021_North_Brill.csv": [
            no_brightness_header,
            make_csv_line(no_brightness_header),
            make_csv_line(no_brightness_header, scan="wide"),
        ],
        "country=North_Brill/modis_2020_North_Brill.csv.3": [HEADER, make_csv_line()],
        "country=007/modis_2022_007.csv": ["<!DOCTYPE html>", "<html>", "7"],
        "country=007/modis_2021_007.csv": [HEADER, make_csv_line()],
        f"country={SPECIAL_CHARS_COUNTRY}/modis_2022_{SPECIAL_CHARS_COUNTRY}.csv": [
            HEADER,
            make_csv_line(type=1),
        ],
        f"country={SPECIAL_CHARS_COUNTRY}/modis_2021_{SPECIAL_CHARS_COUNTRY}.csv": [
            HEADER
        ],
    }

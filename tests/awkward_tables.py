"""Small input tables covering edge cases. All data, including the corrupt lines, is synthetic."""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import count
from pathlib import Path

from loadloom.features.settings import MODEL_CITIES
from loadloom.functions.time import utc
from tests.helpers import INF, NAN, hour, write_table

EXPORT_FILE_NAME = "Total Load - Day Ahead 2024.csv"
EMPLOYEES_SCHEMA = (
    "employee_id bigint, department string, division string, job_title string, "
    "contract_type string, hired_on string, reviewed_on string, badge_issued_on string, "
    "employer string, remarks string, grade int, weekly_hours double, years_experience double, "
    "overtime_hours double, form_version int, bonus_rate double, salary double"
)
PRODUCTS_SCHEMA = (
    "basket_id bigint, category string, make string, model_text string, cash_price double, "
    "quantity int"
)
CORRUPT_LINES = [
    "",
    " ",
    '"01.01.2024 00:00 - x","1"',
    '"01.01.2024 00:00 - x","1","2","3"',
    ' "01.01.2024 00:00 - x","1","2"',
    '"01.01.2024 00:00 - x","1","2"\n',
    '"01.01.2024 00:00 - x","1","2"\r',
    '"01.01.2024 00:00 - x","1""1","2"',
    '"30.02.2024 00:00 - x","1","2"',
    '"01.01.2024 24:00 - x","1","2"',
    '"1.1.2024 00:00 - x","1","2"',
    '"01.01.2024 00:00-x","1","2"',
    '"01.01.2024 00:15 - x","1","2"',
    '"01.01.2020 00:00 - x","1","2"',
    '"01.01.2024 00:00 - x","1","1e3"',
    '"01.01.2024 00:00 - x","1","+5"',
    '"01.01.2024 00:00 - x","1","5."',
    '"01.01.2024 00:00 - x","1"," 5"',
    '"01.01.2024 00:00 - x","1","٥"',
    '"01.01.2024 00:00 - x","1","n/a"',
    '"01.01.2024 01:00","it\'s a,\nb\\","-0.5"',
    '"01.01.2024 02:00 - x - y","","N/A"',
    "'\\'#é藍",
]


def make_export_line(hour_offset: int, load: object) -> str:
    return f'"{hour(hour_offset):%d.%m.%Y %H:%M} - {hour(hour_offset + 1):%d.%m.%Y %H:%M}","0","{load}"'


def make_weather_response(
    response_id: int,
    city: str | None,
    fetch_day: int,
    start: int,
    values: list,
    step=3600,
) -> tuple:
    end = start + step * len(values)
    return (response_id, city, utc(2025, 6, fetch_day), start, end, step, *[values] * 6)


def _load(hour_offset: int) -> float:
    return round(4000 + 900 * math.sin(hour_offset / 3.8) + hour_offset % 17)


def _make_export_lines() -> list[tuple]:
    valid_lines = [
        make_export_line(n, "-" if n % 41 == 0 else _load(n))
        for n in range(230)
        if n % 29 != 5
    ]
    files = [
        (1, 1, EXPORT_FILE_NAME, hour(300), valid_lines),
        (
            2,
            1,
            "Total Load - Day Ahead é/%*.csv",
            hour(300),
            [make_export_line(7, 1), make_export_line(7, "")],
        ),
        (3, 1, EXPORT_FILE_NAME, hour(299), [make_export_line(8, 2)]),
        (4, 2, EXPORT_FILE_NAME, hour(300), CORRUPT_LINES),
        (5, 2, EXPORT_FILE_NAME.upper(), hour(301), [make_export_line(1, 9)]),
        (6, 2, "", hour(301), [make_export_line(1, 9)]),
    ]
    return [
        (file_id, zone_id, file_name, exported_at, line_no, text)
        for file_id, zone_id, file_name, exported_at, lines in files
        for line_no, text in enumerate([make_export_line(0, 1), *lines], start=1)
    ]


def readings() -> list[tuple]:
    ids = count(1)
    delay = timedelta(minutes=7, microseconds=1)
    rows = [
        (
            next(ids),
            1,
            hour(n),
            None if n < 2 or 90 < n < 99 else _load(n),
            hour(n) + delay,
        )
        for n in range(420)
        if n % 31 != 4
    ]
    edge_cases = [
        (1, hour(200), 1.0, hour(202)),
        (1, hour(200), 2.0, hour(202)),
        (1, hour(201), NAN, hour(900)),
        (1, hour(10), 3.0, hour(300)),
        (1, hour(11), INF, hour(301)),
        (1, hour(12.5), -4.0, hour(12) - delay),
        (1, hour(13) + timedelta(microseconds=1), 0.0, hour(37)),
        (2, hour(0), None, hour(24)),
        (2, hour(3), -INF, hour(28)),
        (3, utc(2021, 10, 31, 0), 5.0, utc(2021, 11, 1)),
        (3, utc(2021, 10, 31, 1), 6.0, utc(2021, 11, 1)),
        (-4, utc(2021, 7, 13, 22), 7.0, utc(2021, 7, 14)),
        (-4, utc(1969, 12, 31, 23, 30), 8.0, utc(1970, 1, 1)),
    ]
    rows += [(next(ids), *row) for row in edge_cases]
    return rows + rows[::50]


def responses() -> list[tuple]:
    valid_response = make_weather_response(
        1, "Évry", 2, 3600, [1.0, None, NAN, -INF, *map(float, range(24))]
    )
    return [
        valid_response,
        valid_response,
        make_weather_response(2, "ÉVRY", 2, 7200, [5.0, 6.0]),
        make_weather_response(3, "évry", 9, 0, [7.0, 8.0, 9.0], step=1800),
        make_weather_response(4, "l'Île/a=b ", 10, 0, [1.0]),
        make_weather_response(5, "", 3, 0, [2.0]),
        make_weather_response(6, "unlisted", 3, 0, [3.0]),
        make_weather_response(7, None, 3, 0, [4.0]),
        make_weather_response(8, "Évry", 3, -3600, [1.0, 2.0]),
        make_weather_response(9, "Évry", 3, 2**32 - 3600, [1.0]),
        (10, "Évry", utc(2025, 6, 3), 0, 3600, 0, *[[1.0]] * 6),
        (11, "Évry", utc(2025, 6, 3), 0, 3601, 3600, *[[1.0]] * 6),
        (12, "Évry", utc(2025, 6, 3), 0, 3600, 3600, *[[1.0]] * 5, None),
        (13, "Évry", utc(2025, 6, 3), None, 3600, 3600, *[[1.0]] * 6),
        (14, "Évry", utc(2025, 6, 3), -(2**63), 2**63 - 1, 3600, *[[]] * 6),
    ]


def horizon_forecasts() -> list[tuple]:
    def make_predictions(origin: int, bias: float) -> list:
        return [_load(origin + horizon) + bias for horizon in range(1, 25)]

    return [
        (1, 1, hour(190), hour(190), *make_predictions(190, 10)),
        (2, 1, hour(190), hour(191), *make_predictions(190, 20)[:22], NAN, None),
        (3, 1, hour(190), hour(191), *make_predictions(190, 30)),
        (4, 1, hour(400), hour(399), INF, *make_predictions(400, 5)[1:]),
        (5, 1, hour(11.5), hour(950), *make_predictions(11, 0)),
        (6, 9, hour(0), hour(0), *[None] * 24),
    ]


def _make_backtest_forecasts() -> list[tuple]:
    rows = [
        (
            "varied",
            n % 3,
            _load(n),
            _load(n + 1) // 200 * 200,
            _load(n) - 90 + n,
            _load(n + 2),
        )
        for n in range(150)
    ]
    rows += [
        ("mostly least", 0, y, 1.25, 0.0, y + 0.25) for y in (1, 1, 1, 1, 2, 3, 4, 10)
    ]
    rows += [
        ("constant", fold, 5.0, p, 6.0, 4.0) for fold in (0, 1) for p in (4.0, 5.0, 6.0)
    ]
    rows += [("zero sum", 0, y, 1.0, None, 2.0) for y in (-1.0, 0.0, 1.0)]
    rows += [("single", 4, 2.0, 3.0, NAN, INF), ("unusable", 0, NAN, 1.0, 0.0, 2.0)]
    rows += [("varied", 0, 1.0, None, 0.0, 2.0), ("varied", 1, INF, 1.0, 0.0, INF)]
    return [
        (i, model, fold, i % 2, hour(i // 2 * 13), *values)
        for i, (model, fold, *values) in enumerate(rows)
    ]


def _make_employees() -> list[tuple]:
    departments = [
        "Grid",
        "grid",
        " Grid",
        None,
        "N/A",
        " - ",
        "Ünit",
        "\U0001f50c",
        "Ａ",
    ]
    return [
        (
            i - 3,
            "only new" if i == 7 else departments[i % 9],
            f"unit {i % 4}",
            ["Cable  Fitter", "cable fitter", None, "", "\t"][i % 5],
            None if i == 1 else "permanent",
            f"{i % 28 + 1:02}/01/2023",
            ["2024-02-29", "", "2024-12-01"][i % 3],
            ["01/02/2023", "03/04/2023"][i % 2],
            "One Employer",
            [None, " "][i % 2],
            None if i == 7 else i % 6,
            [40.0, NAN, None, 37.5, INF][i % 5],
            i * 0.1,
            1e6 if i == 3 else float(i % 3),
            3,
            0.5 if i == 7 else NAN,
            [None, NAN][i % 2] if i % 7 == 0 else 30000.0 + 900 * (i % 6) + i,
        )
        for i in range(45)
    ]


def write_edge_case_tables(folder: Path) -> None:
    weather = [
        (
            city,
            hour(n),
            n % 24 + city_index / 2,
            NAN,
            None,
            float(n % 7),
            0.25,
            float(city_index),
        )
        for city_index, city in enumerate([*MODEL_CITIES, "elsewhere"])
        for n in range(160, 235)
        if (n, city_index) != (200, 3)
    ]
    holidays = [
        (date(2021, 7, 14), "a"),
        (date(2021, 7, 14), "b"),
        (date(2024, 1, 9), None),
    ]
    cities = [
        (name, None, None) for name in ("évry", "ÉVRY", "L'Île/a=b ", "", "never asked")
    ]
    products = [
        *[(1, "tv", "Acme", "Acme 1", 100.0, 1)] * 2,
        (1, None, None, None, NAN, None),
        (1, "(missing)", "Acme", "", 0.0, 3),
        (2, "tv", "Acme", "Acme 2", 100.0, 1),
        (3, "TV", "Acme", "Acme 2", None, None),
        (4, "tv", "Acme", "Acme 2", 50.0, 2),
        (-5, "tv", "Acme", "Acme 2", 70.0, 2),
        (99, "tv", "Acme", "Acme 2", 1.0, 1),
    ]
    write_table(folder, "load_export_lines", _make_export_lines())
    write_table(folder, "load_readings", readings())
    write_table(folder, "city_weather", weather + weather[::9])
    write_table(folder, "public_holidays", holidays)
    write_table(folder, "cities", cities)
    write_table(folder, "weather_responses", responses())
    write_table(folder, "backtest_forecasts", _make_backtest_forecasts())
    write_table(folder, "horizon_forecasts", horizon_forecasts())
    write_table(folder, "employees", _make_employees(), EMPLOYEES_SCHEMA)
    write_table(folder, "baskets", [(1, 1), (2, 0), (3, None), (4, 0), (-5, 2), (6, 1)])
    write_table(folder, "basket_products", products, PRODUCTS_SCHEMA)

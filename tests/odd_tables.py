"""Small synthetic input tables covering edge cases and data quality issues."""

import math
import random
from datetime import timedelta

from pyspark.sql import SparkSession

from tests.support import (
    FILE_SCHEMA,
    day,
    timestamp_at_hour,
    line,
    make_update_row,
    make_raw_row,
)
from trendboard.schema import (
    BYTE_ORDER_MARK,
    LINE_SCHEMA,
    RAW_HEADERS,
    RAW_SCHEMA,
    UPDATE_SCHEMA,
)

N_DAYS = 130

SCHEMAS = {
    "daily_reports": RAW_SCHEMA,
    "report_updates": UPDATE_SCHEMA,
    "report_files": FILE_SCHEMA,
    "report_lines": LINE_SCHEMA,
    "score_requests": "request_id bigint, country string, asked_day date",
    "watchlists": "watchlist_id bigint, country string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
}

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "Velmora",
    "velmora",
    "Velmora ",
    " ",
    "#Hash",
    'Say "hi", twice',
    '""',
    "Back\\slash\\",
    "Tick`s d'Or",
    "Two\nlines",
    "Old\rMac\r\nand DOS",
    "Nul\0",
    "null",
    "dateRep",
    "Long" * 1200,
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
BAD_DATES = [
    *(
        None,
        "",
        "2020-03-05",
        "30/02/2020",
        "29/02/2021",
        "5/3/20",
        "03/25/2020",
        "0/3/2020",
        "05/03/0000",
    ),
    *(
        " 05/03/2020",
        "05/03/2020\n",
        "05/03/2020 10:00",
        "005/03/2020",
        "\N{ARABIC-INDIC DIGIT FIVE}/3/2020",
    ),
]
EDGE_CASE_COUNTS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1,234",
        "<5",
        "12*",
        "12d",
        "0x10",
        "\t5",
        "5\n",
        ".",
    ),
    *(
        "12.5",
        "+12",
        " 12 ",
        "1.2E1",
        ".5",
        "5.",
        "-0",
        "-7",
        "007",
        "0000000000000000012",
    ),
]
EDGE_CASE_LINES = [
    "",
    " ",
    ",".join(RAW_HEADERS.values()),
    "dateRep,",
    "dateRep;day;month",
    line("Velmora", 120, 5) + ",",
    line("Velmora", 120, 5)[:-1],
    line("Velmora", 120, 5).replace(",", ";"),
    line('"Unclosed', 120, 5),
    line('Stray"quote', 120, 5),
    line('"Early"close', 120, 5),
    line(' "Padded"', 120, 5),
    line('"Ends in \\"', 100, 5),
    line('"Ends in \\"', 135, 5),
    line('""', 120, 5),
    line("", "nonsense", "x"),
    line("Velmora", "", 5),
    line("Velmora", 121, '"1,234"'),
    line("Velmora", 122, '"17"', "few"),
    BYTE_ORDER_MARK + line("Velmora", 123, 5),
    line("Velmora", 124, 5) + '"' + 'a ""long"", remark ' * 3000 + '"',
    "," * 11,
]


def write_tables(
    spark: SparkSession, data_dir: str, rows_by_table: dict[str, list[tuple]]
) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows_by_table.get(name, []), schema)
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    lookup_names = [*EDGE_CASE_NAMES, "Silent", "Nowhere", "", None]
    files, lines = _generate_deliveries(rng)
    return {
        "daily_reports": _generate_daily_reports(rng),
        "report_updates": _generate_updates(rng),
        "report_files": files,
        "report_lines": lines,
        "score_requests": [
            (
                i,
                rng.choice(lookup_names),
                day(rng.randint(-5, N_DAYS + 5)) if i % 20 else None,
            )
            for i in range(400)
        ],
        "watchlists": [
            (rng.choice([1, 1, 1, 2, 3]), rng.choice(lookup_names)) for _ in range(60)
        ]
        + [(4, None)],
        "events": [
            (i // 2, _random_timestamp_or_null(rng), rng.choice([None, *range(-2, 14)]))
            for i in range(900)
        ],
        "orders": [
            (i, rng.choice([None, *range(30)]), _random_timestamp_or_null(rng))
            for i in range(900)
        ],
        "customer": [(i, i % 14 if i else None) for i in range(28)],
        "nation": [(i, f"Nation {i % 12}") for i in range(13)],
    }


def _random_timestamp_or_null(rng: random.Random):
    return timestamp_at_hour(rng.randint(0, 24 * 20)) if rng.random() > 0.05 else None


def _generate_daily_reports(rng: random.Random) -> list[tuple]:
    sources = [(name, f"G{i}") for i, name in enumerate(EDGE_CASE_NAMES)]
    sources += [
        ("Velmora", code) for code in (None, "", *(f"V-{i}" for i in range(11)))
    ]
    rows = []
    for name, geo_id in sources:
        peak_cases = rng.choice([3, 40, 900])
        peak_day = rng.randint(35, 95)
        gap_start = rng.randint(20, 100)
        for day_num in range(rng.randint(1, 8), N_DAYS - rng.randint(0, 8)):
            if rng.random() < 0.2 or gap_start <= day_num < gap_start + peak_cases % 13:
                continue
            base_cases = (
                peak_cases
                * math.exp(-(((day_num - peak_day) / 22) ** 2))
                * rng.uniform(0.6, 1.4)
            )
            cases = round(base_cases * rng.choices([1, 25, -12], [96, 2, 2])[0])
            row = make_raw_row(
                name,
                rng.choice([day_num, f"{day(day_num).day}/{day(day_num).month}/2020"]),
                rng.choice(EDGE_CASE_COUNTS) if rng.random() < 0.08 else cases,
                deaths=rng.choice(
                    [str(round(base_cases / 9)), str(round(base_cases / 12)), None]
                ),
                geo_id=geo_id,
                rep_day=rng.choice(
                    [f"{day(day_num).day:04d}"] * 9 + ["00005", "x", None]
                ),
                rep_month=str(day(day_num).month),
                rep_year="2020",
                pop_data_2019=rng.choice(
                    [
                        str(peak_cases * 977),
                        f"0{peak_cases * 1013}",
                        "0",
                        "1,000",
                        "9" * 19,
                        None,
                    ]
                ),
                continent=(
                    rng.choice(["North", "North", "ALL", "World", "", None])
                    if peak_cases > 3
                    else None
                ),
            )
            rows += [row] * rng.choices([1, 2, 3], [94, 4, 2])[0]
    rows += [make_raw_row("Silent", day_num) for day_num in (2, 60, N_DAYS)]
    rows += [make_raw_row("Flat", day_num, 4) for day_num in range(1, N_DAYS)]
    rows += [
        make_raw_row(name, day_num, day_num % 9 * 70)
        for name in ("Twin A", "Twin B")
        for day_num in range(-400, 140, 3)
    ]
    rows += [
        make_raw_row(name, bad_date, 9)
        for name in ("Velmora", "!Never dated")
        for bad_date in BAD_DATES
    ]
    rows += [make_raw_row(name, 50, 9, geo_id="G0") for name in (None, "", "velmora")]
    rows += [
        make_raw_row(name, 50, 1, country_code="VEL")
        for name in ("velmora", "Velmora ")
    ]
    rows += [
        make_raw_row("Flat", 50, country_code="G0"),
        make_raw_row(None, None),
        *[tuple(RAW_HEADERS.values())] * 2,
    ]
    rng.shuffle(rows)
    return rows


def _generate_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for update_id in rng.sample(range(10_000), 900):
        sent_day = rng.randint(100, 145)
        report_day = sent_day - rng.choice([-3, 0, 0, 1, 1, 1, 2, 3, 7, 8, 15, 60])
        row = make_update_row(
            update_id,
            24 * (sent_day - 1) + rng.choice([0, 0, 6, 23.999]),
            rng.choice([*EDGE_CASE_NAMES, *["Velmora"] * 12, "", None]),
            rng.choice(BAD_DATES) if rng.random() < 0.03 else report_day,
            rng.choice(EDGE_CASE_COUNTS) if rng.random() < 0.1 else rng.randint(0, 500),
            rng.choices(
                ["report", "correction", "withdrawal", "Withdrawal"], [12, 4, 4, 1]
            )[0],
            rng.choice([None, "", "G0", "G0"]),
        )
        rows += [row] * rng.choices([1, 2], [9, 1])[0]
    rows += [
        make_update_row(-day_num, 2400, "Silent", day_num, kind="withdrawal")
        for day_num in (2, 60, N_DAYS)
    ]
    rows += [
        make_update_row(-200 - day_num, 2401, "Newcomer", day_num, 30)
        for day_num in (12, 140)
    ]
    rows += [
        make_update_row(-400, 3600, None, None),
        make_update_row(-401, 3600 - 72, "Flat", 1, kind="withdrawal"),
    ]
    rng.shuffle(rows)
    return rows


def _generate_deliveries(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    header = ",".join(RAW_HEADERS.values())
    files, lines = [], []
    for file_id in range(1, 13):
        csv_lines = rng.choice(
            [[header], [BYTE_ORDER_MARK + header], []]
        ) + EDGE_CASE_LINES[file_id % 2 :: 2] * (file_id > 2)
        for name in rng.sample(EDGE_CASE_NAMES, 3):
            quoted = '"' + name.replace('"', '""') + '"'
            csv_lines += [
                line(quoted, rng.randint(112, 136), rng.randint(0, 300), 1)
                for _ in range(12)
            ]
        if file_id not in (4, 9):
            lines += [(file_id, 2 * i + 3, text) for i, text in enumerate(csv_lines)]
        if file_id != 7:
            delivered_at = timestamp_at_hour(3300) + timedelta(
                microseconds=rng.randint(0, 1)
            )
            files.append(
                (
                    file_id,
                    f"office {file_id % 8}.csv",
                    delivered_at,
                    rng.choice([None, len(csv_lines), 5]),
                )
            )
    rng.shuffle(lines)
    return files, lines

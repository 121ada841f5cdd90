"""Small edge-case tables, skewed so that one hot key accounts for a third of the rows.

All data is synthetic, including the deliberately corrupted lines and fields.
"""

import csv
import datetime as dt
import io
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.schema import EXPORT_HEADER, FEED_TYPES, INCIDENT_TYPES, PREPARED_TYPES
from tests.support import plain_shapefiles
from tests.support.plain_geometry import rectangle, star

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "rings": pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))),
}

HOT_POINT = (-87.6305, 41.8805)
BORDER_POINTS = [
    (-87.625, 41.88),
    (-87.64, 41.87),
    (-87.61, 41.9),
    (-87.635, 41.892),
    (-87.6345, 41.8905),
]
FAR_POINTS = [
    (179.9999, 0.0),
    (-179.9999, 0.0001),
    (10.0, 89.9999),
    (-170.0, 89.9999),
    (45.0, 35.2643),
    (45.0001, 35.2645),
    (0.0, 0.0),
]
INVALID_POINTS = [
    (math.nan, 41.88),
    (-87.63, math.inf),
    (200.0, 41.88),
    (41.88, -187.6),
]

TYPES = ["THEFT", "THEFT", "ASSAULT", "theft", " THEFT", "ΚΛΟΠΗ", "", None]
DESCRIPTIONS = [
    "OVER $100",
    "UNDER $100",
    'SAID "HI", LEFT',
    "  TWO  SPACES\t",
    "NO\u00a0BREAK",
    " ",
    "窃盗 " * 200,
    None,
]
FLAGS = ["true", "false", "false", "false", "true", "TRUE", " true", None]
EDGE_CASE_TIMES = [
    "03/11/2018 02:30:00 AM",
    "03/10/2019 02:00:00 am",
    "11/04/2018 01:30:00 AM",
    "03/15/2019 11:59:59 PM",
    "03/16/2019 12:00:00 AM",
    "01/01/2010 12:00:00 AM",
    "01/01/2010 12:00:01 AM",
    "03/08/2009 02:15:00 aM",
    "12/31/1969 11:59:30 PM",
    "01/01/1970 12:00:10 AM",
    "02/30/2019 01:00:00 AM",
    "1/2/2019 1:00:00 PM",
    "01/02/2019 00:00:00 AM",
    "01/02/2019 01:00:00 PM\n",
    None,
]
EDGE_CASE_NUMBERS = [
    "12.7",
    "-12.7",
    "+7",
    "007",
    " 8 ",
    "1e3",
    "abc",
    "",
    "3000000000",
    "\t9",
    "NaN",
    "Infinity",
    "41,8",
    "1e999",
    "1d",
    None,
]

ZONES = [
    (
        "00808",
        "Hot",
        1000,
        [
            rectangle(-87.64, 41.87, -87.625, 41.9),
            rectangle(-87.635, 41.89, -87.63, 41.895)[::-1],
        ],
    ),
    ("00809", "Beside", 0, [rectangle(-87.625, 41.87, -87.61, 41.9)]),
    (
        "00809",
        "Annex",
        250,
        [
            rectangle(-87.61, 41.9, -87.6, 41.91),
            rectangle(-87.62, 41.88, -87.615, 41.885),
        ],
    ),
    (
        "00810",
        "Süd",
        None,
        [star(-87.62, 41.87, [0.004 + 0.003 * (step % 3) for step in range(240)])],
    ),
    ("00811", None, 40, [rectangle(-87.634, 41.891, -87.631, 41.894)]),
    ("00812", "No shape", 10, None),
    ("00813", "No rings", 10, []),
    ("99000", "Giant", 5, [rectangle(0.0, 0.0, 60.0, 50.0)]),
]


def write_edge_case_tables(output_dir: Path) -> Path:
    rng = random.Random(7)
    addresses = [
        (round(rng.uniform(-87.65, -87.6), 5), round(rng.uniform(41.86, 41.91), 5))
        for _ in range(70)
    ]
    dense_cluster = [
        (-87.62 + rng.uniform(0, 0.0006), 41.875 + rng.uniform(0, 0.0002))
        for _ in range(150)
    ]
    points = (
        3 * addresses
        + dense_cluster
        + 4 * BORDER_POINTS
        + 8 * FAR_POINTS
        + INVALID_POINTS
    )

    def write_table(name, column_types, rows):
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
        )
        records = [
            row if isinstance(row, dict) else dict(zip(column_types, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    def add_row_ids(rows):
        return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]

    write_table("incidents", PREPARED_TYPES, _make_incidents(rng, points))
    write_table("incident_feed", FEED_TYPES, _make_feed(rng, points))
    write_table(
        "incident_lines",
        {"line_id": "bigint", "file_name": "string", "line_text": "string"},
        add_row_ids(_make_export_lines(rng, points)),
    )
    zone_types = {
        "zone_id": "bigint",
        "zcta5ce10": "string",
        "zone_name": "string",
        "population": "int",
        "rings": "rings",
    }
    write_table("zones", zone_types, add_row_ids(ZONES))
    write_table(
        "zone_files", {"file_name": "string", "zip_bytes": "binary"}, _make_archives()
    )
    write_table(
        "areas",
        {
            "area_id": "bigint",
            "layer": "string",
            "area_code": "string",
            "rings": "rings",
        },
        add_row_ids(_make_areas()),
    )
    premises_types = {
        "premises_id": "bigint",
        "kind": "string",
        "x": "double",
        "y": "double",
        "rings": "rings",
    }
    write_table("premises", premises_types, add_row_ids(_make_premises(rng, addresses)))
    codes = [
        ("0100", "THEFT", "OVER $100", "06"),
        ("100", None, None, None),
        ("0200", "ASSAULT", None, "04"),
        ("0999", "X", "Y", "26"),
    ]
    write_table(
        "offense_codes",
        dict.fromkeys(("iucr", "primary_type", "description", "fbi_code"), "string"),
        codes,
    )
    bbox_types = dict.fromkeys(("x_min", "y_min", "x_max", "y_max"), "double")
    write_table(
        "report_requests",
        {
            "request_id": "bigint",
            "start_date": "string",
            "end_date": "string",
            **bbox_types,
        },
        add_row_ids(_requests()),
    )
    return output_dir


def _format_timestamp(timestamp):
    return timestamp.strftime("%m/%d/%Y %I:%M:%S %p")


def _random_timestamp_text(rng):
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_TIMES)
    start = rng.choice(
        [dt.datetime(2017, 2, 1), dt.datetime(2018, 2, 1), dt.datetime(2019, 1, 15)]
    )
    return _format_timestamp(
        start
        + dt.timedelta(
            days=rng.randrange(70), minutes=rng.choice([0, 15, 30, 31, 720, 1439])
        )
    )


def _make_incident(rng, points, index):
    x, y = rng.choice(points)
    return {
        **dict.fromkeys(INCIDENT_TYPES),
        "x": x,
        "y": y,
        "id": rng.choice([index] * 12 + [None, index // 2, -index, 2**53 + index]),
        "case_number": rng.choice(
            [f"C{index}"] * 12 + [None, " ", f" c{index - 1} ", "é1", "É1", 'A,"B"']
        ),
        "date_text": _random_timestamp_text(rng),
        "block": rng.choice(
            [
                "1 MAIN ST",
                "1 main st",
                "2 MAIN ST",
                "3 ELM AVE",
                "\U0001f3e0",
                "\uff21",
                "",
                None,
            ]
        ),
        "iucr": rng.choice(["0100", "100", "0200", "9999", None]),
        "primary_type": rng.choice(TYPES),
        "description": rng.choice(DESCRIPTIONS),
        "location_description": rng.choice(["GROCER'S SHOP", "STREET", "street", None]),
        "arrest": rng.choice(FLAGS),
        "domestic": rng.choice(FLAGS),
        "beat": rng.choice(["01", "1", "02", None]),
        "district": rng.choice(["01", "02", "2", None]),
        "ward": rng.choice(["01", "02", None]),
        "community_area": rng.choice([1, 2, None]),
        "year_text": rng.choice(["2021", "2019", " 2021", None]),
        "updated_on": _random_timestamp_text(rng),
    }


def _make_incidents(rng, points):
    rows = [
        {
            **_make_incident(rng, points, index),
            "zip_code": rng.choice([zone[0] for zone in ZONES[:6]] + ["808"]),
        }
        for index in range(1200)
    ]
    for row in rows[::3]:
        row.update(
            x=HOT_POINT[0],
            y=HOT_POINT[1],
            block="1 MAIN ST",
            primary_type="THEFT",
            zip_code="00808",
            beat="01",
            district="01",
        )
    later_versions = [
        {**row, "date_text": _random_timestamp_text(rng)} for row in rows[:150]
    ]
    return rows + later_versions + [rows[1]] * 100


def _to_raw_record(rng, row):
    raw = {name: None if value is None else str(value) for name, value in row.items()}
    raw.update(
        community_area=rng.choice(EDGE_CASE_NUMBERS),
        x_coordinate=rng.choice(EDGE_CASE_NUMBERS),
    )
    raw["x"] = rng.choice(
        [raw["x"]] * 8
        + [f" {raw['x']} ", f"{raw['x']}E0", rng.choice(EDGE_CASE_NUMBERS)]
    )
    return raw


def _make_feed(rng, points):
    rows = []
    for index in range(900):
        received_at = dt.datetime(2021, 2, 20) + dt.timedelta(
            hours=12 * rng.randrange(150), microseconds=rng.choice([0, 0, 0, 1])
        )
        row = {
            **_to_raw_record(rng, _make_incident(rng, points, index)),
            "received_at": received_at,
        }
        row["id"] = 5 if index % 3 == 0 else rng.randrange(1000, 1400)
        if rng.random() < 0.7:
            row["date_text"] = _format_timestamp(
                received_at - dt.timedelta(hours=rng.choice([-1, 0, 9.5, 30, 168, 169]))
            )
        rows.append(row)
    redelivered = [
        {
            **row,
            "received_at": row["received_at"]
            + dt.timedelta(days=rng.choice([0, 1, 30])),
        }
        for row in rows[:120]
    ]
    deliveries = rows + redelivered + _make_recent_incidents(rows[120:200])
    return [
        {**row, "row_id": row_id}
        for row, row_id in zip(deliveries, rng.sample(range(10_000), len(deliveries)))
    ]


def _make_recent_incidents(templates):
    """Generate new incidents for the weeks in which the feed otherwise contains only redeliveries."""
    arrival_times = (
        dt.datetime(2021, 5, 6) + dt.timedelta(hours=8 * index)
        for index in range(len(templates))
    )
    return [
        {
            **row,
            "id": 2000 + index,
            "received_at": ts,
            "date_text": _format_timestamp(ts - dt.timedelta(days=index % 9)),
        }
        for index, (row, ts) in enumerate(zip(templates, arrival_times))
    ]


def _make_export_lines(rng, points):
    file_names = [
        "hot.csv",
        "hot.csv",
        "with space+plus%20.csv",
        "sub/ünï[1].csv",
        "_hidden.csv",
        "b.csv",
    ]
    lines = [(name, EXPORT_HEADER) for name in [*file_names[:4], "only header.csv"]]
    for index in range(400):
        row, buffer = (
            _to_raw_record(rng, _make_incident(rng, points, index)),
            io.StringIO(),
        )
        fields = [row[name] for name in INCIDENT_TYPES if name not in ("x", "y")] + [
            row["y"],
            row["x"],
            "desk, walk-in",
        ]
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        line = "".join(buffer.getvalue().splitlines())
        corrupted = [
            line[:-1],
            line + ",",
            line + line,
            line.replace(",", ";"),
            line[:40],
            'a"b' + line,
            "",
            "  ",
            "\t",
            EXPORT_HEADER,
        ]
        lines += [
            (rng.choice(file_names), rng.choice([line] * 50 + corrupted))
        ] * rng.choice([1, 1, 1, 2])
    return lines


def _make_archives():
    fields = [("ZCTA5CE10", "C", 5), ("NAME", "C", 20), ("POP", "N", 9)]
    shapes = [zone[3] for zone in ZONES]
    records = [
        (code, name or "", "" if population is None else str(population))
        for code, name, population, _ in ZONES
    ]
    north_files = plain_shapefiles.members(shapes[:4], records[:4], fields, deleted=[2])
    south_files = {
        **plain_shapefiles.members(shapes[3:], records[3:], fields, encoding="utf-8"),
        "cpg": b"UTF-8",
        "txt": b"unrelated",
    }
    return [
        ("north.zip", plain_shapefiles.zipped(north_files)),
        ("_south +1/b.zip", plain_shapefiles.zipped(south_files, "inner/zones", 0)),
    ]


def _make_areas():
    west = [rectangle(-87.645, 41.86, -87.625, 41.905)]
    east = [rectangle(-87.625, 41.86, -87.605, 41.905)]
    polygon_with_hole = [
        star(-87.625, 41.88, [0.02] * 9),
        star(-87.625, 41.88, [0.006] * 5)[::-1],
    ]
    layers = [
        (layer, code, shape)
        for layer in ("beat", "district", "ward")
        for code, shape in (("01", west), ("02", east), ("03", None))
    ]
    return [
        *layers,
        ("community", "1", west),
        ("community", "01", east),
        ("ward", "02", polygon_with_hole),
        ("ward", "09", ZONES[0][3]),
        ("Ward", "01", west),
    ]


def _make_premises(rng, addresses):
    rows = [("bar", *HOT_POINT, [star(*HOT_POINT, [0.0002] * 4)]) for _ in range(30)]
    for x, y in addresses[:50] + FAR_POINTS[1:3]:
        polygon_with_hole = [
            rectangle(x - 0.001, y - 0.001, x + 0.001, y + 0.001),
            star(x, y, [0.0003] * 5)[::-1],
        ]
        footprint = rng.choice(
            [
                [rectangle(x, y, x + 0.0004, y + 0.0003)],
                polygon_with_hole,
                [star(x, y, [0.0004, 0.0001] * 4)],
                None,
                [],
            ]
        )
        rows.append(
            (
                rng.choice(["bar", "school", "station", "home", "BAR", None]),
                x + rng.uniform(0, 0.001),
                y,
                footprint,
            )
        )
    campus = ("school", -87.62, 41.88, [rectangle(-87.7, 41.8, -87.625, 41.89)])
    return [
        *rows,
        campus,
        ("bar", None, 41.88, None),
        ("bar", math.nan, 41.88, None),
        ("bar", -87.625, 41.88, None),
    ]


def _requests():
    date_ranges = [
        ("01/01/0001", "12/31/9999"),
        ("03/11/2018", "03/15/2019"),
        ("03/01/2021", "04/01/2021"),
        ("01/01/2010", "01/01/2010"),
        ("12/31/1969", "02/10/2017"),
        ("03/15/2019", "03/15/2018"),
        ("2/1/2018", "03/15/2019"),
        ("02/30/2018", None),
    ]
    bboxes = [
        (-180.0, -90.0, 180.0, 90.0),
        (-1.7e308, -1.7e308, 1.7e308, 1.7e308),
        (*HOT_POINT, *HOT_POINT),
        (-87.64, 41.87, -87.61, 41.9),
        (-87.61, 41.87, -87.64, 41.9),
        (math.nan, 41.87, -87.61, 41.9),
        (-math.inf, None, -87.61, 41.9),
    ]
    return [(*date_range, *bbox) for date_range in date_ranges for bbox in bboxes]

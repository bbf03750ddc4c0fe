"""Generate small, schema-valid tables of dirty edge-case data. All values are synthetic.

Each column is sampled from a small pool to produce ties, duplicates and boundary values. Only
unique keys and columns whose pool excludes None are guaranteed to be non-null.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.functions.temporal import epoch_millis
from tallyloom.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " pad ",
    'a,"b"',
    "a\tb",
    "a\r\nb",
    "\\N",
    "back\\",
    "ﬁ",
    "😀",
]

UNIQUE_KEY = object()

_USER_IDS = [1] * 15 + list(range(-2, 30))
_NON_FINITE_VALUES = [None, float("nan"), float("inf"), float("-inf")]
_FLAG_VALUES = [0, 1] * 12 + [None]


def _make_boundary_timestamps(*boundaries: datetime) -> list[datetime]:
    offsets = (
        -86_400,
        -90,
        -30.001,
        -30,
        -0.001,
        0,
        0,
        0.999,
        1,
        29.999,
        30,
        30.5,
        31,
        90,
        3600,
    )
    return [
        boundary + timedelta(seconds=offset)
        for boundary in boundaries
        for offset in offsets
    ]


_FEED_TIMES = _make_boundary_timestamps(
    datetime(2019, 9, 23, 7),
    datetime(2019, 9, 23, 11),
    datetime(2019, 9, 24),
    datetime(2019, 9, 24, 18),
    datetime(2019, 9, 24, 19),
    datetime(2019, 9, 27, 6),
    datetime(2019, 9, 27, 17),
    datetime(2019, 9, 29),
)
_SHOP_TIMES = _make_boundary_timestamps(
    datetime(2017, 10, 1),
    datetime(2017, 11, 25),
    datetime(2018, 1, 1),
    datetime(2018, 2, 1),
    datetime(2019, 1, 1),
)
_APP_TIMES = _make_boundary_timestamps(
    datetime(2020, 12, 1), datetime(2020, 12, 7), datetime(2021, 1, 4)
)
_TOPICS = [
    "gadgets",
    "pets",
    "hiphop",
    "hip",
    "hop",
    "Рукоделие",
    "unknown",
] * 3 + EDGE_CASE_STRINGS
_VARIANTS = ["A", "A", "B", "B", "a", "", None]

VALUE_POOLS = {
    "feed_log": [
        UNIQUE_KEY,
        [epoch_millis(ts) for ts in _FEED_TIMES],
        [1, 1, 1, 2, 3, None],
        ["show", "show", "click", "view", "", None],
        _TOPICS,
        _TOPICS,
        ["18-25", "18-25", "26-30", "46+", "", None],
        [ts + timedelta(seconds=300) for ts in _FEED_TIMES],
    ],
    "visits": [
        _USER_IDS,
        _SHOP_TIMES,
        [*_SHOP_TIMES[:15], None],
        ["desktop", "touch", "unknown", "", None],
        [1, 1, 2, 3, -1, None],
        _VARIANTS,
    ],
    "purchases": [
        UNIQUE_KEY,
        [*_USER_IDS, 77, 78],
        _SHOP_TIMES,
        [0.0, 0.0, 2.5, 2.5, 10.0, 19.75, 120.0, -4.0] * 5 + [30_000.0, 30_000.5],
        _VARIANTS,
    ],
    "ad_costs": [
        [1, 2, 3, *range(40, 50)],
        [ts.date() for ts in _SHOP_TIMES[15:]],
        [None, None, 0.0, 5.0, -5.0, 2.5, 40_000.0],
    ],
    "app_events": [
        [*_USER_IDS, *range(30, 80)],
        _APP_TIMES,
        ["login", "product_page", "product_cart", "purchase", "purchase", "tips_show"]
        * 3
        + [
            "search_1",
            "search_2",
            "research",
            "Search_1",
            "advert_open",
            "tips_click",
            "map",
        ]
        + [
            "favorites_add",
            "contacts_show",
            "show_contacts",
            "contacts_call",
            " login",
            "",
        ],
        [None] * 8
        + ["tbd", " tbd", "TBD", " 12.5 ", "12.", "7\n", "٣", "-1", *EDGE_CASE_STRINGS],
    ],
    "app_users": [
        UNIQUE_KEY,
        [date(2020, 12, 1), date(2020, 12, 21), date(2020, 12, 21), date(2020, 12, 22)],
        ["EU", "EU", "eu", "", None],
        ["phone", None],
        ["store", "social", "unknown", "", None],
    ],
    "ab_participants": [
        range(-2, 90),
        ["fonts", "fonts", "recommender", "recommender", "recommender", "Fonts"],
        ["246", "247", "248", "A", "A", "B", "B", "pooled"],
    ],
    "usage_records": [
        UNIQUE_KEY,
        _USER_IDS,
        ["call", "call", "internet", "internet", "message", "Call", "fax"],
        [date(2018, 1, 1), date(2018, 1, 31), date(2018, 2, 1), date(2019, 1, 15)],
        [None, 0.0, 0.0, 0.01, 1.0, 1.5, 250.0, 499.5, 950.0, -0.5, -2.5],
        [None, 0.0, 0.25, 6144.0, 12_288.0, 12_320.0, 12_384.0, 30_720.5],
    ],
    "subscribers": [
        UNIQUE_KEY,
        EDGE_CASE_STRINGS,
        EDGE_CASE_STRINGS,
        [18, 75, None],
        ["Orvensk", "Orvensk", "orvensk", "", None],
        ["smart", "smart", "ultra", "ultra", "legacy", "Smart", None],
        [date(2018, 1, 1)],
        [date(2018, 1, 2), None],
    ],
    "gym_members": [
        UNIQUE_KEY,
        _FLAG_VALUES,
        _FLAG_VALUES,
        _FLAG_VALUES,
        [0] * 30 + [1],
        [1],
        [1, 6, 12],
        _FLAG_VALUES,
        range(18, 39),
        [0.1, 0.1, 35.5, 120.25, 1e6] * 5 + [None],
        [0.1],
        [0, 1, 2, 3, 10],
        [0.0, 0.3, 0.6, 0.7, 1.0],
        [-1.5, 0.0, 2.25],
        [0, 0, 0, 1, 1, 2, None],
    ],
    "listings": [
        UNIQUE_KEY,
        ["2016-02-29T00:00:00", "2017-12-31T23:59:59", "2019-04-01T07:05:09"] * 4
        + [
            "2017-02-29T00:00:00",
            "2017-1-5T00:00:00",
            "2017-01-05 00:00:00",
            "2017-01-05",
            None,
        ]
        + ["2017-01-05T00:00:00\n", "2017-01-05T00:00:60", "0000-01-01T00:00:00", ""],
        [None, *range(1, 40)],
        ["Ладоморск"] * 12
        + [
            "посёлок Ёлки",
            "поселок Ёлки",
            "Ёлки",
            "деревня Новоселовка",
            "село село Луг",
            "село",
        ]
        + ["городской посёлок Луг", "Поселок Луг", "Неизвестно", "", None],
        [
            "улица Мира, дом 1",
            "Город,  УЛИЦА МИРА ,дом 2",
            "Мира улица",
            "шоссе",
            "улицам, бульвар",
        ]
        + [
            "дом 5",
            "улица\tМира",
            "а\nб переулок,проспект В",
            ",,набережная  Реки,",
            "",
            None,
        ],
        [None, 0.0, 1e6, 1e6, 2_500_050.0, 4e6, 7.5e6, 1e10],
        [None, 0.0, 32.0, 32.0, 50.0, 64.0, 100.0, 100.0, 100.0, 320.0, -10.0] * 3
        + [500.0],
        [None, 10.1, 16.1, 30.0],
        [None, 0.0, 6.5, 9.9],
        [None, 2.5, 2.5, 2.7, 2.7, 2.7, 3.0] * 6 + [1.0, 100.0],
        [None, 0, 1, 2, 3, 9],
        [None, 1, 2, 5],
        [None, 0, 1, 5, 5, 9],
        [None, 0, 2],
        [7],
        ["True", "true", " True", "False", "", None],
        [True, False, False, None],
        [None],
        [None, 0.0, 500.0, 1500.0, 10_500.0, 10_500.0, 10_501.0, 11_500.0, 15_000.0],
        [None],
        [None] * 200 + [3],
        [-1e-300, -0.0, 0.0, 5e-324, 1e-300],
        [0, 1],
        [1e15, 1e15 + 2**20, 1e15 + 2**40],
    ],
    "borrowers": [
        [None, -1, 0, 0, 0, 20],
        [None, -10.9, 10.2],
        [None, 0, 0, 18, 19, 29, 30, 49, 50, 70],
        ["Школа", "ШКОЛА", "школа", None],
        [0],
        ["В браке", "в браке", "без пары", "", None],
        [0, 0, None],
        ["M", "XNA", "F", None],
        ["salaried"] * 8 + ["student", "", None],
        [0, 0, 1],
        [None, 0.0, 100.25, 100.75, 100.75, 250.0, 999.99, -3.5],
        [
            "покупка ЖИЛЬЯ",
            " на жильё ",
            "собственной-недвижимости",
            "недвижимостью2свадьбу",
        ]
        + [
            "автомобиля,образования",
            "образованием",
            "свадьбы!",
            "свадьбыы",
            "123",
            "",
            None,
        ],
    ],
    "part": [
        UNIQUE_KEY,
        [None, *"abcdefgh"],
        [
            None,
            "Brand#1",
            "Brand#1",
            "Brand#2",
            "Brand#2",
            "Brand#21",
            "Brand#3",
            "#2#1",
            "",
        ],
        [None, "ECONOMY", "PROMO", "promo", "A", "B", "C", "a.b`c"],
        [None, 1, 2, 50],
        [*_NON_FINITE_VALUES, 900.0, 950.5, 999.0],
    ],
    "supplier": [
        UNIQUE_KEY,
        EDGE_CASE_STRINGS,
        [None, 0, 0, 1, 2, 3, 99],
        _NON_FINITE_VALUES,
    ],
    "customer": [
        UNIQUE_KEY,
        ["One", "Two", "two", "", None],
        [None, 0, 1, 2, 3, 99],
        [0.0],
        [None],
    ],
    "orders": [
        UNIQUE_KEY,
        [0, 0, 0, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, -5, None],
        ["F"],
        _NON_FINITE_VALUES,
        [None, *_make_boundary_timestamps(datetime(2000, 1, 2))],
        [None],
    ],
    "lineitem": [
        [3] * 20 + list(range(-1, 40)),
        [None, *_USER_IDS],
        [None, *_USER_IDS],
        [1],
        [*_NON_FINITE_VALUES, *[1.0, 2.0, 2.5, 25.0] * 3],
        [*_NON_FINITE_VALUES, 0.0, 10.0, 10.0, 99.5, 1000.0, -10.0],
        [None],
        [None],
        ["R", "A", "r", None],
        ["F", "O", "F ", None],
        [
            None,
            *_make_boundary_timestamps(
                datetime(1995, 1, 1), datetime(1996, 1, 1), datetime(1996, 3, 1)
            ),
        ],
    ],
    "pages": [
        UNIQUE_KEY,
        [
            None,
            "",
            "/",
            "http://a.test//b/",
            "a&amp;b/<td>/ x &lt; /</table>",
            "😀/a\nb/-->/%s",
        ],
        [
            None,
            "",
            "<!-- open",
            "<script>'<table>'",
            '<table id="best-festivals"><tr><td>old',
        ],
    ],
}

_FIXED_ROWS = {
    "region": [(0, "EAST"), (1, "WEST"), (2, "UNSERVED")],
    "nation": [
        (0, "Aland", 0),
        (1, "Borland", 0),
        (2, "Corland", 1),
        (3, "Dorland", 7),
    ],
}
_TABLES_WITH_DUPLICATES = {
    "visits",
    "purchases",
    "ad_costs",
    "app_events",
    "ab_participants",
    "usage_records",
}
_TABLES_WITH_DUPLICATES |= {"borrowers", "lineitem"}
_RELATIVE_SIZES = {
    "ab_participants": 0.4,
    "ad_costs": 0.5,
    "app_events": 3,
    "feed_log": 3,
    "lineitem": 3,
}


def write_rows(data_dir: Path, table_name: str, rows: list) -> None:
    """Write tuples or dicts as a Parquet input table; columns missing from a dict are null."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / f"{table_name}.parquet"
    )


def write_dirty_tables(data_dir: Path, size: int, seed: int = 0) -> str:
    """Write every input table to ``data_dir``, using ``size`` as the base row count."""
    rng = random.Random(seed)
    for table_name, pools in VALUE_POOLS.items():
        rows = [
            tuple(row_id if pool is UNIQUE_KEY else rng.choice(pool) for pool in pools)
            for row_id in range(round(size * _RELATIVE_SIZES.get(table_name, 1)))
        ]
        if table_name in _TABLES_WITH_DUPLICATES:
            rows += rows[: len(rows) // 10] + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        write_rows(data_dir, table_name, rows)
    for table_name, rows in _FIXED_ROWS.items():
        write_rows(data_dir, table_name, rows)
    return str(data_dir)

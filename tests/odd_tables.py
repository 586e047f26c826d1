"""Small input tables with edge-case values. All names and data quality issues are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.schema import CSV_HEADINGS, LISTING_COLUMNS

HEADER = ",".join(CSV_HEADINGS.values())
FEED_START = datetime(2025, 3, 3, tzinfo=UTC)

_LISTING_FIELDS = [
    (name, pa.float64() if name == "rating" else pa.string())
    for name in LISTING_COLUMNS
]
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMAS = {
    "app_listings": pa.schema([("row_id", pa.int64()), *_LISTING_FIELDS]),
    "listing_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            ("received_at", _TIMESTAMP_TYPE),
            ("seen_at", _TIMESTAMP_TYPE),
            *_LISTING_FIELDS,
        ]
    ),
    "export_lines": pa.schema(
        [
            ("line_id", pa.int64()),
            ("file_name", pa.string()),
            ("line_text", pa.string()),
        ]
    ),
    "row_picks": pa.schema([("row_id", pa.int64()), ("list_name", pa.string())]),
}

_CATEGORY_EFFECTS = {
    "GAME": 0.3,
    "game": -0.2,
    "TOOLS": -0.3,
    "～": 0.1,
    "\U0001f600": 0.2,
    None: 0,
}
_INSTALL_TIER_EFFECTS = {
    "10+": 0.3,
    "500+": 0.1,
    "1,000+": 0,
    "50,000+": -0.2,
    "1,000,000+": 0.2,
    None: -0.1,
}
_GENRE_EFFECTS = {
    "Art & Design": 0.2,
    "Web 2.0;Tools": -0.2,
    ";Cafés;": 0.1,
    "": 0,
    "a;a": 0.3,
    None: -0.3,
}
_MALFORMED_INSTALL_TIERS = [",000+", "10K+", "1/000+", " 500+", "1 000+", "", "+", "-5"]
_DIRTY_VALUES = {
    "app": [
        None,
        "",
        " ",
        "42",
        " lead",
        "two  gaps",
        "Café",
        "Cafe\u0301",
        'A "B", C\\',
        "\t",
    ],
    "category": ["", " GAME", "null", "NA"],
    "rating": [None, math.nan, math.nan, math.inf, -math.inf, 0.0, -1.0, 5.5, 7.0],
    "reviews": [
        None,
        "",
        "2.4M",
        "7d",
        " 17 ",
        "+5",
        "-1",
        "0042",
        "1e3",
        ".5",
        "5.",
        "12\n",
        "٣",
    ],
    "app_size": [None, "", "_", "[none]", "~20M", "Varies", "é"],
    "installs": [*_MALFORMED_INSTALL_TIERS, "Free", "über", "9" * 19],
    "app_type": [None, "NaN", "nan", "xNaNx", "0"],
    "price": [None, "", "$1,000"],
    "content_rating": [None, ""],
    "genres": [" ", "...", "٣ cards", "x_y"],
    "last_updated": [None, "soon", "2024-02-30"],
    "current_ver": [None, ""],
    "android_ver": [None, "NaN"],
}


def make_listing(app: str | None, **overrides: object) -> dict:
    """Build a listing with valid defaults, overriding or adding the given fields."""
    defaults = (
        "TOOLS",
        4.0,
        "10",
        "2M",
        "100+",
        "Free",
        "0",
        "All",
        "Tools",
        "2024-01-02",
        "1",
        "5",
    )
    return dict(zip(LISTING_COLUMNS, (app, *defaults), strict=True)) | overrides


def update(
    number: int, app: str | None, received: float, seen: float | None, **overrides
) -> dict:
    """Build a listing update row. `received` and `seen` are offsets in hours from FEED_START."""
    timestamps = {
        "received_at": FEED_START + timedelta(hours=received),
        "seen_at": None if seen is None else FEED_START + timedelta(hours=seen),
    }
    return make_listing(app, update_id=number, **timestamps) | overrides


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the four input tables as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=400)
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write skewed tables (one app has a third of the rows) with dirty values in every listing column."""
    rng = random.Random(seed)
    ids = [-(2**62), 2**62, *rng.sample(range(-500, 5000), 1498)]
    listings = [_generate_listing(rng, 900) | {"row_id": row_id} for row_id in ids]
    list_names = ["spot", "spot", "spot", "Spot", "", None]
    picks = [
        {"row_id": rng.choice(ids), "list_name": rng.choice(list_names)}
        for _ in range(400)
    ]
    picks.append({"row_id": 10**9, "list_name": "matches nothing"})
    return write_tables(
        output_dir,
        app_listings=listings,
        listing_updates=_generate_updates(rng, listings),
        export_lines=_generate_export_lines(rng),
        row_picks=picks,
    )


def _generate_listing(rng: random.Random, num_apps: int) -> dict:
    category, tier, genres = (
        rng.choice(list(effects))
        for effects in (_CATEGORY_EFFECTS, _INSTALL_TIER_EFFECTS, _GENRE_EFFECTS)
    )
    is_paid = rng.random() < 0.3
    mean_rating = (
        3.9
        + _CATEGORY_EFFECTS[category]
        + _INSTALL_TIER_EFFECTS[tier]
        + _GENRE_EFFECTS[genres]
        + 0.3 * is_paid
    )
    row = make_listing(
        "Promoted" if rng.random() < 1 / 3 else f"App {rng.randrange(num_apps)}",
        category=category if rng.random() < 0.95 else f"Local {rng.randrange(40)}",
        installs=tier if rng.random() < 0.95 else f"{rng.randrange(60)},300+",
        genres=genres if rng.random() < 0.8 else f"Niche {rng.randrange(50)}",
        rating=round(rng.gauss(mean_rating, 0.4), 1),
        reviews=str(int(10 ** rng.uniform(0, 6))),
        app_size=rng.choice(["640k", "19M", "2.5M"]),
        app_type="Paid" if is_paid else "Free",
        price=rng.choice(["$0.99", "$2.49"]) if is_paid else "0",
        content_rating=rng.choice(["All", "Ages 12+"]),
    )
    dirty_fields = {
        name: rng.choice(values)
        for name, values in _DIRTY_VALUES.items()
        if rng.random() < 0.08
    }
    return row | dirty_fields


def _generate_updates(rng: random.Random, listings: list[dict]) -> list[dict]:
    updates = []
    for number in rng.sample(range(-100, 10_000), 500):
        source = (
            rng.choice(listings) if rng.random() < 0.2 else _generate_listing(rng, 1300)
        )
        values = {name: source[name] for name in LISTING_COLUMNS}
        received = rng.randrange(96)
        seen = rng.choice(
            [received, received - 0.001, received - 200, 24, None, -500_000.5]
        )
        updates.append(update(number, received=received, seen=seen, **values))
    return updates + rng.choices(updates, k=60) + [updates[0]] * 250


def _generate_export_lines(rng: random.Random) -> list[dict]:
    # Intentionally malformed CSV lines.
    malformed_lines = [
        "",
        " \t ",
        "\f",
        HEADER,
        "Short,TOOLS",
        ",,,,,,,,,,,,",
        "Comma, Inc,TOOLS,4.0,7d,1M,5+,Free,0,All,Tools,2024-01-01,1,5.0",
        "Line\nbreak,TOOLS,+.45e1,NaN,1M,5+,Free,0,All,Tools,2024-01-01,1,5.0\r",
        '\ufeffMarked\x00,"",4f,"1,204", NA ,"NA"," Free\t","""",#,"a\\",b',
        "Huge,TOOLS,1e999",
        "Endless" + ",x" * 25_000,
    ]
    headers = {
        "b.csv": HEADER,
        "B.csv": ",".join(f'"{column_name}"' for column_name in CSV_HEADINGS.values()),
        "_a b+c%20=d/[e]*.csv": "Name,Shelf",
        "～.csv": " ",
        "\U0001f600.csv": HEADER,
        "": HEADER,
    }
    lines = [*headers.items(), ("header only.csv", HEADER)]
    data_lines = [
        _format_csv_line(rng, _generate_listing(rng, 600)) for _ in range(900)
    ] + malformed_lines * 2
    rng.shuffle(data_lines)
    lines += [(rng.choice(["b.csv", "b.csv", *headers]), text) for text in data_lines]
    rows = [
        {"line_id": (number - 20) * 2**34, "file_name": name, "line_text": text}
        for number, (name, text) in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _format_csv_line(rng: random.Random, row: dict) -> str:
    fields = []
    for value in row.values():
        text = rng.choice(["", "NA"]) if value is None else str(value)
        text = "NaN" if isinstance(value, float) and math.isnan(value) else text
        text = f" {text}\t" if rng.random() < 0.05 else text
        should_quote = "," in text or '"' in text or rng.random() < 0.1
        fields.append('"' + text.replace('"', '""') + '"' if should_quote else text)
    return ",".join(fields)

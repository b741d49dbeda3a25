"""Small edge-case tables covering the data quality issues found in real exports and warehouses.

All data, including the deliberately corrupted text, is synthetic. Values are sampled from short lists, so
ties and duplicates are common, and one booking and one guest each account for about a third of the rows.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stayledger import schemas
from tests.rows import (
    CHANNEL,
    PROPERTY,
    Record,
    csv_lines,
    fact_row,
    file_lines,
    raw_batch,
    raw_event,
)

_PROPERTIES = [
    PROPERTY,
    PROPERTY | {"property_id": 2, "property_name": 'The "Twin", East'},
    PROPERTY | {"property_id": 2, "property_name": "Twin West", "chain_name": ""},
    *[dict.fromkeys(PROPERTY) | {"property_id": 2**40}] * 2,
    PROPERTY | {"property_id": None},
]
_CHANNELS = [
    CHANNEL,
    {"channel_id": 8, "channel_name": "App", "channel_type": None},
    {"channel_id": 8, "channel_name": None, "channel_type": "Direct"},
    CHANNEL | {"channel_id": None},
]

_VALID_RAW_VALUES = {
    "booking_id": ["HOT", "HOT", "B1", "b1", " ", "B" * 21, "é" * 11],
    "guest_id": ["11", "11.0", "1e3", "guest", "", None],
    "property_id": ["1", "1", " +01 ", "2.9", str(2**40)],
    "channel_id": ["7", "7", "8", "\t8."],
    "status": ["confirmed", "CONFIRMED", "Cancelled", "modified", "no show", "No_Show"],
    "rooms": ["1", "0", "-2", ".5", "2147483648", "two", None],
    "room_type": [
        "Double",
        "",
        None,
        " padded ",
        'a "view", maybe',
        "back\\slash\\",
        "two\nlines\r\n",
        "😀" * 20,
    ],
    "amount": ["200", "0", "-0.004", "10.005", "1.5e2", " 99999999.99 "],
    "currency": ["EUR", "eur", "EUROPA", "", None],
    "payment_method": ["credit_card", "wallet", "WALLET", "PayPal", "", None],
    "created_at": [
        "2025-03-01 10:00:00",
        "2025-03-09 02:30:00",
        "2024-03-10 02:30:00",
        "2025-03-01T10:00",
        None,
    ],
}
_INVALID_RAW_VALUES = {
    "booking_id": ["", None],
    "property_id": ["404", "404", "404", "P-1", "9223372036854775808", None],
    "channel_id": ["404", "404", "404", "", None],
    "status": ["pending", "CONFIRMED ", "no-show", "CANCELED", "", None, None],
    "checkin": ["2025-02-30", "2025-4-1", "2025-04-03", None],
    "checkout": ["2025-03-31", "03/04/2025", "2025-04-03 ", None],
    "amount": ["-0.005", "$5", "1,000", "NaN", "99999999.995", None],
}
_FACT_VALUES = {
    "guest_id": [1, 1, 1, 1, 2, 3, 4, 5, 6, 2**40, None],
    "property_name": [f"Hotel {letter}" for letter in "ABCDEFG"] + ["Étoile", None],
    "property_type": ["Hotel", "Hostel", None],
    "star_rating": [3, 3, None],
    "chain_name": ["Quay Group", "Zed", "", None],
    "city": ["Porto", "Porto", "PORTO", "Évora", "", None],
    "country": ["Portugal", "Portugal", "Brazil", None],
    "channel_name": ["Website", "Website", "App", "", None],
    "booking_status": ["CONFIRMED"] * 4
    + [" confirmed ", "CANCELLED", "canceled", "MODIFIED", "NO_SHOW", "\tOK", None],
    "num_rooms": [1, 1, 1, 3, 0, None],
    "room_type": ["Double", "Double", "", None],
    "total_amount": [
        *map(
            Decimal,
            ["100.00", "100.00", "120.01", "0.00", "-50.00", "0.05", "99999999.99"],
        ),
        None,
    ],
    "currency": ["EUR", "", None],
    "payment_method": ["Wallet", "Credit Card", None],
}
# Timestamps near a spring DST transition, the archive cutoff, and the end of the models' training period.
_FACT_EPOCHS = [
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 6, 30),
    datetime(2024, 10, 30, 23, 59, 59, 999_999),
]


def write(output_dir: Path, with_rows: bool = True) -> str:
    """Write all tables to ``output_dir`` and return its path."""
    rng = Random(7)
    raw_events = _raw_events(rng)
    tables = {
        "raw_bookings": (schemas.RAW_BOOKINGS, raw_events),
        "daily_bookings_fact": (schemas.FACT, _fact_rows(rng)),
        "quarantined_bookings": (schemas.TYPED_BOOKINGS, _quarantined_rows(rng)),
        "properties_dim": (schemas.PROPERTIES, _PROPERTIES),
        "booking_channels_dim": (schemas.CHANNELS, _CHANNELS),
        "booking_file_lines": (schemas.FILE_LINES, _booking_lines(raw_events)),
        "property_file_lines": (schemas.FILE_LINES, _property_lines()),
        "channel_file_lines": (schemas.FILE_LINES, _channel_lines()),
    }
    for name, (schema, records) in tables.items():
        table = pa.Table.from_pylist(
            records if with_rows else [], to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_record(rng: Random, choices: dict[str, list]) -> Record:
    return {name: rng.choice(values) for name, values in choices.items()}


def _raw_events(rng: Random) -> list[Record]:
    """Generate raw events with one batch exactly at the quality threshold and one above; combined, the batches pass."""

    def make_valid_events(batch_date: str, count: int) -> list[Record]:
        return [
            raw_event(batch_date=batch_date, **_random_record(rng, _VALID_RAW_VALUES))
            for _ in range(count)
        ]

    faults = [
        {name: value}
        for name, values in _INVALID_RAW_VALUES.items()
        for value in values
    ]
    faults += [
        {"property_id": "404", "channel_id": "405"},
        {"status": None, "amount": "-1"},
    ]
    invalid = [
        event | fault
        for event, fault in zip(
            make_valid_events("20250302", len(faults)), faults, strict=True
        )
    ]
    valid = make_valid_events("20250303", 700)
    duplicates = [event | {"batch_date": "late/2025 03%"} for event in valid[:30] * 2]
    all_null = dict.fromkeys(schemas.EXPORT_COLUMNS) | {"batch_date": "20250302"}
    return [
        *raw_batch("20250301", good=19, bad=1),
        *invalid,
        all_null,
        *valid,
        *duplicates,
        *make_valid_events("", 5),
    ]


def _fact_rows(rng: Random) -> list[Record]:
    def make_event() -> Record:
        booking_number = rng.randrange(150)
        base_time = _FACT_EPOCHS[booking_number % len(_FACT_EPOCHS)]
        check_in = base_time.date() + timedelta(rng.choice([0, 9, 9, 9, 33, 95]))
        return fact_row(
            **_random_record(rng, _FACT_VALUES),
            booking_id=rng.choice(
                [f"B{booking_number}"] * 12 + ["HOT"] * 7 + ["", None]
            ),
            booking_timestamp=rng.choice(
                [base_time + timedelta(hours=12 * rng.randrange(9))] * 15 + [None]
            ),
            check_in_date=rng.choice([check_in] * 15 + [None]),
            check_out_date=rng.choice(
                [
                    check_in + timedelta(nights)
                    for nights in (1, 2, 3, 3, 24, 0, -1, 366)
                ]
            ),
        )

    events = [make_event() for _ in range(800)]
    return [*events, *events[:40], fact_row(), *[dict.fromkeys(schemas.FACT.names)] * 2]


def _quarantined_rows(rng: Random) -> list[Record]:
    """Generate quarantine entries. The first now passes validation but already exists in the fact table."""
    loaded = raw_event() | {
        "guest_id": 11,
        "property_id": 1,
        "channel_id": 7,
        "status": "CONFIRMED",
    }
    loaded |= {
        "rooms": 1,
        "adults": 2,
        "children": 0,
        "amount": Decimal(200),
        "created_at": datetime(2025, 3, 1, 10),
    }
    loaded |= {"checkin": date(2025, 4, 1), "checkout": date(2025, 4, 3)}
    variations = {
        "booking_id": [f"Q{number}" for number in range(9)] + [""],
        "property_id": [1, 1, 2, 2**40, 404, None],
        "channel_id": [7, 7, 7, 8, 404],
        "status": ["CONFIRMED"] * 4 + ["PENDING", None],
        "room_type": ["", None],
        "checkout": [date(2025, 4, 3)] * 6 + [date(2025, 4, 1), None],
        "created_at": [datetime(2024, 3, 10, 2, 30), None],
        "batch_date": ["20240101", "20240102"],
    }
    entries = [loaded | _random_record(rng, variations) for _ in range(200)]
    return [loaded, *entries, *entries[:30]]


def _booking_lines(events: list[Record]) -> list[Record]:
    def get_batch_events(batch_date: str) -> list[Record]:
        return [
            event
            for event in events
            if event["batch_date"] == batch_date
            and "\n" not in (event["room_type"] or "")
        ]

    prefix = "raw/bookings/date="
    valid = get_batch_events("20250303")
    drifted_cols = [
        "promo",
        "",
        *reversed(schemas.EXPORT_COLUMNS[:-2]),
        "promo",
        "status",
    ]
    malformed_lines = [
        "",
        "\r",
        "B9,11,1",
        csv_lines([raw_event(currency="?")])[1].replace("?", '""') + ",surplus",
    ]
    return [
        *file_lines(
            f"{prefix}20250315/large.csv", *csv_lines(valid[:200]), *malformed_lines
        ),
        *file_lines(
            f"{prefix}20250315/sub/drift.csv",
            *(f"{line}\r" for line in csv_lines(valid[:30], drifted_cols)),
        ),
        *file_lines(
            f"{prefix}20250316/spoiled.csv", *csv_lines(get_batch_events("20250302"))
        ),
        *file_lines(f"{prefix}20250316/headless.csv", *csv_lines(valid[:2]))[1:],
        *file_lines(f"{prefix}20250317/header.csv", '"booking_id","a, b"'),
        *file_lines(f"{prefix}2025031/short.csv", *csv_lines(valid[:2])),
        *file_lines(f"backup/{prefix}20250315/copy.csv", *csv_lines(valid[:2])),
    ]


def _property_lines() -> list[Record]:
    header = ",".join(schemas.PROPERTIES.names)
    rest = "Hotel,4,,Porto,Portugal,PT"
    rejected = [
        f'5,"Inn, Old",{rest}',
        "6,short",
        f"7.0,Inn,{rest}",
        f" 8,Inn,{rest}",
        "9,,,2147483648,,,,",
    ]
    return [
        *file_lines(
            "dims/a.csv",
            header,
            f"2,First,{rest}",
            f'+3,"Quoted",{rest}\r',
            "",
            f",No id,{rest}",
            *rejected,
        ),
        *file_lines(
            "dims/b.csv",
            header,
            *(f"2,Version {number},{rest}" for number in range(12)),
            "4,,,,,,,",
        ),
    ]


def _channel_lines() -> list[Record]:
    return file_lines(
        "dims/channels.csv",
        "id,name,type\r",
        "8,App,\r",
        "9, Kiosk ,Direct\r",
        "\r",
        "x,Bad,Direct\r",
    )

"""Test data builders with valid defaults that tests can override. All names, ids and amounts are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stayledger import schemas
from stayledger.operators.dimensions import Dimensions
from stayledger.session import create_local_df

Record = dict[str, Any]

PROPERTY = {
    "property_id": 1,
    "property_name": "Harbour Inn",
    "property_type": "Hotel",
    "star_rating": 3,
    "chain_name": "Quay Group",
    "city": "Porto",
    "country": "Portugal",
    "country_code": "PT",
}
CHANNEL = {"channel_id": 7, "channel_name": "Website", "channel_type": "Direct"}

_RAW_EVENT = {
    "booking_id": "B1",
    "guest_id": "11",
    "property_id": "1",
    "channel_id": "7",
    "status": "confirmed",
    "rooms": "1",
    "adults": "2",
    "children": "0",
    "room_type": "Double",
    "checkin": "2025-04-01",
    "checkout": "2025-04-03",
    "amount": "200.00",
    "currency": "EUR",
    "payment_method": "credit_card",
    "created_at": "2025-03-01 10:00:00",
    "batch_date": "20250301",
}
_FACT_ROW = {
    "booking_id": "B1",
    "guest_id": 11,
    **{
        name: value
        for name, value in (PROPERTY | CHANNEL).items()
        if not name.endswith("_id")
    },
    "booking_status": "CONFIRMED",
    "num_rooms": 1,
    "num_adults": 2,
    "num_children": 0,
    "room_type": "Double",
    "check_in_date": date(2025, 4, 1),
    "check_out_date": date(2025, 4, 3),
    "total_amount": Decimal("200.00"),
    "currency": "EUR",
    "payment_method": "Credit Card",
    "booking_timestamp": datetime(2025, 3, 1, 10),
}


def raw_event(**overrides: str | None) -> Record:
    """Return a raw event with ``overrides`` applied. The defaults pass every validation check."""
    return _RAW_EVENT | overrides


def raw_batch(batch_date: str, good: int, bad: int = 0) -> list[Record]:
    """Return a batch of distinct bookings: ``good`` valid ones and ``bad`` ones with a negative amount."""
    amounts = ["200.00"] * good + ["-1"] * bad
    return [
        raw_event(booking_id=f"B{batch_date}-{i}", amount=amount, batch_date=batch_date)
        for i, amount in enumerate(amounts)
    ]


def fact_row(**overrides: Any) -> Record:
    """Return the fact row for the default :func:`raw_event`, with ``overrides`` applied."""
    return _FACT_ROW | overrides


def fact_event(
    booking_id: str | None,
    event_time: str | None,
    status: str = "CONFIRMED",
    **overrides: Any,
) -> Record:
    """Return a fact row with its booking timestamp parsed from the ISO 8601 ``event_time``."""
    timestamp = event_time and datetime.fromisoformat(event_time)
    return fact_row(
        booking_id=booking_id,
        booking_timestamp=timestamp,
        booking_status=status,
        **overrides,
    )


def file_lines(path: str, *lines: str) -> list[Record]:
    """Return one record per line, with the file path and 1-based line number."""
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def csv_lines(
    events: Iterable[Record], columns: Sequence[str] = schemas.EXPORT_COLUMNS
) -> list[str]:
    """Return a header followed by one CSV line per event."""

    def format_field(value: str | None) -> str:
        needs_quotes = value and any(character in value for character in ',"\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    return [
        ",".join(columns),
        *(
            ",".join(format_field(event.get(name)) for name in columns)
            for event in events
        ),
    ]


def land_csv(
    landing_dir: Path,
    events: Sequence[Record],
    file_name: str = "export.csv",
    columns: Sequence[str] = schemas.EXPORT_COLUMNS,
    line_terminator: str = "\n",
) -> None:
    """Write a batch of events as a CSV file to its date partition in the landing directory."""
    path = landing_dir / f"date={events[0]['batch_date']}" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(line + line_terminator for line in csv_lines(events, columns)).encode()
    )


def make_raw_df(spark: SparkSession, events: Iterable[Record]) -> DataFrame:
    """Create a DataFrame of raw booking events."""
    return create_local_df(spark, events, schemas.RAW_BOOKINGS)


def make_fact_df(spark: SparkSession, events: Iterable[Record]) -> DataFrame:
    """Create a DataFrame of fact rows."""
    return create_local_df(spark, events, schemas.FACT)


def make_lines_df(spark: SparkSession, path: str, *lines: str) -> DataFrame:
    """Create a DataFrame with one row per line of a file."""
    return create_local_df(spark, file_lines(path, *lines), schemas.FILE_LINES)


def make_dimensions(
    spark: SparkSession, properties: Iterable[Record], channels: Iterable[Record]
) -> Dimensions:
    """Create the property and channel dimension tables from the given records."""
    return Dimensions(
        create_local_df(spark, properties, schemas.PROPERTIES),
        create_local_df(spark, channels, schemas.CHANNELS),
    )

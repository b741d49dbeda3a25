"""Explicit schemas for the exports and the star schema tables. Loads never use schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(38, 2)


def build_schema(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from ``fields`` followed by one nullable column per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, data_type) for name, data_type in types.items())]
    )


def project_schema(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


# Booking events with their target types, in the export's column order.
TYPED_BOOKINGS = build_schema(
    booking_id=TEXT,
    guest_id=BIGINT,
    property_id=BIGINT,
    channel_id=BIGINT,
    status=TEXT,
    rooms=INT,
    adults=INT,
    children=INT,
    room_type=TEXT,
    checkin=DATE,
    checkout=DATE,
    amount=AMOUNT,
    currency=TEXT,
    payment_method=TEXT,
    created_at=TIMESTAMP_NTZ,
    batch_date=TEXT,
)
RAW_BOOKINGS = build_schema(**dict.fromkeys(TYPED_BOOKINGS.names, TEXT))
EXPORT_COLUMNS = [name for name in RAW_BOOKINGS.names if name != "batch_date"]

PROPERTIES = build_schema(
    property_id=BIGINT,
    property_name=TEXT,
    property_type=TEXT,
    star_rating=INT,
    chain_name=TEXT,
    city=TEXT,
    country=TEXT,
    country_code=TEXT,
)
CHANNELS = build_schema(channel_id=BIGINT, channel_name=TEXT, channel_type=TEXT)

# The fact table's grain is one row per event, so booking_id is not unique.
FACT = build_schema(
    booking_id=TEXT,
    guest_id=BIGINT,
    property_name=TEXT,
    property_type=TEXT,
    star_rating=INT,
    chain_name=TEXT,
    city=TEXT,
    country=TEXT,
    country_code=TEXT,
    channel_name=TEXT,
    channel_type=TEXT,
    booking_status=TEXT,
    num_rooms=INT,
    num_adults=INT,
    num_children=INT,
    room_type=TEXT,
    check_in_date=DATE,
    check_out_date=DATE,
    total_amount=AMOUNT,
    currency=TEXT,
    payment_method=TEXT,
    booking_timestamp=TIMESTAMP_NTZ,
)

FILE_LINES = build_schema(file_path=TEXT, line_no=BIGINT, line_text=TEXT)

# Column widths in bytes declared by downstream SQL warehouses. Loads do not validate these free-text columns.
DECLARED_WIDTHS = {
    "booking_id": 20,
    "room_type": 50,
    "currency": 5,
    "payment_method": 30,
}

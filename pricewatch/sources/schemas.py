"""Input table schemas. All columns are nullable unless a comment says otherwise."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_snapshot_schema(date_type: DataType) -> StructType:
    return _build_schema(
        listing_id=_TEXT,
        snapshot_date=date_type,
        product_code=_TEXT,
        product=_TEXT,
        price=_MONEY,
        suggested_price=_MONEY,
        price_diff=DecimalType(18, 6),
        url=_TEXT,
        seller=_TEXT,
        seller_group=_TEXT,
    )


# One row per listing snapshot, with either the raw date string or the parsed date used by the jobs.
TEXT_DATED_SNAPSHOT_SCHEMA = _build_snapshot_schema(_TEXT)
SNAPSHOT_SCHEMA = _build_snapshot_schema(DateType())
SNAPSHOT_COLUMNS = SNAPSHOT_SCHEMA.names

# row_id is unique. row_id, export_date and received_at are never null.
EXPORT_SCHEMA = _build_schema(
    row_id=LongType(),
    export_date=DateType(),
    received_at=TimestampNTZType(),
    id_anuncio=_TEXT,
    data_coleta=_TEXT,
    cod_produto=_TEXT,
    produto=_TEXT,
    preco=DoubleType(),
    preco_sugerido=DoubleType(),
    diferenca_preco_sugerido=DoubleType(),
    link=_TEXT,
    vendedor=_TEXT,
    grupo_nome=_TEXT,
)

# Date-partitioned snapshot tables also store the raw string of any unparseable date, and the
# provenance of rows loaded from an export.
PROVENANCE_COLUMNS = ["export_date", "received_at", "row_id"]
PARTITIONED_SNAPSHOT_SCHEMA = StructType(
    [
        *SNAPSHOT_SCHEMA,
        StructField("unread_date", _TEXT),
        *(EXPORT_SCHEMA[name] for name in PROVENANCE_COLUMNS),
    ]
)

# Map snapshot columns to their names in the feed.
FEED_COLUMN_MAPPING = {
    "listing_id": "id_anuncio",
    "snapshot_date": "data_coleta",
    "product_code": "cod_produto",
    "product": "produto",
    "price": "preco",
    "suggested_price": "preco_sugerido",
    "price_diff": "diferenca_preco_sugerido",
    "url": "link",
    "seller": "vendedor",
    "seller_group": "grupo_nome",
}

TEXT_DATED_STATE_SCHEMA = _build_schema(
    listing_id=_TEXT, first_violation_date=_TEXT, violation_days=LongType()
)
STATE_SCHEMA = _build_schema(
    listing_id=_TEXT, first_violation_date=DateType(), violation_days=LongType()
)

# address is unique and never null.
RECIPIENT_SCHEMA = _build_schema(
    address=_TEXT, attachment_path=_TEXT, cc=ArrayType(_TEXT)
)

TABLE_SCHEMAS = {
    "listing_snapshots": TEXT_DATED_SNAPSHOT_SCHEMA,
    "restricted_snapshots": TEXT_DATED_SNAPSHOT_SCHEMA,
    "listing_exports": EXPORT_SCHEMA,
    "violation_state": TEXT_DATED_STATE_SCHEMA,
    "restricted_state": TEXT_DATED_STATE_SCHEMA,
    "excluded_listings": _build_schema(listing_id=_TEXT),
    "price_list": _build_schema(
        product_code=_TEXT,
        valid_from=DateType(),
        product_name=_TEXT,
        list_price=_MONEY,
        is_restricted=BooleanType(),
    ),
    "notice_recipients": RECIPIENT_SCHEMA,
    "report_cells": _build_schema(file_name=_TEXT, row_no=LongType(), cell_text=_TEXT),
    "notice_log": _build_schema(
        notice_id=LongType(),
        address=_TEXT,
        client=_TEXT,
        sent_at=TimestampNTZType(),
        outcome=_TEXT,
    ),
    "ledger_lines": _build_schema(file_name=_TEXT, line_no=LongType(), line=_TEXT),
    "ledger_files": _build_schema(file_name=_TEXT, file_bytes=BinaryType()),
    "report_files": _build_schema(file_name=_TEXT, file_bytes=BinaryType()),
    "database_dumps": _build_schema(
        file_name=_TEXT, table_name=_TEXT, file_bytes=BinaryType()
    ),
}

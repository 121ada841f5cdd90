"""Schemas for the raw export, the incident feed and the prepared incident table."""

from __future__ import annotations

from collections.abc import Mapping

# The header line of a raw CSV export.
EXPORT_HEADER = (
    "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,"
    "Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,y,x,Channel"
)

# Typed incident schema, in stored column order. x is longitude and y is latitude, in degrees.
INCIDENT_TYPES = {
    "x": "double",
    "y": "double",
    "id": "bigint",
    "case_number": "string",
    "date_text": "string",
    "block": "string",
    "iucr": "string",
    "primary_type": "string",
    "description": "string",
    "location_description": "string",
    "arrest": "string",
    "domestic": "string",
    "beat": "string",
    "district": "string",
    "ward": "string",
    "community_area": "int",
    "fbi_code": "string",
    "x_coordinate": "int",
    "y_coordinate": "string",
    "year_text": "string",
    "updated_on": "string",
}

# The prepared table adds the ZIP code of the zone that covers the incident.
PREPARED_TYPES = {**INCIDENT_TYPES, "zip_code": "string"}

# Feed records store every incident field except id as a raw string.
FEED_TEXT_COLUMNS = tuple(name for name in INCIDENT_TYPES if name != "id")
FEED_TYPES = {
    "row_id": "bigint",
    "received_at": "timestamp_ntz",
    "id": "bigint",
    **dict.fromkeys(FEED_TEXT_COLUMNS, "string"),
}

POINT_TYPE = "struct<x:double,y:double>"

# A flat list of a geometry's closed rings (shells and holes).
RINGS_TYPE = f"array<array<{POINT_TYPE}>>"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )

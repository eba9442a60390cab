"""Schema definitions for the racing database: tables, column types and keys."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Schema = Mapping[str, str]
"""Mapping of column name to type name, in column order."""

Catalog = Mapping[str, Schema]
"""Mapping of table name to schema."""

# Exports have no time zone information, so timestamps use TIMESTAMP_NTZ.
SPARK_TYPES: Mapping[str, DataType] = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


def type_name(data_type: DataType) -> str:
    """Return the catalog type name for a Spark data type."""
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )


def parse_schema(definition: str | StructType | Schema) -> Schema:
    """Parse a DDL string (``"year int, url string"``), ``StructType`` or mapping, and validate its type names."""
    if isinstance(definition, StructType):
        schema = {field.name: type_name(field.dataType) for field in definition}
    elif isinstance(definition, str):
        schema = dict(
            column.strip().rsplit(None, 1) for column in definition.split(",")
        )
    else:
        schema = dict(definition)
    unknown_types = sorted(set(schema.values()) - set(SPARK_TYPES))
    if unknown_types:
        raise ValueError(
            f"unknown column types {unknown_types}; choose from {list(SPARK_TYPES)}"
        )
    return schema


def parse_catalog(definitions: Mapping[str, str | StructType | Schema]) -> Catalog:
    """Apply :func:`parse_schema` to every table."""
    return {
        table: parse_schema(definition) for table, definition in definitions.items()
    }


def struct_type(definition: str | Schema) -> StructType:
    """Build a ``StructType`` from a schema definition. Every column is nullable."""
    return StructType(
        [
            StructField(name, SPARK_TYPES[dtype])
            for name, dtype in parse_schema(definition).items()
        ]
    )


# Tables in a full export. Column names match the CSV headers.
# Ids are 64-bit because they overflow 32 bits once many series share a database.
CATALOG = parse_catalog(
    {
        "circuits": """
            circuitId bigint, circuitRef string, name string, location string, country string,
            lat double, lng double, alt int, url string""",
        "constructor_results": """
            constructorResultsId bigint, raceId bigint, constructorId bigint, points double, status string""",
        "constructor_standings": """
            constructorStandingsId bigint, raceId bigint, constructorId bigint, points double,
            position int, positionText string, wins int""",
        "constructors": """
            constructorId bigint, constructorRef string, name string, nationality string, url string""",
        "driver_standings": """
            driverStandingsId bigint, raceId bigint, driverId bigint, points double,
            position int, positionText string, wins int""",
        "drivers": """
            driverId bigint, driverRef string, number string, code string, forename string, surname string,
            dob timestamp, nationality string, url string""",
        "lap_times": """
            raceId bigint, driverId bigint, lap int, position int, time timestamp, milliseconds int""",
        "pit_stops": """
            raceId bigint, driverId bigint, stop int, lap int, time timestamp, duration double, milliseconds int""",
        "qualifying": """
            qualifyId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, position int,
            q1 string, q2 string, q3 string""",
        "races": """
            raceId bigint, year int, round int, circuitId bigint, name string, date date, time string, url string,
            fp1_date string, fp1_time string, fp2_date string, fp2_time string, fp3_date string, fp3_time string,
            quali_date string, quali_time string, sprint_date string, sprint_time string""",
        "results": """
            resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, grid int,
            position int, positionText string, positionOrder int, points double, laps int, time string,
            milliseconds int, fastestLap int, rank int, fastestLapTime string, fastestLapSpeed double,
            statusId bigint""",
        "seasons": "year int, url string",
        "sprint_results": """
            resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, grid int,
            position int, positionText string, positionOrder int, points int, laps int, time string,
            milliseconds int, fastestLap string, fastestLapTime string, statusId bigint""",
        "status": "statusId bigint, status string",
    }
)

# Landing tables that also arrive already split into columns, mapped to their table names in an export.
EXPORT_NAMES = {
    "circuits": "circuits",
    "constructors": "constructors",
    "drivers": "drivers",
    "finish_status": "status",
    "races": "races",
    "lap_times": "lap_times",
    "pit_stops": "pit_stops",
    "qualifying": "qualifying",
    "results": "results",
    "sprint_results": "sprint_results",
}


def snake_case(header: str) -> str:
    """Convert a CSV header to its landing column name: ``fastestLapTime`` becomes ``fastest_lap_time``."""
    return re.sub("[A-Z]", lambda match: "_" + match[0].lower(), header)


ROW_TABLES: Catalog = {
    table: {snake_case(header): dtype for header, dtype in CATALOG[export_name].items()}
    for table, export_name in EXPORT_NAMES.items()
}

# Event tables accumulate redelivered and corrected rows. The natural key identifies versions of the same record,
# and the arrival column, added at ingestion, determines which version is the latest.
NATURAL_KEYS = {
    "lap_times": ("race_id", "driver_id", "lap"),
    "pit_stops": ("race_id", "driver_id", "stop"),
    "qualifying": ("race_id", "driver_id"),
    "results": ("race_id", "driver_id"),
    "sprint_results": ("race_id", "driver_id"),
}
EVENT_TABLES = tuple(NATURAL_KEYS)
ARRIVAL_COLUMN = "delivered_at"

# Composite key identifying one driver's entry in a race.
RACE_ENTRY_KEY = ["race_id", "driver_id"]

# Foreign key columns, mapped to the tables they reference.
FOREIGN_KEY_TABLES = {
    "race_id": "races",
    "driver_id": "drivers",
    "constructor_id": "constructors",
    "status_id": "finish_status",
    "circuit_id": "circuits",
}


def columns_by_table(catalog: Catalog, *dtypes: str) -> dict[str, list[str]]:
    """Return each table's columns of the given types, omitting tables that have none."""
    columns = {
        table: [name for name, dtype in schema.items() if dtype in dtypes]
        for table, schema in catalog.items()
    }
    return {table: names for table, names in columns.items() if names}

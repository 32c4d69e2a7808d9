"""Column layout of the collision export and of the clean collision table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of the raw collision export, in file order (positions 0-28).
EXPORT_COLUMNS = [
    "crash_date", "crash_time", "borough", "zip_code", "latitude", "longitude",
    "location", "on_street_name", "cross_street_name", "off_street_name",
    "persons_injured", "persons_killed", "pedestrians_injured", "pedestrians_killed",
    "cyclists_injured", "cyclists_killed", "motorists_injured", "motorists_killed",
    "contributing_factor_vehicle_1", "contributing_factor_vehicle_2",
    "contributing_factor_vehicle_3", "contributing_factor_vehicle_4",
    "contributing_factor_vehicle_5", "unique_key",
    "vehicle_type_code_1", "vehicle_type_code_2", "vehicle_type_code_3",
    "vehicle_type_code_4", "vehicle_type_code_5",
]

# The export's header line: one label per column, in the same order.
EXPORT_LABELS = [
    "DATE", "TIME", "BOROUGH", "ZIP CODE", "LATITUDE", "LONGITUDE", "LOCATION",
    "ON STREET NAME", "CROSS STREET NAME", "OFF STREET NAME",
    "NUMBER OF PERSONS INJURED", "NUMBER OF PERSONS KILLED",
    "NUMBER OF PEDESTRIANS INJURED", "NUMBER OF PEDESTRIANS KILLED",
    "NUMBER OF CYCLIST INJURED", "NUMBER OF CYCLIST KILLED",
    "NUMBER OF MOTORIST INJURED", "NUMBER OF MOTORIST KILLED",
    "CONTRIBUTING FACTOR VEHICLE 1", "CONTRIBUTING FACTOR VEHICLE 2",
    "CONTRIBUTING FACTOR VEHICLE 3", "CONTRIBUTING FACTOR VEHICLE 4",
    "CONTRIBUTING FACTOR VEHICLE 5", "UNIQUE KEY",
    "VEHICLE TYPE CODE 1", "VEHICLE TYPE CODE 2", "VEHICLE TYPE CODE 3",
    "VEHICLE TYPE CODE 4", "VEHICLE TYPE CODE 5",
]

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])

# Clean column name -> export column it is read from.
CLEAN_SOURCE = {
    "date": "crash_date",
    "time": "crash_time",
    "borough": "borough",
    "latitude": "latitude",
    "longitude": "longitude",
    "location": "location",
    "on_street": "on_street_name",
    "cross_street": "cross_street_name",
    "off_street": "off_street_name",
    "injured": "persons_injured",
    "killed": "persons_killed",
    "factor_1": "contributing_factor_vehicle_1",
    "factor_2": "contributing_factor_vehicle_2",
    "vehicle_1": "vehicle_type_code_1",
    "vehicle_2": "vehicle_type_code_2",
}

CLEAN_COLUMNS = list(CLEAN_SOURCE)
TEXT_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("injured", "killed")]
COUNT_COLUMNS = ["injured", "killed"]

# Text fields that must be non-empty after trimming for a row to be complete;
# location must in addition be well formed.  off_street is optional because an
# intersection is described by on/cross street instead.
REQUIRED_TEXT = [
    "date", "time", "borough", "latitude", "longitude", "on_street",
    "cross_street", "factor_1", "factor_2", "vehicle_1", "vehicle_2",
]
# Order in which failed checks are reported by the quarantine.
CHECK_ORDER = [
    "date", "time", "borough", "latitude", "longitude", "location", "on_street",
    "cross_street", "factor_1", "factor_2", "vehicle_1", "vehicle_2",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in COUNT_COLUMNS else T.StringType())
        for c in CLEAN_COLUMNS
    ]
)

INTERSECTION = ["borough", "on_street", "cross_street"]
WEEKDAY_HOUR = ["weekday", "hour"]

# Positions (0-based) of the analysed fields in a CSV line of the export.
CSV_POSITIONS = {
    "date": 0, "time": 1, "borough": 2, "latitude": 4, "longitude": 5,
    "location": 6, "on_street": 7, "cross_street": 8, "off_street": 9,
    "injured": 10, "killed": 11, "factor_1": 18, "factor_2": 19,
    "unique_key": 23, "vehicle_1": 24, "vehicle_2": 25,
}

FACTOR_LIST_TYPE = T.ArrayType(
    T.StructType([T.StructField("mentions", T.LongType()), T.StructField("factor", T.StringType())])
)

"""Export files: parsing against Python's csv module, exactly-once loads
(from export lines and from a folder of CSV files), and month-partitioned
publishing."""

import csv
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from crashlens.operators.cleaning import clean_collisions
from crashlens.plans import exports
from crashlens.plans.clean import clean_rows
from crashlens.schema import CSV_POSITIONS, EXPORT_LABELS
from crashlens.sources import export_csv
from crashlens.sources.csv_files import ingest_export_csv_folder
from crashlens.sources.tables import read_collision_rows, read_export_lines

ORDER = ["date", "time", "borough", "latitude", "longitude", "location", "on_street", "cross_street",
         "off_street", "injured", "killed", "factor_1", "factor_2", "unique_key", "vehicle_1", "vehicle_2"]


def _brute_force_scan(data_dir):
    lines = duckdb.sql(f"SELECT file_name, line FROM '{data_dir}/export_lines.parquet'").fetchall()
    out = []
    for file_name, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if text == "" or text.count('"') % 2 == 1:
            continue
        fields = next(csv.reader([text]))
        if fields[:29] == EXPORT_LABELS:
            continue
        fields = fields + [None] * (29 - len(fields))
        out.append(tuple([file_name] + [fields[CSV_POSITIONS[n]] or None for n in ORDER]))
    return out


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple("" if x is None else str(x) for x in r))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_matches_python_csv(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = [tuple(r) for r in export_csv.parsed_export_rows(read_export_lines(spark, data_dir)).collect()]
    assert _sorted(got) == _sorted(_brute_force_scan(data_dir))


def test_inventory_kinds_add_up(spark, odd_dir):
    inv = exports.export_file_inventory(spark, odd_dir)
    bad = inv.where(F.col("lines") != F.col("header_lines") + F.col("empty_lines") + F.col("malformed_lines")
                    + F.col("short_lines") + F.col("data_lines"))
    assert bad.count() == 0


def _one_load(spark, lines):
    table = tempfile.mkdtemp(prefix="load-once-")
    return exports.load_new_export_files(lines, table)


def _rows(df):
    return _sorted([tuple(r) for r in df.collect()])


def test_incremental_load_equals_one_load_of_every_file(spark, odd_dir):
    lines = read_export_lines(spark, odd_dir)
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    once = _rows(_one_load(spark, lines))
    table = tempfile.mkdtemp(prefix="load-steps-")
    half = files[: max(1, len(files) // 2)]
    # Files arrive in two steps; the first step is offered again with the second.
    exports.load_new_export_files(lines.where(F.col("file_name").isin(half)), table)
    exports.load_new_export_files(lines, table)
    # A rerun with nothing new changes nothing.
    final = exports.load_new_export_files(lines, table)
    assert _rows(final) == once


def test_incremental_load_recovers_from_a_stop_before_commit(spark, odd_dir):
    lines = read_export_lines(spark, odd_dir)
    table = tempfile.mkdtemp(prefix="load-stop-")
    # Simulate a run that wrote its data partition but stopped before the
    # manifest: readers must not see it, and the rerun must not duplicate it.
    rows = exports.clean_export_rows(export_csv.parsed_export_rows(lines)).withColumn("load_batch", F.lit("x"))
    rows.write.mode("overwrite").partitionBy("load_batch").parquet(f"{table}/data")
    assert exports.loaded_table(spark, table).count() == 0
    final = exports.load_new_export_files(lines, table)
    assert _rows(final) == _rows(_one_load(spark, lines))


def test_publish_round_trip_and_month_replacement(spark, sf_small):
    clean = clean_rows(spark, sf_small)
    table = tempfile.mkdtemp(prefix="by-month-")
    published = exports.publish_by_month(clean, table)
    expected = exports.with_crash_month(clean)
    assert _rows(published.select(*expected.columns)) == _rows(expected)
    # Republishing one month replaces that month only.
    jan = expected.where(F.col("crash_month") == F.lit("2013-01-01").cast("date")).limit(3).drop("crash_month")
    after = exports.publish_by_month(jan, table)
    others = expected.where(F.col("crash_month").isNull() | (F.col("crash_month") != F.lit("2013-01-01").cast("date")))
    assert after.where(F.col("crash_month") == F.lit("2013-01-01").cast("date")).count() == 3
    assert _rows(after.where(F.col("crash_month").isNull() | (F.col("crash_month") != F.lit("2013-01-01").cast("date")))
                 .select(*expected.columns)) == _rows(others)


def test_csv_folder_ingest_takes_each_file_once(spark, sf_small):
    raw = read_collision_rows(spark, sf_small)
    folder, table = tempfile.mkdtemp(prefix="csv-in-"), tempfile.mkdtemp(prefix="csv-table-")
    halves = raw.randomSplit([0.5, 0.5], seed=3)

    def drop_files(df):
        df.write.mode("append").option("escape", '"').option("ignoreLeadingWhiteSpace", "false") \
            .option("ignoreTrailingWhiteSpace", "false").csv(folder)

    drop_files(halves[0])
    first = ingest_export_csv_folder(spark, folder, table).count()
    drop_files(halves[1])
    ingest_export_csv_folder(spark, folder, table)
    final = ingest_export_csv_folder(spark, folder, table)
    written_back = clean_collisions(spark.read.schema(raw.schema).option("escape", '"').csv(folder))
    assert 0 < first < final.count()
    assert _rows(final) == _rows(written_back)

"""Whole logistics jobs: loading the two tables with their declared types, from Parquet or
CSV, and checking their constraints; running reports, built in or handed in as SQL text, into
CSV folders; and repairing the personnel table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyframe.functions.dates import any_form_date
from tallyframe.operators.cleaning import common_spelling, single_spaced
from tallyframe.operators.maintenance import constraint_report, enforce_rules, create_table, replace_table
from tallyframe.plans.logistics import REPORTS
from tallyframe.session import work_dir
from tallyframe.sources.csv_io import MISFIT, read_csv, write_csv
from tallyframe.sources.tables import read_table

# Declared types of the two tables. Date_Assigned is kept as the text it arrives as.
UNITS_SCHEMA = StructType([
    StructField("Logistics_Unit_ID", LongType(), False),
    StructField("Logistics_Unit_Name", StringType(), False),
    StructField("Supplies_Available", LongType(), True),
    StructField("Base_Location", StringType(), True),
])
PERSONNEL_SCHEMA = StructType([
    StructField("ID", LongType(), False),
    StructField("Name", StringType(), False),
    StructField("Position", StringType(), True),
    StructField("Logistics_Unit_ID", LongType(), True),
    StructField("Date_Assigned", StringType(), True),
])

REPORT_STATUS_SCHEMA = "report string, status string, rows bigint, error string"


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_logistics_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Create both tables (typed) unless they exist, replace their contents and schema
    with the rows as read, and write and return the constraint report.

    Nothing is dropped or repaired: the report counts primary-key repeats, null cells
    and personnel whose unit id names no unit.
    """
    out_dir = out_dir or work_dir(spark, "logistics_tables_load")
    units = _typed(read_table(spark, folder, "logistics_units"), UNITS_SCHEMA)
    personnel = _typed(read_table(spark, folder, "logistics_personnel"), PERSONNEL_SCHEMA)
    create_table(spark, "logistics_units", UNITS_SCHEMA, f"{out_dir}/logistics_units")
    create_table(spark, "logistics_personnel", PERSONNEL_SCHEMA, f"{out_dir}/logistics_personnel")
    replace_table(units, "logistics_units", f"{out_dir}/logistics_units")
    replace_table(personnel, "logistics_personnel", f"{out_dir}/logistics_personnel")
    units_t = spark.table("logistics_units")
    personnel_t = spark.table("logistics_personnel")
    report = constraint_report(
        units_t, "logistics_units", primary_key="Logistics_Unit_ID",
        not_null=["Logistics_Unit_ID", "Logistics_Unit_Name"],
    ).unionByName(constraint_report(
        personnel_t, "logistics_personnel", primary_key="ID", not_null=["ID", "Name"],
        foreign_keys={"Logistics_Unit_ID": (units_t, "Logistics_Unit_ID")},
    ))
    report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/constraint_report")
    return spark.read.parquet(f"{out_dir}/constraint_report")


def _run_one(name: str, build: Callable[[], DataFrame], out_dir: str) -> tuple:
    try:
        # The rows are counted as they are written.
        written = Observation(name)
        write_csv(build().observe(written, F.count(F.lit(1)).alias("rows")), f"{out_dir}/{name}")
        return (name, "ok", int(written.get["rows"]), None)
    except Exception as exc:  # a report's failure is data for the status table
        return (name, "error", None, f"{type(exc).__name__}: {exc}")


def run_reports(spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]],
                out_dir: str, parallel: int = 4) -> DataFrame:
    """Run each named report, save it as ``out_dir/<name>`` CSV, and return one status
    row per report. Reports are submitted as concurrent Spark jobs (``parallel`` at a
    time) so small reports overlap; a failing report is recorded with its error and the
    rest still run."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_run_one, name, build, out_dir) for name, build in reports.items()]
        status = [f.result() for f in futures]
    return spark.createDataFrame(status, REPORT_STATUS_SCHEMA)


def run_logistics_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the twenty logistics reports into CSV folders with one status row each."""
    out_dir = out_dir or work_dir(spark, "logistics_report_run")
    jobs = {name: (lambda fn=fn: fn(spark, folder)) for name, fn in REPORTS.items()}
    return run_reports(spark, jobs, out_dir)


def enforce_logistics_rules(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the units and then the personnel that satisfy the declared rules; write both
    tables and the rejected rows of each with the rules they break; return the personnel."""
    out_dir = out_dir or work_dir(spark, "logistics_tables_enforce")
    units, bad_units = enforce_rules(read_table(spark, folder, "logistics_units"), "Logistics_Unit_ID", ["Logistics_Unit_Name"])
    units.write.mode("overwrite").parquet(f"{out_dir}/units")
    bad_units.write.mode("overwrite").parquet(f"{out_dir}/rejected_units")
    loaded = spark.read.parquet(f"{out_dir}/units").select("Logistics_Unit_ID")
    people, bad_people = enforce_rules(read_table(spark, folder, "logistics_personnel"), "ID", ["Name"], ("Logistics_Unit_ID", loaded))
    people.write.mode("overwrite").parquet(f"{out_dir}/personnel")
    bad_people.write.mode("overwrite").parquet(f"{out_dir}/rejected_personnel")
    return spark.read.parquet(f"{out_dir}/personnel")


class SqlReport(NamedTuple):
    """A report as SQL text; ``values`` are the data for its :names, never part of the text."""

    text: str
    values: Mapping[str, Any] = {}


#: Example reports, three of which can't run: one lacks a value, one a table, one is no SQL.
SQL_REPORTS = {
    "by_name": SqlReport("SELECT * FROM logistics_personnel WHERE Name = :name", {"name": "Марія Лук'яненко"}),
    "by_supplies": SqlReport("SELECT * FROM logistics_units WHERE Supplies_Available > :least", {"least": 1500}),
    "by_city": SqlReport("SELECT u.Base_Location, COUNT(*) AS staff FROM logistics_personnel p JOIN logistics_units u "
                         "ON p.Logistics_Unit_ID = u.Logistics_Unit_ID GROUP BY u.Base_Location"),
    "no_value": SqlReport("SELECT * FROM logistics_units WHERE Base_Location = :city"),
    "no_table": SqlReport("SELECT * FROM logistics_staff"),
    "no_sql": SqlReport("SELEC Name FROM logistics_personnel"),
}


def run_sql_reports(spark: SparkSession, folder: str, out_dir: str | None = None,
                    reports: Mapping[str, SqlReport] | None = None) -> DataFrame:
    """Run reports given as SQL text over the two tables: each result as a CSV folder, and one
    status row per report. The tables are views of a session of their own, so that a report sees
    neither other views nor changes any."""
    out_dir = out_dir or work_dir(spark, "logistics_sql_reports")
    session = spark.newSession()
    for name in ("logistics_units", "logistics_personnel"):
        read_table(session, folder, name).createOrReplaceTempView(name)
    jobs = {name: (lambda r=report: session.sql(r.text, args=dict(r.values))) for name, report in (reports or SQL_REPORTS).items()}
    return run_reports(spark, jobs, out_dir)


def import_logistics_csv(spark: SparkSession, units_csv: str, personnel_csv: str, out_dir: str | None = None,
                         line_end: str | None = None) -> DataFrame:
    """Replace both tables, contents and schema, with the records of two CSV files; return the
    personnel. Records that don't fit are set aside as text in ``out_dir/<table>_misfits``."""
    out_dir = out_dir or work_dir(spark, "logistics_csv_import")
    for name, path, schema in (("logistics_units", units_csv, UNITS_SCHEMA), ("logistics_personnel", personnel_csv, PERSONNEL_SCHEMA)):
        read_csv(spark, path, schema, line_end=line_end).write.mode("overwrite").parquet(f"{out_dir}/{name}_read")
        read = spark.read.parquet(f"{out_dir}/{name}_read")
        read.where(F.col(MISFIT).isNotNull()).select(MISFIT).write.mode("overwrite").parquet(f"{out_dir}/{name}_misfits")
        replace_table(read.where(F.col(MISFIT).isNull()).drop(MISFIT), name, f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/logistics_personnel")


def repair_personnel(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One clean row per person: white space tidied and spellings that differ in case merged in
    Name and Position, dates read from three forms. Texts that name no day are listed with their
    ID in ``out_dir/unread_dates``."""
    out_dir = out_dir or work_dir(spark, "logistics_personnel_repair")
    people = read_table(spark, folder, "logistics_personnel").dropDuplicates(["ID"])
    tidy = people.withColumns({c: single_spaced(c) for c in ("Name", "Position")}).withColumn("_day", any_form_date("Date_Assigned"))
    tidy.write.mode("overwrite").parquet(f"{out_dir}/tidied")
    tidy = spark.read.parquet(f"{out_dir}/tidied")
    (tidy.where("Date_Assigned is not null and _day is null").select("ID", "Date_Assigned")
     .write.mode("overwrite").parquet(f"{out_dir}/unread_dates"))
    merged = common_spelling(common_spelling(tidy, "Name"), "Position")
    (merged.select("ID", "Name", "Position", "Logistics_Unit_ID", F.col("_day").alias("Date_Assigned"))
     .write.mode("overwrite").parquet(f"{out_dir}/personnel"))
    return spark.read.parquet(f"{out_dir}/personnel")

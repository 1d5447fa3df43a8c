"""The logistics reports over supply units (parent) and their personnel (child).

Each report is a function of (spark, folder) returning a DataFrame; the twenty of them
can also be run together, each saved as a CSV folder, with one status row per report
(:func:`tallyframe.plans.logistics_jobs.run_logistics_reports`).

Unit ids join personnel on ``Logistics_Unit_ID``. Counts are pre-aggregated on the
personnel side before joining, so the central depot that holds a large share of all
staff costs one row per task in the shuffle. Date_Assigned is text: it counts as a date
only when the whole untrimmed text is a real ``yyyy-MM-dd`` day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import format_month, strict_iso_date
from tallyframe.operators import relational as rel
from tallyframe.sources.tables import read_table

UNIT_KEY = "Logistics_Unit_ID"
UNIT_COLS = ["Logistics_Unit_ID", "Logistics_Unit_Name", "Supplies_Available", "Base_Location"]
PERSON_COLS = ["ID", "Name", "Position", "Logistics_Unit_ID", "Date_Assigned"]

# Values the reports select on: the driver title, the manager word, the central base
# city and the two eastern cities.
DRIVER_TITLE = "Водій"
MANAGER_WORD = "Менеджер"
KYIV = "Київ"
EASTERN_CITIES = ["Харків", "Дніпро"]


def _units(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "logistics_units").select(*UNIT_COLS)


def _personnel(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "logistics_personnel").select(*PERSON_COLS)


def _assigned_day():
    return strict_iso_date(F.col("Date_Assigned"))


def all_logistics_units(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit row, all columns unchanged."""
    return _units(spark, folder)


def all_personnel(spark: SparkSession, folder: str) -> DataFrame:
    """Every personnel row, all columns unchanged, repeated lines kept."""
    return _personnel(spark, folder)


def employees_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Personnel rows per unit, units without staff included (0), largest first."""
    units = _units(spark, folder).select(UNIT_KEY, "Logistics_Unit_Name")
    counted = rel.with_child_count(units, _personnel(spark, folder), UNIT_KEY, "Employee_Count")
    return (counted.select(UNIT_KEY, "Logistics_Unit_Name", "Employee_Count")
            .orderBy(F.desc("Employee_Count"), F.desc(UNIT_KEY)))


def drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Personnel whose position is exactly the driver title."""
    return rel.filter_equals(_personnel(spark, folder), "Position", DRIVER_TITLE)


def high_supply_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units with more than 1500 supplies (1500 itself excluded)."""
    return rel.filter_greater(_units(spark, folder), "Supplies_Available", 1500)


def recent_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Personnel assigned strictly after 2022-03-01 (valid dates only)."""
    return rel.filter_date_after(_personnel(spark, folder), "Date_Assigned", "2022-03-01")


def employees_with_units(spark: SparkSession, folder: str) -> DataFrame:
    """Each person with the name and location of their unit."""
    joined = rel.join_lookup(_personnel(spark, folder), _units(spark, folder), UNIT_KEY,
                             ["Logistics_Unit_Name", "Base_Location"])
    return joined.select("ID", "Name", "Position", "Logistics_Unit_Name", "Base_Location")


def positions_count(spark: SparkSession, folder: str) -> DataFrame:
    """Personnel rows per exact position title (null is a group), largest first."""
    return (rel.count_by(_personnel(spark, folder), ["Position"], "Count")
            .orderBy(F.desc("Count"), F.desc("Position")))


def top_supply_units(spark: SparkSession, folder: str) -> DataFrame:
    """The three units with the most supplies; ties by the smaller id."""
    return rel.top_k(_units(spark, folder), "Supplies_Available", 3, UNIT_KEY)


def kyiv_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Personnel of units based exactly in Kyiv."""
    kyiv = rel.filter_equals(_units(spark, folder), "Base_Location", KYIV)
    joined = rel.join_lookup(_personnel(spark, folder), kyiv, UNIT_KEY, ["Base_Location"])
    return joined.select("ID", "Name", "Position", "Base_Location")


def average_supplies(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-null supplies over units."""
    return rel.average(_units(spark, folder), "Supplies_Available", "Average_Supplies")


def first_half_2022_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Personnel assigned 2022-01-01 to 2022-06-30 inclusive, in date order."""
    picked = rel.filter_date_between(_personnel(spark, folder), "Date_Assigned", "2022-01-01", "2022-06-30")
    return picked.orderBy("Date_Assigned", "ID")


def employees_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Personnel rows per month of a valid assignment date; null month for the rest."""
    months = _personnel(spark, folder).select(format_month(_assigned_day()).alias("Month"))
    return (rel.count_by(months, ["Month"], "Employee_Count")
            .orderBy(F.asc_nulls_first("Month")))


def units_with_employee_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit with its personnel count, supplies and location."""
    counted = rel.with_child_count(_units(spark, folder), _personnel(spark, folder), UNIT_KEY,
                                   "Employee_Count")
    return counted.select(UNIT_KEY, "Logistics_Unit_Name", "Employee_Count",
                          "Supplies_Available", "Base_Location")


def managers(spark: SparkSession, folder: str) -> DataFrame:
    """Personnel whose position contains the manager word (ASCII case folded only)."""
    return rel.filter_like(_personnel(spark, folder), "Position", f"%{MANAGER_WORD}%")


def eastern_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units based exactly in Kharkiv or Dnipro."""
    return rel.filter_in(_units(spark, folder), "Base_Location", EASTERN_CITIES)


def senior_employees(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the earliest valid assignment dates, ties by smaller ID."""
    people = _personnel(spark, folder).withColumn("_day", _assigned_day()).where(F.col("_day").isNotNull())
    return people.orderBy("_day", "ID").limit(5).drop("_day")


def units_with_employee_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit with its personnel count and the names of its people in ID order."""
    units = _units(spark, folder).select(UNIT_KEY, "Logistics_Unit_Name")
    out = rel.concat_per_parent(units, _personnel(spark, folder), UNIT_KEY, "Name", "ID",
                                "Employee_Count", "Employee_Names")
    return out.select(UNIT_KEY, "Logistics_Unit_Name", "Employee_Count", "Employee_Names")


def employees_in_low_supply_units(spark: SparkSession, folder: str) -> DataFrame:
    """Personnel of units whose supplies are below the mean over units."""
    out = rel.children_of_below_average(_personnel(spark, folder), _units(spark, folder), UNIT_KEY,
                                        "Supplies_Available",
                                        ["Logistics_Unit_Name", "Supplies_Available"])
    return out.select("ID", "Name", "Position", "Logistics_Unit_Name", "Supplies_Available")


def units_without_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Units that no personnel row refers to."""
    return rel.parents_without_children(_units(spark, folder), _personnel(spark, folder), UNIT_KEY)


def location_staffing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact base location: units, staffed units, personnel, supplies and supplies
    per person. Personnel are counted per unit first, then rolled up per location."""
    units = _units(spark, folder)
    per_unit = rel.with_child_count(units, _personnel(spark, folder), UNIT_KEY, "_staff")
    return (per_unit.groupBy("Base_Location")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.count_if(F.col("_staff") > 0).cast("bigint").alias("staffed_units"),
                 F.sum("_staff").cast("bigint").alias("personnel"),
                 F.sum("Supplies_Available").cast("bigint").alias("supplies"))
            .withColumn("supplies_per_person",
                        F.try_divide(F.col("supplies").cast("double"),
                                     F.nullif(F.col("personnel"), F.lit(0)).cast("double"))))


# The twenty reports in their numbered order.
REPORTS = {
    "all_logistics_units": all_logistics_units,
    "all_personnel": all_personnel,
    "employees_per_unit": employees_per_unit,
    "drivers": drivers,
    "high_supply_units": high_supply_units,
    "recent_employees": recent_employees,
    "employees_with_units": employees_with_units,
    "positions_count": positions_count,
    "top_supply_units": top_supply_units,
    "kyiv_employees": kyiv_employees,
    "average_supplies": average_supplies,
    "first_half_2022_employees": first_half_2022_employees,
    "employees_by_month": employees_by_month,
    "units_with_employee_count": units_with_employee_count,
    "managers": managers,
    "eastern_units": eastern_units,
    "senior_employees": senior_employees,
    "units_with_employee_names": units_with_employee_names,
    "employees_in_low_supply_units": employees_in_low_supply_units,
    "units_without_employees": units_without_employees,
}


def assignment_date_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit id of the personnel table (null and unknown ids included, with a flag
    for whether the unit exists): personnel rows, rows with a valid assignment date,
    rows whose date text is present but invalid, and rows with no date. A data-quality
    view of the text dates the date reports silently skip."""
    people = _personnel(spark, folder)
    day = _assigned_day()
    per_unit = people.groupBy(UNIT_KEY).agg(
        F.count(F.lit(1)).alias("personnel"),
        F.count_if(day.isNotNull()).cast("bigint").alias("valid_dates"),
        F.count_if(F.col("Date_Assigned").isNotNull() & day.isNull()).cast("bigint").alias("invalid_dates"),
        F.count_if(F.col("Date_Assigned").isNull()).cast("bigint").alias("missing_dates"))
    known = _units(spark, folder).select(UNIT_KEY, F.lit(True).alias("unit_exists"))
    return (per_unit.join(known, UNIT_KEY, "left")
            .select(UNIT_KEY, F.coalesce(F.col("unit_exists"), F.lit(False)).alias("unit_exists"),
                    "personnel", "valid_dates", "invalid_dates", "missing_dates"))

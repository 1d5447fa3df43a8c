"""Plain SQL statements of the logistics reports, written for DuckDB over views named
like the tables. They state independently what each report returns and are used to
check the Spark jobs."""

_VALID_DAY = ("CASE WHEN length(Date_Assigned) = 10 AND regexp_full_match(Date_Assigned, "
              "'[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(Date_Assigned, '%Y-%m-%d') AS DATE) END")

ALL_LOGISTICS_UNITS_SQL = "SELECT * FROM logistics_units"

ALL_PERSONNEL_SQL = "SELECT * FROM logistics_personnel"

EMPLOYEES_PER_UNIT_SQL = """
SELECT u.Logistics_Unit_ID, u.Logistics_Unit_Name, count(p.Logistics_Unit_ID) AS Employee_Count
FROM logistics_units u LEFT JOIN logistics_personnel p ON u.Logistics_Unit_ID = p.Logistics_Unit_ID
GROUP BY u.Logistics_Unit_ID, u.Logistics_Unit_Name
ORDER BY Employee_Count DESC, u.Logistics_Unit_ID DESC
"""

DRIVERS_SQL = "SELECT * FROM logistics_personnel WHERE Position = 'Водій'"

HIGH_SUPPLY_UNITS_SQL = "SELECT * FROM logistics_units WHERE Supplies_Available > 1500"

RECENT_EMPLOYEES_SQL = f"SELECT * FROM logistics_personnel WHERE {_VALID_DAY} > DATE '2022-03-01'"

EMPLOYEES_WITH_UNITS_SQL = """
SELECT p.ID, p.Name, p.Position, u.Logistics_Unit_Name, u.Base_Location
FROM logistics_personnel p JOIN logistics_units u ON p.Logistics_Unit_ID = u.Logistics_Unit_ID
"""

POSITIONS_COUNT_SQL = """
SELECT Position, count(*) AS Count FROM logistics_personnel GROUP BY Position
ORDER BY Count DESC, Position DESC
"""

TOP_SUPPLY_UNITS_SQL = """
SELECT * FROM logistics_units ORDER BY Supplies_Available DESC NULLS LAST, Logistics_Unit_ID LIMIT 3
"""

KYIV_EMPLOYEES_SQL = """
SELECT p.ID, p.Name, p.Position, u.Base_Location
FROM logistics_personnel p JOIN logistics_units u ON p.Logistics_Unit_ID = u.Logistics_Unit_ID
WHERE u.Base_Location = 'Київ'
"""

AVERAGE_SUPPLIES_SQL = "SELECT avg(Supplies_Available)::DOUBLE AS Average_Supplies FROM logistics_units"

FIRST_HALF_2022_EMPLOYEES_SQL = f"""
SELECT ID, Name, Position, Logistics_Unit_ID, Date_Assigned FROM logistics_personnel
WHERE {_VALID_DAY} BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
ORDER BY {_VALID_DAY}, ID
"""

EMPLOYEES_BY_MONTH_SQL = f"""
SELECT strftime({_VALID_DAY}, '%Y-%m') AS Month, count(*) AS Employee_Count
FROM logistics_personnel GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

UNITS_WITH_EMPLOYEE_COUNT_SQL = """
SELECT u.Logistics_Unit_ID, u.Logistics_Unit_Name,
       (SELECT count(*) FROM logistics_personnel p WHERE p.Logistics_Unit_ID = u.Logistics_Unit_ID) AS Employee_Count,
       u.Supplies_Available, u.Base_Location
FROM logistics_units u
"""

MANAGERS_SQL = """
SELECT * FROM logistics_personnel
WHERE translate(Position, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%Менеджер%'
"""

EASTERN_UNITS_SQL = "SELECT * FROM logistics_units WHERE Base_Location IN ('Харків', 'Дніпро')"

SENIOR_EMPLOYEES_SQL = f"""
SELECT ID, Name, Position, Logistics_Unit_ID, Date_Assigned FROM logistics_personnel
WHERE {_VALID_DAY} IS NOT NULL ORDER BY {_VALID_DAY}, ID LIMIT 5
"""

UNITS_WITH_EMPLOYEE_NAMES_SQL = """
SELECT u.Logistics_Unit_ID, u.Logistics_Unit_Name, count(p.Logistics_Unit_ID) AS Employee_Count,
       string_agg(p.Name, ', ' ORDER BY p.ID) AS Employee_Names
FROM logistics_units u LEFT JOIN logistics_personnel p ON u.Logistics_Unit_ID = p.Logistics_Unit_ID
GROUP BY u.Logistics_Unit_ID, u.Logistics_Unit_Name
"""

EMPLOYEES_IN_LOW_SUPPLY_UNITS_SQL = """
SELECT p.ID, p.Name, p.Position, u.Logistics_Unit_Name, u.Supplies_Available
FROM logistics_personnel p JOIN logistics_units u ON p.Logistics_Unit_ID = u.Logistics_Unit_ID
WHERE u.Supplies_Available < (SELECT avg(Supplies_Available) FROM logistics_units)
"""

UNITS_WITHOUT_EMPLOYEES_SQL = """
SELECT u.* FROM logistics_units u
WHERE NOT EXISTS (SELECT 1 FROM logistics_personnel p WHERE p.Logistics_Unit_ID = u.Logistics_Unit_ID)
"""

LOCATION_STAFFING_SUMMARY_SQL = """
WITH per_unit AS (
  SELECT u.Logistics_Unit_ID, u.Base_Location, u.Supplies_Available,
         (SELECT count(*) FROM logistics_personnel p WHERE p.Logistics_Unit_ID = u.Logistics_Unit_ID) AS staff
  FROM logistics_units u)
SELECT Base_Location, count(*) AS units, count(*) FILTER (WHERE staff > 0) AS staffed_units,
       sum(staff)::BIGINT AS personnel, sum(Supplies_Available)::BIGINT AS supplies,
       CASE WHEN sum(staff) > 0 THEN sum(Supplies_Available)::DOUBLE / sum(staff) END AS supplies_per_person
FROM per_unit GROUP BY Base_Location
"""

LOGISTICS_CONSTRAINT_REPORT_SQL = """
SELECT 'logistics_units' AS table_name, 'primary_key' AS rule, 'Logistics_Unit_ID' AS column_name,
       (SELECT count(Logistics_Unit_ID) - count(DISTINCT Logistics_Unit_ID) FROM logistics_units) AS violations,
       (SELECT count(*) FROM logistics_units) AS rows
UNION ALL SELECT 'logistics_units', 'not_null', 'Logistics_Unit_ID',
       (SELECT count(*) FILTER (WHERE Logistics_Unit_ID IS NULL) FROM logistics_units), (SELECT count(*) FROM logistics_units)
UNION ALL SELECT 'logistics_units', 'not_null', 'Logistics_Unit_Name',
       (SELECT count(*) FILTER (WHERE Logistics_Unit_Name IS NULL) FROM logistics_units), (SELECT count(*) FROM logistics_units)
UNION ALL SELECT 'logistics_personnel', 'primary_key', 'ID',
       (SELECT count(ID) - count(DISTINCT ID) FROM logistics_personnel), (SELECT count(*) FROM logistics_personnel)
UNION ALL SELECT 'logistics_personnel', 'not_null', 'ID',
       (SELECT count(*) FILTER (WHERE ID IS NULL) FROM logistics_personnel), (SELECT count(*) FROM logistics_personnel)
UNION ALL SELECT 'logistics_personnel', 'not_null', 'Name',
       (SELECT count(*) FILTER (WHERE Name IS NULL) FROM logistics_personnel), (SELECT count(*) FROM logistics_personnel)
UNION ALL SELECT 'logistics_personnel', 'foreign_key', 'Logistics_Unit_ID',
       (SELECT count(*) FROM logistics_personnel p WHERE p.Logistics_Unit_ID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM logistics_units u WHERE u.Logistics_Unit_ID = p.Logistics_Unit_ID)),
       (SELECT count(*) FROM logistics_personnel)
"""

# Status rows of the report run: every report succeeds on well-formed tables.
LOGISTICS_REPORT_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, 'ok' AS status, (SELECT count(*) FROM ({sql})) AS rows, NULL::VARCHAR AS error"
    for name, sql in [
        ("all_logistics_units", ALL_LOGISTICS_UNITS_SQL), ("all_personnel", ALL_PERSONNEL_SQL),
        ("employees_per_unit", EMPLOYEES_PER_UNIT_SQL), ("drivers", DRIVERS_SQL),
        ("high_supply_units", HIGH_SUPPLY_UNITS_SQL), ("recent_employees", RECENT_EMPLOYEES_SQL),
        ("employees_with_units", EMPLOYEES_WITH_UNITS_SQL), ("positions_count", POSITIONS_COUNT_SQL),
        ("top_supply_units", TOP_SUPPLY_UNITS_SQL), ("kyiv_employees", KYIV_EMPLOYEES_SQL),
        ("average_supplies", AVERAGE_SUPPLIES_SQL), ("first_half_2022_employees", FIRST_HALF_2022_EMPLOYEES_SQL),
        ("employees_by_month", EMPLOYEES_BY_MONTH_SQL), ("units_with_employee_count", UNITS_WITH_EMPLOYEE_COUNT_SQL),
        ("managers", MANAGERS_SQL), ("eastern_units", EASTERN_UNITS_SQL), ("senior_employees", SENIOR_EMPLOYEES_SQL),
        ("units_with_employee_names", UNITS_WITH_EMPLOYEE_NAMES_SQL),
        ("employees_in_low_supply_units", EMPLOYEES_IN_LOW_SUPPLY_UNITS_SQL),
        ("units_without_employees", UNITS_WITHOUT_EMPLOYEES_SQL),
    ])

ASSIGNMENT_DATE_QUALITY_SQL = f"""
SELECT p.Logistics_Unit_ID,
       EXISTS (SELECT 1 FROM logistics_units u WHERE u.Logistics_Unit_ID = p.Logistics_Unit_ID) AS unit_exists,
       count(*) AS personnel,
       count(*) FILTER (WHERE {_VALID_DAY} IS NOT NULL) AS valid_dates,
       count(*) FILTER (WHERE Date_Assigned IS NOT NULL AND {_VALID_DAY} IS NULL) AS invalid_dates,
       count(*) FILTER (WHERE Date_Assigned IS NULL) AS missing_dates
FROM logistics_personnel p GROUP BY p.Logistics_Unit_ID
"""

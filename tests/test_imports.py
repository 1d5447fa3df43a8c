"""Imports from CSV files and image folders, and reports given as SQL text, on rows made up here."""

import hashlib

import pytest
from pyspark.sql.types import StructType

from conftest import odd_dir, sf_dir
from oracle import duck_rows, normalise, spark_rows
from tallyframe.plans import logistics_jobs
from tallyframe.plans.logistics_jobs import SqlReport
from tallyframe.sources.csv_io import CSV_WRITE_OPTIONS, MISSING, read_csv
from tallyframe.sources.image_folder import import_image_folder

SCHEMA = StructType().add("name", "string").add("id", "long")


def test_missing_cells_are_null_and_all_others_stay(spark, tmp_path):
    texts = ["a,b", 'say "x"', "back\\slash", "\\", '"', '""', "two\nlines", "cr\rhere", "crlf\r\nhere", " outer ", " ", "na", "NA ", "'", "é\tж", "#", "a\\\"b"]
    rows = [(k, t) for k, t in enumerate([*texts, *MISSING, "", None])]
    spark.createDataFrame(rows, "id long, name string").coalesce(2).write.options(**CSV_WRITE_OPTIONS, nullValue="NA", lineSep="\n").csv(f"{tmp_path}/x")
    found = {r["id"]: r["name"] for r in read_csv(spark, f"{tmp_path}/x", SCHEMA, line_end="\n").where("_record is null").collect()}
    assert found == {k: t if t in texts else None for k, t in rows}


def test_records_that_do_not_fit_keep_their_text(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,name\n1,one\n2\n3,"a\nb",c\nfour,x\n"NA","N/A"\n', newline="")
    rows = read_csv(spark, str(tmp_path / "x.csv"), SCHEMA).collect()
    assert [(r["id"], r["name"]) for r in rows if r["_record"] is None] == [(1, "one"), (None, None)]
    assert sorted(r["_record"] for r in rows if r["_record"]) == ["2", '3,"a\nb",c', "four,x"]
    (tmp_path / "crlf.csv").write_text("id,name\r\n1,one\r\n", newline="")
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "crlf.csv"), SCHEMA).collect()] == [("one", 1, None)]


def test_csv_import_replaces_both_tables(spark, tmp_path):
    (tmp_path / "units.csv").write_text("Logistics_Unit_ID,Logistics_Unit_Name,Supplies_Available,Base_Location\n1,A,NA,\n")
    (tmp_path / "people.csv").write_text("ID,Name,Position,Logistics_Unit_ID,Date_Assigned\n7,Х,NA,1,2022-01-01\n7,Х,NA,1,2022-01-01\n8,short\n")
    found = logistics_jobs.import_logistics_csv(spark, f"{tmp_path}/units.csv", f"{tmp_path}/people.csv", f"{tmp_path}/out")
    assert [tuple(r) for r in found.collect()] == [(7, "Х", None, 1, "2022-01-01")] * 2
    assert [tuple(r) for r in spark.table("logistics_units").collect()] == [(1, "A", None, None)]
    assert [r[0] for r in spark.read.parquet(f"{tmp_path}/out/logistics_personnel_misfits").collect()] == ["8,short"]


def test_sql_reports(spark, tmp_path):
    folder, text = sf_dir("0.01"), logistics_jobs.SQL_REPORTS
    status = {r["report"]: r for r in logistics_jobs.run_sql_reports(spark, folder, str(tmp_path)).collect()}
    assert len(status) == 6
    for name, sql in (("by_name", text["by_name"].text.replace(":name", "'Марія Лук''яненко'")),
                      ("by_supplies", text["by_supplies"].text.replace(":least", "1500")), ("by_city", text["by_city"].text)):
        rows = duck_rows(folder, sql)
        assert (status[name]["status"], status[name]["rows"], status[name]["error"]) == ("ok", len(rows), None)
        kept = spark.read.options(header="true", escape='"', multiLine="true").csv(f"{tmp_path}/{name}")
        assert kept.count() == len(rows) and len(kept.columns) == len(rows[0] if rows else kept.columns)
    for name in ("no_value", "no_table", "no_sql"):
        assert status[name]["status"] == "error" and status[name]["rows"] is None and status[name]["error"]


def test_sql_report_values_are_data(spark, tmp_path):
    """The name is made up to look like SQL."""
    reports = {"none": SqlReport("SELECT * FROM logistics_personnel WHERE Name = :name", {"name": "x' OR '1' = '1"}),
               "nothing": SqlReport("SELECT ID FROM logistics_personnel WHERE false")}
    status = logistics_jobs.run_sql_reports(spark, odd_dir(), str(tmp_path), reports).collect()
    assert [(r["status"], r["rows"]) for r in status] == [("ok", 0), ("ok", 0)]
    assert "".join(p.read_text() for p in (tmp_path / "nothing").glob("part-*")).strip() == "ID"


@pytest.mark.parametrize("as_uri", [False, True])
def test_image_folder(spark, tmp_path, as_uri):
    names = {"train/b/1.png": b"x", "train/a/_2.PNG": b"", "train/a/.3.png": b"yy", "val/ж %41 [x]:*?/a\nb%20.png": b"z",
             "train/a/deep/4.Png": b"4", "train/a/notes.txt": b"n", "test/a/5.png": b"5", "train/6.png": b"6", "val/a/gz.png.gz": b"g", "val/a/7.png": b"7"}
    for path, content in names.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(content)
    root = f"{'file:' if as_uri else ''}{tmp_path}/in"
    found = {r["path"]: r for r in import_image_folder(spark, root, f"{tmp_path}/out").collect()}
    labels = {"a": 0, "b": 1}
    wanted = {p: c for p, c in names.items() if p.lower().endswith(".png") and p.count("/") > 1 and not p.startswith("test")}
    assert {p: (r["split"], r["class_name"], r["label"], r["bytes"], r["sha256"]) for p, r in found.items()} == {
        p: (*p.split("/")[:2], labels.get(p.split("/")[1]), len(c), hashlib.sha256(c).hexdigest()) for p, c in wanted.items()}
    assert {r["path"]: bytes(r["content"]) for r in spark.read.parquet(f"{tmp_path}/out/images").collect()} == wanted
    assert import_image_folder(spark, f"{tmp_path}/none", f"{tmp_path}/empty").collect() == []


REPAIRED_SQL = r"""
WITH once AS (SELECT DISTINCT ON (ID) * FROM logistics_personnel),
tidy AS (SELECT ID, Logistics_Unit_ID, nullif(trim(regexp_replace(Name, '\s+', ' ', 'g')), '') AS Name,
         nullif(trim(regexp_replace(Position, '\s+', ' ', 'g')), '') AS Position, trim(Date_Assigned, E' \t\n\r') AS d FROM once),
names AS (SELECT lower(Name) AS k, first(Name ORDER BY n DESC, Name) AS Name FROM (SELECT Name, count(*) AS n FROM tidy GROUP BY 1) GROUP BY 1),
titles AS (SELECT lower(Position) AS k, first(Position ORDER BY n DESC, Position) AS Position FROM (SELECT Position, count(*) AS n FROM tidy GROUP BY 1) GROUP BY 1)
SELECT ID, names.Name, titles.Position, Logistics_Unit_ID, CASE
  WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d') THEN try_cast(d AS DATE) WHEN regexp_full_match(d, '\d{4}/\d\d/\d\d') THEN try_cast(replace(d, '/', '-') AS DATE)
  WHEN regexp_full_match(d, '\d\d\.\d\d\.\d{4}') THEN try_cast(d[7:] || '-' || d[4:5] || '-' || d[:2] AS DATE) END
FROM tidy LEFT JOIN names ON names.k = lower(tidy.Name) LEFT JOIN titles ON titles.k = lower(tidy.Position)"""


@pytest.mark.parametrize("folder", [odd_dir(), sf_dir("0.01")], ids=["odd", "sf0.01"])
def test_repaired_personnel(spark, tmp_path, folder):
    found = logistics_jobs.repair_personnel(spark, folder, f"{tmp_path}/a")
    assert normalise(spark_rows(found)) == normalise(duck_rows(folder, REPAIRED_SQL))
    found.withColumn("Date_Assigned", found["Date_Assigned"].cast("string")).write.parquet(f"{tmp_path}/in/logistics_personnel.parquet")
    again = logistics_jobs.repair_personnel(spark, f"{tmp_path}/in", f"{tmp_path}/b")
    assert normalise(spark_rows(again)) == normalise(spark_rows(found))
    assert spark.read.parquet(f"{tmp_path}/b/unread_dates").isEmpty()


def test_repair_of_odd_names_and_dates(spark, tmp_path):
    people = [(1, " водій ", "a  b", "\t2022/02/28 "), (2, "Водій", "A b", "2022-02-30"), (3, "Водій", " ", "01.12.0001"),
              (4, None, None, "0000-01-01"), (5, "", "A b", "2022-2-03"), (5, "", "A b", "2022-2-03")]
    spark.createDataFrame([(i, p, t, None, d) for i, t, p, d in people], "ID long, Name string, Position string, Logistics_Unit_ID long, Date_Assigned string") \
        .write.parquet(f"{tmp_path}/logistics_personnel.parquet")
    found = {r["ID"]: (r["Position"], r["Name"], str(r["Date_Assigned"])) for r in logistics_jobs.repair_personnel(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert found == {1: ("Водій", "A b", "2022-02-28"), 2: ("Водій", "A b", "None"), 3: ("Водій", None, "0001-12-01"), 4: (None, None, "None"), 5: (None, "A b", "None")}
    assert sorted(r["ID"] for r in spark.read.parquet(f"{tmp_path}/out/unread_dates").collect()) == [2, 4, 5]

import pytest
from pyspark.sql import functions as F

from conftest import odd_dir, sf_dir
from oracle import assert_same
from tallyframe.operators import relational as rel
from tallyframe.plans import logistics, logistics_jobs, logistics_sql

CASES = [(name, getattr(logistics_sql, f"{name.upper()}_SQL")) for name in logistics.REPORTS] + [
    ("location_staffing_summary", logistics_sql.LOCATION_STAFFING_SUMMARY_SQL),
    ("assignment_date_quality", logistics_sql.ASSIGNMENT_DATE_QUALITY_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", [odd_dir(), sf_dir("0.01")], ids=["odd", "sf0.01"])
def test_report_matches_sql(spark, name, sql, folder):
    fn = logistics.REPORTS.get(name) or getattr(logistics, name)
    assert_same(fn(spark, folder), folder, sql)


def test_constraint_report_matches_sql(spark):
    folder = odd_dir()
    assert_same(logistics_jobs.load_logistics_tables(spark, folder), folder,
                logistics_sql.LOGISTICS_CONSTRAINT_REPORT_SQL)


def test_report_run_writes_every_report(spark, tmp_path):
    folder = odd_dir()
    status = logistics_jobs.run_logistics_reports(spark, folder, str(tmp_path / "out")).collect()
    assert len(status) == 20 and all(r["status"] == "ok" for r in status)
    empty_or_not = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(
        str(tmp_path / "out" / "drivers"))
    rows = {r["report"]: r["rows"] for r in status}
    assert empty_or_not.count() == rows["drivers"]
    assert empty_or_not.columns == ["ID", "Name", "Position", "Logistics_Unit_ID", "Date_Assigned"]


def test_failing_report_does_not_stop_the_rest(spark, tmp_path):
    def broken():
        raise RuntimeError("boom")
    jobs = {"ok": lambda: spark.range(3), "bad": broken, "after": lambda: spark.range(0)}
    status = {r["report"]: r for r in logistics_jobs.run_reports(spark, jobs, str(tmp_path)).collect()}
    assert status["ok"]["rows"] == 3 and status["after"]["rows"] == 0
    assert status["bad"]["status"] == "error" and "boom" in status["bad"]["error"]
    # An empty report still gets its header row.
    text = "".join(open(p).read() for p in (tmp_path / "after").glob("part-*.csv"))
    assert text.strip() == "id"


def _units(spark):
    # Hand-made parent table: a childless unit, two units sharing a name, unequal staff.
    return spark.createDataFrame(
        [(1, "A", 100, "Київ"), (2, "B", 500, "Харків"), (3, "B", 500, None), (4, "D", None, "київ")],
        "Logistics_Unit_ID bigint, Logistics_Unit_Name string, Supplies_Available bigint, Base_Location string")


def _people(spark):
    return spark.createDataFrame(
        [(10, "x", "Водій", 1, "2022-01-01"), (11, "y", "водій", 1, "2022-06-30"), (11, "y", "водій", 1, "2022-06-30"),
         (12, None, "Менеджер", 2, "2022-02-30"), (13, "z", None, None, "2022-03-02"), (14, "w", "MENEDZHER", 9, None)],
        "ID bigint, Name string, Position string, Logistics_Unit_ID bigint, Date_Assigned string")


def test_counts_and_names_per_parent(spark):
    out = {r[0]: (r[1], r[2]) for r in rel.concat_per_parent(
        _units(spark).select("Logistics_Unit_ID"), _people(spark), "Logistics_Unit_ID", "Name", "ID",
        "n", "names", bucket_width=1).select("Logistics_Unit_ID", "n", "names").collect()}
    assert out == {1: (3, "x, y, y"), 2: (1, None), 3: (0, None), 4: (0, None)}


def test_below_average_uses_mean_over_parents(spark):
    # Mean over units is (100 + 500 + 500) / 3 = 366.7; weighting by staff would differ.
    out = rel.children_of_below_average(_people(spark), _units(spark), "Logistics_Unit_ID", "Supplies_Available",
                                        ["Logistics_Unit_Name"])
    assert sorted(r["ID"] for r in out.collect()) == [10, 11, 11]


def test_top_k_tie_and_nulls(spark):
    out = rel.top_k(_units(spark), "Supplies_Available", 3, "Logistics_Unit_ID").collect()
    assert [r["Logistics_Unit_ID"] for r in out] == [2, 3, 1]
    out = rel.top_k(_units(spark), "Supplies_Available", 4, "Logistics_Unit_ID").collect()
    assert out[-1]["Logistics_Unit_ID"] == 4


def test_like_folds_ascii_only(spark):
    df = spark.createDataFrame([("Менеджер з логістики",), ("менеджер складу",), ("Senior MANAGER",)], "p string")
    assert [r.p for r in rel.filter_like(df, "p", "%Менеджер%").collect()] == ["Менеджер з логістики"]
    assert [r.p for r in rel.filter_like(df, "p", "%manager%").collect()] == ["Senior MANAGER"]


def test_anti_join_ignores_null_and_orphan_keys(spark):
    out = rel.parents_without_children(_units(spark), _people(spark), "Logistics_Unit_ID")
    assert sorted(r[0] for r in out.select("Logistics_Unit_ID").collect()) == [3, 4]


def test_counts_do_not_depend_on_partitioning(spark):
    people = _people(spark)
    a = rel.with_child_count(_units(spark), people, "Logistics_Unit_ID", "n").orderBy("Logistics_Unit_ID").collect()
    b = rel.with_child_count(_units(spark).repartition(3), people.repartition(5), "Logistics_Unit_ID", "n") \
        .orderBy("Logistics_Unit_ID").collect()
    assert a == b


def test_reports_use_no_python_udf(spark):
    folder = sf_dir("0.01")
    for name, fn in logistics.REPORTS.items():
        plan = fn(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_filters_reach_the_scan(spark):
    plan = logistics.drivers(spark, sf_dir("0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Position), EqualTo(Position," in plan
    assert F is not None

import datetime as dt
import json

import pytest

from conftest import odd_dir, sf_dir
from oracle import assert_same
from tallyframe.plans import students, students_sql
from tallyframe.session import read_text

CASES = ["student_requests_apply", "student_request_bodies", "students_constraint_check",
         "students_append_with_ids", "students_delete_by_key"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", [odd_dir(), sf_dir("0.01")], ids=["odd", "sf0.01"])
def test_matches_sql(spark, name, folder):
    assert_same(getattr(students, name)(spark, folder), folder, getattr(students_sql, f"{name.upper()}_SQL"))


def test_json_export_round_trip(spark):
    folder = odd_dir()
    out = students.students_export_json(spark, folder).collect()
    table = {r.student_id: r for r in students.students(spark, folder).collect()}
    assert len(out) == len(table)
    for r in out:
        rec = json.loads(r.record)
        assert set(rec) == {"student_id", "name", "enrollment_date"}
        src = table[r.student_id]
        assert rec["name"] == src.name and rec["enrollment_date"] == src.enrollment_date.isoformat()


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, method string, path string, "
                                       "body string")


def test_delete_only_removes_present_students(spark):
    t0 = dt.datetime(2025, 1, 1)
    table = spark.createDataFrame([(5, "old", dt.date(2020, 1, 1))], "student_id bigint, name string, "
                                                                     "enrollment_date date")
    # Made-up requests: a delete of id 6 before it exists, the add that creates 6 and 7,
    # a delete of 7 afterwards, a cut-off body and an over-long name.
    reqs = _requests(spark, [
        (1, t0, "DELETE", "/api/students/6", None),
        (2, t0 + dt.timedelta(seconds=1), "POST", "/api/students", '{"name": "a", "enrollment_date": "2024-09-01"}'),
        (3, t0 + dt.timedelta(seconds=2), "POST", "/api/students", '{"name": "b", "enrollment_date": "2024-09-02"}'),
        (4, t0 + dt.timedelta(seconds=3), "DELETE", "/api/students/7", None),
        (5, t0 + dt.timedelta(seconds=4), "POST", "/api/students", '{"name": "c", "enrollment_date": "2024-09-0'),
        (6, t0 + dt.timedelta(seconds=5), "POST", "/api/students", json.dumps({"name": "x" * 101,
                                                                              "enrollment_date": "2024-09-03"})),
        (7, t0 + dt.timedelta(seconds=6), "DELETE", "/api/students/abc", None),
        (8, t0 + dt.timedelta(seconds=7), "DELETE", "/api/students/5", None),
    ])
    final, added = students.apply_requests(table, reqs, 5)
    assert sorted(r.student_id for r in final.collect()) == [6]
    assert sorted((r.request_id, r.student_id) for r in added.collect()) == [(2, 6), (3, 7)]
    reasons = {r.request_id: r.reason for r in students.rejected_requests(reqs).collect()}
    assert set(reasons) == {5, 6, 7}


def test_high_water_mark_is_stored(spark, tmp_path):
    out = str(tmp_path / "apply")
    students.student_requests_apply(spark, odd_dir(), out)
    added = students.students_append_with_ids(spark, odd_dir(), str(tmp_path / "append")).collect()
    assert int(read_text(spark, f"{out}/high_water_mark")) == max(r.student_id for r in added)


def test_only_whole_paths_name_a_student(spark):
    paths = ["/api/students/12", "/api/students/12\n", "/api/students/x", "/api/students/-1", " /api/students/12", "/api/students/", "/api/students/99999999999999999999"]
    reqs = spark.createDataFrame([(k, None, "DELETE", p) for k, p in enumerate(paths)], "request_id long, received_at timestamp, method string, path string")
    assert {(r["request_id"], r["target"]) for r in students.delete_targets(reqs).collect()} == {(0, 12), (6, None)}

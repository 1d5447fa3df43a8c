"""The catalogue merge, price estimates, feature roles, second profile and the student
history against plain Python over the same tables."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import odd_dir, sf_dir
from tallyframe.operators import cleaning, features, profiling
from tallyframe.plans import phones, students
from tallyframe.sources import catalog_files

FOLDERS = pytest.mark.parametrize("folder", [odd_dir(), sf_dir("0.01")], ids=["odd", "sf0.01"])


@FOLDERS
def test_merge_keeps_each_phones_newest_record(spark, tmp_path, folder):
    got = {(r["file_id"], r["line"]): r for r in catalog_files.catalog_files_merge(spark, folder, str(tmp_path)).collect()}
    dates = {r["file_id"]: r["modified_at"] for r in spark.read.parquet(f"{folder}/catalog_files.parquet").select("file_id", "modified_at").collect()}
    phones_seen, unnamed = defaultdict(list), 0
    for r in catalog_files.catalog_files_read(spark, folder).collect():
        name = tuple((r[c] or "").strip().lower() for c in ("company_name", "model_name"))
        if all(name):
            phones_seen[name].append(r)
        else:
            unnamed += 1
    assert len(got) == len(phones_seen)
    for records in phones_seen.values():
        newest = max(records, key=lambda r: (dates[r["file_id"]], r["file_id"], r["line"]))
        row = got[newest["file_id"], newest["line"]]
        assert row["records"] == len(records) and row["modified_at"] == dates[newest["file_id"]]
        assert all(row[c] == newest[c] for c in catalog_files.CATALOG_COLUMNS[:-1])
    assert spark.read.parquet(f"{tmp_path}/unnamed").count() == unnamed


@FOLDERS
def test_files_of_a_folder_give_the_same_rows_as_cells(spark, tmp_path, folder):
    for r in spark.read.parquet(f"{folder}/catalog_files.parquet").dropDuplicates(["file_id"]).collect():
        (tmp_path / f"{r['file_id']}.csv").write_bytes(r["content"] or b"")
    found = catalog_files.read_catalog_folder(spark, str(tmp_path), f"{tmp_path}/out")
    found = found.select(F.regexp_extract("file", r"(\d+)\.csv$", 1).cast("bigint"), "line", *catalog_files.CATALOG_COLUMNS)
    wanted = catalog_files.catalog_files_read(spark, folder).distinct()
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, map(tuple, wanted.collect())))


def test_folder_with_odd_files(spark, tmp_path):
    many = "".join(f"m{k},Zoë\n" for k in range(9000))
    texts = {"late latin.csv": f"Model Name,Company Name\n{many}".encode() + b"last,\xe9\n", "utf.CSV": f"Model Name,Company Name\n{many}".encode(),
             "marked.csv": '\ufeffCompany Name,RAM\r\n"a\r\nb",\r\n\r\nc\rd,"8""GB"'.encode(), "empty.csv": b"", "header.csv": b"RAM", "notes.txt": b"RAM\n1"}
    (tmp_path / "in/deep er").mkdir(parents=True)
    for k, (name, content) in enumerate(texts.items()):
        (tmp_path / "in" / ("deep er" if k % 2 else "") / name).write_bytes(content)
    rows = catalog_files.read_catalog_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    found = defaultdict(dict)
    for r in rows:
        assert r["modified_at"] is not None
        found[r["file"].rpartition("/")[2]][r["line"]] = (r["company_name"], r["model_name"], r["ram"])
    assert set(found) == {"late%20latin.csv", "utf.CSV", "marked.csv"}
    assert found["marked.csv"] == {1: ("a\r\nb", None, None), 2: (None, None, None), 3: ("c\rd", None, '8"GB')}
    assert found["utf.CSV"] == {k + 1: ("Zoë", f"m{k}", None) for k in range(9000)}
    # One byte near its end makes the whole file Latin-1.
    assert found["late%20latin.csv"] == {k + 1: ("ZoÃ«", f"m{k}", None) for k in range(9000)} | {9001: ("é", "last", None)}
    (tmp_path / "none").mkdir()
    assert catalog_files.read_catalog_folder(spark, f"{tmp_path}/none", f"{tmp_path}/out2").count() == 0


@FOLDERS
def test_estimates_for_rows_without_a_price(spark, tmp_path, folder):
    got = {r["row_id"]: r for r in phones.phone_missing_price_estimates(spark, folder, str(tmp_path)).collect()}
    prices = phones.phone_prices_numeric(spark, folder).where("country = 'USA' and price_b is null")
    assert set(got) == {r["row_id"] for r in prices.collect()}
    weights = {r["feature"]: r["coefficient"] for r in spark.read.parquet(f"{tmp_path}/model/coefficients").collect()}
    rows = cleaning.fill_catalog_b(phones.catalog(spark, folder)).where(F.col("row_id").isin(list(got)[:200])).collect()
    for row in rows:
        _, numeric = phones.model_columns(row.asDict().keys())
        want = weights["(intercept)"] + sum(row[c] * weights[c] for c in numeric)
        want += sum(weights.get(f"{c}_{row[c]}", 0.0) for c in phones.MODEL_CATEGORICAL)
        assert np.isclose(got[row["row_id"]]["estimate"], want)


@FOLDERS
def test_saved_model_scores_the_catalogue_files(spark, tmp_path, folder):
    got = {(r["file_id"], r["line"]): r for r in phones.catalog_files_price_estimates(spark, folder, f"{tmp_path}/a").collect()}
    again = phones.catalog_files_price_estimates(spark, folder, f"{tmp_path}/b", f"{tmp_path}/a/model").collect()
    assert {(r["file_id"], r["line"]): r for r in again} == got and not (tmp_path / "b/model").exists()
    records = catalog_files.catalog_files_read(spark, folder)
    assert {(r["file_id"], r["line"]): (r["company_name"], r["model_name"]) for r in records.collect()} == {k: tuple(r)[2:4] for k, r in got.items()}
    weights = {r["feature"]: r["coefficient"] for r in spark.read.parquet(f"{tmp_path}/a/model/coefficients").collect()}
    means, modes = cleaning.catalog_b_statistics(phones.catalog(spark, folder))
    for r in cleaning.recipe_b_parse(records).limit(300).collect():
        year = int(r["launched_year"]) if (r["launched_year"] or "").isdecimal() else None
        row = r.asDict() | {"launched_year": year}
        want = sum(weights[c] * (m if row[c] is None else row[c]) for c, m in means.items() if c in weights)
        want += weights["(intercept)"] + sum(weights.get(f"{c}_{row[c] or modes[c]}", 0.0) for c in phones.MODEL_CATEGORICAL)
        assert np.isclose(got[r["file_id"], r["line"]]["estimate"], want)
        assert got[r["file_id"], r["line"]]["listed"] == r["launched_price_usa"]


@FOLDERS
def test_roles_name_one_target_and_the_models_features(spark, folder):
    roles = phones.phone_feature_select(spark, folder).collect()
    assert [r["column_name"] for r in roles if r["role"] == "target"] == ["launched_price_usa"]
    fitted = {r["feature"] for r in phones.phone_price_fit_linear(spark, folder).collect()} - {"(intercept)"}
    assert sorted(r["column_name"] for r in roles if r["role"] == "feature") == sorted(fitted)


def test_target_falls_back_to_the_first_price():
    assert features.choose_target(["ram", "price_b", "price_a"], "price_usa", "price_") == "price_b"
    with pytest.raises(ValueError, match="no target"):
        features.choose_target(["ram"], "price_usa", "price_")


@FOLDERS
def test_second_profile(spark, tmp_path, folder):
    rows = phones.phone_catalog_analysis_b(spark, folder, str(tmp_path)).collect()
    chart = {(r["chart"], r["item"], r["measure"]): r["value"] for r in rows}
    assert len(chart) == len(rows)
    clean = spark.read.parquet(f"{tmp_path}/clean").toPandas()
    numeric = [c for c in clean.columns if clean[c].dtype == float]
    assert len(numeric) == 12
    summary, correlation = clean[numeric].describe(), clean[numeric].corr()
    for a in numeric:
        for mine, theirs in (("count", "count"), ("mean", "mean"), ("std", "std"), ("q25", "25%"), ("q50", "50%"), ("max", "max")):
            assert np.isclose(chart["summary", a, mine], summary[a][theirs])
        for b in numeric:
            assert np.isclose(chart["correlation", a, b], correlation[a][b], atol=1e-9)
    for company, group in clean.groupby("company_name", dropna=False)["battery_capacity"]:
        q1, median, q3 = np.percentile(group, [25, 50, 75])
        inside = group[(group >= q1 - 1.5 * (q3 - q1)) & (group <= q3 + 1.5 * (q3 - q1))]
        found = [chart["battery_by_company", company, m] for m in ("n", "q1", "median", "q3", "lower_whisker", "outliers")]
        assert np.allclose(found, [len(group), q1, median, q3, inside.min(), len(group) - len(inside)])
    assert [r["row_id"] for r in spark.read.parquet(f"{tmp_path}/first_rows_encoded").collect()] == sorted(clean["row_id"])[:5]


@FOLDERS
def test_history_replays_the_request_log(spark, tmp_path, folder):
    got = {r["student_id"]: tuple(r) for r in students.students_change_history(spark, folder, str(tmp_path)).collect()}
    want = {r["student_id"]: [*r, None, None] for r in students.students(spark, folder).collect()}
    next_id = max(want) + 1
    log = students.unique_requests(students.requests(spark, folder))
    posts = {r["request_id"]: r for r in students.post_verdicts(log).where("accepted").collect()}
    deletes = {r["request_id"]: r["target"] for r in students.delete_targets(log).collect()}
    for request in sorted(log.collect(), key=lambda r: (r["received_at"], r["request_id"])):
        if post := posts.get(request["request_id"]):
            want[next_id] = [next_id, post["name"], post["enrollment_date"], request["received_at"], None]
            next_id += 1
        gone = want.get(deletes.get(request["request_id"]))
        if gone and gone[4] is None:
            gone[4] = request["received_at"]
    assert got == {k: tuple(v) for k, v in want.items()}
    present = {k for k, v in got.items() if v[4] is None}
    assert present == {r["student_id"] for r in students.student_requests_apply(spark, folder).collect()}


@FOLDERS
def test_history_of_every_phone(spark, tmp_path, folder):
    dates = {r["file_id"]: r["modified_at"] for r in spark.read.parquet(f"{folder}/catalog_files.parquet").select("file_id", "modified_at").collect()}
    content, last = catalog_files.CATALOG_COLUMNS[2:], {}
    for r in sorted(catalog_files.catalog_files_read(spark, folder).collect(), key=lambda r: r["line"]):
        name = tuple((r[c] or "").strip().lower() for c in ("company_name", "model_name"))
        if all(name):
            last[name, r["file_id"]] = r
    wanted, versions = {}, defaultdict(list)
    for (name, file_id), r in sorted(last.items(), key=lambda x: (dates[x[0][1]], x[0][1])):
        own = versions[name]
        if own and all(own[-1]["row"][c] == r[c] for c in content):
            own[-1]["files"] += 1
            continue
        changed = ",".join(c for c in content if own[-1]["row"][c] != r[c]) if own else None
        if own:
            own[-1]["to"] = dates[file_id]
        own.append({"row": r, "files": 1, "to": None, "changed": changed, "n": len(own) + 1})
    for own in versions.values():
        for v in own:
            r = v["row"]
            wanted[r["file_id"], r["line"]] = (r["company_name"], r["model_name"], v["n"], dates[r["file_id"]], v["to"], v["files"], v["changed"])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in catalog_files.catalog_files_history(spark, folder, str(tmp_path)).collect()}
    assert found == wanted


def test_content_that_returns_is_a_new_version(spark):
    rows = [(k, 1, k, "A", "x", w) for k, w in enumerate(["1g", "1g", "2g", "1g", None, None])] + [(1, 0, 1, " a", "X ", "9g")]
    records = spark.createDataFrame(rows, "file_id long, line long, modified_at long, company_name string, model_name string, mobile_weight string")
    records = records.withColumns({c: F.lit(None).cast("string") for c in catalog_files.CATALOG_COLUMNS[3:]})
    found = catalog_files.record_versions(records).orderBy("version").select("file_id", "valid_to", "files", "changed").collect()
    assert [tuple(r) for r in found] == [(0, 2, 2, None), (2, 3, 1, "mobile_weight"), (3, 4, 1, "mobile_weight"), (4, None, 2, "mobile_weight")]


def test_scatter_chart_keeps_every_occupied_cell(spark):
    points = spark.range(5000).selectExpr("id row_id", "cast(pow(id, 2) as double) x", "cast(id % 70 as double) y", "'h' hue").unionByName(
        spark.createDataFrame([(5000, None, 1.0, "h"), (5001, 9e9, -50.0, None)], "row_id long, x double, y double, hue string"))
    every = profiling.scatter_points(points, "row_id", "x", "y", "hue")
    some = profiling.scatter_points(points, "row_id", "x", "y", "hue", max_points=100).collect()
    cell = lambda r: (min(int(r["x"] / 9e9 * 10), 9), min(int((r["y"] + 50) / 119 * 10), 9))
    assert every.count() == 5001 and len(some) <= 100 and {cell(r) for r in some} == {cell(r) for r in every.collect()}
    assert profiling.scatter_points(points.where("x is null"), "row_id", "x", "y", "hue", 9).collect() == []
    assert profiling.scatter_points(points.where("row_id = 7"), "row_id", "x", "y", "hue", 9).count() == 1


def test_first_recipe_job_takes_ids_of_any_size(spark, tmp_path):
    # Made-up files and a table of two phones, one of them in both.
    columns = catalog_files.CATALOG_COLUMNS
    header = ",".join(columns)

    def line(model, weight):
        return ",".join({"company_name": "A", "model_name": model, "mobile_weight": weight, "launched_year": "2020"}.get(c, "") for c in columns)

    files = [(1 << 40, "\n".join([header, line("m1", "100g"), line("m3", "300g")])), (1 << 62, "\n".join([header, line("m4", "400g")]))]
    spark.createDataFrame([(i, bytearray(text, "utf-8")) for i, text in files], "file_id bigint, content binary").write.parquet(f"{tmp_path}/catalog_files.parquet")
    stored = spark.createDataFrame([(7 << 40, "m1", "100g"), (5, "m2", "200g")], "row_id bigint, model_name string, mobile_weight string")
    known = {"company_name": F.lit("A"), "launched_year": F.lit(2020).cast("bigint")}
    others = {c: known.get(c, F.lit(None).cast("string")) for c in columns if c not in stored.columns}
    stored.withColumns(others).write.parquet(f"{tmp_path}/phone_catalog.parquet")
    summary = {r["column_name"]: r for r in phones.phone_catalog_analysis_a(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert (summary["Weight"]["count"], summary["Weight"]["mean"]) == (4, 250.0)
    clean = spark.read.parquet(f"{tmp_path}/out/clean").select("row_id", "model_name").collect()
    assert sorted(map(tuple, clean)) == [(5, "m2"), (7 << 40, "m1"), ((7 << 40) + 2, "m3"), ((7 << 40) + 3, "m4")]

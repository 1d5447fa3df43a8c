"""Hand-written cases, made up here, for the file, JSON and page parsers and the solver."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.functions.html_extract import extract_page
from tallyframe.operators.regression import fit_linear, with_levels, with_prediction
from tallyframe.plans import students
from tallyframe.plans.logistics_jobs import run_reports
from tallyframe.sources.catalog_files import CATALOG_COLUMNS, read_catalog_files


def test_catalogue_file_records(spark):
    long = "x" * 200_000
    content = f'Model Name,Company Name,RAM\r\none\rtwo,"a ""b"", c",\n"{long}","first\r\nsecond",8GB\n'.encode()
    latin = "Company Name\nCafé\n".encode("latin-1")
    files = spark.createDataFrame([(1, bytearray(content)), (2, bytearray(latin)), (3, bytearray(b""))], "file_id bigint, content binary")
    rows = {(r["file_id"], r["line"]): r for r in read_catalog_files(spark, files).collect()}
    assert set(rows) == {(1, 1), (1, 2), (2, 1)}
    assert (rows[1, 1]["model_name"], rows[1, 1]["company_name"], rows[1, 1]["ram"]) == ("one\rtwo", 'a "b", c', None)
    assert (rows[1, 2]["model_name"], rows[1, 2]["company_name"], rows[1, 2]["ram"]) == (long, "first\r\nsecond", "8GB")
    assert rows[2, 1]["company_name"] == "Café" and all(rows[2, 1][c] is None for c in CATALOG_COLUMNS[1:])


def test_request_body_is_one_complete_object(spark, tmp_path):
    bodies = {'{"name": "a"}': True, ' {"name": "a"} ': True, "{}": True, '{"name": "a"} trailing': False, '{"name": "a"}{"b": 1}': False,
              '{"name": "a"},{"b": 1}': False, '{"name": "a"}]': False, '["name"]': False, '{"name": ': False, "": False,
              '{"name": "a", "name": "b"}': True, "{'name': 'a'}": False, '{"name": "a"},0]': False, "null": False}
    folder = str(tmp_path)
    rows = [(k, None, "POST", "/api/students", body) for k, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, method string, path string, body string")
    table.write.parquet(f"{folder}/student_requests.parquet")
    found = {r["request_id"]: r for r in students.student_request_bodies(spark, folder).collect()}
    assert [found[k]["parsed"] for k in range(len(bodies))] == list(bodies.values())
    assert found[0]["name"] == found[1]["name"] == "a" and found[3]["name"] is None
    assert found[10]["name"] == "b"


def test_headline_text_nodes_are_stripped_whole():
    page = '<div class="post__title"> a < b &amp; c <!-- x --> d <script>no</script><a href="/u"> e </a></div>'
    block = extract_page(page).blocks[0]
    assert (block.title, block.link) == ("a < b & cde", "/u")


def coefficients(model):
    return {(r["column_name"], r["level"]): r["coefficient"] for r in model.collect()}


def test_least_squares_with_constant_and_dependent_features(spark):
    """Of all best fits, numpy's pseudo-inverse and ours give the one of least norm."""
    rng = np.random.default_rng(2)
    brand, chip = rng.choice(["a", "b", "c"], 90), rng.choice(["x", "y"], 90)
    chip[brand == "c"] = "z"
    x = np.column_stack([rng.normal(size=90) * 50, np.full(90, 3.0), rng.normal(size=90) * 1000, (brand == "a") * 7.0])
    x = np.column_stack([x, x[:, 0] + x[:, 2]])
    price = rng.normal(size=90) + (brand == "b")
    names = [f"n{k}" for k in range(5)]
    table = spark.createDataFrame([(*map(float, r), str(b), str(c), float(p), None) for r, b, c, p in zip(x, brand, chip, price, strict=True)],
                                  ", ".join([*(f"{n} double" for n in names), "brand string, chip string, price double, void double"]))
    for columns, values in (("brand", "chip"), (brand, chip)), ((), ()), (("brand",), (brand,)):
        levels = [(c, str(v)) for c, own in zip(columns, values, strict=True) for v in np.unique(own)]
        design = np.column_stack([x, *(own == v for own in values for v in np.unique(own))]).astype(float)
        expected = np.linalg.pinv(design - design.mean(axis=0), rcond=1e-12) @ (price - price.mean())
        found = coefficients(fit_linear(table, [*names, "void"], columns, "price"))
        assert np.allclose([found[n, None] for n in names] + [found[v] for v in levels], expected, atol=1e-8)
        assert np.isclose(found["(intercept)", None], price.mean() - design.mean(axis=0) @ expected) and ("void", None) not in found
    more = table.select("brand").unionByName(spark.createDataFrame([("never",), (None,)], "brand string"))
    assert coefficients(with_levels(fit_linear(table, [], ["brand"], "price"), more, ["brand"]))["brand", "never"] == 0.0


def test_least_squares_with_many_levels(spark):
    """Every level's price is made up as its own amount, so the fit must be exact."""
    table = spark.range(200_000).selectExpr("concat('a', id % 50000) a", "concat('b', id % 7) b", "cast(id % 11 as double) x").selectExpr(
        "*", "cast(substr(a, 2) as double) / 50 + length(b) * 3 + x * 2 price")
    error = F.max(F.abs(F.col("price") - F.col("predicted")))
    assert with_prediction(table, fit_linear(table, ["x"], ["a", "b"], "price")).agg(error).first()[0] < 1e-6


def test_failed_report_keeps_its_whole_message(spark, tmp_path):
    def fail():
        raise RuntimeError("x" * 5000)

    row = run_reports(spark, {"broken": fail}, str(tmp_path)).first()
    assert row[1] == "error" and row[3] == "RuntimeError: " + "x" * 5000


def test_cluster_session_needs_a_shared_folder():
    from types import SimpleNamespace

    from tallyframe.session import checkpoint_dir
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda *_: None)))

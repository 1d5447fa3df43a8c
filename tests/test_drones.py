import pytest
from pyspark.sql import functions as F

from conftest import odd_dir, sf_dir
from oracle import assert_same, duck_rows, normalise, spark_rows
from tallyframe.plans import drones, drones_sql
from tallyframe.streaming import drone_totals

CASES = ["drone_reports_dedupe", "drone_period_totals", "drone_series_pivot", "drone_dashboard_feed",
         "drone_sector_totals", "drone_totals_as_known"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", [odd_dir(), sf_dir("0.01")], ids=["odd", "sf0.01"])
def test_matches_sql(spark, name, folder):
    assert_same(getattr(drones, name)(spark, folder), folder, getattr(drones_sql, f"{name.upper()}_SQL"))


def test_years_equal_sum_of_quarters(spark):
    t = drones.drone_period_totals(spark, sf_dir("0.01"))
    q = (t.where(F.col("grain") == "quarter").groupBy("series", F.year("period_start").alias("y"))
         .agg(F.sum("total").alias("t")))
    y = t.where(F.col("grain") == "year").select("series", F.year("period_start").alias("y"), F.col("total").alias("t"))
    assert sorted(map(tuple, q.collect())) == sorted(map(tuple, y.collect()))


def test_stream_survives_restart(spark, tmp_path):
    folder = sf_dir("0.01")
    src = tmp_path / "src"
    rows = spark.read.parquet(f"{folder}/drone_reports.parquet")
    # Split the log into files in arrival order so the stream sees several batches.
    indexed = rows.coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    n = rows.count()
    for i in range(6):
        lo, hi = i * n // 6, (i + 1) * n // 6
        indexed.where((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i").coalesce(1).write.parquet(
            str(src / f"part={i:02d}"))
    out = str(tmp_path / "out")
    q = drone_totals.start_drone_totals(spark, str(src), out, max_files_per_trigger=1)
    q.awaitTermination()
    first = drone_totals.current_totals(spark, out).count()
    # Restart on the same checkpoint: nothing is repeated.
    drone_totals.start_drone_totals(spark, str(src), out, max_files_per_trigger=1).awaitTermination()
    got = normalise(spark_rows(drone_totals.current_totals(spark, out)))
    want = normalise(duck_rows(folder, drones_sql.DRONE_REPORTS_STREAM_TOTALS_SQL))
    assert got == want and first == sum(want.values())

"""The student record table and its request log: rendering records as JSON, reading
add-request bodies, checking the table's declared rules, and applying logged add and
delete requests.

Requests take effect in (received_at, request_id) order and each request_id once. The
k-th accepted add gets key M + k (M the largest existing key) from a distributed,
gap-free numbering; a delete removes its student only if that student exists at that
moment, which for a newly added student means the delete is ordered after the add.
All of it is joins and anti joins; no request is replayed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import strict_iso_date
from tallyframe.operators.maintenance import constraint_report, delete_by_key, sequential_ids
from tallyframe.session import work_dir, write_text
from tallyframe.sources.json_records import parse_object, string_member, to_json_records
from tallyframe.sources.tables import read_table

STUDENT_COLS = ["student_id", "name", "enrollment_date"]
MAX_NAME = 100
DELETE_PATH = r"\A/api/students/[0-9]+\z"
PATH_PREFIX = "/api/students/"


def students(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "students").select(*STUDENT_COLS)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student_requests")


def unique_requests(reqs: DataFrame) -> DataFrame:
    """Each request_id once (copies are exact)."""
    return reqs.dropDuplicates(["request_id"])


def post_fields(reqs: DataFrame) -> DataFrame:
    """POST requests with parsed (bool), name and enrollment_date (text) of their body."""
    obj = parse_object(F.col("body"))
    return (reqs.where(F.col("method") == "POST")
            .withColumn("_obj", obj)
            .select("*", F.col("_obj").isNotNull().alias("parsed"),
                    string_member(F.col("_obj"), "name").alias("name"),
                    string_member(F.col("_obj"), "enrollment_date").alias("enrollment_text"))
            .drop("_obj"))


def post_verdicts(reqs: DataFrame) -> DataFrame:
    """POST requests with the date, an accepted flag and a rejection reason. Requests that
    :func:`stored_requests` has judged aren't read again."""
    if "accepted" in reqs.columns:
        return reqs.where(F.col("method") == "POST")
    p = post_fields(reqs).withColumn("enrollment_date", strict_iso_date(F.col("enrollment_text")))
    reason = (F.when(~F.col("parsed"), "body is not one complete JSON object")
              .when(F.col("name").isNull(), "name missing or not a string")
              .when(F.char_length("name") > MAX_NAME, "name longer than 100 characters")
              .when(F.col("enrollment_text").isNull(), "enrollment_date missing or not a string")
              .when(F.col("enrollment_date").isNull(), "enrollment_date is not a valid yyyy-MM-dd day"))
    return p.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def stored_requests(reqs: DataFrame, path: str) -> DataFrame:
    """Each request once, with the verdict on its body, written to ``path`` and read back."""
    once = unique_requests(reqs)
    other = once.where(~F.col("method").eqNullSafe(F.lit("POST")))
    post_verdicts(once).unionByName(other, allowMissingColumns=True).write.mode("overwrite").parquet(path)
    return reqs.sparkSession.read.parquet(path)


def delete_targets(reqs: DataFrame) -> DataFrame:
    """DELETE requests whose path names a student id: (request_id, received_at, target)."""
    d = reqs.where((F.col("method") == "DELETE") & F.col("path").rlike(DELETE_PATH))
    return d.select("request_id", "received_at",
                    F.substring(F.col("path"), len(PATH_PREFIX) + 1, 1 << 20).try_cast("bigint").alias("target"))


def rejected_requests(reqs: DataFrame) -> DataFrame:
    """Requests that change nothing because they are malformed, with the reason."""
    posts = post_verdicts(reqs).where(~F.col("accepted")).select("request_id", "received_at", "method", "path",
                                                                 "body", "reason")
    bad_deletes = (reqs.where((F.col("method") == "DELETE") & ~F.col("path").rlike(DELETE_PATH))
                   .select("request_id", "received_at", "method", "path", "body",
                           F.lit("path does not name a student id").alias("reason")))
    return posts.unionByName(bad_deletes)


def accepted_posts(reqs: DataFrame, start: int) -> DataFrame:
    """Accepted POSTs numbered start + 1, start + 2, ... in (received_at, request_id)
    order: (request_id, received_at, student_id, name, enrollment_date)."""
    ok = post_verdicts(reqs).where(F.col("accepted")).select("request_id", "received_at", "name", "enrollment_date")
    return sequential_ids(ok, ["received_at", "request_id"], start, "student_id")


def max_key(table: DataFrame) -> int:
    return table.agg(F.max("student_id")).first()[0] or 0


def apply_requests(table: DataFrame, reqs: DataFrame, start: int) -> tuple[DataFrame, DataFrame]:
    """(new table, added rows) after applying de-duplicated ``reqs`` in order, new keys
    from start + 1. Existing students go if any valid delete names them; an added
    student goes if a delete naming it is ordered after its add."""
    added = accepted_posts(reqs, start)
    deletes = delete_targets(reqs)
    kept_old = delete_by_key(table.select(*STUDENT_COLS), deletes.select(F.col("target").alias("student_id")),
                             "student_id")
    # Both sides come from the same requests, so the deletes' columns get names of their own.
    later = deletes.select("target", F.col("received_at").alias("deleted_at"), F.col("request_id").alias("delete_id"))
    kept_new = added.join(
        later,
        (F.col("student_id") == F.col("target"))
        & ((F.col("deleted_at") > F.col("received_at"))
           | ((F.col("deleted_at") == F.col("received_at")) & (F.col("delete_id") > F.col("request_id")))),
        "left_anti")
    return kept_old.unionByName(kept_new.select(*STUDENT_COLS)), added


def student_requests_apply(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole request log to the student table; the result is written as a new
    snapshot (never over the input), with the rejected requests and the highest key."""
    out_dir = out_dir or work_dir(spark, "student_requests_apply")
    table = students(spark, folder)
    reqs = stored_requests(requests(spark, folder), f"{out_dir}/requests")
    start = max_key(table)
    new_table, added = apply_requests(table, reqs, start)
    rejected_requests(reqs).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    new_table.write.mode("overwrite").parquet(f"{out_dir}/students")
    high = added.agg(F.max("student_id")).first()[0]
    write_text(spark, f"{out_dir}/high_water_mark", str(max(start, high or 0)))
    return spark.read.parquet(f"{out_dir}/students")


def students_change_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every student who was ever in the table, with when the log added and removed them:
    added_at is null for those there from the start, removed_at for those still there."""
    out_dir = out_dir or work_dir(spark, "students_change_history")
    table = students(spark, folder)
    reqs = stored_requests(requests(spark, folder), f"{out_dir}/requests")
    added = accepted_posts(reqs, max_key(table)).select(*STUDENT_COLS, F.struct("received_at", "request_id").alias("added"))
    ever = table.withColumn("added", F.lit(None).cast(added.schema["added"].dataType)).unionByName(added)
    deletes = delete_targets(reqs).select("target", F.struct("received_at", "request_id").alias("deleted"))
    removed = (ever.select("student_id", "added").join(deletes, F.col("student_id") == F.col("target"))
               .where(F.col("added").isNull() | (F.col("deleted") > F.col("added")))
               .groupBy("student_id").agg(F.min("deleted").alias("removed")))
    (ever.join(removed, "student_id", "left")
     .select(*STUDENT_COLS, F.col("added.received_at").alias("added_at"), F.col("removed.received_at").alias("removed_at"))
     .write.mode("overwrite").parquet(f"{out_dir}/history"))
    return spark.read.parquet(f"{out_dir}/history")


def students_append_with_ids(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """New keys for every accepted add request; the table plus the new rows is written
    as a new snapshot."""
    out_dir = out_dir or work_dir(spark, "students_append_with_ids")
    table = students(spark, folder)
    reqs = unique_requests(requests(spark, folder).where(F.col("method") == "POST"))
    added = accepted_posts(reqs, max_key(table))
    added.write.mode("overwrite").parquet(f"{out_dir}/added")
    added = spark.read.parquet(f"{out_dir}/added")
    table.unionByName(added.select(*STUDENT_COLS)).write.mode("overwrite").parquet(f"{out_dir}/students")
    return added.select("request_id", "student_id", "name", "enrollment_date")


def students_delete_by_key(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Students named by no delete request, written as a new snapshot."""
    out_dir = out_dir or work_dir(spark, "students_delete_by_key")
    targets = delete_targets(requests(spark, folder)).select(F.col("target").alias("student_id"))
    delete_by_key(students(spark, folder), targets, "student_id").write.mode("overwrite").parquet(
        f"{out_dir}/students")
    return spark.read.parquet(f"{out_dir}/students")


def students_export_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every student as a JSON object with an ISO date, also written as JSON lines."""
    out_dir = out_dir or work_dir(spark, "students_export_json")
    table = students(spark, folder)
    out = table.select("student_id", to_json_records(table, STUDENT_COLS).alias("record"))
    out.select("record").write.mode("overwrite").text(f"{out_dir}/records")
    return out


def student_request_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Named fields of each distinct POST request's JSON body."""
    p = post_fields(unique_requests(requests(spark, folder).where(F.col("method") == "POST")))
    return p.select("request_id", "parsed", "name", F.col("enrollment_text").alias("enrollment_date"))


def students_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the key, not-null and name-length rules of the student table."""
    report = constraint_report(students(spark, folder), "students", primary_key="student_id",
                               not_null=STUDENT_COLS, max_length={"name": MAX_NAME})
    return report.select("rule", "column_name", "violations", "rows")

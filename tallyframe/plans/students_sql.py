"""DuckDB statements stating what the student record jobs return."""

_REQS = "(SELECT DISTINCT * FROM student_requests)"

_POSTS = f"""
SELECT request_id, received_at, coalesce(json_type(j) = 'OBJECT', false) AS parsed,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.enrollment_date') = 'VARCHAR'
            THEN j ->> '$.enrollment_date' END AS enrollment_text
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM {_REQS} WHERE method = 'POST')
"""

_ACCEPTED = f"""
SELECT request_id, received_at, name, CAST(try_strptime(enrollment_text, '%Y-%m-%d') AS DATE) AS enrollment_date,
       (SELECT max(student_id) FROM students)
         + row_number() OVER (ORDER BY received_at, request_id) AS student_id
FROM ({_POSTS}) p
WHERE parsed AND name IS NOT NULL AND length(name) <= 100
  AND length(enrollment_text) = 10 AND regexp_full_match(enrollment_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(enrollment_text, '%Y-%m-%d') IS NOT NULL
"""

_DELETES = f"""
SELECT request_id, received_at, TRY_CAST(substr(path, 15) AS BIGINT) AS target
FROM {_REQS} WHERE method = 'DELETE' AND regexp_full_match(path, '/api/students/[0-9]+')
"""

STUDENT_REQUEST_BODIES_SQL = (f"SELECT request_id, parsed, name, enrollment_text AS enrollment_date "
                              f"FROM ({_POSTS})")

STUDENTS_APPEND_WITH_IDS_SQL = f"SELECT request_id, student_id, name, enrollment_date FROM ({_ACCEPTED})"

STUDENTS_DELETE_BY_KEY_SQL = f"""
SELECT * FROM students s WHERE NOT EXISTS (SELECT 1 FROM ({_DELETES}) d WHERE d.target = s.student_id)
"""

STUDENT_REQUESTS_APPLY_SQL = f"""
WITH a AS ({_ACCEPTED}), d AS ({_DELETES})
SELECT student_id, name, enrollment_date FROM students s
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.target = s.student_id)
UNION ALL
SELECT student_id, name, enrollment_date FROM a
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.target = a.student_id
                  AND (d.received_at > a.received_at OR (d.received_at = a.received_at AND d.request_id > a.request_id)))
"""

STUDENT_REQUESTS_STREAM_SQL = STUDENT_REQUESTS_APPLY_SQL

STUDENTS_CONSTRAINT_CHECK_SQL = """
SELECT 'primary_key' AS rule, 'student_id' AS column_name,
       count(student_id) - count(DISTINCT student_id) AS violations, count(*) AS rows FROM students
UNION ALL SELECT 'not_null', 'student_id', count(*) FILTER (WHERE student_id IS NULL), count(*) FROM students
UNION ALL SELECT 'not_null', 'name', count(*) FILTER (WHERE name IS NULL), count(*) FROM students
UNION ALL SELECT 'not_null', 'enrollment_date', count(*) FILTER (WHERE enrollment_date IS NULL), count(*) FROM students
UNION ALL SELECT 'max_length', 'name', count(*) FILTER (WHERE length(name) > 100), count(*) FROM students
"""

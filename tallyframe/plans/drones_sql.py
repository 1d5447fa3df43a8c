"""DuckDB statements stating what the drone series jobs return."""

_DEDUPED = "(SELECT DISTINCT * FROM drone_reports)"

_QUARTERS = f"""
SELECT series, make_date(year(observed_on), (quarter(observed_on) - 1) * 3 + 1, 1) AS period_start,
       sum(value)::BIGINT AS total, count(*) AS reports
FROM {_DEDUPED} GROUP BY 1, 2
"""

DRONE_REPORTS_DEDUPE_SQL = f"SELECT * FROM {_DEDUPED}"

DRONE_PERIOD_TOTALS_SQL = f"""
WITH d AS {_DEDUPED}
SELECT series, 'quarter' AS grain, 'Q' || quarter(observed_on) || ' ' || year(observed_on) AS period,
       make_date(year(observed_on), (quarter(observed_on) - 1) * 3 + 1, 1) AS period_start,
       sum(value)::BIGINT AS total, count(*) AS reports
FROM d GROUP BY ALL
UNION ALL
SELECT series, 'year', CAST(year(observed_on) AS VARCHAR), make_date(year(observed_on), 1, 1),
       sum(value)::BIGINT, count(*)
FROM d GROUP BY ALL
"""

DRONE_SERIES_PIVOT_SQL = f"""
WITH d AS {_DEDUPED}
SELECT 'Q' || quarter(observed_on) || ' ' || year(observed_on) AS period,
       make_date(year(observed_on), (quarter(observed_on) - 1) * 3 + 1, 1) AS period_start,
       sum(value) FILTER (WHERE series = 'ukraine')::BIGINT AS ukraine,
       sum(value) FILTER (WHERE series = 'russia')::BIGINT AS russia
FROM d GROUP BY ALL ORDER BY period_start
"""

DRONE_DASHBOARD_FEED_SQL = f"""
WITH d AS {_DEDUPED}
SELECT 'quarter' AS grain, 'Q' || quarter(observed_on) || ' ' || year(observed_on) AS period,
       make_date(year(observed_on), (quarter(observed_on) - 1) * 3 + 1, 1) AS period_start,
       sum(value) FILTER (WHERE series = 'ukraine')::BIGINT AS ukraine,
       sum(value) FILTER (WHERE series = 'russia')::BIGINT AS russia
FROM d GROUP BY ALL
UNION ALL
SELECT 'year', CAST(year(observed_on) AS VARCHAR), make_date(year(observed_on), 1, 1),
       sum(value) FILTER (WHERE series = 'ukraine')::BIGINT,
       sum(value) FILTER (WHERE series = 'russia')::BIGINT
FROM d GROUP BY ALL
"""

DRONE_REPORTS_STREAM_TOTALS_SQL = f"""
SELECT series, 'Q' || quarter(observed_on) || ' ' || year(observed_on) AS period,
       make_date(year(observed_on), (quarter(observed_on) - 1) * 3 + 1, 1) AS period_start,
       sum(value)::BIGINT AS total, count(*) AS reports
FROM {_DEDUPED} GROUP BY ALL
"""

DRONE_SECTOR_TOTALS_SQL = f"""
WITH s AS (
  SELECT series, make_date(year(observed_on), (quarter(observed_on) - 1) * 3 + 1, 1) AS period_start,
         'Q' || quarter(observed_on) || ' ' || year(observed_on) AS period, sector,
         sum(value)::BIGINT AS total, count(*) AS reports
  FROM {_DEDUPED} GROUP BY ALL)
SELECT series, period, period_start, sector, total, reports,
       CASE WHEN sum(total) OVER (PARTITION BY series, period_start) <> 0
            THEN total::DOUBLE / sum(total) OVER (PARTITION BY series, period_start) END AS share
FROM s
"""

DRONE_TOTALS_AS_KNOWN_SQL = """
WITH once AS (SELECT DISTINCT report_id, series, observed_on, reported_at, value FROM drone_reports),
monthly AS (SELECT series, date_trunc('quarter', observed_on)::DATE AS period_start, date_trunc('month', reported_at)::DATE AS reported_month,
                   count(*) AS new_reports, sum(value)::BIGINT AS added FROM once GROUP BY ALL)
SELECT series, 'Q' || quarter(period_start) || ' ' || year(period_start) AS period, period_start, reported_month, new_reports, added,
       (SELECT sum(m.added)::BIGINT FROM monthly m
        WHERE m.series = monthly.series AND m.period_start = monthly.period_start AND m.reported_month <= monthly.reported_month) AS known_total
FROM monthly"""

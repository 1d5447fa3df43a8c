"""DuckDB statement stating the per-url fetch history."""

LATEST_PAGE_PER_URL_SQL = """
SELECT url, count(*) AS fetches,
       count(*) FILTER (WHERE status = 200 AND html IS NOT NULL) AS ok_fetches,
       arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE status = 200 AND html IS NOT NULL) AS latest_ok_page_id,
       arg_max(fetched_at, (fetched_at, page_id)) FILTER (WHERE status = 200 AND html IS NOT NULL) AS latest_ok_at,
       arg_max(status, (fetched_at, page_id)) AS last_status
FROM news_pages GROUP BY url
"""

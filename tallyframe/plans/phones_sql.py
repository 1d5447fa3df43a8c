"""DuckDB statements stating what the phone catalogue jobs return. The expressions
restate each parsing rule in DuckDB's own regular-expression dialect."""


def _num(t: str) -> str:
    """Read a number: optional space, sign, digits with at most one dot, space."""
    core = f"regexp_extract({t}, '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))\\s*$', 1)"
    return f"(CASE WHEN {core} <> '' THEN CAST({core} AS DOUBLE) END)"


def _del(t: str, *patterns: str) -> str:
    for p in patterns:
        t = f"regexp_replace({t}, '{p}', '', 'g')"
    return t


def _first(t: str, pattern: str) -> str:
    return f"NULLIF(regexp_extract({t}, '{pattern}', 0), '')"


def _weight_a(c): return _num(_first(_del(c, "[^0-9.]"), "[0-9]+"))
def _weight_b(c): return _num(_del(c, "g"))
def _ram(c): return _num(_del(c, "GB", "g", ",", "\\s"))
def _screen_a(c): return _num(_del(c, "inches", '"', "''", "\\s"))
def _screen_b(c): return _num(_del(c, " inches"))
def _battery_a(c): return _num(_first(_del(c, "mAh", "\\s"), "[0-9]+,?[0-9]*"))
def _battery_b(c): return _num(_del(c, "mAh", ","))
def _price_a(c): return _num(_del(c, "PKR", "INR", "CNY", "USD", "AED", ",", " "))
def _price_b(c): return _num(_del(c, "[^0-9.]"))
def _first_int(c): return f"TRY_CAST({_first(c, '[0-9]+')} AS BIGINT)"


_TEXT = ["company_name", "model_name", "mobile_weight", "ram", "front_camera", "back_camera", "processor",
         "battery_capacity", "screen_size", "launched_price_pakistan", "launched_price_india",
         "launched_price_china", "launched_price_usa", "launched_price_dubai"]
_PRICES = [("Pakistan", "launched_price_pakistan"), ("India", "launched_price_india"),
           ("China", "launched_price_china"), ("USA", "launched_price_usa"), ("Dubai", "launched_price_dubai")]
_CONTENT = ", ".join(_TEXT + ["launched_year"])

PHONE_SENTINELS_TO_NULL_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} IN ('Not available', '') THEN NULL ELSE {c} END AS {c}" for c in _TEXT
) + ", launched_year FROM phone_catalog"

PHONE_WEIGHT_GRAMS_SQL = (f"SELECT row_id, {_weight_a('mobile_weight')} AS weight_a, "
                          f"{_weight_b('mobile_weight')} AS weight_b FROM phone_catalog")

PHONE_RAM_GB_SQL = f"SELECT row_id, {_ram('ram')} AS ram_gb FROM phone_catalog"

PHONE_SCREEN_INCHES_SQL = (f"SELECT row_id, {_screen_a('screen_size')} AS screen_a, "
                           f"{_screen_b('screen_size')} AS screen_b FROM phone_catalog")

PHONE_BATTERY_MAH_SQL = (f"SELECT row_id, {_battery_a('battery_capacity')} AS battery_a, "
                         f"{_battery_b('battery_capacity')} AS battery_b FROM phone_catalog")

PHONE_PRICES_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT row_id, '{country}' AS country, {_price_a(c)} AS price_a, {_price_b(c)} AS price_b FROM phone_catalog"
    for country, c in _PRICES)

PHONE_CAMERA_MEGAPIXELS_SQL = (f"SELECT row_id, {_first_int('front_camera')} AS front_mp, "
                               f"{_first_int('back_camera')} AS back_mp FROM phone_catalog")

PHONE_DUPLICATE_ROWS_DROP_SQL = f"""
SELECT min(row_id) AS row_id, {_CONTENT} FROM phone_catalog GROUP BY ALL
"""

_B_PARSED = f"""
SELECT row_id, company_name, model_name, {_weight_b('mobile_weight')} AS mobile_weight, {_ram('ram')} AS ram,
       CAST({_first_int('front_camera')} AS DOUBLE) AS front_camera,
       CAST({_first_int('back_camera')} AS DOUBLE) AS back_camera, processor,
       {_battery_b('battery_capacity')} AS battery_capacity, {_screen_b('screen_size')} AS screen_size,
       {', '.join(f'{_price_b(c)} AS {c}' for _, c in _PRICES)}, CAST(launched_year AS DOUBLE) AS launched_year
FROM phone_catalog
"""
_B_NUMERIC = ["mobile_weight", "ram", "front_camera", "back_camera", "battery_capacity", "screen_size",
              *[c for _, c in _PRICES], "launched_year"]

PHONE_IMPUTE_MEAN_SQL = f"""
WITH p AS ({_B_PARSED})
SELECT row_id, {', '.join(f'coalesce({c}, avg({c}) OVER ()) AS {c}' for c in _B_NUMERIC)} FROM p
"""


def _mode(c: str) -> str:
    return (f"(SELECT {c} FROM phone_catalog WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} COLLATE \"binary\" LIMIT 1)")


PHONE_IMPUTE_MODE_SQL = ("SELECT row_id, " + ", ".join(
    f"coalesce({c}, {_mode(c)}) AS {c}" for c in ["company_name", "model_name", "processor"])
    + " FROM phone_catalog")

_CLEAN_B = f"""
WITH p AS ({_B_PARSED}),
f AS (SELECT row_id, coalesce(company_name, {_mode('company_name')}) AS company_name,
             coalesce(model_name, {_mode('model_name')}) AS model_name,
             {', '.join(f'coalesce({c}, avg({c}) OVER ()) AS {c}' for c in _B_NUMERIC[:6])},
             coalesce(processor, {_mode('processor')}) AS processor,
             {', '.join(f'coalesce({c}, avg({c}) OVER ()) AS {c}' for c in _B_NUMERIC[6:])}
      FROM p)
SELECT min(row_id) AS row_id, company_name, model_name, mobile_weight, ram, front_camera, back_camera,
       processor, battery_capacity, screen_size, {', '.join(c for _, c in _PRICES)}, launched_year
FROM f GROUP BY ALL
"""
PHONE_CATALOG_CLEAN_B_SQL = _CLEAN_B

_A_NEW = [("Weight", _weight_a("mobile_weight")), ("RAM_GB", _ram("ram")),
          ("Screen_Size_Inches", _screen_a("screen_size")), ("Battery_mAh", _battery_a("battery_capacity"))] + \
         [(f"{country}_Price", _price_a(c)) for country, c in _PRICES]
_A_COLS = [n for n, _ in _A_NEW]

_CLEAN_A = f"""
WITH s AS (SELECT row_id, {', '.join(f"CASE WHEN {c} = 'Not available' THEN NULL ELSE {c} END AS {c}" for c in _TEXT)},
                  launched_year FROM phone_catalog),
k AS (SELECT min(row_id) AS row_id, {_CONTENT} FROM s GROUP BY ALL),
p AS (SELECT *, {', '.join(f'{e} AS {n}' for n, e in _A_NEW)} FROM k)
SELECT row_id, {_CONTENT}, {', '.join(f'coalesce({n}, avg({n}) OVER ()) AS {n}' for n in _A_COLS)} FROM p
"""
PHONE_CATALOG_CLEAN_A_SQL = _CLEAN_A

PHONE_PROFILE_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, '{'bigint' if c in ('row_id', 'launched_year') else 'string'}' "
    f"AS data_type, count({c}) AS non_null, count(*) AS rows FROM phone_catalog"
    for i, c in enumerate(["row_id", *_TEXT, "launched_year"]))

PHONE_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM phone_catalog"
    for c in ["row_id", *_TEXT, "launched_year"])

PHONE_DUPLICATE_COUNT_SQL = f"""
SELECT sum(n)::BIGINT AS rows, count(*) AS distinct_rows, sum(n - 1)::BIGINT AS duplicates
FROM (SELECT count(*) AS n FROM phone_catalog GROUP BY {_CONTENT})
"""

PHONE_DESCRIBE_NUMERIC_SQL = f"WITH c AS ({_CLEAN_A}) " + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count({n}) AS count, avg({n}) AS mean, stddev_samp({n}) AS std, "
    f"min({n}) AS min, quantile_cont({n}, 0.25) AS q25, quantile_cont({n}, 0.5) AS q50, "
    f"quantile_cont({n}, 0.75) AS q75, max({n}) AS max FROM c" for n in _A_COLS)

PHONE_CORRELATION_MATRIX_SQL = f"WITH c AS ({_CLEAN_A}) " + " UNION ALL ".join(
    f"SELECT '{x}' AS col_x, '{y}' AS col_y, "
    f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
    f"THEN {'1.0' if x == y else f'regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))'} END AS corr FROM c"
    for x in _A_COLS for y in _A_COLS)

PHONE_WEIGHT_HISTOGRAM_SQL = f"""
WITH c AS ({_CLEAN_A}),
v AS (SELECT Weight AS x FROM c WHERE Weight IS NOT NULL),
r AS (SELECT CASE WHEN max(x) = min(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN max(x) = min(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT range::INT AS bin, lo + range * (hi - lo) / 20 AS lower, lo + (range + 1) * (hi - lo) / 20 AS upper
      FROM r, range(20))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 19 AND x <= upper))) AS count
FROM b
"""

PHONE_WEIGHT_DENSITY_SQL = f"""
WITH c AS ({_CLEAN_A}),
v AS (SELECT Weight AS x FROM c WHERE Weight IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT range::INT AS grid, lo + range * (hi - lo) / 199 AS gx, n, lo, hi, h FROM s, range(200))
SELECT grid, gx AS x,
       sum(exp(-pow(gx - v.x, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density,
       sum(exp(-pow(gx - v.x, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 20 AS count_scaled
FROM g, v GROUP BY grid, gx, n, lo, hi, h
"""

_BOX = """
SELECT {scope} AS scope, {grp} AS company, count(*) AS n, quantile_cont(USA_Price, 0.25) AS q1,
       quantile_cont(USA_Price, 0.5) AS median, quantile_cont(USA_Price, 0.75) AS q3,
       quantile_cont(USA_Price, 0.75) - quantile_cont(USA_Price, 0.25) AS iqr
FROM c WHERE USA_Price IS NOT NULL GROUP BY ALL
"""
PHONE_PRICE_BOX_STATS_SQL = f"""
WITH c AS ({_CLEAN_A}),
q AS ({_BOX.format(scope="'all'", grp="NULL::VARCHAR")} UNION ALL {_BOX.format(scope="'company'", grp="company_name")})
SELECT q.*,
  (SELECT min(USA_Price) FROM c WHERE USA_Price IS NOT NULL AND USA_Price >= q1 - 1.5 * iqr
     AND (q.scope = 'all' OR c.company_name IS NOT DISTINCT FROM q.company)) AS lower_whisker,
  (SELECT max(USA_Price) FROM c WHERE USA_Price IS NOT NULL AND USA_Price <= q3 + 1.5 * iqr
     AND (q.scope = 'all' OR c.company_name IS NOT DISTINCT FROM q.company)) AS upper_whisker,
  (SELECT count(*) FROM c WHERE USA_Price IS NOT NULL AND (USA_Price < q1 - 1.5 * iqr OR USA_Price > q3 + 1.5 * iqr)
     AND (q.scope = 'all' OR c.company_name IS NOT DISTINCT FROM q.company)) AS outliers
FROM q
"""

PHONE_SCATTER_POINTS_SQL = f"""
WITH c AS ({_CLEAN_A})
SELECT row_id, Weight AS x, USA_Price AS y, company_name AS hue FROM c
WHERE Weight IS NOT NULL AND USA_Price IS NOT NULL
"""

_SCALED = ["mobile_weight", "ram", "front_camera", "back_camera", "battery_capacity", "screen_size",
           *[c for _, c in _PRICES]]
PHONE_MIN_MAX_SCALE_SQL = f"WITH c AS ({_CLEAN_B}) SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}" for c in _SCALED) + " FROM c"

PHONE_ONE_HOT_SQL = f"""
WITH c AS ({_CLEAN_B}),
l AS (SELECT DISTINCT 'company_name' AS col, company_name AS lvl FROM c WHERE company_name IS NOT NULL
      UNION ALL SELECT DISTINCT 'processor', processor FROM c WHERE processor IS NOT NULL)
SELECT row_id, col || '_' || lvl AS feature,
       CASE WHEN (col = 'company_name' AND company_name = lvl) OR (col = 'processor' AND processor = lvl)
            THEN 1 ELSE 0 END AS value
FROM c, l
"""

PHONE_TRAIN_TEST_SPLIT_SQL = f"""
WITH c AS ({_CLEAN_B}),
r AS (SELECT row_id, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR))) AS k,
             count(*) OVER () AS n FROM c)
SELECT row_id, CASE WHEN k <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""

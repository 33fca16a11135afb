"""Independent reference implementations of the fleet queries in DuckDB SQL."""

_TEXT_COLUMNS = "car_id, model, car_type, fuel_type, target_class"
_NUMERIC_FEATURES = (
    "car_rating, year_to_work, riders, distance_km, speed_max, hard_brakes, idle_share, service_visits, "
    "driver_count, depot_no"
)
_CLASSES = """
classes AS (
    SELECT target_class, (row_number() OVER (ORDER BY target_class) - 1)::INT AS label_index, count(*) OVER () AS k
    FROM (SELECT DISTINCT target_class FROM fleet_cars WHERE target_class <> '')
)"""
_NON_MISSING_PREDICATES = {
    name: f"{name} <> ''" for name in _TEXT_COLUMNS.split(", ")
} | {
    name: f"NOT isnan({name}::DOUBLE)"
    for name in ["row_no", *_NUMERIC_FEATURES.split(", "), "target_reg"]
}

MISSING_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) - count(*) FILTER ({predicate}) AS missing, "
    "count(*) AS total_rows FROM fleet_cars"
    for name, predicate in _NON_MISSING_PREDICATES.items()
)

VALUE_SHARES = """
WITH counted AS (
    SELECT 'target_class' AS column_name, target_class AS category, count(*) AS n FROM fleet_cars GROUP BY ALL
    UNION ALL
    SELECT 'car_type', car_type, count(*) FROM fleet_cars GROUP BY ALL
)
SELECT column_name, category, n, n / sum(n) OVER own AS share,
       (row_number() OVER (own ORDER BY category) - 1)::INT AS category_index, count(*) OVER own AS categories
FROM counted WHERE category <> ''
WINDOW own AS (PARTITION BY column_name)
"""

HISTOGRAMS = """
WITH numbers AS (
    SELECT column_name, x, if(column_name = 'year_to_work', 9, 30) AS b,
           min(x) OVER (PARTITION BY column_name) AS lo, max(x) OVER (PARTITION BY column_name) AS hi
    FROM (SELECT year_to_work::DOUBLE AS year_to_work, car_rating, riders::DOUBLE AS riders, target_reg FROM fleet_cars)
    UNPIVOT (x FOR column_name IN (year_to_work, car_rating, riders, target_reg))
    WHERE isfinite(x)
), counted AS (
    SELECT column_name, if(hi = lo, 0, least(floor((x - lo) * b / (hi - lo)), b - 1))::INT AS bin, count(*) AS n
    FROM numbers GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(b))::INT AS bin FROM (SELECT DISTINCT column_name, b, lo, hi FROM numbers)
)
SELECT column_name, bin, lo + bin * (hi - lo) / b AS bin_start, lo + (bin + 1) * (hi - lo) / b AS bin_end,
       coalesce(n, 0) AS n
FROM bins LEFT JOIN counted USING (column_name, bin)
"""

BOX_STATISTICS = """
WITH used AS (SELECT car_type, target_reg AS x FROM fleet_cars WHERE car_type <> '' AND isfinite(target_reg)),
quartiles AS (
    SELECT car_type, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM used GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5e0 * (q3 - q1) AND q3 + 1.5e0 * (q3 - q1) AS inside
    FROM used JOIN quartiles USING (car_type)
)
SELECT car_type, n, q1, median, q3, min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers,
       (SELECT max(target_reg) FROM fleet_cars WHERE isfinite(target_reg)) AS overall_max
FROM fenced GROUP BY car_type, n, q1, median, q3
"""

SPLIT_SUMMARY = """
WITH sizes AS (
    SELECT unnest(['test', 'train']) AS split, unnest([(n + 4) // 5, n - (n + 4) // 5]) AS samples, n
    FROM (SELECT count(*) AS n FROM fleet_cars)
), rounded AS (SELECT *, (samples * 20000 + n) // (2 * n) AS hundredths FROM sizes WHERE samples > 0)
SELECT split, samples, samples / n AS share, printf('%d.%02d%%', hundredths // 100, hundredths % 100) AS percent_text,
       13 AS feature_count, 10 AS numeric_count
FROM rounded
"""

FEATURE_MATRIX = f"""
WITH {_CLASSES}
SELECT row_no, coalesce(nullif(model, ''), 'nan') AS model, coalesce(nullif(car_type, ''), 'nan') AS car_type,
       coalesce(nullif(fuel_type, ''), 'nan') AS fuel_type,
       [if(isfinite(x), x, NULL) FOR x IN [{_NUMERIC_FEATURES}]::DOUBLE[]] AS numeric_features, label_index
FROM fleet_cars LEFT JOIN classes USING (target_class)
"""

CATEGORY_ENCODING = f"""
WITH {_CLASSES},
per_class AS (
    SELECT row_no, model, car_type, fuel_type, label_index, (SELECT count(*) FROM classes) AS k,
           unnest(range((SELECT count(*) FROM classes))) AS class
    FROM fleet_cars LEFT JOIN classes USING (target_class)
), categories AS (
    SELECT *, unnest([1, 2, 3]) AS feature,
           coalesce(nullif(unnest([model, car_type, fuel_type]), ''), 'nan') AS category
    FROM per_class
), codes AS (
    SELECT row_no, feature, class,
           (count(*) FILTER (label_index = class) OVER history + 1 / k) / (count(label_index) OVER history + 1) AS code
    FROM categories
    WINDOW history AS (
        PARTITION BY feature, category, class ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT row_no, coalesce(list(code ORDER BY class) FILTER (feature = 1), []) AS model_code,
       coalesce(list(code ORDER BY class) FILTER (feature = 2), []) AS car_type_code,
       coalesce(list(code ORDER BY class) FILTER (feature = 3), []) AS fuel_type_code
FROM fleet_cars LEFT JOIN codes USING (row_no) GROUP BY row_no
"""

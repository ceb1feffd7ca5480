"""DuckDB reference queries used to cross-check the store results that require no model fitting."""

from tablewright.operators.sql import (
    unpivot,
    correlation_matrix,
    describe,
    portable_hash,
    present,
)
from tablewright.plans.stores.tables import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
)

_DOUBLE_COLUMNS = ["store", LABEL, "holiday_flag", *NUMERIC_FEATURES]
_WITHOUT_NAN = f"SELECT * REPLACE ({', '.join(f'{present(name)} AS {name}' for name in _DOUBLE_COLUMNS)}) FROM store_weeks"


def _build_outlier_filter_sql() -> str:
    query = f"FROM ({_WITHOUT_NAN}) WHERE isfinite(weekly_sales)"
    for name in NUMERIC_FEATURES:
        query = f"""
FROM ({query}) WHERE isfinite({name}) QUALIFY abs({name} - avg({name}) OVER ()) < 3 * stddev_samp({name}) OVER ()"""
    return query


STORE_CSV_INGEST = rf"""
SELECT * REPLACE (
    if(store = floor(store), try_cast(store AS INT), NULL) AS store,
    if(holiday_flag = floor(holiday_flag), try_cast(holiday_flag AS INT), NULL) AS holiday_flag,
    if(regexp_full_match(week_date, '\d\d-\d\d-\d\d\d\d') AND week_date NOT LIKE '%0000',
       try_strptime(week_date, '%d-%m-%Y')::DATE, NULL) AS week_date
)
FROM ({_WITHOUT_NAN})
"""

STORE_PREVIEW = f"{_WITHOUT_NAN} ORDER BY row_id LIMIT 5"

STORE_PROFILE = f"""
SELECT column_name, if(column_name = 'row_id', 'bigint', 'double') AS data_type, count(*) AS row_count,
       9 AS column_count, count(value) AS present, 1 - count(value) / count(*) AS missing_share,
       avg(value) AS mean, stddev_samp(value) AS sd
FROM ({unpivot("store_weeks", ["row_id", *_DOUBLE_COLUMNS], "DOUBLE")}) GROUP BY column_name
UNION ALL
SELECT 'week_date', 'string', count(*), 9, count(week_date), 1 - count(week_date) / count(*), NULL, NULL
FROM store_weeks
"""

STORE_DESCRIBE = describe("store_weeks", ["row_id", *_DOUBLE_COLUMNS], ["week_date"])

STORE_CORRELATIONS = correlation_matrix("store_weeks", _DOUBLE_COLUMNS)

STORE_SCATTER_GRID = f"""
SELECT feature, if(x1 = x0, 0, least(floor((x - x0) * 50 / (x1 - x0)), 49))::INT AS x_bin,
       if(y1 = y0, 0, least(floor((y - y0) * 50 / (y1 - y0)), 49))::INT AS y_bin,
       count(*) AS points, avg(x) AS mean_x, avg(y) AS mean_y
FROM (
    SELECT *, min(x) OVER plot AS x0, max(x) OVER plot AS x1, min(y) OVER plot AS y0, max(y) OVER plot AS y1
    FROM (
        SELECT unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{", ".join(NUMERIC_FEATURES)}]) AS x, weekly_sales AS y
        FROM store_weeks
    )
    WHERE isfinite(x) AND isfinite(y) WINDOW plot AS (PARTITION BY feature)
)
GROUP BY ALL
"""

STORE_OUTLIER_FILTER = f"SELECT row_id, {', '.join([*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, LABEL])} FROM ({_build_outlier_filter_sql()})"

STORE_TRAIN_TEST_SPLIT = f"""
SELECT row_id, if(h < 0.2 * 2 ** 32, 'test', 'train') AS split, if(h < 0.2 * 2 ** 32, NULL, h % 10)::INT AS fold
FROM (SELECT row_id, {portable_hash(0, "row_id")} AS h FROM store_weeks)
"""

_SCALED_FEATURES = ", ".join(
    f"({name} - (SELECT avg({name}) FROM train)) / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM train)"
    f" AS {name}"
    for name in NUMERIC_FEATURES
)

STORE_FEATURE_MATRIX = f"""
WITH lines AS (FROM ({STORE_OUTLIER_FILTER}) JOIN ({STORE_TRAIN_TEST_SPLIT}) USING (row_id)),
train AS (FROM lines WHERE split = 'train'),
stores AS (SELECT DISTINCT store AS level, dense_rank() OVER (ORDER BY store NULLS LAST) - 1 AS place FROM train),
flags AS (
    SELECT DISTINCT holiday_flag AS level, dense_rank() OVER (ORDER BY holiday_flag NULLS LAST) - 1 AS place FROM train
)
SELECT row_id, split, {_SCALED_FEATURES},
       (3 + nullif(stores.place, 0))::INT AS store_slot,
       (3 + (SELECT max(place) FROM stores) + nullif(flags.place, 0))::INT AS holiday_slot,
       (4 + (SELECT max(place) FROM stores) + (SELECT max(place) FROM flags))::INT AS width
FROM lines
JOIN stores ON store IS NOT DISTINCT FROM stores.level
JOIN flags ON holiday_flag IS NOT DISTINCT FROM flags.level
"""

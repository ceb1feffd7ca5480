"""DuckDB reference SQL for cross-checking the pricing queries that do not require model fitting."""

from tablewright.operators.sql import portable_hash, present
from tablewright.plans.pricing.tables import CATEGORICAL_FEATURES

CAR_CSV_INGEST = f"""
SELECT * REPLACE (
    nullif(model_key, '') AS model_key, nullif(fuel, '') AS fuel, nullif(paint_color, '') AS paint_color,
    nullif(car_type, '') AS car_type, {present("rental_price_per_day")} AS rental_price_per_day
)
FROM car_prices
"""

CAR_FEATURE_MATRIX = f"""
WITH cars AS (
    SELECT *, if({portable_hash(20, "listing_id")} < 0.3 * 2 ** 32, 'test', 'train') AS split
    FROM car_prices WHERE mileage IS NOT NULL AND engine_power IS NOT NULL AND isfinite(rental_price_per_day)
), cells AS (
    SELECT listing_id, split, unnest(range({len(CATEGORICAL_FEATURES)})) AS field,
           unnest([{", ".join(f"{name}::VARCHAR" for name in CATEGORICAL_FEATURES)}]) AS level
    FROM cars
), indicators AS (
    SELECT field, level, row_number() OVER (ORDER BY field, level NULLS LAST) - 1 AS slot
    FROM (
        FROM (SELECT DISTINCT field, level FROM cells WHERE split = 'train')
        QUALIFY row_number() OVER (PARTITION BY field ORDER BY level NULLS LAST) > 1
    )
), hot AS (
    SELECT listing_id, string_agg(slot, ' ' ORDER BY slot) AS slots
    FROM cells JOIN indicators ON cells.field = indicators.field AND cells.level IS NOT DISTINCT FROM indicators.level
    GROUP BY listing_id
), scales AS (
    SELECT avg(mileage) AS mileage_mean, coalesce(nullif(stddev_pop(mileage), 0), 1) AS mileage_sd,
           avg(engine_power) AS power_mean, coalesce(nullif(stddev_pop(engine_power), 0), 1) AS power_sd
    FROM cars WHERE split = 'train'
)
SELECT listing_id, split, coalesce(slots, '') AS hot_slots, (mileage - mileage_mean) / mileage_sd AS mileage_scaled,
       (engine_power - power_mean) / power_sd AS engine_power_scaled,
       (SELECT count(*) + 2 FROM indicators)::INT AS width
FROM cars LEFT JOIN hot USING (listing_id) JOIN scales ON mileage_mean IS NOT NULL
"""

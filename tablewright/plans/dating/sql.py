"""DuckDB SQL equivalents of the dating queries, for cross-checking."""

from tablewright.operators.sql import unpivot, correlation_matrix, describe, present
from tablewright.plans.dating.tables import FOLLOW_UPS, INTERESTS, RATINGS

_NUMERIC_COLUMNS = [
    "iid",
    "pid",
    "wave",
    "gender",
    "is_match",
    "decision",
    "age",
    "age_o",
    *INTERESTS,
    *RATINGS,
    *FOLLOW_UPS,
]
_TEXT_COLUMNS = ["field", "career", "hometown", "income"]

DATING_CSV_INGEST = rf"""
SELECT gender, is_match, decision, {present("age")} AS age, {present("age_o")} AS age_o,
       nullif(regexp_replace(field, '[^\x00-\xff]', '?', 'g'), '') AS field,
       nullif(regexp_replace(career, '[^\x00-\xff]', '?', 'g'), '') AS career,
       {", ".join(f"{present(name)} AS {name}" for name in (*INTERESTS, *RATINGS))}
FROM speed_dates
"""

DATING_NULL_COUNTS = f"""
SELECT column_name, count(*) - count(value) AS missing, 2 * count(value) < count(*) AS mostly_missing,
       row_number() OVER (ORDER BY count(value), column_name)::INT AS rank_no
FROM (
    SELECT column_name, value::VARCHAR AS value FROM ({unpivot("speed_dates", _NUMERIC_COLUMNS, "DOUBLE")})
    UNION ALL {unpivot("speed_dates", _TEXT_COLUMNS, "VARCHAR")}
)
GROUP BY column_name
"""

DATING_DESCRIBE = describe("speed_dates", _NUMERIC_COLUMNS, _TEXT_COLUMNS)

DATING_MATCH_REPORT = """
SELECT section, gender, bucket, count(*) AS dates,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY section) AS share_pct, avg(is_match) AS match_rate
FROM (
    SELECT 'success' AS section, 'all' AS gender, if(is_match > 0, 'Yes', 'No') AS bucket, is_match FROM speed_dates
    UNION ALL
    SELECT 'age', gender::VARCHAR, floor(age)::HUGEINT::VARCHAR, is_match
    FROM speed_dates WHERE gender IS NOT NULL AND isfinite(age)
    UNION ALL
    SELECT 'age_gap', 'all', floor(abs(age - age_o))::HUGEINT::VARCHAR, is_match
    FROM speed_dates WHERE isfinite(age) AND isfinite(age_o)
)
GROUP BY section, gender, bucket
"""

DATING_INTEREST_CORRELATIONS = correlation_matrix("speed_dates", INTERESTS)

DATING_RATING_CORRELATIONS = correlation_matrix("speed_dates", ["decision", *RATINGS])

DATING_DECISION_FACTORS = f"""
SELECT col_a AS factor, pearson_r, abs(pearson_r) AS strength,
       row_number() OVER (ORDER BY round(abs(pearson_r), 9) DESC NULLS LAST, col_a)::INT AS rank_no
FROM ({DATING_RATING_CORRELATIONS}) WHERE col_b = 'decision'
"""

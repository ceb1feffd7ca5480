"""DuckDB reference queries used to cross-check the rental results."""

_COMMON_CTES = """
WITH tidy AS (
    SELECT rental_id, car_id, checkin_type, state, previous_ended_rental_id AS previous_id,
           if(isnan(delay_at_checkout_in_minutes), NULL, delay_at_checkout_in_minutes) AS delay,
           if(isnan(time_delta_with_previous_rental_in_minutes), NULL, time_delta_with_previous_rental_in_minutes)
               AS gap
    FROM rentals
), pairs AS (
    SELECT p.rental_id AS prev_rental_id, n.rental_id AS next_rental_id, p.car_id AS prev_car_id,
           p.checkin_type AS prev_checkin_type, p.delay AS prev_delay,
           if(p.delay > 0, 'late', 'in time') AS prev_late,
           n.checkin_type AS next_checkin_type, n.state AS next_state, n.gap AS next_gap
    FROM tidy p JOIN tidy n ON n.previous_id = p.rental_id
), late_pairs AS (
    SELECT * FROM pairs WHERE next_state = 'canceled' AND prev_delay > 0
), scopes AS (
    SELECT unnest(['all', 'mobile', 'connect']) AS scope
), measures AS (
    SELECT checkin_type, unnest(['checkin_type', 'lateness', 'state']) AS measure,
           unnest([checkin_type, CASE WHEN delay > 0 THEN 'late' WHEN delay <= 0 THEN 'in time' END, state])
               AS category
    FROM tidy
)
"""

RENTAL_WORKBOOK_INGEST = f"""{_COMMON_CTES}
SELECT DISTINCT rental_id, car_id, nullif(checkin_type, '') AS checkin_type, nullif(state, '') AS state,
       delay AS delay_at_checkout_in_minutes, previous_id AS previous_ended_rental_id,
       gap AS time_delta_with_previous_rental_in_minutes
FROM tidy
"""

RENTAL_DELAY_REPORT = f"""{_COMMON_CTES}
SELECT (SELECT count(*) FROM (SELECT DISTINCT car_id FROM tidy)) AS cars,
       count(DISTINCT rental_id) AS rentals,
       count(delay) AS effective_rentals,
       count(*) FILTER (state = 'canceled') AS canceled_rentals,
       try_cast(round_even(avg(delay), 0) AS BIGINT) AS mean_delay,
       try_cast(round_even(avg(delay) FILTER (checkin_type = 'mobile'), 0) AS BIGINT) AS mean_delay_mobile,
       try_cast(round_even(avg(delay) FILTER (checkin_type = 'connect'), 0) AS BIGINT) AS mean_delay_connect,
       100 * avg((checkin_type = 'connect')::INT) AS connect_pct,
       100 * avg((delay > 0)::INT) AS late_pct,
       100 * avg((state = 'canceled')::INT) AS canceled_pct
FROM tidy
"""

RENTAL_OVERALL_SHARES = f"""{_COMMON_CTES}
SELECT measure, category, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share_pct
FROM measures WHERE category IS NOT NULL GROUP BY measure, category
"""

RENTAL_SHARES_BY_CHECKIN = f"""{_COMMON_CTES}
SELECT measure, checkin_type, category, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY measure, checkin_type) AS share_pct
FROM measures WHERE measure <> 'checkin_type' AND checkin_type IS NOT NULL AND category IS NOT NULL
GROUP BY measure, checkin_type, category
"""

RENTAL_DELAY_HISTOGRAM = f"""{_COMMON_CTES}
SELECT checkin_type, (floor(delay / 10) * 10)::INT AS bin_start, count(*) AS row_count
FROM tidy WHERE checkin_type IS NOT NULL AND delay > -720 AND delay < 720 GROUP BY ALL
"""

CAR_DELAY_SUMMARY = f"""{_COMMON_CTES}
SELECT car_id, count(*) AS row_count, count(DISTINCT rental_id) AS rentals,
       count(*) FILTER (state = 'canceled') AS canceled, avg(delay) AS mean_delay,
       100 * avg((delay > 0)::INT) AS late_pct, quantile_cont(delay, 0.75) FILTER (delay > 0) AS late_p75
FROM tidy WHERE car_id IS NOT NULL GROUP BY car_id
"""

CANCELLATION_GAP_SHARES = f"""{_COMMON_CTES}
SELECT coalesce(minutes::VARCHAR, '> 720 minutes') AS gap_label, n AS cancellations,
       100 * n / sum(n) OVER () AS share_of_all_pct,
       if(minutes IS NULL, NULL, 100 * n / sum(n) OVER (PARTITION BY minutes IS NULL)) AS share_of_known_pct
FROM (
    SELECT try_cast(floor(gap) AS HUGEINT) AS minutes, count(*) AS n FROM tidy WHERE state = 'canceled' GROUP BY ALL
)
"""

RENTAL_PAIRS = f"{_COMMON_CTES} SELECT * FROM pairs"

RENTALS_BEFORE_CANCELLATION = f"""{_COMMON_CTES}
SELECT rental_id, car_id, checkin_type, delay AS delay_minutes
FROM tidy WHERE rental_id IN (SELECT previous_id FROM tidy WHERE state = 'canceled')
"""

CANCELLATION_BREAKDOWN = f"""{_COMMON_CTES}
SELECT measure, category, count(*) AS pairs, 100 * count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share_pct
FROM (
    SELECT unnest(['checkin_type', 'lateness']) AS measure, unnest([prev_checkin_type, prev_late]) AS category
    FROM pairs WHERE next_state = 'canceled'
)
WHERE category IS NOT NULL GROUP BY measure, category
"""

CANCELLATION_DELAY_HISTOGRAM = f"""{_COMMON_CTES}
SELECT bin_no, lo + bin_no * (hi - lo) / 250 AS bin_start, count(*) AS pairs
FROM (
    SELECT lo, hi, if(hi = lo, 0, least(floor((x - lo) * 250 / (hi - lo)), 249))::INT AS bin_no
    FROM (
        SELECT prev_delay AS x, min(prev_delay) OVER () AS lo, max(prev_delay) OVER () AS hi
        FROM late_pairs WHERE isfinite(prev_delay)
    )
)
GROUP BY ALL
"""

RENTAL_DELAY_THRESHOLD = f"""{_COMMON_CTES}
SELECT scope, count(prev_delay) AS pairs, quantile_cont(prev_delay, 0.75) AS threshold_minutes
FROM scopes LEFT JOIN late_pairs ON scope IN ('all', prev_checkin_type) GROUP BY scope
"""

RENTAL_DELAY_THRESHOLD_ALL_SUCCESSORS = f"""{_COMMON_CTES}
SELECT scope, count(prev_delay) AS pairs, quantile_cont(prev_delay, 0.75) AS threshold_minutes
FROM scopes LEFT JOIN (FROM pairs WHERE prev_rental_id IN (SELECT prev_rental_id FROM late_pairs))
    ON scope IN ('all', prev_checkin_type)
GROUP BY scope
"""

RENTAL_THRESHOLD_IMPACT = f"""{_COMMON_CTES}
SELECT *, 100 * affected / nullif(ended_pairs, 0) AS affected_pct
FROM (
    SELECT threshold_minutes, count(next_state) AS ended_pairs,
           count(next_state) - count(*) FILTER (next_gap >= threshold_minutes) AS affected
    FROM (SELECT quantile_cont(prev_delay, 0.75) AS threshold_minutes FROM late_pairs)
    LEFT JOIN pairs ON next_state = 'ended' GROUP BY threshold_minutes
)
"""

RENTAL_THRESHOLD_TRADEOFF = f"""{_COMMON_CTES}
SELECT scope, t::INT AS threshold_minutes,
       count(*) FILTER (next_state = 'canceled' AND prev_delay > 0) AS late_cancellations,
       count(*) FILTER (next_state = 'canceled' AND prev_delay > 0 AND prev_delay <= t) AS covered,
       count(*) FILTER (next_state = 'ended') AS ended_pairs,
       count(*) FILTER (next_state = 'ended' AND (next_gap IS NULL OR next_gap < t)) AS affected
FROM (SELECT scope, unnest(range(0, 721, 30)) AS t FROM scopes)
LEFT JOIN pairs ON scope IN ('all', prev_checkin_type) GROUP BY scope, t
"""

RENTAL_STREAM_FIGURES = f"""{_COMMON_CTES}
SELECT checkin_type, count(*) AS row_count, count(*) FILTER (state = 'canceled') AS canceled,
       count(delay) AS with_delay, count(*) FILTER (delay > 0) AS late, avg(delay) AS mean_delay
FROM tidy WHERE checkin_type IS NOT NULL GROUP BY checkin_type
"""

LATE_CANCELLATION_STREAM = f"""{_COMMON_CTES}
SELECT DISTINCT n.rental_id, n.car_id, p.rental_id AS prev_rental_id, p.delay AS prev_delay, n.gap AS gap_minutes
FROM tidy p JOIN tidy n ON n.previous_id = p.rental_id WHERE n.state = 'canceled' AND p.delay > 0
"""

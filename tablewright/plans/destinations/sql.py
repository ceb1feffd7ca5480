"""DuckDB SQL equivalents of the destination queries that need no HTML parsing, for cross-checking."""

_SUCCESSFUL_RESPONSES = "SELECT *, if(json_valid(body), body, NULL) AS document FROM api_responses WHERE status = 200"
_LATEST_PER_CITY = "QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, response_id DESC) = 1"
_DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)'"
_QUOTE_COORDINATE_ARGS = r""" '("(?:lat|lon)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"' """


def _number(json_path: str) -> str:
    return f"if(json_type(entry, '{json_path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (entry ->> '{json_path}')::DOUBLE, NULL)"


_FIRST_GEOCODE_RESULTS = f"""
SELECT city, response_id, regexp_replace(document, {_QUOTE_COORDINATE_ARGS}, 'g') AS hits,
       hits ->> '$[0].lat' AS lat, hits ->> '$[0].lon' AS lon,
       if(regexp_full_match(lat, {_DECIMAL_PATTERN}), try_cast(lat AS DOUBLE), NULL) AS city_lat,
       if(regexp_full_match(lon, {_DECIMAL_PATTERN}), try_cast(lon AS DOUBLE), NULL) AS city_lon
FROM ({_SUCCESSFUL_RESPONSES} AND service = 'geocode' {_LATEST_PER_CITY})
"""

CITY_GEOCODES = (
    f"SELECT city, response_id, city_lat, city_lon FROM ({_FIRST_GEOCODE_RESULTS})"
)

CITY_REQUEST_QUERIES = f"""
SELECT city, 'q=' || replace(city, ' ', '+') || '&country=france&format=json' AS geocode_query,
       'lat=' || lat || '&lon=' || lon || '&exclude=current,minutely,hourly,alerts&units=metric' AS forecast_query
FROM (SELECT DISTINCT city FROM api_responses)
LEFT JOIN (FROM ({_FIRST_GEOCODE_RESULTS}) WHERE city_lat IS NOT NULL AND city_lon IS NOT NULL) USING (city)
"""

FORECAST_DAYS = f"""
SELECT response_id, day_no::INT AS day_no, city, {_number("$.temp.day")} AS temperature,
       if(json_type(entry, '$.weather[0].description') = 'VARCHAR', entry ->> '$.weather[0].description', NULL)
           AS description,
       {_number("$.pop")} AS pop, {_number("$.wind_speed")} AS wind_speed
FROM (
    SELECT response_id, city, day_no, json_extract(document, '$.daily[' || day_no || ']') AS entry
    FROM (SELECT *, unnest(range(1, 8)) AS day_no FROM ({_SUCCESSFUL_RESPONSES} AND service = 'forecast'))
    WHERE day_no < json_array_length(document, '$.daily')
)
"""

_WEEKLY_FORECASTS = f"""
SELECT city, response_id, count(day_no)::INT AS day_count,
       string_agg(coalesce(nullif(description, ''), '?'), '|' ORDER BY day_no) FILTER (day_no > 0) AS conditions,
       avg(temperature) AS avg_temperature, avg(pop) AS avg_pop, avg(wind_speed) AS avg_wind_speed
FROM ({_SUCCESSFUL_RESPONSES} AND service = 'forecast' {_LATEST_PER_CITY}) LEFT JOIN ({FORECAST_DAYS}) USING (city, response_id)
GROUP BY city, response_id
"""

CITY_WEATHER_WEEK = f"SELECT * EXCLUDE (response_id) FROM ({_WEEKLY_FORECASTS})"

CITY_WEATHER_DAYS = f"""
SELECT city, day_no, temperature, pop, description, wind_speed
FROM ({FORECAST_DAYS}) WHERE response_id IN (SELECT response_id FROM ({_WEEKLY_FORECASTS}))
"""

CITY_WEATHER_STREAM_UPSERT = f"SELECT * EXCLUDE (conditions) FROM ({_WEEKLY_FORECASTS})"

SEARCH_PAGE_FRONTIER = """
SELECT location, page_no, base || ['', '&offset=25', '&offset=50'][page_no + 1] AS url,
       (location, page_no) IN (SELECT (location, page_no) FROM search_pages WHERE html IS NOT NULL) AS is_fetched
FROM (
    SELECT location, first(url ORDER BY fetched_at DESC, search_id DESC) AS base, unnest([0, 1, 2]) AS page_no
    FROM (FROM search_pages WHERE page_no = 0) GROUP BY location
)
"""

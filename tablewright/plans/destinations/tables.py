"""Schemas of the data stored by the crawler and API clients. This package does not fetch any data itself."""

from tablewright.sources.tables import Table

API_RESPONSES = Table(
    "api_responses",
    "response_id bigint, service string, city string, fetched_at timestamp_ntz, status int, body string",
)
SEARCH_PAGES = Table(
    "search_pages",
    "search_id bigint, location string, page_no int, url string, fetched_at timestamp_ntz, html string",
)
HOTEL_PAGES = Table(
    "hotel_pages", "fetch_id bigint, url string, fetched_at timestamp_ntz, html string"
)

FEED_SCHEMA = (
    "location string, page_no int, card_no int, name string, url string, score double, description string, "
    "lat double, lon double"
)

# A feed exported by the crawler has no page or card number, and stores the score as raw page text.
ARRAY_FEED_SCHEMA = "location string, name string, url string, score string, description string, lat double, lon double"

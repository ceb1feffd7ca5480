"""Schema, label and feature columns of the store sales table."""

from tablewright.sources.tables import Table

STORE_WEEKS = Table(
    "store_weeks",
    "row_id bigint, store double, week_date string, weekly_sales double, holiday_flag double, "
    "temperature double, fuel_price double, cpi double, unemployment double",
)

LABEL = "weekly_sales"
NUMERIC_FEATURES = ("temperature", "fuel_price", "cpi", "unemployment")
CATEGORICAL_FEATURES = ("store", "holiday_flag")

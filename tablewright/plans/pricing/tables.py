"""Table schemas and feature definitions for car listings and price requests."""

from tablewright.sources.tables import Table

# The 13 car fields and the default values used when a request omits them.
DEFAULT_CAR = {
    "model_key": "Citroën",
    "mileage": 90401,
    "engine_power": 135,
    "fuel": "diesel",
    "paint_color": "grey",
    "car_type": "convertible",
    "private_parking_available": True,
    "has_gps": True,
    "has_air_conditioning": False,
    "automatic_car": False,
    "has_connect": True,
    "has_speed_regulator": True,
    "winter_tires": True,
}

LABEL = "rental_price_per_day"
NUMERIC_FEATURES = ("mileage", "engine_power")
CATEGORICAL_FEATURES = tuple(
    name for name in DEFAULT_CAR if name not in NUMERIC_FEATURES
)

_SQL_TYPES = {str: "string", int: "bigint", bool: "boolean"}
_CAR_COLUMNS = ", ".join(
    f"{name} {_SQL_TYPES[type(value)]}" for name, value in DEFAULT_CAR.items()
)

CAR_PRICES = Table("car_prices", f"listing_id bigint, {_CAR_COLUMNS}, {LABEL} double")
PRICE_REQUESTS = Table(
    "price_requests", "request_id bigint, requested_at timestamp_ntz, body string"
)

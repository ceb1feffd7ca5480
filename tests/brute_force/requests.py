"""Reference implementation of request validation that processes one record at a time."""

import json
import re
from decimal import Decimal

from tablewright.plans.pricing.tables import DEFAULT_CAR

BOOLEAN_STRINGS = dict.fromkeys("true t yes y on 1".split(), True) | dict.fromkeys(
    "false f no n off 0".split(), False
)


def parse_strict_json(text: str | None, parse_float=Decimal):
    """Return the parsed value, or None if the text is not valid JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=parse_float, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def parse_field(value, field_type: type):
    is_number = type(value) in (int, Decimal)
    if field_type is str:
        return value if isinstance(value, str) else None
    if field_type is bool:
        if isinstance(value, str):
            return BOOLEAN_STRINGS.get(value.lower())
        return (
            bool(value)
            if isinstance(value, bool) or (is_number and value in (0, 1))
            else None
        )
    is_integer = (
        value == int(value)
        if is_number
        else isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value)
    )
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def validate_request(body: str | None) -> tuple[str | None, dict]:
    """Return a request's validation errors and parsed fields."""
    payload = parse_strict_json(body)
    null_fields = dict.fromkeys(DEFAULT_CAR)
    if not isinstance(payload, dict):
        return "body", null_fields
    car = {
        name: parse_field(payload.get(name, default), type(default))
        for name, default in DEFAULT_CAR.items()
    }
    errors = ",".join(sorted(name for name, value in car.items() if value is None))
    return (errors, null_fields) if errors else (None, car)

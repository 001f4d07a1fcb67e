"""Column-level helpers shared by the operators (pure Spark SQL expressions)."""

from starlens.functions.columns import (
    city_key,
    csv_fields,
    pair_bucket,
    round9,
    strip_ws,
    unix_day,
)

__all__ = ["city_key", "csv_fields", "pair_bucket", "round9", "strip_ws", "unix_day"]

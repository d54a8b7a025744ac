"""Declared schemas of the ten feeds, the stored forecasts and the bridge.

Each feed has one ``StructType`` with snake_case names.  ``REQUIRED`` lists
the columns a warehouse row must carry (the key first), ``KEYS`` the key of
each dimension and ``MAX_LENGTH`` the character limits of string columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEEDS: dict[str, T.StructType] = {
    "games": _schema(
        ("game_id", T.IntegerType()),
        ("season", T.StringType()),
        ("opponent", T.StringType()),
        ("game_date", T.DateType()),
        ("day_type", T.StringType()),
        ("is_weekend", T.BooleanType()),
        ("promo_flag", T.BooleanType()),
    ),
    "seats": _schema(
        ("seat_id", T.LongType()),
        ("section", T.StringType()),
        ("row", T.StringType()),
        ("seat", T.StringType()),
        ("zone", T.StringType()),
        ("price_tier", T.StringType()),
    ),
    "customers": _schema(
        ("customer_id", T.LongType()),
        ("account_id", T.LongType()),
        ("segment", T.StringType()),
        ("tenure", T.IntegerType()),
        ("zip", T.StringType()),
        ("income_band", T.StringType()),
    ),
    "channels": _schema(
        ("sales_channel_id", T.IntegerType()),
        ("channel_name", T.StringType()),
    ),
    "plans": _schema(
        ("plan_id", T.IntegerType()),
        ("plan_type", T.StringType()),
        ("game_count", T.IntegerType()),
        ("price_tier", T.StringType()),
    ),
    "territories": _schema(
        ("territory_id", T.IntegerType()),
        ("territory_name", T.StringType()),
        ("rep_id", T.IntegerType()),
        ("region", T.StringType()),
    ),
    "security_user_map": _schema(
        ("upn", T.StringType()),
        ("territory_id", T.IntegerType()),
    ),
    "tickets": _schema(
        ("ticket_id", T.LongType()),
        ("seat_id", T.LongType()),
        ("game_id", T.IntegerType()),
        ("customer_id", T.LongType()),
        ("sales_channel_id", T.IntegerType()),
        ("price_paid", MONEY),
        ("discount", MONEY),
        ("sale_date", T.TimestampNTZType()),
        ("fees", MONEY),
        ("is_renewal", T.BooleanType()),
        ("order_id", T.LongType()),
        ("source_file", T.StringType()),
        ("extracted_at", T.TimestampNTZType()),
    ),
    "renewals": _schema(
        ("customer_id", T.LongType()),
        ("account_id", T.LongType()),
        ("plan_id", T.IntegerType()),
        ("season", T.StringType()),
        ("prior_spend", MONEY),
        ("renewed_flag", T.BooleanType()),
        ("renewal_date", T.DateType()),
        ("renewal_amount", MONEY),
    ),
    "attendance": _schema(
        ("game_id", T.IntegerType()),
        ("scanned_count", T.IntegerType()),
        ("no_show_count", T.IntegerType()),
        ("gate_open_time", T.TimestampNTZType()),
    ),
    "forecasts": _schema(
        ("forecast_id", T.LongType()),
        ("game_id", T.IntegerType()),
        ("forecast_date", T.DateType()),
        ("metric", T.StringType()),
        ("forecast_value", MONEY),
        ("model", T.StringType()),
        ("created_at", T.TimestampNTZType()),
    ),
    "customer_territory": _schema(
        ("customer_id", T.LongType()),
        ("territory_id", T.IntegerType()),
    ),
}

# Key column of each dimension feed.
KEYS: dict[str, str] = {
    "games": "game_id",
    "seats": "seat_id",
    "customers": "customer_id",
    "channels": "sales_channel_id",
    "plans": "plan_id",
    "territories": "territory_id",
}

# Columns a warehouse row must carry; a staged row missing one is rejected.
REQUIRED: dict[str, tuple[str, ...]] = {
    "games": ("game_id",),
    "seats": ("seat_id",),
    "customers": ("customer_id",),
    "channels": ("sales_channel_id",),
    "plans": ("plan_id",),
    "territories": ("territory_id",),
    "security_user_map": ("upn", "territory_id"),
    "tickets": ("ticket_id", "seat_id", "game_id", "customer_id"),
    "renewals": ("customer_id", "account_id"),
    "attendance": ("game_id",),
}

# Character limits of the warehouse string columns.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "games": {"season": 20, "opponent": 100, "day_type": 20},
    "seats": {"section": 50, "row": 10, "seat": 10, "zone": 50, "price_tier": 50},
    "customers": {"segment": 50, "zip": 10, "income_band": 50},
    "channels": {"channel_name": 50},
    "plans": {"plan_type": 50},
    "territories": {"territory_name": 100, "region": 100},
    "security_user_map": {"upn": 255},
    "renewals": {"season": 20},
    "forecasts": {"metric": 50, "model": 50},
}

# Columns of the ticket fact that the sales load copies from a staged row.
TICKET_VALUE_COLUMNS: tuple[str, ...] = (
    "seat_id",
    "game_id",
    "customer_id",
    "sales_channel_id",
    "price_paid",
    "discount",
    "sale_date",
    "fees",
    "is_renewal",
    "order_id",
)

FORECAST_COLUMNS: tuple[str, ...] = (
    "forecast_id",
    "game_id",
    "forecast_date",
    "metric",
    "forecast_value",
    "model",
    "created_at",
)

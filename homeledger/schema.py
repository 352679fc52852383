"""Declared schemas and constraints of the brokerage tables.

Every table is a batch DataFrame with an explicit StructType; nothing is
inferred.  The constraints (keys, unique columns, value domains and
foreign keys) are kept here as plain data so that the loading, integrity
and delete jobs all read the same rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


L, I, D, S, DT, TS = LongType(), IntegerType(), DoubleType(), StringType(), DateType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "neighborhoods": _struct(
        ("neighborhood_id", L), ("name", S), ("school_rating", I),
        ("air_quality_index", D), ("crime_float", D),
    ),
    "schools": _struct(("school_id", L), ("name", S), ("rating", I), ("neighborhood_id", L)),
    "agents": _struct(("agent_id", L), ("name", S), ("email", S), ("phone", S), ("agency_name", S)),
    "buyers": _struct(
        ("buyer_id", L), ("name", S), ("email", S), ("budget", D), ("preferred_neighborhood_id", L),
    ),
    "homes": _struct(
        ("property_id", L), ("address", S), ("price", D), ("bedrooms", I), ("bathrooms", I),
        ("area_sqft", D), ("agent_id", L), ("neighborhood_id", L),
    ),
    "sellers": _struct(("seller_id", L), ("name", S), ("email", S), ("property_id", L)),
    "listings": _struct(("listing_id", L), ("property_id", L), ("listing_date", DT), ("status", S)),
    "home_sales": _struct(
        ("transaction_id", L), ("buyer_id", L), ("property_id", L), ("amount", D), ("date", DT),
    ),
    "mortgages": _struct(
        ("mortgage_id", L), ("buyer_id", L), ("property_id", L), ("loan_amount", D),
        ("interest_rate", D), ("term_years", I),
    ),
    "inspections": _struct(
        ("inspection_id", L), ("property_id", L), ("buyer_id", L), ("date", DT), ("feedback", S),
    ),
    "favorites": _struct(("buyer_id", L), ("property_id", L)),
    "desk_requests": _struct(
        ("request_id", L), ("kind", S), ("submitted_at", TS), ("received_at", TS),
        ("buyer_id", L), ("property_id", L), ("amount", D), ("interest_rate", D), ("term_years", I),
        ("address", S), ("price", D), ("bedrooms", I), ("bathrooms", I), ("area_sqft", D),
        ("agent_id", L), ("neighborhood_id", L), ("listing_date", DT),
        ("old_agent_id", L), ("new_agent_id", L),
    ),
    "listing_changes": _struct(
        ("change_id", L), ("listing_id", L), ("changed_at", TS), ("status", S), ("list_price", D), ("transaction_id", L),
    ),
    "transaction_audit": _struct(("id", L), ("tx_id", L), ("note", S), ("logged_at", TS)),
}

# Homes as first loaded, before the neighborhood column was added.
HOMES_WITHOUT_NEIGHBORHOOD = StructType(SCHEMAS["homes"].fields[:-1])

# The eleven tables of the brokerage state (the request feed and the audit excluded).
STATE_TABLES = [
    "neighborhoods", "schools", "agents", "buyers", "homes", "sellers",
    "listings", "home_sales", "mortgages", "inspections", "favorites",
]
RAW_TABLES = STATE_TABLES + ["desk_requests"]

PRIMARY_KEYS: dict[str, list[str]] = {
    name: [SCHEMAS[name].fields[0].name] for name in RAW_TABLES if name != "favorites"
}
PRIMARY_KEYS["favorites"] = ["buyer_id", "property_id"]
PRIMARY_KEYS["transaction_audit"] = ["id"]

# Tables whose key is one id column.
ID_TABLES = [t for t in STATE_TABLES if t != "favorites"]

# Columns whose non-null values must not repeat.
UNIQUE_COLUMNS: list[tuple[str, str]] = [
    ("agents", "email"),
    ("buyers", "email"),
    ("sellers", "email"),
    ("sellers", "property_id"),
]

RATING_RANGE = (1, 10)
LISTING_STATUSES = ["available", "sold"]
AVAILABLE = "available"
SOLD = "sold"

# (table, column, kind) value domains; null always passes.
DOMAIN_RULES: list[tuple[str, str, str]] = [
    ("neighborhoods", "school_rating", "rating"),
    ("schools", "rating", "rating"),
    ("listings", "status", "status"),
]


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade" or "set_null"


FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("buyers", "preferred_neighborhood_id", "neighborhoods", "neighborhood_id", "set_null"),
    ForeignKey("homes", "neighborhood_id", "neighborhoods", "neighborhood_id", "set_null"),
    ForeignKey("schools", "neighborhood_id", "neighborhoods", "neighborhood_id", "cascade"),
    ForeignKey("homes", "agent_id", "agents", "agent_id", "set_null"),
    ForeignKey("sellers", "property_id", "homes", "property_id", "set_null"),
    ForeignKey("listings", "property_id", "homes", "property_id", "cascade"),
    ForeignKey("home_sales", "property_id", "homes", "property_id", "cascade"),
    ForeignKey("mortgages", "property_id", "homes", "property_id", "cascade"),
    ForeignKey("inspections", "property_id", "homes", "property_id", "cascade"),
    ForeignKey("favorites", "property_id", "homes", "property_id", "cascade"),
    ForeignKey("home_sales", "buyer_id", "buyers", "buyer_id", "cascade"),
    ForeignKey("mortgages", "buyer_id", "buyers", "buyer_id", "cascade"),
    ForeignKey("inspections", "buyer_id", "buyers", "buyer_id", "cascade"),
    ForeignKey("favorites", "buyer_id", "buyers", "buyer_id", "cascade"),
]

# Parents before children, so that a child is checked against a cleaned parent.
LOAD_ORDER = [
    "neighborhoods", "agents", "buyers", "homes", "schools", "sellers",
    "listings", "home_sales", "mortgages", "inspections", "favorites", "desk_requests",
]

# Defaults a request takes when its argument is null.
DEFAULT_INTEREST_RATE = 4.5
DEFAULT_TERM_YEARS = 30
LOAN_TO_PRICE = 0.8

BOOL = BooleanType()

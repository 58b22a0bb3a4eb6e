"""Declared schemas of the raw inputs, the lake tables and the feedback log."""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, D, S, DT, B = T.LongType(), T.DoubleType(), T.StringType(), T.DateType(), T.BooleanType()

# Raw inputs, as the loading jobs receive them: dates and flags are text.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "store_item_sales": _struct(("id", L), ("date", S), ("store_nbr", L), ("item_nbr", L),
                                ("unit_sales", D), ("onpromotion", S)),
    "sales_deliveries": _struct(("batch_nbr", L), ("arrived_at", S), ("id", L), ("date", S), ("store_nbr", L),
                                ("item_nbr", L), ("unit_sales", D), ("onpromotion", S)),
    "item_catalog": _struct(("item_nbr", L), ("family", S), ("class", L), ("perishable", L)),
    "store_list": _struct(("store_nbr", L), ("city", S), ("state", S), ("type", S), ("cluster", L)),
    "oil_prices": _struct(("dcoilwtico", D), ("date", S)),
    "holiday_events": _struct(("date", S), ("type", S), ("locale", S), ("locale_name", S),
                              ("description", S), ("transferred", S)),
    "store_transactions": _struct(("store_nbr", L), ("transactions", L), ("date", S)),
    "feedback_log": _struct(("id", L), ("created_at", S), ("user_name", S), ("page", S),
                            ("rating", L), ("comment", S)),
    "lake_files": _struct(("data_file", S), ("table_name", S), ("data_file_size_bytes", L),
                          ("delete_file", S)),
}

# Lake tables: dates parsed, time-series tables with the date moved last.
LAKE_SCHEMAS: dict[str, T.StructType] = {
    "train": _struct(("id", L), ("date", DT), ("store_nbr", L), ("item_nbr", L),
                     ("unit_sales", D), ("onpromotion", S)),
    "items": _struct(("item_nbr", L), ("family", S), ("class", L), ("perishable", L)),
    "stores": _struct(("store_nbr", L), ("city", S), ("state", S), ("type", S), ("cluster", L)),
    "oil": _struct(("dcoilwtico", D), ("date", DT)),
    "transactions": _struct(("store_nbr", L), ("transactions", L), ("date", DT)),
    "holidays_events": _struct(("type", S), ("locale", S), ("locale_name", S), ("description", S),
                               ("transferred", B), ("date", DT)),
}

# Which raw input feeds each lake table.
LAKE_SOURCES: dict[str, str] = {
    "train": "store_item_sales",
    "items": "item_catalog",
    "stores": "store_list",
    "oil": "oil_prices",
    "transactions": "store_transactions",
    "holidays_events": "holiday_events",
}

# Lake tables written partitioned by year and month of their date.
DATED_TABLES = ("train", "oil", "transactions", "holidays_events")
DIMENSION_TABLES = ("items", "stores")
LAKE_TABLES = ("train", "items", "stores", "oil", "transactions", "holidays_events")

FEEDBACK_SCHEMA = RAW_SCHEMAS["feedback_log"]

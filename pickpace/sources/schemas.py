"""Source table schemas and the column aliases used by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

TIMESTAMP_TYPE = "timestamp_ntz"
MONEY_TYPE = "decimal(18,2)"

# Metadata columns added to every table that is replicated with version history.
VERSION_COLUMNS = {
    "version_no": "int",
    "modifiedts": TIMESTAMP_TYPE,
    "cir_loadedts": TIMESTAMP_TYPE,
    "cir_iscurrent": "boolean",
    "cir_isdeleted": "boolean",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "orders_all": {
        "pk": "bigint",
        "p_code": "string",
        "createdts": TIMESTAMP_TYPE,
        "p_user": "bigint",
        "p_fraudulent": "int",
        "p_originalversion": "bigint",
        "p_deliverymode": "bigint",
        "p_subtotal": MONEY_TYPE,
        "p_totaldiscounts": MONEY_TYPE,
        "p_deliverynote": "string",
        **VERSION_COLUMNS,
    },
    "orderentries": {
        "pk": "bigint",
        "p_order": "bigint",
        "p_product": "bigint",
        "p_quantity": "bigint",
        "p_totalprice": MONEY_TYPE,
        **VERSION_COLUMNS,
    },
    "consignments": {
        "pk": "bigint",
        "p_code": "string",
        "p_order": "bigint",
        "p_warehouse": "bigint",
        "p_status": "bigint",
        "p_ofcorderdeliverytype": "bigint",
        "p_rejectreason": "bigint",
        "p_shippingaddress": "bigint",
        "p_replaces": "bigint",
        "p_carrier": "string",
        "p_shippitprice": MONEY_TYPE,
        "p_senttowarehousedate": TIMESTAMP_TYPE,
        "p_consignmentpromisedate": TIMESTAMP_TYPE,
        "p_pickconfirmdate": TIMESTAMP_TYPE,
        "p_packeddate": TIMESTAMP_TYPE,
        "p_readyforpickupdate": TIMESTAMP_TYPE,
        "p_canceldate": TIMESTAMP_TYPE,
        **VERSION_COLUMNS,
    },
    "consignmententries": {
        "pk": "bigint",
        "p_consignment": "bigint",
        "p_orderentry": "bigint",
        "p_quantity": "bigint",
        "p_shippedquantity": "bigint",
        **VERSION_COLUMNS,
    },
    "addresses": {
        "pk": "bigint",
        "p_district": "string",
        "p_postalcode": "string",
        "p_town": "string",
        **VERSION_COLUMNS,
    },
    "products": {"pk": "bigint", "p_code": "string", "p_catalogversion": "string"},
    "warehouses": {"pk": "bigint", "p_code": "string", **VERSION_COLUMNS},
    "pos2warehouserel": {
        "pk": "bigint",
        "sourcepk": "bigint",
        "targetpk": "bigint",
        **VERSION_COLUMNS,
    },
    "pointofservice": {
        "pk": "bigint",
        "p_storenumber": "string",
        "p_name": "string",
        "p_address": "bigint",
        **VERSION_COLUMNS,
    },
    "enumerationvalues": {
        "pk": "bigint",
        "code": "string",
        "enum_type": "string",
        **VERSION_COLUMNS,
    },
    "dim_date": {
        "calendar_date": "date",
        "accounting_year": "int",
        "accounting_month_number": "int",
        "financial_week_in_period": "int",
        "financial_year": "int",
        "financial_week_in_year": "int",
        "holiday_states": "array<string>",
    },
    "dim_location": {
        "location_code": "string",
        "location_name": "string",
        "state_name": "string",
        "store_located_state_code": "string",
        "location_timezone": "string",
    },
}

VERSIONED_TABLES = tuple(
    table for table, columns in TABLE_SCHEMAS.items() if "version_no" in columns
)

# Every order feed names its primary key ``pk``. These aliases give each join key the same name across feeds.
COLUMN_ALIASES = {
    "orders_all": {"pk": "ord_pk", "p_code": "ord_no"},
    "orderentries": {
        "pk": "oren_pk",
        "p_order": "ord_pk",
        "p_quantity": "units_ordered",
    },
    "consignments": {
        "pk": "con_pk",
        "p_code": "con_no",
        "p_order": "ord_pk",
        "p_senttowarehousedate": "sent_ts",
        "p_consignmentpromisedate": "promise_ts",
        "p_pickconfirmdate": "picked_ts",
        "p_packeddate": "packed_ts",
        "p_readyforpickupdate": "ready_ts",
        "p_canceldate": "cancel_ts",
    },
    "consignmententries": {
        "pk": "entry_pk",
        "p_consignment": "con_pk",
        "p_orderentry": "oren_pk",
        "p_quantity": "units_assigned",
        "p_shippedquantity": "units_completed",
    },
}

ORDER_FEEDS = tuple(COLUMN_ALIASES)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong data type."""


def get_schema_ddl(table: str, columns: Sequence[str] = ()) -> str:
    """Return the table's schema as a DDL string, optionally limited to ``columns``."""
    return ", ".join(
        f"{name} {TABLE_SCHEMAS[table][name]}"
        for name in get_source_column_names(table, columns)
    )


def get_source_column_names(table: str, columns: Sequence[str] = ()) -> list[str]:
    """Map column aliases back to source column names. Return all source columns if ``columns`` is empty."""
    alias_to_source = {
        alias: name for name, alias in COLUMN_ALIASES.get(table, {}).items()
    }
    return [alias_to_source.get(name, name) for name in columns] or list(
        TABLE_SCHEMAS[table]
    )


def find_schema_mismatches(table: str, df: DataFrame) -> list[str]:
    """Return a message for each missing or mistyped column. Extra columns are ignored; names are case-insensitive."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    return [
        f"{table}.{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in TABLE_SCHEMAS[table].items()
        if actual_types.get(name) != expected_type
    ]


def with_column_aliases(df: DataFrame, table: str) -> DataFrame:
    """Rename an order feed's columns to their aliases. Supports both batch and streaming DataFrames."""
    return df.withColumnsRenamed(COLUMN_ALIASES[table])

"""Builders for test extracts. All rows are synthetic.

Tests override only the values they exercise. The defaults describe one cleared order with one line, shipped on time
from warehouse 1, which belongs to store 0001 in Victoria.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pickpace.sources.schemas import TABLE_SCHEMAS, COLUMN_ALIASES

STATUSES = (
    "ALLOCATED SENT_TO_WAREHOUSE WAVED ON_HOLD PICKED PACKED SHIPPED READY_FOR_PICKUP PICKUP_COMPLETE "
    "PARTIALLY_PICKED_UP RETURNED_TO_FLOOR CANCELLED"
).split()
DELIVERY_TYPES = ["INSTORE_PICKUP", "HOME_DELIVERY", "EXPRESS"]
REJECT_REASONS = ["CANCELLED_BY_CUSTOMER", "NO_STOCK_FOUND"]
DELIVERY_MODES = ["click-and-collect", "home-standard"]
CODE_PKS = {
    name: pk
    for pk, name in enumerate(
        STATUSES + DELIVERY_TYPES + REJECT_REASONS + DELIVERY_MODES, start=101
    )
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}
_VERSION_DEFAULTS = {
    "version_no": 1,
    "modifiedts": "2024-03-04 09:00",
    "cir_loadedts": "2024-03-04 09:15",
    "cir_iscurrent": True,
    "cir_isdeleted": False,
}

at = datetime.fromisoformat


def order(pk=1, **values):
    defaults = {
        "ord_no": f"O{pk}",
        "createdts": "2024-03-04 08:30",
        "p_fraudulent": 0,
        "p_deliverymode": "home-standard",
    }
    return {
        "ord_pk": pk,
        "p_subtotal": "110",
        "p_totaldiscounts": "0",
        **defaults,
        **values,
    }


def line(pk=1, **values):
    return {
        "oren_pk": pk,
        "ord_pk": 1,
        "p_product": 1,
        "units_ordered": 10,
        "p_totalprice": "110",
        **values,
    }


def consignment(pk=1, **values):
    defaults = {
        "ord_pk": 1,
        "p_warehouse": 1,
        "p_status": "SHIPPED",
        "p_ofcorderdeliverytype": "HOME_DELIVERY",
    }
    timestamps = {
        "sent_ts": "2024-03-04 09:00",
        "packed_ts": "2024-03-04 11:00",
        "promise_ts": "2024-03-04 13:00",
    }
    return {
        "con_pk": pk,
        "con_no": f"C{pk}",
        "p_shippingaddress": 2,
        **defaults,
        **timestamps,
        **values,
    }


def pickup(pk=1, **values):
    return consignment(
        pk,
        **{
            "p_ofcorderdeliverytype": "INSTORE_PICKUP",
            "p_shippingaddress": None,
            **values,
        },
    )


def entry(pk=1, **values):
    return {
        "entry_pk": pk,
        "con_pk": pk,
        "oren_pk": 1,
        "units_assigned": 10,
        "units_completed": 8,
        **values,
    }


def make_code_rows():
    return [{"pk": pk, "code": name} for name, pk in CODE_PKS.items()]


def make_calendar_rows(holidays=None, without=()):
    """Build ``dim_date`` rows for three fiscal years of 4-4-5 periods; 2024-03-04 starts FY2024P09W3."""
    period_weeks = [
        (period, week)
        for period in range(1, 13)
        for week in range(1, 6 if period % 3 == 0 else 5)
    ]
    rows = []
    for offset in range(3 * 364):
        day, year, week = (
            date(2021, 6, 28) + timedelta(days=offset),
            2022 + offset // 364,
            offset % 364 // 7,
        )
        values = (
            day,
            year,
            *period_weeks[week],
            year,
            week + 1,
            (holidays or {}).get(day.isoformat(), []),
        )
        if day.isoformat() not in without:
            rows.append(dict(zip(TABLE_SCHEMAS["dim_date"], values)))
    return rows


def make_location_row(
    number="0001", state="Victoria", state_code="VIC", zone="Australia/Melbourne"
):
    return dict(
        zip(
            TABLE_SCHEMAS["dim_location"],
            (number, f"Place {number}", state, state_code, zone),
        )
    )


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows keyed by column alias to Parquet. Strings are parsed into enum keys, timestamps or decimals."""
    columns = {}
    for name, dtype in TABLE_SCHEMAS[table].items():
        parse = {
            "timestamp_ntz": at,
            "decimal(18,2)": Decimal,
            "bigint": CODE_PKS.__getitem__,
        }.get(dtype, str)
        values = (
            row.get(
                COLUMN_ALIASES.get(table, {}).get(name, name),
                _VERSION_DEFAULTS.get(name),
            )
            for row in rows
        )
        columns[name] = pa.array(
            [parse(v) if isinstance(v, str) else v for v in values], _ARROW_TYPES[dtype]
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write all twelve tables, using default rows for any not given, and return the folder path."""
    default_tables = {
        "orders_all": [order()],
        "orderentries": [line()],
        "consignments": [consignment()],
        "consignmententries": [entry()],
        "addresses": [{"pk": 1, "p_district": "VIC"}, {"pk": 2, "p_district": "NSW"}],
        "products": [{"pk": 1, "p_code": "SKU1", "p_catalogversion": "online"}],
        "warehouses": [{"pk": 1}],
        "pos2warehouserel": [{"pk": 1, "sourcepk": 1, "targetpk": 1}],
        "pointofservice": [
            {"pk": 1, "p_storenumber": "0001", "p_name": "First", "p_address": 1}
        ],
        "enumerationvalues": make_code_rows(),
        "dim_date": make_calendar_rows(),
        "dim_location": [make_location_row()],
    }
    for table, rows in {**default_tables, **tables}.items():
        write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)

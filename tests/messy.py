"""Generate a synthetic extract with a high rate of data quality issues and edge cases.

It contains frequent nulls, duplicate rows, records with several current versions or none, non-unique business keys and
orphaned foreign keys. Timestamps cluster around reporting period boundaries and daylight saving transitions.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.extracts import (
    CODE_PKS,
    DELIVERY_MODES,
    REJECT_REASONS,
    STATUSES,
    DELIVERY_TYPES,
    at,
    make_calendar_rows,
    make_code_rows,
    make_location_row,
)

_DAYS = (
    "2022-06-26 2022-12-31 2023-01-01 2023-04-02 2023-04-04 2023-05-31 2023-06-01 2023-10-01 2023-12-24 2023-12-31 "
    "2024-01-26 2024-03-31 2024-04-02 2024-04-07 2024-04-14 2024-04-28 2024-05-02 2024-05-03 2024-05-10 2024-05-12"
).split()
_CLOCK_TIMES = (
    "00:00:00",
    "02:30:00",
    "09:15:30.250000",
    "11:59:59.999999",
    "12:00:00",
    "15:00:00",
    "23:59:59",
)
_MINUTE_OFFSETS = (-30, 0, 0, 1, 30, 30, 60, 99, 100, 180, 1440, 1441, 2880, 15000)
_NON_NULLABLE_COLUMNS = {"pk", "ord_no", "con_no", "createdts", "code", "modifiedts"}


class _DataGenerator(random.Random):
    def moment(self):
        return at(f"{self.choice(_DAYS)} {self.choice(_CLOCK_TIMES)}")

    def after(self, timestamp):
        return timestamp + timedelta(
            minutes=self.choice(_MINUTE_OFFSETS),
            microseconds=self.choice((0, 0, 0, 1, 40_500_000)),
        )

    def history(self, key, states, null_rate=0.04):
        """Build one record's version history from the given states.

        Injects nulls, version gaps, late-arriving rows, incorrect current flags, soft deletes and duplicates.
        """
        rows, version = [], 0
        for index, state in enumerate(states):
            version += self.choice((1, 1, 2))
            row = {key: state[key], "modifiedts": self.moment(), **state}
            row |= {
                column: None
                for column in row
                if column not in {key, *_NON_NULLABLE_COLUMNS}
                and self.random() < null_rate
            }
            row["version_no"] = version
            row["cir_loadedts"] = self.after(row["modifiedts"]) + timedelta(
                days=self.choice((0, 0, 0, 0, 20, 400))
            )
            row["cir_iscurrent"] = self.random() < (
                0.94 if index == len(states) - 1 else 0.2
            )
            row["cir_isdeleted"] = self.random() < 0.04
            rows += [row] * self.choice((1, 1, 1, 1, 1, 2, 3))
        return rows

    def changing(self, key, make_state, max_versions=2, **kwargs):
        return self.history(
            key, [make_state() for _ in range(self.randint(1, max_versions))], **kwargs
        )


def generate_messy_tables(seed: int, num_orders: int = 260) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    tables = _generate_lookup_tables(generator)
    tables.update(
        orders_all=[], orderentries=[], consignments=[], consignmententries=[]
    )
    for pk in range(1, num_orders + 1):
        _add_order(generator, tables, pk, num_orders)
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


def _generate_lookup_tables(generator: _DataGenerator) -> dict[str, list[dict]]:
    choice = generator.choice
    state_names = (
        "VIC",
        " vic ",
        "Victoria",
        "WESTERN AUSTRALIA",
        "WA",
        "nsw",
        "",
        " ",
        "Nowhere",
        "VIC\t",
    )
    warehouse_store_pairs = [(n, n) for n in range(1, 9)] + [
        (1, 2),
        (1, 1),
        (3, 7),
        (4, 99),
        (99, 1),
    ]
    store_numbers = {
        1: "0001",
        2: "0002",
        3: "0003",
        4: "0004",
        5: " 0001",
        6: None,
        7: "0003",
        8: "0005",
    }
    tables = {
        "warehouses": [{"pk": 1}, {"pk": 2}, {"pk": 2}],
        "pos2warehouserel": [],
        "pointofservice": [],
        "addresses": [],
        "products": [
            {
                "pk": pk,
                "p_code": choice((f"S{pk}", f" S{pk} ", f"S{pk}\t", f" S{pk}", None)),
                "p_catalogversion": catalog_version,
            }
            for pk in range(1, 25)
            for catalog_version in generator.choices(
                ("online", "online", "staged", None), k=choice((1, 1, 2, 3))
            )
        ],
        "enumerationvalues": [
            {**row, "version_no": 5}
            for row in make_code_rows()
            if row["code"] != "ALLOCATED"
        ]
        + [
            {"pk": CODE_PKS["ALLOCATED"], "code": "ALLOCATED", "cir_isdeleted": True},
            {"pk": CODE_PKS["PACKED"], "code": "PACKED", "version_no": 5},
            {"pk": CODE_PKS["ON_HOLD"], "code": "PAUSED"},
            {"pk": CODE_PKS["SHIPPED"], "code": "DESPATCHED", "cir_iscurrent": False},
            {"pk": CODE_PKS["EXPRESS"], "code": "EXPRESS", "cir_iscurrent": False},
            {
                "pk": CODE_PKS["INSTORE_PICKUP"],
                "code": "COLLECT",
                "cir_iscurrent": False,
            },
            {
                "pk": CODE_PKS["NO_STOCK_FOUND"],
                "code": "NO_STOCK",
                "cir_iscurrent": False,
            },
            {"pk": CODE_PKS["home-standard"], "code": "home", "cir_iscurrent": False},
        ],
        "dim_date": make_calendar_rows(
            {
                day: choice(
                    (["VIC"], ["WA", "VIC", "VIC"], ["SA", None], ["vic"], None)
                )
                for day in _DAYS
            },
            without=("2023-12-24", "2024-05-10"),
        ),
        "dim_location": [
            make_location_row(),
            make_location_row("0002", "Western Australia", "WA", "Australia/Perth"),
            make_location_row("0003", "South Australia", "SA", "Australia/Adelaide"),
            make_location_row("0004", None, "VIC", "Australia/Nowhere"),
            make_location_row("0005", "Nowhere", None, None),
        ],
    }
    for pk in range(3, 10):
        tables["warehouses"] += generator.history("pk", [{"pk": pk}] * choice((1, 2)))
    for pk, (warehouse_pk, store_pk) in enumerate(warehouse_store_pairs):
        tables["pos2warehouserel"] += generator.history(
            "pk", [{"pk": pk, "targetpk": warehouse_pk, "sourcepk": store_pk}], 0.02
        )
    for pk, store_number in store_numbers.items():
        store = {"pk": pk, "p_storenumber": store_number, "p_address": pk}
        tables["pointofservice"] += generator.history(
            "pk", [{**store, "p_name": name} for name in ("Old", f"S{pk}")], 0.02
        )
    for pk in range(1, 220):
        address_versions = [
            {
                "pk": pk,
                "p_district": choice(state_names),
                "p_postalcode": "0800",
                "p_town": "Été",
            }
            for _ in range(2)
        ]
        tables["addresses"] += generator.history("pk", address_versions)
    return tables


def _add_order(
    generator: _DataGenerator, tables: dict[str, list[dict]], pk: int, num_orders: int
) -> None:
    choice = generator.choice
    created_ts = generator.moment()
    order_number = pk if generator.random() < 0.9 else 1
    line_keys = [pk * 100 + n for n in range(choice((0, 1, 2, 2, 3, 4, 9)))]
    tables["orders_all"] += generator.changing(
        "ord_pk",
        lambda: {
            "ord_pk": pk,
            "ord_no": choice([f"O{order_number}"] * 9 + [f"o{order_number} "]),
            "createdts": created_ts if generator.random() < 0.9 else generator.moment(),
            "p_user": choice([None] + [generator.randint(1, num_orders)] * 5),
            "p_fraudulent": choice([0] * 12 + [1, 2, None]),
            "p_originalversion": choice([None] * 12 + [1]),
            "p_deliverymode": choice([*DELIVERY_MODES, *DELIVERY_MODES, 999]),
            "p_subtotal": choice(("110", "110", "220", "19.99", "0", "-5")),
            "p_totaldiscounts": choice(("0", "10", "3.33", "-1")),
        },
    )
    for key in line_keys:
        tables["orderentries"] += generator.changing(
            "oren_pk",
            lambda key=key: {
                "oren_pk": key,
                "ord_pk": choice([pk] * 20 + [1, 9999]),
                "p_product": choice(
                    (1, generator.randint(1, 26), generator.randint(1, 26))
                ),
                "units_ordered": choice((1, 1, 2, 3, 0, -1)),
                "p_totalprice": choice(("110", "110", "19.99", "0", "-4.50")),
            },
        )
    for consignment_index in range(choice((0, 1, 1, 2, 2, 3))):
        key = pk * 10 + consignment_index
        replaced_pk = choice(
            [None] * 4 + [key - 10, key - 10, key - 1, key, key + 10, 99999]
        )
        order_pk = choice([pk] * 20 + [1])
        static_fields = {
            "con_pk": key,
            "con_no": f"C{order_number}-{consignment_index}",
            "ord_pk": order_pk,
            "p_replaces": replaced_pk,
        }
        tables["consignments"] += generator.history(
            "con_pk", _generate_consignment_states(generator, static_fields, created_ts)
        )
        for index, line_key in enumerate(
            generator.choices(
                [*line_keys, *line_keys, 100, 7], k=choice((0, 1, 2, 3, 6))
            )
        ):
            entry_keys = {
                "entry_pk": key * 10 + index,
                "con_pk": key,
                "oren_pk": line_key,
            }
            states = [
                {
                    **entry_keys,
                    "units_assigned": choice((1, 2, 3, 0)),
                    "units_completed": choice((None, 0, 1, 2, 3, -1)),
                }
                for _ in range(2)
            ]
            tables["consignmententries"] += generator.history("entry_pk", states)


def _generate_consignment_states(
    generator: _DataGenerator, static_fields: dict, created_ts
) -> list[dict]:
    choice = generator.choice
    sent_ts = choice([generator.after(created_ts)] * 30 + [at("2000-01-01")])
    state = {
        **static_fields,
        "p_warehouse": choice((1, 1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 77)),
        "p_ofcorderdeliverytype": choice(
            [*DELIVERY_TYPES * 3, "INSTORE_PICKUP", "INSTORE_PICKUP", 999]
        ),
        "p_shippingaddress": choice(
            (None, generator.randint(1, 230), generator.randint(1, 230))
        ),
        "p_carrier": choice(("Zéphyr Post", "ZÉPHYR POST ", "quickvan", " ", None)),
        "sent_ts": sent_ts,
        "promise_ts": choice([generator.after(sent_ts)] * 12 + [at("2099-12-31")]),
        "p_status": choice(STATUSES),
        "modifiedts": created_ts,
    }
    states = []
    for _ in range(generator.randint(1, 6)):
        state = {
            **state,
            "modifiedts": generator.after(state["modifiedts"]),
            "p_shippitprice": choice(("5", "9.95", "-1")),
        }
        state["p_status"] = choice(
            (state["p_status"], choice(STATUSES), choice(STATUSES))
        )
        state["p_rejectreason"] = choice([None] * 6 + REJECT_REASONS)
        state["p_warehouse"] = choice([state["p_warehouse"]] * 12 + [2])
        for column, probability in {
            "picked_ts": 0.4,
            "packed_ts": 0.4,
            "ready_ts": 0.3,
            "cancel_ts": 0.07,
        }.items():
            if generator.random() < probability:
                state[column] = generator.after(max(sent_ts, created_ts))
        states.append(state)
    return states

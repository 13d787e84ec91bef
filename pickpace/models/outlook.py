"""Outcome probabilities for open consignments, estimated from each warehouse's status transitions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from pickpace.operators.histories import choose_block_size, with_next_value
from pickpace.operators.joins import collapse_to_weighted
from pickpace.operators.records import build_status_intervals
from pickpace.rules import CANCELLED, FINISHED_STATUSES
from pickpace.sources.extract import Extract

_OUTLOOK_SCHEMA = "p_warehouse bigint, status string, moves bigint, cancel_chance double, finish_chance double"


def open_status_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that a consignment ends cancelled or finished, per warehouse and open status."""
    return build_open_status_outlook(Extract.open(spark, folder))


def build_open_status_outlook(extract: Extract) -> DataFrame:
    """Model transitions between consecutive non-null status intervals, assigned to the earlier one's warehouse."""
    block_size = choose_block_size(extract.consignments)
    intervals = with_next_value(
        build_status_intervals(extract, block_size).filter("status IS NOT NULL"),
        "con_pk",
        "status",
        block_size,
    )
    transitions = intervals.filter(
        isnotnull("next_status") & ~col("status").isin(CANCELLED, *FINISHED_STATUSES)
    )
    return compute_absorption_probabilities(
        collapse_to_weighted(transitions, "p_warehouse", "status", "next_status")
    )


def compute_absorption_probabilities(transitions: DataFrame) -> DataFrame:
    """Solve each warehouse's absorbing Markov chain. A group holds one weighted row per pair of statuses."""

    def solve_markov_chain(group: pa.Table) -> pa.Table:
        sources = group["status"].to_pylist()
        targets = group["next_status"].to_pylist()
        statuses = sorted(set(sources))
        size = len(statuses)
        # Matrix columns: statuses with outgoing transitions, then cancelled, finished, and all other dead-end statuses.
        state_index = {
            CANCELLED: size,
            **dict.fromkeys(FINISHED_STATUSES, size + 1),
            **{name: i for i, name in enumerate(statuses)},
        }
        counts = np.zeros((size, size + 3), dtype=np.int64)
        indices = [state_index[name] for name in sources], [
            state_index.get(name, size + 2) for name in targets
        ]
        np.add.at(counts, indices, group["weight"].to_numpy())
        transition_matrix = counts / counts.sum(axis=1, keepdims=True)

        # A cycle that can't reach a terminal status would make the system singular. Its probabilities are 0.
        reaches_terminal = transition_matrix[:, size : size + 2].any(axis=1)
        for _ in range(size):
            reaches_terminal |= transition_matrix[:, :size] @ reaches_terminal > 0
        transient_matrix = transition_matrix[:, :size] * reaches_terminal
        probabilities = np.linalg.solve(
            np.eye(size) - transient_matrix, transition_matrix[:, size : size + 2]
        ).clip(0, 1)
        return pa.table(
            {
                "p_warehouse": pa.repeat(group["p_warehouse"][0], size),
                "status": statuses,
                "moves": counts.sum(axis=1),
                "cancel_chance": probabilities[:, 0],
                "finish_chance": np.minimum(
                    probabilities[:, 1], 1 - probabilities[:, 0]
                ),
            }
        )

    return transitions.groupBy("p_warehouse").applyInArrow(
        solve_markov_chain, _OUTLOOK_SCHEMA
    )

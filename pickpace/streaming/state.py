"""Stateful streaming operators."""

from pyspark.sql import Column, DataFrame

from pickpace.operators.versions import newest


def track_consignment_states(
    changes: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """For each consignment in a micro-batch, return ``columns`` from its highest version so far, and ``aggregates``."""
    return newest(changes, "con_pk", *columns, **aggregates)


def deduplicate_stream(events: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. No watermark, so late rows are kept."""
    return events.dropDuplicates()

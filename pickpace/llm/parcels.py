"""Shuffle large numbers of small integer records as compressed blocks.

Each Spark row costs tens of bytes and about a microsecond per shuffle, which is too expensive for every token in a
corpus. Instead, each task packs all its records for a destination into a single row. Records are the columns of an
int64 matrix whose first row holds the destination address, which serves as the shuffle key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pickpace.functions.columns import ColumnOrName
from pickpace.llm.arrays import changes, mix64

Batches = Iterator[pa.RecordBatch]

_PAYLOAD_SCHEMA = "address bigint, parcel binary"

# Maximum number of payloads per block of records. With more addresses, records go through intermediate shuffles.
FAN_OUT = 1024

# Target number of records to decompress at a time.
BLOCK_RECORDS = 1 << 20


def compress_matrix(records: np.ndarray) -> bytes:
    """Compress a matrix in byte-plane order, so that unused high bytes take almost no space."""
    planes = (
        np.ascontiguousarray(records, "<i8")
        .view(np.uint8)
        .reshape(*records.shape, 8)
        .transpose(0, 2, 1)
    )
    return bytes([len(records)]) + zstandard.compress(planes.tobytes(), 1)


def decompress_matrix(parcel: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(parcel[1:]), np.uint8).reshape(
        parcel[0], 8, -1
    )
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def post(
    rows: DataFrame, produce: Callable[[Batches], Iterable[np.ndarray]], addresses: int
) -> DataFrame:
    """Apply ``produce`` to each partition and pack its records into rows of ``address`` and compressed ``parcel``.

    ``addresses`` is the approximate number of distinct addresses. Records emitted in the same block for the same
    address keep their order.
    """
    routes_per_stage = [
        FAN_OUT**stage for stage in range(1, 7) if FAN_OUT**stage < addresses
    ]
    for routes in routes_per_stage:
        rows = rows.mapInArrow(
            partial(_serialize_records, produce, routes), _PAYLOAD_SCHEMA
        )
        rows = repartition_by_address(rows)
        produce = _iter_relayed_blocks
    return rows.mapInArrow(partial(_serialize_records, produce, None), _PAYLOAD_SCHEMA)


def repartition_by_address(rows: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Repartition and sort by ``address`` so that :func:`group_by_address` can stream each group."""
    return rows.repartition("address").sortWithinPartitions("address", *order)


def group_by_address(batches: Batches) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby(iter_rows(batches), itemgetter("address"))


def iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def iter_record_blocks(rows: Iterable[dict]) -> Iterator[np.ndarray]:
    """Decompress each row's payload and yield the records in blocks of bounded size."""
    buffer, num_records = [], 0
    for row in rows:
        buffer.append(decompress_matrix(row["parcel"]))
        num_records += buffer[-1].shape[1]
        if num_records >= BLOCK_RECORDS:
            block = np.hstack(buffer)
            buffer = []
            num_records = 0
            yield block
    if buffer:
        block, buffer = np.hstack(buffer), []
        yield block


def _iter_relayed_blocks(batches: Batches) -> Iterator[np.ndarray]:
    return (
        block
        for _, rows in group_by_address(batches)
        for block in iter_record_blocks(rows)
    )


def _serialize_records(
    produce: Callable[[Batches], Iterable[np.ndarray]],
    routes: int | None,
    batches: Batches,
) -> Batches:
    for records in produce(batches):
        shuffle_keys = (
            (mix64(records[0]) % np.uint64(routes)).view(np.int64)
            if routes
            else records[0]
        )
        order = np.argsort(shuffle_keys, kind="stable")
        starts = np.flatnonzero(changes(shuffle_keys[order]))
        payloads = [
            compress_matrix(records[:, indices])
            for indices in np.split(order, starts)[1:]
        ]
        yield pa.record_batch(
            {
                "address": shuffle_keys[order[starts]],
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

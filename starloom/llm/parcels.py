"""Aggregations and joins on 64-bit keys, for tables with about as many entries as the corpus has words.

Each row holds a *parcel*: all entries that one block sends to one shard, with each column's values packed into a
single binary value. This avoids the shuffle overhead of one row per entry. In the worst case, with more shards than
a block has entries, it degrades to one row per entry. A block sends each key once, so hot keys cause no skew.
Keys are range-partitioned into shards, so one sort both groups and partitions them, and tables need no index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    find_run_starts,
)

ColumnArrays = dict[str, np.ndarray]


def pack(numbers: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack each slice of ``numbers`` between consecutive ``bounds`` into a binary value. Defaults to one slice."""
    return to_binary_array(
        numbers,
        (np.array([0, len(numbers)]) if bounds is None else bounds) * numbers.itemsize,
    )


def unpack(packed: pa.ChunkedArray, dtype: type = np.uint64) -> np.ndarray:
    """Unpack all binary values into one flat array of ``dtype``."""
    return to_byte_buffer(
        packed.chunk(0) if packed.num_chunks == 1 else packed.combine_chunks()
    )[0].view(dtype)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each key. Shard ids are non-decreasing in key order."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def pack_by_shard(
    entries: ColumnArrays, keys: np.ndarray, num_shards: int, **labels: object
) -> pa.Table:
    """Pack entries into one row per non-empty ``shard``, adding ``labels`` as constant columns.

    ``keys`` must be sorted in ascending order.
    """
    shard_ids = assign_shards(keys, num_shards)
    starts = find_run_starts(shard_ids)
    columns = {
        name: pa.repeat(label, len(starts)) for name, label in labels.items()
    } | {"shard": shard_ids[starts]}
    return pa.table(
        columns
        | {
            name: pack(values, np.r_[starts, len(keys)])
            for name, values in entries.items()
        }
    )


def sum_by_key(
    entries: ColumnArrays, keys: np.ndarray, sum_cols: Sequence[str]
) -> tuple[ColumnArrays, np.ndarray]:
    """Sum ``sum_cols`` by key, and return one entry per distinct key along with those keys in ascending order.

    All other columns must be functionally dependent on the key.
    """
    sort_indices = np.argsort(keys)
    starts = find_run_starts(keys[sort_indices])
    unique_indices = sort_indices[starts]
    return {
        name: (
            np.add.reduceat(column[sort_indices], starts, dtype=column.dtype)
            if name in sum_cols
            else column[unique_indices]
        )
        for name, column in entries.items()
    }, keys[unique_indices]


def look_up(
    blocks: DataFrame,
    get_keys: Callable[[pa.Table], Sequence[np.ndarray]],
    tables: DataFrame,
    names_by_order: Mapping[int, Sequence[str]],
    num_shards: int,
    build_result: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Look up each block's keys in the sharded ``tables``.

    ``build_result`` is called with each row of ``blocks`` and, per order, a mapping from table name to the values of
    its keys. Missing keys yield NaN. ``names_by_order`` lists the tables to read for each order, and ``get_keys``
    returns a block's keys for those orders in the same sequence.

    Each row of ``blocks`` must have a unique ``block`` and at least one key. ``tables`` has one row per ``name``,
    ``order`` and ``shard``, with packed ``key`` and ``value`` arrays in ascending key order. Responses contain only
    values, in the order of the requested keys, so each block recomputes its keys to match them up.
    """
    columns = {
        f"{name}_{order}": (name, order)
        for order, names in names_by_order.items()
        for name in names
    }

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (pa.table(batch.slice(i, 1)) for i in range(len(batch))):
                keys = {
                    f"key_{order}": arr
                    for order, arr in zip(names_by_order, get_keys(row), strict=True)
                }
                yield _build_lookup_requests(row["block"][0], keys, num_shards)

    def build_responses(shard_tables: pa.Table, shard_requests: pa.Table) -> pa.Table:
        responses = shard_requests.select(["block", "shard"])
        for column, (name, order) in columns.items():
            table = shard_tables.filter(
                pc.and_(
                    pc.equal(shard_tables["name"], name),
                    pc.equal(shard_tables["order"], order),
                )
            )
            responses = responses.append_column(
                column, _lookup_values(shard_requests[f"key_{order}"], table)
            )
        return responses

    def merge_responses(row: pa.Table, responses: pa.Table) -> pa.Table:
        indices_by_order, responses = zip(
            names_by_order, map(_response_indices, get_keys(row))
        ), responses.sort_by("shard")
        values_by_order = (
            {
                name: unpack(responses[f"{name}_{order}"], float)[indices]
                for name in names_by_order[order]
            }
            for order, indices in indices_by_order
        )
        return build_result(row, *values_by_order)

    is_requested = F.concat_ws("_", "name", "order").isin(*columns)
    tables_by_shard = (
        tables.filter(is_requested)
        .select("name", "order", "shard", "key", "value")
        .groupBy("shard")
    )
    request_fields = ", ".join(f"key_{order} binary" for order in names_by_order)
    requests = blocks.mapInArrow(
        build_requests, f"block long, shard long, {request_fields}"
    ).groupBy("shard")
    response_fields = ", ".join(f"{column} binary" for column in columns)
    responses = tables_by_shard.cogroup(requests).applyInArrow(
        build_responses, f"block long, shard long, {response_fields}"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(merge_responses, schema)
    )


def _build_lookup_requests(
    block_id: pa.Scalar, keys: ColumnArrays, num_shards: int
) -> pa.RecordBatch:
    """Build one request row per shard that owns any of the keys, with its distinct keys packed in each column."""
    unique_keys = [
        sorted_keys[find_run_starts(sorted_keys)]
        for sorted_keys in map(np.sort, keys.values())
    ]
    shard_ids = [assign_shards(column_keys, num_shards) for column_keys in unique_keys]
    target_shards = np.unique(
        np.concatenate([ids[find_run_starts(ids)] for ids in shard_ids])
    )
    packed_keys = map(
        pack,
        unique_keys,
        (np.searchsorted(ids, np.r_[target_shards, num_shards]) for ids in shard_ids),
    )
    return pa.record_batch(
        [
            pa.repeat(block_id, len(target_shards)),
            pa.array(target_shards),
            *packed_keys,
        ],
        ["block", "shard", *keys],
    )


def _lookup_values(packed_keys: pa.ChunkedArray, table: pa.Table) -> pa.Array:
    """Look up each packed key array in a shard's table and return the packed values, with NaN for missing keys."""
    keys = unpack(packed_keys)
    table_keys = unpack(table["key"])
    indices = np.searchsorted(table_keys, keys)
    if len(table_keys):
        indices[table_keys.take(indices, mode="clip") != keys] = len(table_keys)
    bounds = lengths_to_offsets(
        pc.binary_length(packed_keys).to_numpy() // keys.itemsize
    )
    return pack(np.r_[unpack(table["value"], float), np.nan][indices], bounds)


def _response_indices(keys: np.ndarray) -> np.ndarray:
    """Return each key's index into the concatenated shard responses, which is its zero-based dense rank."""
    sort_indices = np.argsort(keys)
    sorted_keys = keys[sort_indices]
    ranks = np.zeros(len(keys), np.intp)
    ranks[sort_indices[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
    return ranks

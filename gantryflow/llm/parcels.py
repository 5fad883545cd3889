"""Shuffle billions of small records as compressed columnar messages instead of individual rows.

A *block* is a few megabytes of documents and a *shard* is a hash partition of keys. A block sends
each distinct key once to that key's shard, which responds to all blocks. Even a hot key therefore
costs only one record per block, and a record takes a few bytes where a shuffled row takes dozens.
All records for one (block, shard) pair are serialized into the ``parcel`` column of a single row,
called a *message*.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gantryflow.llm.arrays import find_run_bounds

MESSAGE_SCHEMA = "block long, shard long, parcel binary"

Columns = Mapping[str, np.ndarray | pa.Array]


def _serialize_records(records: pa.Table) -> bytes:
    numeric_columns = [
        field.name for field in records.schema if pa.types.is_primitive(field.type)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        records,
        sink,
        compression="zstd",
        use_byte_stream_split=numeric_columns,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def encode_messages(
    columns: Columns, block: int | np.ndarray, shard: int | np.ndarray
) -> pa.Table:
    """Encode records as ``MESSAGE_SCHEMA`` rows. Records must be contiguous by (block, shard)."""
    records = pa.table(dict(columns))
    blocks, shards = (np.broadcast_to(ids, len(records)) for ids in (block, shard))
    starts, ends = find_run_bounds(blocks, shards)
    payloads = [
        _serialize_records(records[start:end]) for start, end in zip(starts, ends)
    ]
    return pa.table(
        {
            "block": blocks[starts].astype(np.int64),
            "shard": shards[starts].astype(np.int64),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def decode_messages(messages: pa.Table) -> Columns:
    """Decode messages into record columns plus ``block``, ordered by block and then by shard.

    A block that sends its requests in shard order therefore receives the responses in the same
    order. If there are no messages, every column is empty.
    """
    columns = defaultdict(lambda: np.empty(0, np.int64))
    if len(messages):
        messages = messages.sort_by([("block", "ascending"), ("shard", "ascending")])
        files = (
            pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
            for payload in messages["parcel"]
        )
        tables = [file.read(use_threads=False) for file in files]
        records = pa.concat_tables(tables)
        for name, values in zip(records.column_names, records.columns):
            is_numeric = pa.types.is_primitive(values.type)
            columns[name] = values.to_numpy() if is_numeric else values.combine_chunks()
        columns["block"] = np.repeat(
            messages["block"].to_numpy(), [len(table) for table in tables]
        )
    return columns


def get_group_key(group: pa.Table, column: str) -> int:
    """Return the grouping key (``block`` or ``shard``) shared by all rows in a group."""
    return group[column][0].as_py()

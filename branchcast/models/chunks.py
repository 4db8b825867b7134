"""Serialize rows into compressed chunks, so Spark transfers one value instead of thousands."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from branchcast.functions.numbers import zero_if_null
from branchcast.llm.batches import prepare_workers
from branchcast.models.features import FEATURES
from branchcast.schemas import BIGINT, TEXT, schema_of

FOREST_KEY = "forest_key"
CHUNKS_SCHEMA = schema_of(
    packed=BinaryType(), sizes=ArrayType(schema_of(forest=TEXT, rows=BIGINT))
)

ForestMembershipFn = Callable[[pa.Table], Iterator[tuple[str, np.ndarray]]]


def serialize_table(rows: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def concat_promoted_tables(tables: Iterable[pa.Table]) -> pa.Table:
    """Concatenate tables, promoting numeric types that differ after ``downcast_columns``."""
    return pa.concat_tables(tables, promote_options="permissive").combine_chunks()


def downcast_array(values: np.ndarray) -> np.ndarray:
    """Downcast values to the smallest lossless integer type, if there is one."""
    if values.dtype.kind == "f" and (values != np.rint(values)).any():
        return values
    return values.astype(
        np.min_scalar_type(min(int(values.min()), -max(int(values.max()), 0) - 1))
    )


def downcast_columns(rows: pa.Table, columns: Iterable[str]) -> pa.Table:
    """Apply ``downcast_array`` to the given columns, skipping any that are missing."""
    for name in set(columns) & set(rows.column_names):
        rows = rows.set_column(
            rows.column_names.index(name), name, [downcast_array(rows[name].to_numpy())]
        )
    return rows


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of approximately ``n_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= n_rows:
            rows = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            n_buffered = 0
            yield rows
    if n_buffered:
        yield pa.Table.from_batches(buffer).combine_chunks()


def by_forest(rows: pa.Table) -> Iterator[tuple[str, np.ndarray]]:
    """Group a chunk by forest, returning (forest key, row indices) pairs."""
    forests = pc.dictionary_encode(rows[FOREST_KEY].combine_chunks())
    codes = forests.indices.to_numpy()
    indices = np.split(
        np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()[:-1]
    )
    return zip(forests.dictionary.to_pylist(), indices)


def by_nested_forest(
    rows: pa.Table, forests: Sequence[str]
) -> Iterator[tuple[str, np.ndarray]]:
    """Like ``by_forest``, but each of ``forests`` also includes the rows of all preceding ones."""
    indices_by_forest = dict(by_forest(rows))
    is_member = np.zeros(len(rows), bool)
    for forest in forests:
        is_member[indices_by_forest.get(forest, [])] = True
        if is_member.any():
            yield forest, np.flatnonzero(is_member)


def chunked(
    rows: DataFrame,
    n_rows: int,
    preprocess: Callable[[pa.Table], pa.Table] | None = None,
    members: ForestMembershipFn = by_forest,
) -> DataFrame:
    """Serialize each partition into ``CHUNKS_SCHEMA`` chunks of approximately ``n_rows`` rows."""
    prepare_workers(rows.sparkSession)
    schema = to_arrow_schema(CHUNKS_SCHEMA)

    def encode_forest_key(batch: pa.RecordBatch) -> pa.RecordBatch:
        forests = batch[FOREST_KEY].dictionary_encode()
        return batch.drop_columns(FOREST_KEY).append_column(FOREST_KEY, forests)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(map(encode_forest_key, batches), n_rows):
            sizes = [(forest, len(indices)) for forest, indices in members(chunk)]
            packed = serialize_table(
                preprocess(chunk) if preprocess else downcast_columns(chunk, FEATURES)
            )
            yield pa.record_batch([[packed], [sizes]], schema=schema)

    return rows.mapInArrow(serialize_partition, CHUNKS_SCHEMA)


def sum_chunk_rows() -> Column:
    """Return an aggregate expression for the total row count across ``CHUNKS_SCHEMA`` chunks."""
    return zero_if_null(
        F.sum(aggregate("sizes.rows", lit(0).cast("long"), lambda acc, x: acc + x))
    )


def map_chunks(
    chunks: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to one chunk at a time and return the resulting rows."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                if output_rows := list(func(*batch.slice(index, 1).to_pylist())):
                    yield pa.record_batch(
                        list(map(list, zip(*output_rows))), schema=arrow_schema
                    )

    return chunks.drop("sizes").mapInArrow(process_partition, schema)

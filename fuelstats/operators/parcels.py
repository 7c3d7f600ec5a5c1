"""Exact counts and quantiles of large tables, shuffled as compressed Arrow batches.

Map-side aggregation saves little when nearly every row is distinct. Instead, each task
hash-partitions its rows by key into one block per shard, Spark shuffles the blocks, and each shard
is aggregated in Arrow. The hash is only used for routing; grouping compares the full keys.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, xxhash64
from pyspark.sql.types import StructType

from fuelstats.functions.cells import quoted
from fuelstats.operators.partitioning import (
    grouping_task_count,
    repartition_for_grouping,
)
from fuelstats.operators.tally import WEIGHT, count_by

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of Arrow data that a task buffers before splitting it into blocks.
_CHUNK_BYTES = 32 * 1024**2

# Blocks are dictionary-encoded with 16-bit indices, which limits their row count.
_MAX_BLOCK_ROWS = 2**16 - 1

# Fewer shards mean larger blocks, which compress better. Above this count, shards grow to the size
# of two grouping tasks before more are added.
_SMALL_SHARD_COUNT = 64
_TASKS_PER_LARGE_SHARD = 2

# With more shards, blocks would hold too few rows to save space over a regular shuffle.
_MAX_SHARDS = 8_192

# Types with the same equality semantics in Arrow and Spark.
_PRIMITIVE_TYPES = {"string", "double", "int", "bigint", "boolean"}

Batches = Iterable[pa.RecordBatch]
TableTransform = Callable[[pa.Table], pa.Table]


def shard_count(df: DataFrame, source: DataFrame | None = None) -> int:
    """Return the shard count from the size of ``source``, or 0 if ``df`` should not be sharded."""
    num_tasks = grouping_task_count(df if source is None else source)
    shards = min(
        num_tasks, max(_SMALL_SHARD_COUNT, num_tasks // _TASKS_PER_LARGE_SHARD)
    )
    all_primitive = all(dtype in _PRIMITIVE_TYPES for _, dtype in df.dtypes)
    return shards if all_primitive and shards <= _MAX_SHARDS else 0


def cluster_by_keys(df: DataFrame, keys: Sequence[str], source: DataFrame) -> DataFrame:
    """Cluster ``df`` by ``keys`` if the ``source`` it is scanned from is large.

    Clustered rows compress well and improve map-side aggregation in later shuffles. Hot keys are
    salted across all shards by scan position, which is deterministic across task retries.
    """
    if not (shards := shard_count(df, source)):
        return df
    value_cols = [name for name in df.columns if name not in keys]
    keyed = df.select(*map(quoted, [*keys, *value_cols]))
    key_cols = _positional_names(keyed)[: len(keys)]

    def sort_by_keys(table: pa.Table) -> pa.Table:
        groups = _group_row_indices(table, key_cols).sort_by(
            [(key, "ascending") for key in key_cols]
        )
        return table.take(groups["row_list"].combine_chunks().flatten())

    blocks = _shuffle_blocks(
        keyed, len(keys), shards, lambda chunk: _salt_hot_keys(chunk, shards)
    )
    return _map_shards(blocks, sort_by_keys, keyed.schema).select(
        *map(quoted, df.columns)
    )


def sharded_count_by(
    df: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str] = (),
    omitted: Sequence[str] = (),
) -> DataFrame:
    """Count rows and sum the integer ``sum_cols`` by ``keys``, in tasks of bounded size.

    Keys listed in ``omitted`` are used for grouping but dropped from the result.
    """
    weight = col(WEIGHT) if WEIGHT in df.columns else lit(1)
    measures = [weight.alias(WEIGHT), *map(quoted, sum_cols)]
    projected = df.select(*_normalize_keys(df, keys), *measures)
    if not (shards := shard_count(projected)):
        quoted_keys = [*map(quoted, keys)]
        sums = (F.sum(quoted(name)).alias(name) for name in sum_cols)
        return count_by(
            repartition_for_grouping(df, quoted_keys), quoted_keys, *sums
        ).drop(*omitted)
    aliases = _positional_names(projected)
    key_cols = aliases[: len(keys)]
    measure_cols = aliases[len(keys) :]
    output_keys = {
        alias: key
        for alias, key in zip(key_cols, keys, strict=True)
        if key not in omitted
    }

    def sum_by_keys(table: pa.Table) -> pa.Table:
        group_cols = [name for name in table.column_names if name not in measure_cols]
        sums = table.group_by(group_cols, use_threads=False).aggregate(
            [(n, "sum") for n in measure_cols]
        )
        return sums.rename_columns({f"{name}_sum": name for name in measure_cols})

    schema = StructType([projected.schema[key] for key in output_keys.values()])
    for name in (WEIGHT, *sum_cols):
        schema.add(name, "long")
    blocks = _shuffle_blocks(projected, len(keys), shards, sum_by_keys)
    return _map_shards(
        blocks,
        lambda table: sum_by_keys(table).select([*output_keys, *measure_cols]),
        schema,
    )


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    shards: int,
) -> DataFrame:
    """Compute each group's ``WEIGHT`` and named quantiles, given as (column, probability) pairs.

    Every group must fit in a single task. Results match Spark's ``percentile``.
    """
    value_cols = list(dict.fromkeys(column for column, _ in quantiles.values()))
    projected = df.select(
        *_normalize_keys(df, keys), *(col(c).cast("double") for c in value_cols)
    )
    key_cols = _positional_names(projected)[: len(keys)]
    specs = [
        (len(keys) + value_cols.index(column), prob)
        for column, prob in quantiles.values()
    ]

    def compute_shard_quantiles(table: pa.Table) -> pa.Table:
        groups = _group_row_indices(table, key_cols)
        row_indices = groups["row_list"].combine_chunks()
        group_ids = np.empty(len(table), np.int64)
        group_ids[row_indices.flatten().to_numpy()] = (
            row_indices.value_parent_indices().to_numpy()
        )
        results = [
            _quantile_per_group(table[index], group_ids, len(groups), prob)
            for index, prob in specs
        ]
        arrays = [
            *groups.select(key_cols).columns,
            row_indices.value_lengths().cast(pa.int64()),
            *results,
        ]
        return pa.table(arrays, names=[str(index) for index in range(len(arrays))])

    schema = StructType([projected.schema[key] for key in keys]).add(WEIGHT, "long")
    for name in quantiles:
        schema.add(name, "double")
    return _map_shards(
        _shuffle_blocks(projected, len(keys), shards, lambda table: table),
        compute_shard_quantiles,
        schema,
    )


def _normalize_keys(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return the key columns with -0.0 and NaN normalised, since Arrow compares doubles bitwise."""
    dtypes, nan = dict(df.dtypes), lit(float("nan"))
    columns = {key: col(quoted(key)) for key in keys}
    return [
        nanvl(column + 0.0, nan).alias(key) if dtypes[key] == "double" else column
        for key, column in columns.items()
    ]


def _positional_names(df: DataFrame) -> list[str]:
    """Return positional column names, since Arrow parses dotted names as nested field paths."""
    return [f"c{index}" for index in range(len(df.columns))]


def _group_row_indices(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Group by ``keys`` and collect each group's row indices as ``row_list``."""
    indexed = table.select(keys).append_column("row", pa.array(np.arange(len(table))))
    return indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])


def _salt_hot_keys(chunk: pa.Table, shards: int) -> pa.Table:
    """Assign evenly spaced hashes to rows whose key would fill at least half a block."""
    hashes = chunk["hash"].to_numpy().astype(np.uint64)
    _, key_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    hot_rows = np.flatnonzero(counts[key_ids] * 2 * shards >= len(chunk))
    hashes[hot_rows] = np.arange(len(hot_rows), dtype=np.uint64) * (
        2**64 // (len(hot_rows) + 2)
    )
    return chunk.drop_columns("hash").append_column("hash", pa.array(hashes))


def _shuffle_blocks(
    df: DataFrame, key_count: int, shards: int, map_chunk: TableTransform
) -> DataFrame:
    """Shuffle ``df`` as compressed blocks, one partition per shard. Key columns must come first."""

    def encode_blocks(batches: Batches) -> Batches:
        for chunk in map(map_chunk, _chunk_batches(batches)):
            hashes = chunk["hash"].to_numpy().view(np.uint64)
            # Sorting by hash makes equal keys adjacent, which improves compression.
            sort_indices = np.argsort(hashes)
            row_shards = ((hashes[sort_indices] >> 32) * shards >> 32).astype(np.int32)
            sorted_chunk = (
                chunk.drop_columns("hash").combine_chunks().take(sort_indices)
            )
            shard_ids, starts, lengths = np.unique(
                row_shards, return_index=True, return_counts=True
            )
            blocks = [
                (shard_id, *_serialize_compressed(batch))
                for shard_id, start, length in zip(
                    shard_ids, starts, lengths, strict=True
                )
                for batch in sorted_chunk.slice(start, length).to_batches(
                    _MAX_BLOCK_ROWS
                )
            ]
            columns = [pa.array(column) for column in zip(*blocks, strict=True)]
            yield pa.record_batch(columns, names=["shard", "size", "parcel"])

    aliases = _positional_names(df)
    hashed = df.toDF(*aliases).withColumn("hash", xxhash64(*aliases[:key_count]))
    blocks = hashed.mapInArrow(encode_blocks, "shard int, size bigint, parcel binary")
    return blocks.repartitionById(shards, "shard")


def _map_shards(
    blocks: DataFrame, transform: TableTransform, schema: StructType
) -> DataFrame:
    output_cols = schema.names

    def process_shard(batches: Batches) -> Batches:
        tables = [
            pa.ipc.open_stream(
                pa.decompress(block.as_buffer(), size, "zstd")
            ).read_all()
            for batch in batches
            for size, block in zip(
                batch["size"].to_pylist(), batch["parcel"], strict=True
            )
        ]
        if tables:
            decoded_schema = pa.schema(
                (field.name, field.type.value_type) for field in tables[0].schema
            )
            result = transform(
                pa.concat_tables(tables).cast(decoded_schema).combine_chunks()
            )
            yield from result.rename_columns(output_cols).to_batches(_MAX_BLOCK_ROWS)

    return blocks.mapInArrow(process_shard, schema.toNullable())


def _chunk_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_compressed(batch: pa.RecordBatch) -> tuple[int, bytes]:
    columns = [
        c.dictionary_encode().cast(pa.dictionary(pa.uint16(), c.type))
        for c in batch.columns
    ]
    encoded = pa.record_batch(columns, names=batch.schema.names)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, encoded.schema) as stream:
        stream.write_batch(encoded)
    uncompressed = sink.getvalue()
    return uncompressed.size, pa.compress(uncompressed, "zstd", asbytes=True)


def _quantile_per_group(
    column: pa.ChunkedArray, group_ids: np.ndarray, num_groups: int, prob: float
) -> pa.Array:
    """Compute a quantile of the non-null values in each group."""
    values = column.drop_null().to_numpy()
    group_ids = group_ids[column.is_valid().to_numpy()]
    if not (n := len(values)):
        return pa.nulls(num_groups, pa.float64())
    sort_indices = np.argsort(values)
    sorted_values = values[sort_indices][
        np.sort(group_ids[sort_indices] * n + np.arange(n)) % n
    ]
    sizes = np.bincount(group_ids, minlength=num_groups)
    position = prob * (sizes - 1)
    starts = np.cumsum(sizes) - sizes
    low, high = np.floor(position), np.ceil(position)
    low_value, high_value = (
        sorted_values.take(starts + offset.astype(int), mode="clip")
        for offset in (low, high)
    )
    with np.errstate(invalid="ignore"):
        interpolated = (high - position) * low_value + (position - low) * high_value
    return pa.array(
        np.where(low_value == high_value, low_value, interpolated), mask=sizes == 0
    )

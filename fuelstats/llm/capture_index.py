"""Build a sorted index of captures from many archives using an external merge sort.

Each task sorts its captures into runs and splits them at shared range boundaries. A shuffle
groups the runs for each key range into a block, and a loser tree (Knuth, The Art of Computer
Programming, section 5.4.1) merges them without re-sorting. Boundaries fall between individual
captures, so a URL with a very long history spans several blocks.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from fuelstats.llm import arrays
from fuelstats.llm.arrays import Batches
from fuelstats.llm.frames import get_shuffle_partitions
from fuelstats.workspace import checkpoint

DEFAULT_BLOCK_CAPTURES = 100_000

# Cap on the keys sampled to choose range boundaries. Boundaries only affect block size balance.
_MAX_SAMPLED_KEYS = 1_000_000
_SAMPLED_KEYS_PER_BLOCK = 20

_ADDED_COLUMNS = ("url_key", "block", "place", "visit")


def build_capture_histories(
    captures: DataFrame, captures_per_block: int = DEFAULT_BLOCK_CAPTURES
) -> DataFrame:
    """Add ``url_key``, ``block``, ``place`` and ``visit`` to the captures from ``read_archives``.

    Ordering by ``block`` and ``place`` sorts the rows by URL key, time, page id and location.
    ``visit`` is the 1-based row number within each URL key. Nulls sort as an empty string or 0,
    duplicate rows are adjacent, and existing columns with the added names are replaced.
    """
    captures = captures.drop(*_ADDED_COLUMNS)
    sort_key = struct(
        coalesce("url", lit("")).alias("url"),
        coalesce(unix_micros("captured_at"), lit(0)).alias("time"),
        coalesce("page_id", lit(0)).alias("page_id"),
        coalesce("archive", lit("")).alias("archive"),
        coalesce("offset", lit(0)).alias("offset"),
    )
    keyed_df = checkpoint(
        captures.select(sort_key.alias("key"), struct("*").alias("capture"))
    )
    boundaries = keyed_df.sparkSession.sparkContext.broadcast(
        _compute_block_boundaries(keyed_df, captures_per_block)
    )

    def build_sorted_runs(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.set_column(0, "key", _with_url_keys(batch["key"]))
            keys = _to_tuples(batch["key"])
            sort_indices = sorted(range(len(keys)), key=keys.__getitem__)
            blocks = np.array(
                [bisect_left(boundaries.value, keys[idx]) for idx in sort_indices]
            )
            bounds = arrays.find_run_bounds(blocks)
            runs = arrays.to_list_array(
                batch.take(sort_indices).to_struct_array(), bounds
            )
            yield pa.record_batch({"block": blocks[bounds[:-1]], "run": runs})

    run_schema = (
        StructType().add("block", "long").add("run", ArrayType(keyed_df.schema))
    )
    merged_schema = StructType.fromDDL(
        "url_key string, block bigint, place bigint, visit bigint"
    )
    arrow_schema = to_arrow_schema(merged_schema.add(keyed_df.schema["capture"]))
    merged_df = (
        keyed_df.mapInArrow(build_sorted_runs, run_schema)
        .groupBy("block")
        .applyInArrow(
            lambda block_runs: _merge_block(block_runs).cast(arrow_schema),
            merged_schema,
        )
    )
    return _add_visit_offsets(checkpoint(merged_df)).select(
        "capture.*", *_ADDED_COLUMNS
    )


def url_key(url: str) -> str:
    """Canonicalize a URL into a SURT-style key, so that hosts in the same domain sort together.

    Lowercase the URL, strip ``www``, reverse the host and sort the query parameters. Drop the
    scheme, user, default port, trailing slash and fragment. A URL with no host is only lowercased.
    """
    url = url.lower()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    key = ",".join(reversed(re.sub(r"\Awww\d*\.", "", host.strip(".")).split(".")))
    if port is not None and (parts.scheme, port) not in (("http", 80), ("https", 443)):
        key += f":{port}"
    query = "&".join(sorted(filter(None, parts.query.split("&"))))
    return f"{key}){parts.path.rstrip('/') or '/'}" + (f"?{query}" if query else "")


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs of non-``None`` items using a loser tree, with one comparison per level.

    Each internal node stores the run that lost the comparison there. When the winning run
    advances, only the comparisons on the path from its leaf to the root are repeated.
    """
    runs = [iter(run) for run in runs] or [iter(())]
    heads = [next(run, None) for run in runs]

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * len(runs)
    winners = [0] * len(runs) + list(range(len(runs)))
    for node in range(len(runs) - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (len(runs) + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _with_url_keys(keys: pa.StructArray) -> pa.StructArray:
    urls, *other_fields = keys.flatten()
    url_keys = pa.array(map(url_key, urls.to_pylist()), urls.type)
    return pa.StructArray.from_arrays([url_keys, *other_fields], fields=list(keys.type))


def _to_tuples(keys: pa.StructArray) -> list[tuple]:
    return list(zip(*(field.to_pylist() for field in keys.flatten()), strict=True))


def _compute_block_boundaries(df: DataFrame, captures_per_block: int) -> list[tuple]:
    """Sample keys to choose an inclusive upper bound for every block except the last."""
    row_count = df.count()
    num_blocks = max(
        row_count // captures_per_block + 1, get_shuffle_partitions(df.sparkSession)
    )
    sample_size = min(num_blocks * _SAMPLED_KEYS_PER_BLOCK, _MAX_SAMPLED_KEYS)
    sample = (
        df.select("key")
        .sample(min(sample_size / max(row_count, 1), 1.0), seed=0)
        .toArrow()
    )
    keys = sorted(set(_to_tuples(_with_url_keys(sample["key"].combine_chunks()))))
    step = max(len(keys) // num_blocks, 1)
    return keys[step - 1 :: step]


def _merge_block(block_runs: pa.Table) -> pa.Table:
    runs = block_runs["run"].combine_chunks()
    keys, captures = runs.flatten().flatten()
    indexed_keys = list(zip(_to_tuples(keys), range(len(keys)), strict=True))
    bounds = runs.offsets.to_numpy() - runs.offsets[0].as_py()
    merged = list(
        merge_runs([indexed_keys[start:end] for start, end in pairwise(bounds)])
    )
    sort_indices = [idx for _, idx in merged]
    history_sizes = [
        len(list(history)) for _, history in groupby(key[0] for key, _ in merged)
    ]
    return pa.table(
        {
            "url_key": keys.field("url").take(sort_indices),
            "block": pa.repeat(block_runs["block"][0], len(merged)),
            "place": np.arange(len(merged)),
            "visit": arrays.concat_ranges(1, np.array(history_sizes)),
            "capture": captures.take(sort_indices),
        }
    )


def _add_visit_offsets(merged_df: DataFrame) -> DataFrame:
    """Offset ``visit`` by the number of captures with the same URL key in earlier blocks."""
    last_visit = max_by(struct("url_key", "visit"), "place").alias("last")
    running_total = F.sum("visit").over(Window.partitionBy("url_key").orderBy("block"))
    offsets_df = (
        merged_df.groupBy("block")
        .agg(last_visit)
        .select("block", "last.*")
        .withColumn("earlier", running_total)
        .select((col("block") + 1).alias("block"), "url_key", "earlier")
    )
    visit = col("visit") + coalesce("earlier", lit(0))
    return merged_df.join(offsets_df, ["block", "url_key"], "left").withColumn(
        "visit", visit
    )

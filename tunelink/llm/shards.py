"""Shuffle and store billions of small keyed records as one row per hash range.

One row per n-gram or signature would shuffle several times the size of the corpus. Instead, each
task sorts its records by their 64-bit keys and emits each key range (a shard) as compressed arrays.
The number of shards scales with the data, which keeps the shard size constant.

Partitioning a chunk directly into millions of shards would degenerate to one record per row, so a
chunk is split into at most ``FAN_OUT`` ranges. If there are more shards, intermediate (relay)
stages group about one shard's worth of these rows and repartition them into finer ranges, so the
row count stays proportional to the data size.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tunelink.llm.arrays import (
    distinct,
    find_in_sorted,
    argsort_hashes,
    lengths_to_offsets,
    factorize_hashes,
    row_sums,
    find_runs,
)
from tunelink.llm.tasks import Columns, map_groups

SHARD_RECORDS = 1_000_000
FAN_OUT = 8192
# Several tables can share a shuffle; ``part`` identifies the table a row belongs to.
SHARD_SCHEMA = "part int, shard int, keys binary, values binary"
REQUEST_SCHEMA = f"asker long, {SHARD_SCHEMA}"

_RESPONSE_SCHEMA = "asker long, part int, shard int, values binary"
_SHARD = ["part", "shard"]
_LANE = ["part", "shard", "lane"]


def pack(values: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Compress each run of 8-byte values (or rows of values) into a separate blob.

    Values other than hashes are byte-transposed first, which makes zero bytes contiguous.
    """
    value_bytes = values.ravel().view(np.uint8).reshape(-1, 8)
    bounds = pairwise(
        (lengths_to_offsets(lengths) * math.prod(values.shape[1:])).tolist()
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    layout = "C" if values.dtype == np.uint64 else "F"
    return [compress(value_bytes[start:end].ravel(layout)) for start, end in bounds]


def unpack(packed: Iterable[bytes], dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decompress packed runs. Return the concatenated values and the value count of each run."""
    buffers = list(map(zstandard.ZstdDecompressor().decompress, packed))
    lengths = np.fromiter(map(len, buffers), np.int64) // 8
    if dtype == np.uint64 or not buffers:
        return np.frombuffer(bytearray().join(buffers), dtype), lengths
    planes = np.concatenate(
        [np.ndarray((8, len(run) // 8), np.uint8, run) for run in buffers], 1
    )
    return np.stack(planes, axis=1).view(dtype).ravel(), lengths


def pack_keys(keys: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Delta-encode and compress runs of sorted hashes. Every run must be non-empty."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    starts = lengths_to_offsets(lengths)[:-1]
    deltas[starts] = keys[starts]
    return pack(deltas.view(np.int64), lengths)


def unpack_keys(packed: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    deltas, lengths = unpack(packed, np.int64)
    deltas[lengths_to_offsets(lengths)[1:-1]] -= row_sums(deltas, lengths)[:-1]
    return np.cumsum(deltas.view(np.uint64)), lengths


def partition_by_shard(
    keys: np.ndarray, values: np.ndarray | None, ranges: int, *labels: int
) -> list[list]:
    """Range-partition sorted keys and their scalar or vector values into (shard, keys, values) rows.

    ``labels``, such as the part, are prepended as constant columns.
    """
    shard_ids = (keys >> 32) * ranges >> 32
    starts, lengths = find_runs(shard_ids)
    return [
        *([label] * len(starts) for label in labels),
        shard_ids[starts].tolist(),
        pack_keys(keys, lengths),
        [None] * len(starts) if values is None else pack(values, lengths),
    ]


def decode_keys(rows: pa.Table) -> np.ndarray:
    return unpack_keys(rows["keys"].to_numpy())[0]


def decode_values(rows: pa.Table, dtype: type = np.float64) -> np.ndarray:
    return unpack(rows["values"].to_numpy(), dtype)[0]


def sum_by_key(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    keys = decode_keys(rows)
    order = argsort_hashes(keys)
    starts, lengths = find_runs(keys[order])
    values = decode_values(rows).reshape(len(keys), -1)
    return keys[order[starts]], row_sums(values.take(order, axis=0), lengths)


def deal_sums(ranges: int, rows: pa.Table) -> Columns:
    return partition_by_shard(*sum_by_key(rows), ranges, rows["part"][0].as_py())


@dataclass(frozen=True)
class Sharding:
    """A multi-stage shuffle plan, where ``hops`` holds the number of hash ranges after each stage.

    Chunks are partitioned into ``first`` ranges, and the ranges of the last stage are the shards.
    """

    hops: tuple[int, ...]

    @classmethod
    def for_records(cls, spark: SparkSession, records: int) -> "Sharding":
        num_shards = max(
            -(-records // SHARD_RECORDS), spark.sparkContext.defaultParallelism
        )
        num_hops = math.ceil(math.log(num_shards, FAN_OUT))
        return cls(
            (
                *(
                    math.ceil(num_shards ** (hop / num_hops))
                    for hop in range(1, num_hops)
                ),
                num_shards,
            )
        )

    @property
    def first(self) -> int:
        return self.hops[0]

    @property
    def shards(self) -> int:
        return self.hops[-1]

    def map_shards(
        self,
        partitioned_df: DataFrame,
        func: Callable[[pa.Table], Columns],
        output_schema: str = SHARD_SCHEMA,
        relay_func: Callable[[int, pa.Table], Columns] = deal_sums,
    ) -> DataFrame:
        """Apply ``func`` to each shard's rows. ``relay_func`` repartitions into finer ranges."""
        for ranges, next_ranges in pairwise(self.hops):
            lanes = -(-self.shards // ranges)
            salt = pmod(xxhash64("keys", spark_partition_id()), lit(lanes))
            salted_df = partitioned_df.withColumn("lane", salt)
            partitioned_df = map_groups(
                salted_df, _LANE, partial(relay_func, next_ranges), SHARD_SCHEMA
            )
        return map_groups(partitioned_df, _SHARD, func, output_schema)

    def look_up(
        self,
        requests: DataFrame,
        tables: DataFrame,
        widths: Mapping[int, int],
        replicas: int = 1,
    ) -> DataFrame:
        """Return the ``values`` for each ``REQUEST_SCHEMA`` row's keys, in the order requested.

        Missing keys get zeros. ``tables`` has one row per shard, and ``widths`` maps each part to
        its number of values per key. Requests are spread across ``replicas`` copies of each shard.
        Each relay deduplicates the requested keys before forwarding them.
        """

        def resolve_requests(
            requests_df: DataFrame, ranges: int, *remaining_hops: int
        ) -> DataFrame:
            lanes = replicas * -(-self.shards // ranges)
            salted_df = requests_df.withColumn(
                "lane", pmod(xxhash64("asker"), lit(lanes))
            )
            if remaining_hops:
                merge = partial(_merge_requests, lanes, remaining_hops[0])
                lookup_df = resolve_requests(
                    map_groups(salted_df, _LANE, merge, REQUEST_SCHEMA), *remaining_hops
                ).select(
                    "part",
                    floor(col("asker") / lanes).cast("int").alias("shard"),
                    (col("asker") % lanes).alias("lane"),
                    col("shard").alias("piece"),
                    "values",
                )
            else:
                lookup_df = tables.withColumn(
                    "lane", explode(sequence(lit(0), lit(lanes - 1)))
                )
            combined_df = salted_df.unionByName(lookup_df, allowMissingColumns=True)
            return map_groups(
                combined_df, _LANE, partial(_serve_requests, widths), _RESPONSE_SCHEMA
            )

        return resolve_requests(requests, *self.hops)


def _merge_requests(lanes: int, ranges: int, rows: pa.Table) -> Columns:
    part, shard, lane = (rows[name][0].as_py() for name in _LANE)
    return partition_by_shard(
        distinct(decode_keys(rows)), None, ranges, shard * lanes + lane, part
    )


def _serve_requests(widths: Mapping[int, int], rows: pa.Table) -> Columns:
    """Serve lookups from a table shard, or from the responses to all keys a relay forwarded."""
    is_request = pc.field("asker").is_valid()
    requests = rows.filter(is_request)
    lookup_rows = rows.filter(~is_request)
    keys, lengths = unpack_keys(requests["keys"].to_numpy())
    unique_keys, key_indices = factorize_hashes(keys)
    width = widths[rows["part"][0].as_py()]
    values = np.zeros((len(unique_keys), width))
    if "piece" in rows.column_names:
        values = decode_values(lookup_rows.sort_by("piece")).reshape(-1, width)
    elif lookup_rows.num_rows:
        found, positions = find_in_sorted(decode_keys(lookup_rows), unique_keys)
        values[found] = (
            decode_values(lookup_rows).reshape(-1, width).take(positions, axis=0)
        )
    responses = pack(values.take(key_indices, axis=0), lengths)
    return requests["asker"], requests["part"], requests["shard"], responses

"""Shuffle word-level records as compressed binary payloads.

One Spark row per word takes several times the space of the source text. Instead, each task serializes all records for a
shard into one payload (the ``parcel`` column), compressing the integer columns by byte plane. Spark then shuffles and
groups the payloads.

A large corpus has so many shards that each input chunk has only a few records per shard. In that case, a task buffers
records from many chunks by shard range before splitting them into payloads. If that is still not enough, records are
routed through multiple shuffle stages (hops).
"""

import marshal
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from heartwood.llm.arrays import Ragged, splitmix64, lengths_to_offsets, find_runs
from heartwood.session import shuffle_partitions

PAYLOAD_SCHEMA = "shard bigint, kind string, parcel binary"
# Source text per shard, sized so that a shard's records fit in task memory regardless of corpus size.
SHARD_BYTES = 4 * 1024**2
# Small corpora use smaller shards for full parallelism, down to this minimum.
MIN_SHARD_BYTES = 256 * 1024
# Maximum number of payloads that a chunk or buffer is split into.
FAN_OUT = 1024
# Maximum number of compressed buffers per record kind in a task, and the integer count that triggers a buffer flush.
MAX_PILES = 32
PILE_VALUES = 2**21
# Number of input rows to buffer before splitting them into payloads.
SHUFFLE_BATCH_ROWS = 500_000
_SMALL_BITS = 24

Records = dict[str, np.ndarray | Ragged]


def _pack_integers(values: np.ndarray, codec: zstandard.ZstdCompressor) -> tuple:
    """Compress integers by byte plane.

    Small and large values are stored separately; otherwise a few hashes among many small codes would hurt compression
    in all eight planes.
    """

    def compress_planes(part: np.ndarray) -> list[bytes]:
        width = (int(part.max(initial=0)).bit_length() + 7) // 8
        return [
            codec.compress(plane.tobytes())
            for plane in part.view(np.uint8).reshape(-1, 8).T[:width]
        ]

    values = values.astype("<u8")
    is_large = values >= 1 << _SMALL_BITS
    if not is_large.any():
        return len(values), compress_planes(values), None, []
    return (
        len(values),
        compress_planes(values[~is_large]),
        codec.compress(np.packbits(is_large).tobytes()),
        compress_planes(values[is_large]),
    )


def _unpack_integers(packed: tuple, codec: zstandard.ZstdDecompressor) -> np.ndarray:
    def decompress_planes(planes: list[bytes], size: int) -> np.ndarray:
        content = np.zeros((size, 8), dtype=np.uint8)
        for byte_index, plane in enumerate(planes):
            content[:, byte_index] = np.frombuffer(
                codec.decompress(plane), dtype=np.uint8
            )
        return content.view("<i8").ravel()

    size, small_planes, bitmap, large_planes = packed
    if bitmap is None:
        return decompress_planes(small_planes, size)
    is_large = np.unpackbits(
        np.frombuffer(codec.decompress(bitmap), dtype=np.uint8), count=size
    ).view(bool)
    values = np.empty(size, dtype=np.int64)
    n_large = np.count_nonzero(is_large)
    values[~is_large], values[is_large] = decompress_planes(
        small_planes, size - n_large
    ), decompress_planes(large_planes, n_large)
    return values


def pack(records: Records, codec: zstandard.ZstdCompressor | None = None) -> bytes:
    """Serialize integer columns into one compressed payload."""
    codec = codec or zstandard.ZstdCompressor(level=1)
    streams = {
        name: values if isinstance(values, Ragged) else [values]
        for name, values in records.items()
    }
    return marshal.dumps(
        {
            name: [_pack_integers(part, codec) for part in parts]
            for name, parts in streams.items()
        }
    )


def unpack(payloads: Sequence[bytes]) -> Records:
    """Deserialize and concatenate payloads with the same schema into int64 columns. Empty input returns no columns."""
    codec = zstandard.ZstdDecompressor()
    deserialized = list(map(marshal.loads, payloads))
    records = {}
    for name in deserialized[0] if deserialized else ():
        streams = zip(*(payload[name] for payload in deserialized))
        parts = [
            np.concatenate([_unpack_integers(packed, codec) for packed in stream])
            for stream in streams
        ]
        records[name] = Ragged(*parts) if len(parts) == 2 else parts[0]
    return records


def _count_values(parcel: bytes) -> int:
    return sum(size for parts in marshal.loads(parcel).values() for size, *_ in parts)


def unpack_by_kind(payloads: pa.Table, kind: str) -> Records:
    """Deserialize the records of the given ``kind`` from a shard's payloads."""
    return unpack(
        payloads["parcel"].filter(pc.equal(payloads["kind"], kind)).to_pylist()
    )


class PackedBroadcast:
    """Records of bounded size, broadcast to all tasks as one compressed payload."""

    def __init__(self, spark: SparkSession, records: Records):
        self._parcel = spark.sparkContext.broadcast(pack(records))

    @cached_property
    def records(self) -> Records:
        """The records, deserialized once per task."""
        return unpack([self._parcel.value])


@dataclass(frozen=True)
class Shards:
    """A partitioning of records into ``count`` shards, distributed across ``tasks``.

    A record's target shard range narrows by a factor of ``piles`` in the map task, and by ``fan_out`` on each hop.
    """

    count: int
    tasks: int
    fan_out: int
    hops: int
    piles: int = 1

    @classmethod
    def for_text(cls, spark: SparkSession, text_bytes: int) -> "Shards":
        """Choose the shard count and shuffle layout for a corpus of ``text_bytes`` bytes."""
        tasks = min(shuffle_partitions(spark), text_bytes // MIN_SHARD_BYTES + 1)
        n_shards = max(tasks, math.ceil(text_bytes / SHARD_BYTES))
        n_buffers = min(math.ceil(n_shards / FAN_OUT), MAX_PILES)
        shards_per_buffer = math.ceil(n_shards / n_buffers)
        hops = max(1, math.ceil(math.log(shards_per_buffer, FAN_OUT)))
        return cls(
            n_shards,
            max(tasks, n_shards // 16),
            math.ceil(shards_per_buffer ** (1 / hops)),
            hops,
            n_buffers,
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id for each key."""
        return (splitmix64(keys) % self.count).astype(np.int64)

    def parcels(self, kind: str, shard_ids: np.ndarray, records: Records) -> pa.Table:
        """Serialize records into ``PAYLOAD_SCHEMA`` rows for ``deliver`` to shuffle. Must be called inside a task."""
        span = self.fan_out ** (self.hops if self.piles > 1 else self.hops - 1)
        return _route_records(
            kind, shard_ids, records, span, TaskContext.get().partitionId()
        )

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Shuffle payloads through all hops and return them partitioned by ``shard``."""
        if self.piles > 1:
            payloads = payloads.mapInArrow(self._pile_up, PAYLOAD_SCHEMA)
        for remaining_hops in reversed(range(self.hops - 1)):
            payloads = self._relay(payloads, self.fan_out**remaining_hops)
        return payloads.repartition(self.tasks, "shard")

    def deliver_rows(self, kind: str, rows: DataFrame) -> DataFrame:
        """Serialize a DataFrame of non-null integers into payloads and shuffle them by its ``shard`` column."""

        def serialize_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            records = {name: table[name].to_numpy() for name in table.column_names}
            return self.parcels(kind, records.pop("shard"), records).to_batches()

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in batches:
                buffer.append(batch)
                if sum(map(len, buffer)) >= SHUFFLE_BATCH_ROWS:
                    yield from serialize_batches(buffer)
                    buffer = []
            yield from serialize_batches(buffer) if buffer else ()

        return self.deliver(rows.mapInArrow(serialize_partition, PAYLOAD_SCHEMA))

    def _pile_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge a task's payloads by shard range and split them for the first hop, without writing to disk."""
        buffers, sizes = defaultdict(list), Counter()
        span = self.fan_out ** (self.hops - 1)
        source_id = TaskContext.get().partitionId()

        def flush_buffer(kind: str, range_id: int) -> list[pa.RecordBatch]:
            records, sizes[kind, range_id] = unpack(buffers.pop((kind, range_id))), 0
            return _route_records(
                kind, records.pop("shard"), records, span, source_id
            ).to_batches()

        for batch in batches:
            for shuffle_key, kind, payload in zip(
                *(values.to_pylist() for values in batch.columns)
            ):
                buffer_key = kind, shuffle_key // self.fan_out**self.hops
                buffers[buffer_key].append(payload)
                sizes[buffer_key] += _count_values(payload)
                if sizes[buffer_key] >= PILE_VALUES:
                    yield from flush_buffer(*buffer_key)
        for buffer_key in list(buffers):
            yield from flush_buffer(*buffer_key)

    def _relay(self, payloads: DataFrame, span: int) -> DataFrame:
        def reroute_group(key: tuple, group: pa.Table) -> pa.Table:
            shuffle_key, kind = (part.as_py() for part in key)
            records = unpack_by_kind(group, kind)
            return _route_records(
                kind, records.pop("shard"), records, span, shuffle_key
            )

        return (
            payloads.repartition(self.tasks, "shard")
            .groupBy("shard", "kind")
            .applyInArrow(reroute_group, PAYLOAD_SCHEMA)
        )


def _route_records(
    kind: str, shard_ids: np.ndarray, records: Records, span: int, source_id: int
) -> pa.Table:
    """Build one payload per ``span`` consecutive shards, salting the shuffle key with ``source_id`` to avoid skew."""
    shuffle_keys = shard_ids // span * span + source_id % span
    order = np.argsort(
        shuffle_keys.astype(np.min_scalar_type(shuffle_keys.max(initial=0))),
        kind="stable",
    )
    starts, lengths = find_runs(shuffle_keys[order])
    column_slices = {}
    for name, values in (
        records if span == 1 else {**records, "shard": shard_ids}
    ).items():
        values = values.take(order)
        if isinstance(values, Ragged):
            splits = lengths_to_offsets(values.lengths)[starts[1:]]
            column_slices[name] = list(
                map(
                    Ragged,
                    np.split(values.lengths, starts[1:]),
                    np.split(values.values, splits),
                )
            )
        else:
            column_slices[name] = np.split(values, starts[1:])
    codec = zstandard.ZstdCompressor(level=1)
    payloads = [
        pack({name: slices[i] for name, slices in column_slices.items()}, codec)
        for i in range(len(lengths))
    ]
    kinds = pa.array([kind] * len(payloads), pa.string())
    return pa.table(
        {
            "shard": shuffle_keys[order[starts]],
            "kind": kinds,
            "parcel": pa.array(payloads, pa.binary()),
        }
    )

"""Shuffle large arrays of words and small integers as compressed packets.

One Spark row per token takes several times the size of the text itself. Instead, each task packs all its values
for a given shard and topic into a single row. Spark then partitions these rows by destination shard.

With n shards this produces n * n rows, which become very small as n grows. Large shard counts therefore use two
shuffles, as in a tree aggregation: a *relay* merges the packets from a range of senders to a range of shards.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.arrays import hash_bucket

SCHEMA = "shard int, sender bigint, topic string, payload binary"

# Every serialized word ends in this byte, which can't be part of a word.
WORD_TERMINATOR = b" "

# Prefixes of the topics that a relay deserializes: values, their destination shards, and terms of a sum.
_RELAY_PREFIX = "relay "
_VALUES, _ADDRESSES, _TERMS = (
    f"{_RELAY_PREFIX}{kind}:" for kind in ("values", "addresses", "terms")
)
# Prefix of the topics in which a relay records the original senders of forwarded values.
_SENDERS_PREFIX = "senders:"

Packet = tuple[int, str, bytes]
Values = np.ndarray | pa.LargeBinaryArray


def send(shards: np.ndarray | int, **topics: Values) -> Iterator[Packet]:
    """Serialize values into packets, given one shard per value or one for all. Order is preserved per shard."""
    compressor = zstandard.ZstdCompressor(level=1)
    if np.isscalar(shards):
        yield from (
            (shards, topic, _serialize(values, compressor))
            for topic, values in topics.items()
            if len(values)
        )
        return
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order]
    runs = list(
        pairwise([*np.flatnonzero(np.diff(shards, prepend=-1)).tolist(), len(shards)])
    )
    for topic, values in topics.items():
        values = values.take(order)
        yield from (
            (int(shards[start]), topic, _serialize(values[start:stop], compressor))
            for start, stop in runs
        )


def _serialize(values: Values, compressor: zstandard.ZstdCompressor) -> bytes:
    if isinstance(values, pa.Array):
        _, offsets, data = values.buffers()
        start, stop = np.frombuffer(offsets, np.int64)[
            [values.offset, values.offset + len(values)]
        ]
        return compressor.compress(data[start:stop])
    # Compress each byte plane as a separate block so that it gets its own entropy coding table.
    numbers = values.astype("<u8")
    byte_width = max(-(-int(numbers.max()).bit_length() // 8), 1)
    stream = compressor.compressobj(size=byte_width * len(numbers))
    chunks = [bytes([byte_width])]
    for plane in numbers.view(np.uint8).reshape(-1, 8).T[:byte_width]:
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def packets_to_table(packets: Iterable[Packet], sender: int) -> pa.Table:
    shards, topics, payloads = list(zip(*packets)) or ((), (), ())
    return pa.table(
        {
            "shard": pa.array(shards, pa.int32()),
            "sender": pa.array([sender] * len(shards), pa.int64()),
            "topic": pa.array(topics, pa.string()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


class Inbox:
    """Packets received by one shard. Each topic's values are ordered by sender, regardless of arrival order."""

    def __init__(self, shard: int, *tables: pa.Table):
        self.shard = shard
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._packets = defaultdict(list)
        for table in tables:
            for topic, *packet in sorted(
                zip(
                    *(table[name].to_numpy() for name in ("topic", "sender", "payload"))
                )
            ):
                self._packets[topic].append(packet)

    def numbers(self, topic: str) -> np.ndarray:
        return np.concatenate(
            [
                np.empty(0, np.int64),
                *(self._unpack(payload) for _, payload in self._packets[topic]),
            ]
        )

    def senders(self, topic: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a numeric topic's senders and their value counts. It must be the first topic in the sending call."""
        if self._packets[_SENDERS_PREFIX + topic]:
            senders = self.numbers(_SENDERS_PREFIX + topic)
            starts = np.flatnonzero(np.diff(senders, prepend=-1))
            return senders[starts], np.diff(starts, append=len(senders))
        sender_counts = [
            (sender, len(self._unpack(payload)))
            for sender, payload in self._packets[topic]
        ]
        return tuple(np.array(sender_counts, np.int64).reshape(-1, 2).T)

    def words(self, *topics: str) -> pa.LargeBinaryArray:
        data = b"".join(
            self._decompress(payload)
            for topic in topics
            for _, payload in self._packets[topic]
        )
        offsets = np.append(
            0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(WORD_TERMINATOR)) + 1
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def values(self, topic: str) -> Values:
        """Deserialize a topic as words if its payloads are bare Zstandard frames, otherwise as integers."""
        _, payload = self._packets[topic][0]
        return (
            self.words(topic)
            if payload.startswith(zstandard.FRAME_HEADER)
            else self.numbers(topic)
        )

    def topics_after(self, prefix: str) -> list[str]:
        return [
            topic.removeprefix(prefix)
            for topic in self._packets
            if topic.startswith(prefix)
        ]

    def keep(self, *topics: str) -> Iterator[Packet]:
        """Forward topics that this shard sent to itself to its next step without deserializing them."""
        return (
            (self.shard, topic, payload)
            for topic in topics
            for _, payload in self._packets[topic]
        )

    def _unpack(self, payload: bytes) -> np.ndarray:
        planes = np.frombuffer(self._decompress(payload[1:]), np.uint8).reshape(
            payload[0], -1
        )
        numbers = np.zeros((planes.shape[1], 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            numbers[:, byte_index] = plane
        return numbers.view("<i8").ravel()


def apply_per_shard(
    step: Callable[[Inbox], pa.Table],
    schema: str,
    packets: DataFrame,
    extra_packets: DataFrame | None,
) -> DataFrame:
    """Call ``step`` on the inbox of every shard that has packets in either DataFrame."""
    if extra_packets is None:
        return packets.groupBy("shard").applyInArrow(
            lambda key, table: step(Inbox(key[0].as_py(), table)), schema
        )
    cogrouped = packets.groupBy("shard").cogroup(
        extra_packets.toDF(*extra_packets.columns).groupBy("shard")
    )
    return cogrouped.applyInArrow(
        lambda key, left, right: step(Inbox(key[0].as_py(), left, right)), schema
    )


@dataclass(frozen=True)
class ShardRouter:
    """Route packets to ``count`` shards, directly or through relays. Both modes deliver the same values.

    The relays form a square grid, with a row for each range of senders and a column for each range of shards. This
    limits the number of packets that a task writes per topic to the width of the grid.
    """

    count: int
    relayed: bool = False

    def home_of(self, keys: np.ndarray) -> np.ndarray:
        return hash_bucket(keys, self.count)

    def scatter(self, shards: np.ndarray, **topics: Values) -> Iterator[Packet]:
        """Build packets that route each value to its destination shard. Order is preserved per shard."""
        if not self.relayed:
            return send(shards, **topics)
        order = np.argsort(shards, kind="stable")
        relay_columns, shard_offsets = np.divmod(shards[order], self._side)
        relay_topics = {
            _VALUES + topic: values.take(order) for topic, values in topics.items()
        }
        return send(
            relay_columns,
            **relay_topics,
            **{_ADDRESSES + ",".join(topics): shard_offsets},
        )

    def add_for_all(self, topic: str, terms: np.ndarray) -> Iterator[Packet]:
        """Broadcast this sender's terms of a global sum (all-reduce). Relays combine them into partial sums."""
        if self.relayed:
            return _broadcast_packets(
                range(-(-self.count // self._side)), _TERMS + topic, terms
            )
        return _broadcast_packets(range(self.count), topic, terms)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Partition packets by destination shard."""
        if self.relayed:
            # Range-partition senders that are shard ids to preserve their order. Hash the rest to a fixed relay row.
            relay_row = f"IF(sender < {self.count}, sender DIV {self._side}, pmod(xxhash64(sender), {self._side}))"
            relay_id = F.expr(
                f"int(IF(startswith(topic, '{_RELAY_PREFIX}'), {relay_row} * {self._side} + shard, shard))"
            )
            relay_packets = packets.withColumn("shard", relay_id).repartitionById(
                self._side**2, "shard"
            )
            packets = relay_packets.groupBy("shard").applyInArrow(
                lambda key, table: self._relay(key[0].as_py(), table), SCHEMA
            )
        return packets.repartitionById(self.count, "shard")

    def exchange(
        self,
        step: Callable[[Inbox], Iterable[Packet]],
        packets: DataFrame,
        extra_packets: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``step`` on every shard and shuffle its output packets to their destinations."""
        return self.deliver(
            apply_per_shard(
                lambda inbox: packets_to_table(step(inbox), inbox.shard),
                SCHEMA,
                packets,
                extra_packets,
            )
        )

    @property
    def _side(self) -> int:
        return math.isqrt(self.count - 1) + 1

    def _relay(self, relay_id: int, packets: pa.Table) -> pa.Table:
        is_relay_topic = pc.starts_with(packets["topic"], _RELAY_PREFIX)
        merged = packets_to_table(
            self._merge(Inbox(relay_id, packets.filter(is_relay_topic))), relay_id
        )
        return pa.concat_tables(
            [merged, packets.filter(pc.invert(is_relay_topic)).cast(merged.schema)]
        )

    def _merge(self, inbox: Inbox) -> Iterator[Packet]:
        first_shard = inbox.shard % self._side * self._side
        for topic_names in inbox.topics_after(_ADDRESSES):
            topics = {
                topic: inbox.values(_VALUES + topic) for topic in topic_names.split(",")
            }
            topics[_SENDERS_PREFIX + next(iter(topics))] = np.repeat(
                *inbox.senders(_ADDRESSES + topic_names)
            )
            yield from send(
                first_shard + inbox.numbers(_ADDRESSES + topic_names), **topics
            )
        for topic in inbox.topics_after(_TERMS):
            senders, _ = inbox.senders(_TERMS + topic)
            partial_sums = (
                inbox.numbers(_TERMS + topic).reshape(len(senders), -1).sum(axis=0)
            )
            yield from _broadcast_packets(
                range(first_shard, min(first_shard + self._side, self.count)),
                topic,
                partial_sums,
            )


def _broadcast_packets(
    shards: range, topic: str, values: np.ndarray
) -> Iterator[Packet]:
    ((_, _, payload),) = send(0, **{topic: values})
    return ((shard, topic, payload) for shard in shards)

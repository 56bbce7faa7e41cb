"""Shuffle large numbers of small integer records as a few compressed messages per sender.

In an all-to-all shuffle, the number of messages would grow quadratically with the number of shards,
until each held a single record. Addresses are therefore split into digits, and each hop resolves
one digit, as in a butterfly network. Every intermediate address receives about as much data as one
shard sends.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from lotcheck.llm.arrays import runs

MESSAGE_SCHEMA = "address long, parcel binary"
MAX_FAN_OUT = 512


@dataclass(frozen=True)
class ShardRouter:
    """Routes records between shards in ``hops``, with ``fan_out`` messages per sender and hop."""

    fan_out: int
    hops: int

    @classmethod
    def between(cls, num_shards: int, max_fan_out: int = MAX_FAN_OUT) -> ShardRouter:
        hops = next(n for n in count(1) if max_fan_out**n >= num_shards)
        return cls(next(n for n in count(1) if n**hops >= num_shards), hops)

    def send(
        self, records: np.ndarray, addresses: np.ndarray, sender: int, hop: int = 1
    ) -> pa.Table:
        """Pack the rows of an int64 matrix into one message per next-hop address.

        On all but the last hop, each record also carries its final address.
        """
        stride = self.fan_out ** (self.hops - hop)
        if hop < self.hops:
            records = np.column_stack((records, addresses))
        return pack_records(records, addresses - addresses % stride + sender % stride)

    def deliver(self, messages: DataFrame, num_fields: int) -> GroupedData:
        """Route the messages through the remaining hops and group them by final ``address``."""
        for hop in range(2, self.hops + 1):
            messages = self._forwarded(messages, num_fields, hop)
        return messages.groupBy("address")

    def _forwarded(self, messages: DataFrame, num_fields: int, hop: int) -> DataFrame:
        def forward(received: pa.Table) -> pa.Table:
            records = unpack_records(received, num_fields + 1)
            return self.send(
                records[:, :-1], records[:, -1], received["address"][0].as_py(), hop
            )

        return messages.groupBy("address").applyInArrow(forward, MESSAGE_SCHEMA)


def unpack_records(messages: pa.Table, num_fields: int) -> np.ndarray:
    """Decompress the messages into an int64 matrix of records with ``num_fields`` columns."""
    decompressor = zstandard.ZstdDecompressor()
    payloads = [b"", *map(decompressor.decompress, messages["parcel"].to_pylist())]
    byte_planes = np.hstack(
        [np.frombuffer(data, np.uint8).reshape(8 * num_fields, -1) for data in payloads]
    )
    return np.ascontiguousarray(byte_planes.T).view(np.int64)


def pack_records(records: np.ndarray, addresses: np.ndarray) -> pa.Table:
    """Pack the rows of an int64 matrix into one compressed message per address.

    Bytes of equal significance are stored together, so unused bytes compress to almost nothing.
    """
    order = np.argsort(addresses, kind="stable")
    starts, sizes = runs(addresses[order])
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        compressor.compress(
            records[order[start : start + size]].view(np.uint8).T.tobytes()
        )
        for start, size in zip(starts, sizes)
    ]
    return pa.table(
        {"address": addresses[order[starts]], "parcel": pa.array(payloads, pa.binary())}
    )

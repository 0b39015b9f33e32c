"""The old key/value store: reading its files, setting broken ones aside, and merging it."""

from __future__ import annotations

import datetime
import struct
import zlib

import pytest
from solstice.sources import legacy as L

MARK = bytes(range(16))


def number(n: int) -> bytes:
    """A length as the old store writes it."""
    if n < 128:
        return bytes([n])
    digits = n.to_bytes((n.bit_length() + 7) // 8, "big")
    return bytes([144 - len(digits)]) + digits


def text(value: str) -> bytes:
    return number(len(value)) + value.encode()


def old_file(*blocks: list[tuple[int, int, bytes]], codec: str = "org.apache.hadoop.io.compress.DefaultCodec") -> bytes:
    """A store file made for the test, with blocks of (station, year, body) records."""
    out = b"SEQ\x06" + text("StationYearKey") + text("BytesWritable") + b"\1\1" + text(codec) + bytes(4) + MARK
    for records in blocks:
        keys = [struct.pack(">qi", station, year) for station, year, _ in records]
        values = [struct.pack(">i", len(body)) + body for *_, body in records]
        parts = (b"".join(number(len(x)) for x in keys), b"".join(keys), b"".join(number(len(x)) for x in values), b"".join(values))
        packed = [zlib.compress(part) for part in parts]
        out += b"\xff" * 4 + MARK + number(len(records)) + b"".join(number(len(part)) + part for part in packed)
    return out


def files(spark, **contents: bytes):
    rows = [(f"legacy/old/{name}", len(content), content) for name, content in contents.items()]
    return spark.createDataFrame(rows, "path string, length long, content binary")


@pytest.mark.parametrize("key", [(810025, 2005), (0, 0), (-3, -1), (2**63 - 1, 2**31 - 1)])
def test_keys_and_bodies_survive_a_round_trip(key):
    bodies = [b"", b"one line\n", b"\xff\0" * 70000]
    content = old_file([(*key, body) for body in bodies], [(*key, b"next block")])
    assert list(L.read_records(content)) == [(*key, body) for body in [*bodies, b"next block"]]

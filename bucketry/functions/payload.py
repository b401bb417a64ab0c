"""Fill payloads and their verification.

A fill object of ``size`` bytes is ``size - 4`` bytes where byte i is ``i mod 256``, followed by
the CRC-32 (IEEE, as in zlib) of those bytes as four big-endian bytes. Every object of one size
has the same bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_SIZE = 4
# Hex spelling of the bytes 0x00, 0x01, ..., 0xff: one period of the fill pattern.
PATTERN_HEX = "".join(f"{i:02x}" for i in range(256))


def check_size(size: int) -> int:
    if not isinstance(size, int) or size < MIN_SIZE:
        raise ValueError(f"object size must be an integer of at least {MIN_SIZE} bytes, got {size!r}")
    return size


def pattern_bytes(length: Column) -> Column:
    """Binary column of ``length`` bytes where byte i is ``i mod 256``."""
    periods = F.floor(length / 256).cast("int") + 1
    return F.unhex(F.substring(F.repeat(F.lit(PATTERN_HEX), periods), 1, (length * 2).cast("int")))


def crc_trailer(body: Column) -> Column:
    """The CRC-32 of ``body`` as four big-endian bytes."""
    return F.unhex(F.lpad(F.hex(F.crc32(body)), 8, "0"))


def payload(size: int) -> Column:
    """Column expression of one fill object's bytes. With a literal size Catalyst folds it once."""
    check_size(size)
    body = pattern_bytes(F.lit(size - MIN_SIZE))
    return F.concat(body, crc_trailer(body))


class Payload:
    """One fill object's bytes for writers on executors, in chunks that share one buffer."""

    def __init__(self, size: int, chunk: int = 8 << 20):
        self.length = check_size(size) - MIN_SIZE
        self.chunk = chunk - chunk % 256 or 256
        self.buffer = memoryview(bytes(range(256)) * (min(self.chunk, self.length + 255) // 256))
        crc = 0
        for part in self._body():
            crc = zlib.crc32(part, crc)
        self.trailer = crc.to_bytes(4, "big")

    def _body(self) -> Iterator[memoryview]:
        for start in range(0, self.length, self.chunk):
            yield self.buffer[: self.length - start]

    def chunks(self) -> Iterator[bytes]:
        yield from self._body()
        yield self.trailer


def payload_bytes(size: int) -> bytes:
    """All bytes of one fill object, for objects that fit into memory."""
    return b"".join(Payload(size).chunks())


def verify_chunks(chunks: Iterable[bytes]) -> dict:
    """Size, stored and computed CRC and whether the pattern holds, of content that streams by."""
    size, crc, held, pattern = 0, 0, b"", True
    periods = memoryview(bytes(range(256)))
    for chunk in chunks:
        data = held + chunk  # the last four bytes may be the trailer
        body, held = data[:-MIN_SIZE], data[-MIN_SIZE:]
        if pattern and body:
            first = size % 256
            if len(periods) < first + len(body):
                periods = memoryview(bytes(range(256)) * ((first + len(body)) // 256 + 1))
            pattern = periods[first : first + len(body)] == body
        crc = zlib.crc32(body, crc)
        size += len(body)
    size += len(held)
    whole = size >= MIN_SIZE
    return {"size": size, "stored_crc": int.from_bytes(held, "big") if whole else None, "computed_crc": crc if whole else None, "pattern_ok": pattern}


def stored_crc(content: Column) -> Column:
    """The last four bytes read big-endian as an unsigned value; null below four bytes."""
    n = F.octet_length(content)
    return F.when(n >= MIN_SIZE, F.conv(F.hex(F.substring(content, n - 3, 4)), 16, 10).cast("bigint"))


def computed_crc(content: Column) -> Column:
    """CRC-32 of all bytes but the last four; null below four bytes."""
    n = F.octet_length(content)
    return F.when(n >= MIN_SIZE, F.crc32(F.substring(content, 1, n - MIN_SIZE)))


def pattern_ok(content: Column) -> Column:
    """Every byte before the trailer equals its position mod 256 (true when there is no such byte).

    That holds if the first 256 bytes do and each later byte repeats the one 256 places before it.
    """
    body_len = F.greatest(F.octet_length(content) - MIN_SIZE, F.lit(0))
    first, later = F.least(body_len, F.lit(256)), F.greatest(body_len - 256, F.lit(0))
    begins = F.substring(content, F.lit(1), first) == F.substring(F.unhex(F.lit(PATTERN_HEX)), F.lit(1), first)
    return begins & (F.substring(content, F.lit(1), later) == F.substring(content, F.lit(257), later))

"""Keccak-256, as used for event topics and pool identifiers.

Spark ships SHA-1 and SHA-2 only, and ``hashlib.sha3_256`` uses the later
SHA-3 padding, so pool ids and key hashes need their own hash.  The
permutation below is vectorised over rows with NumPy and exposed as an
Arrow-batched ``pandas_udf``.  It is only ever applied to *distinct* pool
keys (a few thousand values even on a full chain), never per event.

The round constants and rotation offsets are generated from the rules in the
Keccak specification (an LFSR over GF(2) and the triangular-number offsets).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_RATE = 136  # bytes absorbed per permutation for a 256-bit output


def _round_constants() -> list[int]:
    state, out = 1, []
    for _ in range(24):
        rc = 0
        for j in range(7):
            if state & 1:
                rc |= 1 << ((1 << j) - 1)
            state = ((state << 1) ^ 0x71) & 0xFF if state & 0x80 else state << 1
        out.append(rc)
    return out


def _rotation_offsets() -> dict[tuple[int, int], int]:
    offsets = {(0, 0): 0}
    x, y = 1, 0
    for t in range(24):
        offsets[(x, y)] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    return offsets


_RC = np.array(_round_constants(), dtype=np.uint64)
_ROT = _rotation_offsets()
# pi step: lane (x, y) moves to (y, 2x + 3y)
_PI_SRC = [None] * 25
_PI_ROT = [0] * 25
for (_x, _y), _r in _ROT.items():
    _dst = _y + 5 * ((2 * _x + 3 * _y) % 5)
    _PI_SRC[_dst] = _x + 5 * _y
    _PI_ROT[_dst] = _r
_PI_SRC = np.array(_PI_SRC)
_PI_ROT = np.array(_PI_ROT, dtype=np.uint64)
_X1 = np.array([(i % 5 + 1) % 5 + 5 * (i // 5) for i in range(25)])
_X2 = np.array([(i % 5 + 2) % 5 + 5 * (i // 5) for i in range(25)])


def _rotl(v: np.ndarray, r: np.ndarray | int) -> np.ndarray:
    r = np.asarray(r, dtype=np.uint64)
    return (v << r) | (v >> ((np.uint64(64) - r) % np.uint64(64)))


def _permute(a: np.ndarray) -> np.ndarray:
    """Keccak-f[1600] on an (n, 25) uint64 array, lanes indexed x + 5y."""
    for rc in _RC:
        c = a[:, 0:5] ^ a[:, 5:10] ^ a[:, 10:15] ^ a[:, 15:20] ^ a[:, 20:25]
        d = np.roll(c, 1, axis=1) ^ _rotl(np.roll(c, -1, axis=1), 1)
        a = a ^ np.tile(d, 5)
        b = _rotl(a[:, _PI_SRC], _PI_ROT)
        a = b ^ (~b[:, _X1] & b[:, _X2])
        a[:, 0] ^= rc
    return a


def keccak256_bytes(messages: list[bytes]) -> list[bytes]:
    """Keccak-256 digests of equal- or mixed-length messages."""
    out: list[bytes] = [b""] * len(messages)
    by_len: dict[int, list[int]] = {}
    for i, m in enumerate(messages):
        by_len.setdefault(len(m), []).append(i)
    for length, idx in by_len.items():
        nblocks = length // _RATE + 1
        padded_len = nblocks * _RATE
        buf = np.zeros((len(idx), padded_len), dtype=np.uint8)
        if length:
            buf[:, :length] = np.frombuffer(b"".join(messages[i] for i in idx), dtype=np.uint8).reshape(len(idx), length)
        buf[:, length] ^= 0x01
        buf[:, padded_len - 1] ^= 0x80
        state = np.zeros((len(idx), 25), dtype=np.uint64)
        for blk in range(nblocks):
            words = buf[:, blk * _RATE:(blk + 1) * _RATE].copy().view("<u8")
            state[:, : _RATE // 8] ^= words
            state = _permute(state)
        digest = state[:, :4].astype("<u8").tobytes()
        for k, i in enumerate(idx):
            out[i] = digest[32 * k: 32 * (k + 1)]
    return out


def keccak256_hex(hex_messages: list[str]) -> list[str]:
    """Keccak-256 of hex-encoded messages (no ``0x``), as ``0x`` + 64 hex."""
    digests = keccak256_bytes([bytes.fromhex(h) for h in hex_messages])
    return ["0x" + d.hex() for d in digests]


def topic_of(signature: str) -> str:
    """Topic 0 of an event: the Keccak-256 of its canonical signature."""
    return "0x" + keccak256_bytes([signature.encode()])[0].hex()


@F.pandas_udf(StringType())
def _keccak_udf(hex_messages: pd.Series) -> pd.Series:
    valid = hex_messages.notna()
    result = pd.Series([None] * len(hex_messages), index=hex_messages.index, dtype=object)
    if valid.any():
        result[valid] = keccak256_hex(hex_messages[valid].tolist())
    return result


def keccak_words(*hex_words: Column) -> Column:
    """Keccak-256 of the concatenation of hex words (each without ``0x``)."""
    return _keccak_udf(F.concat(*hex_words))


def word(hexcol: Column) -> Column:
    """A hex value (``0x`` optional) left-padded to one 32-byte word."""
    return F.lpad(F.regexp_replace(F.lower(hexcol), "^0x", ""), 64, "0")

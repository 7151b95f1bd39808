"""Fuzzy document fingerprints from the quartiles of hashed byte triplets.

A window of five bytes slides over the text, and the triplets that hold its
newest byte are hashed into buckets. A bucket's count is written as its
quartile among all buckets, in two bits, so the digest describes the text's
profile whatever its length. The length itself goes in front on a logarithmic
scale. Texts that share most of their content have close digests.
"""

from __future__ import annotations

import math

import numpy as np

BUCKETS = 256
#: Distances back from the newest byte of the window for the other two bytes of a triplet.
TRIPLETS = ((1, 2), (1, 3), (2, 3), (2, 4), (1, 4), (3, 4))
#: Length codes per doubling of the text.
LENGTH_STEPS = 4
#: Difference that scores 0, as a share of what two unrelated profiles differ by at most.
SPREAD = 0.5
CHUNK = 1 << 20

_SALTS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], dtype=np.uint32)


def bucket_counts(text: bytes) -> np.ndarray:
    """How many triplets of the text fall into each bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, max(1, len(text) - 4), CHUNK):
        data = np.frombuffer(text, dtype=np.uint8)[at : at + CHUNK + 4].astype(np.uint32)
        newest = data[4:]
        for (i, j), salt in zip(TRIPLETS, _SALTS):
            mixed = (newest | data[4 - i : len(data) - i] << 8 | data[4 - j : len(data) - j] << 16) * salt
            counts += np.bincount((mixed ^ mixed >> 15) * np.uint32(0x2C1B3C6D) >> 24, minlength=BUCKETS)
    return counts


def digest(text: bytes) -> str:
    """Fingerprint of a text as hexadecimal digits: two for its length, then two bits a bucket.

    Texts under five bytes have no triplets; for them the bytes themselves
    follow the length, so that different short texts differ.
    """
    length = min(255, round(LENGTH_STEPS * math.log2(len(text) + 1)))
    if len(text) < 5:
        return f"{length:02x}{text.hex()}"
    counts = bucket_counts(text)
    code = np.searchsorted(np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]], counts, side="right")
    return f"{length:02x}" + (code[0::4] << 6 | code[1::4] << 4 | code[2::4] << 2 | code[3::4]).astype(np.uint8).tobytes().hex()


def _profile(code: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(code[2:]), dtype=np.uint8)
    return np.stack([packed >> 6, packed >> 4 & 3, packed >> 2 & 3, packed & 3], axis=1).ravel().astype(np.int16)


def likeness(a: str, b: str) -> float:
    """How alike two digests are, from 0 to 1; equal digests score 1.

    The score falls with the distance of the buckets' quartiles, opposite ends
    counting double, and with the difference in length beyond a doubling.
    A digest of a text under five bytes is like an equal one only.
    """
    if a == b:
        return 1.0
    if len(a) != len(b) or len(a) < 2 + BUCKETS // 2:
        return 0.0
    apart = np.abs(_profile(a) - _profile(b))
    profile = (apart + 3 * (apart == 3)).sum() / (BUCKETS * 6 * SPREAD)
    length = max(0, abs(int(a[:2], 16) - int(b[:2], 16)) - LENGTH_STEPS) / 64
    return max(0.0, 1.0 - profile - length)

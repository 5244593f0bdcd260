"""Pure Python reference implementations of the text processing logic, used to verify Spark results."""

import hashlib
import re
import struct
from collections import Counter

import pyarrow.parquet as pq


def load_reviews(data_dir):
    """Return deduplicated reviews as a dict keyed by review ID."""
    return {
        row["review_id"]: row
        for row in pq.read_table(f"{data_dir}/reviews.parquet").to_pylist()
    }


def is_train(key):
    return hashlib.md5(f"1337:{key}".encode()).hexdigest() < "cccccccd"


def word_counts(text):
    return Counter(re.sub("[^a-z0-9 ]", "", (text or "").lower()).split())


def bucket_counts(text):
    tokens = re.split(r"\s", text.lower(), flags=re.ASCII)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return Counter(murmur3(token.encode()) % 1000 for token in tokens)


def murmur3(data, seed=42):
    """Compute the signed 32-bit x86 MurmurHash3, using the algorithm's published constants."""
    mask = 0xFFFFFFFF

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) & mask

    state = seed
    for start in range(0, len(data), 4):
        chunk = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(chunk, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(chunk) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return struct.unpack("i", struct.pack("I", state))[0]

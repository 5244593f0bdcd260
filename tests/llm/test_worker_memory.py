import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyweave.llm import vocabularies
from tallyweave.llm.texts import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    broadcast_by_value,
)
from tallyweave.llm.vocabularies import WordCache
from tests.llm.corpus import make_documents_from_texts


def uppercase_with_cache(
    cache: WordCache, words: list[str]
) -> tuple[list[str], list[str]]:
    """Return the uppercased words and the words that missed the cache."""
    cache_misses = []

    def encode(uncached_words: pa.Array) -> pa.Array:
        cache_misses.extend(uncached_words.to_pylist())
        return pc.ascii_upper(uncached_words).cast(pa.large_binary())

    replaced = cache.replace(*flatten_bytes(pa.array(words)), np.zeros(0, int), encode)
    return unflatten_bytes(*replaced).cast(pa.large_string()).to_pylist(), cache_misses


def test_small_lookup_allocates_far_less_than_cache_size():
    cache = WordCache()
    pool = pa.default_memory_pool()
    uppercase_with_cache(cache, [f"word{i}" for i in range(300_000)])
    bytes_before = pool.total_bytes_allocated()
    assert uppercase_with_cache(cache, ["word7", "new", "word3"]) == (
        ["WORD7", "NEW", "WORD3"],
        ["new"],
    )
    assert pool.total_bytes_allocated() - bytes_before < 3 << 20


def test_cache_overflow_retains_earliest_words(monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHE_BYTES", 4 << 20)
    cache = WordCache()
    for start in range(0, 200_000, 10_000):
        words = [
            f"word{i}" for i in [*range(start, start + 10_000), *range(start, 0, -97)]
        ]
        assert uppercase_with_cache(cache, words)[0] == [word.upper() for word in words]
    _, cache_misses = uppercase_with_cache(cache, [f"word{i}" for i in range(200_000)])
    assert len(cache_misses) > 50_000
    assert set(cache_misses).isdisjoint(f"word{i}" for i in range(10_000))


@pytest.mark.parametrize("filled", [pa.repeat, np.repeat], ids=["arrow", "numpy"])
def test_idle_worker_releases_memory_freed_by_task(spark, filled):
    cache = broadcast_by_value(spark, [])

    def read_anon_rss_mb(proc_path: str) -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(proc_path, "status").read_text())[1]
            )
            >> 10
        )

    def allocate_200_mb(texts: pa.Array) -> list[list]:
        proc_path = str(Path("/proc/self").resolve())
        arrays = [filled(1, 1 << 13) for _ in range(3200)]
        cache.value.extend(arrays[99::100])
        return [[proc_path], [read_anon_rss_mb(proc_path)]]

    workers_df = map_texts(
        make_documents_from_texts(spark, ["a"]),
        "text",
        [],
        "process string, busy_mb long",
        allocate_200_mb,
    )
    [(proc_path, busy_mb)] = workers_df.collect()
    assert read_anon_rss_mb(proc_path) < busy_mb - 150

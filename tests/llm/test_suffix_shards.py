"""Shards of the suffix sort: their size, and the runs that tasks send to them."""

import numpy as np

from terrastat.llm import suffix_dedup


def test_shards_do_not_grow_with_the_corpus():
    sizes = [text / suffix_dedup.shard_count(text, 32) for text in (1 << 29, 6 << 30, 60 << 30)]
    assert max(sizes) <= 1 << 21
    assert suffix_dedup.shard_count(1000, 32) == 64


def test_runs_of_several_shards_decode_together():
    rows = np.random.default_rng(3).integers(97, 99, (400, suffix_dedup.LENGTH)).astype(np.uint8)
    runs = [np.array(sorted(own.tolist()), np.uint8) for own in np.split(rows, [90, 91, 250])]
    shared, rest = suffix_dedup.front_coded(np.concatenate(runs), np.array([0, 90, 91, 250]))
    assert not shared[[0, 90, 91, 250]].any() and shared.max() > 3
    assert np.array_equal(suffix_dedup.front_decoded(shared, rest), np.concatenate(runs))
    cut = (suffix_dedup.LENGTH - shared[:91].astype(int)).sum()
    assert np.array_equal(suffix_dedup.front_decoded(shared[91:], rest[cut:]), np.concatenate(runs[2:]))

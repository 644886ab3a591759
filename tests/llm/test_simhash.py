import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import to_multiset, make_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    write_table,
    documents,
    generate_text,
    words_of,
)
from tradequay.llm.queries import simhash_groups
from tradequay.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_edges,
)


def plain_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_all_pairs_comparison(spark, tmp_path):
    edited_texts = [
        f"{generate_text(seed % 5, 700)} {generate_text(seed, seed % 7)}"
        for seed in range(80)
    ]
    texts = [*EDGE_CASE_TEXTS, *edited_texts, edited_texts[0].upper()]
    fingerprints = list(map(plain_fingerprint, texts))
    near_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)
    expected = [
        (n, f"{fingerprints[n]:016x}", group_id)
        for n, group_id in reference_connected_components(
            range(len(texts)), near_pairs
        ).items()
    ]
    assert to_multiset(
        simhash_groups(spark, write_table(documents(spark, texts), tmp_path))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(block_rows=8),
        SimHashConfig(max_distance=3, groups=4),
        SimHashConfig().sized_for(10**11),
    ],
    ids=str,
)
def test_edges_preserve_connectivity_in_chains_and_skewed_buckets(spark, settings):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(700):
        parent = rng.choice(
            [fingerprints[0], fingerprints[-1], rng.choice(fingerprints)]
        )
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    edges = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints]),
        settings,
    ).collect()
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= settings.max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, a),
        (2, a),
        (2, a),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (8, ""),
        (7, None),
    ]
    assert to_multiset(drop_near_duplicates(documents(spark, rows))) == to_multiset(
        [(2, a), (2, b), (None, c), (7, None)]
    )


def test_config_rejects_too_few_groups():
    with pytest.raises(ValueError, match="groups"):
        SimHashConfig(max_distance=5)


def test_expected_bucket_size_stays_bounded_as_corpus_grows():
    sizes = [0, 10**6, 10**9, 10**10, 10**11, 10**12]
    configs = [SimHashConfig().sized_for(size) for size in sizes]
    assert all(
        size * config.meeting_chance() <= 16 for size, config in zip(sizes, configs)
    )
    assert (
        configs[:3] == [SimHashConfig()] * 3
        and configs[3].groups < configs[4].groups < configs[5].groups
    )


def test_collision_rate_of_random_fingerprints_matches_estimate():
    count, groups = 50_000, 3
    offsets = (
        np.random.default_rng(1).integers(0, 2, (count, 32, 2), np.int8).sum(axis=2)
    )
    bucket_sizes = [
        np.unique(offsets[:, group::groups], axis=0, return_counts=True)[1]
        for group in range(groups)
    ]
    collision_rate = (
        np.mean([(sizes * (sizes - 1)).sum() for sizes in bucket_sizes])
        / count
        / (count - 1)
    )
    assert collision_rate == pytest.approx(
        SimHashConfig(groups=groups).meeting_chance(), rel=0.05
    )

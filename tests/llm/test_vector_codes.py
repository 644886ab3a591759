"""Test product quantization and cover trees against a brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import to_multiset, make_df, get_physical_plan, session_settings
from tests.llm.helpers import write_table
from tradequay.llm import queries
from tradequay.llm.batches import lengths_to_offsets
from tradequay.llm.cover_trees import CoverForest
from tradequay.llm.vector_codes import (
    CompressedVectors,
    QuantizationConfig,
    compress_vectors,
)
from tradequay.operators.skew import HOT_KEY_ROWS_SETTING

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def pairwise_squared_distances(point_sets, centroids):
    return ((point_sets[:, :, None, :] - centroids[:, None, :, :]) ** 2).sum(axis=3)


def reference_codes(rows):
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows = [
        (vec_id, [math.floor(256 * float(np.float32(x))) for x in vector], label)
        for vec_id, vector, label in valid_rows
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subvectors = (
        np.array([vector for _, vector, _ in valid_rows])
        .reshape(len(valid_rows), 16, -1)
        .swapaxes(0, 1)
    )
    codebooks = subvectors[:, :64].copy()
    for _ in range(2):
        assignments = pairwise_squared_distances(subvectors, codebooks).argmin(axis=2)
        for subspace, centroid_idx in np.ndindex(codebooks.shape[:2]):
            if len(
                members := subvectors[subspace, assignments[subspace] == centroid_idx]
            ):
                codebooks[subspace, centroid_idx] = members.sum(axis=0) // len(members)
    distances = pairwise_squared_distances(subvectors, codebooks)
    codes = distances.argmin(axis=2).T.tolist()
    errors = distances.min(axis=2).sum(axis=0).tolist()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    encoded = zip(valid_rows, codes, errors)
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in encoded
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.integers(1, 5),
    st.sampled_from([1, 3, 50, 10**8]),
)
def test_cover_tree_assignment_matches_brute_force_including_ties(
    seed, num_points, dim, max_abs
):
    rng = np.random.default_rng(seed)
    point_sets, centroids = (
        rng.integers(-max_abs, max_abs + 1, (3, size, dim))
        for size in (num_points, 1 + seed % 9)
    )
    forest = CoverForest.from_bytes(
        CoverForest.build(point_sets, leaf_points=1 + seed % 5).to_bytes()
    )
    distances = pairwise_squared_distances(point_sets, centroids)
    indexes, errors = forest.nearest(centroids)
    assert np.array_equal(indexes, distances.argmin(axis=2)) and np.array_equal(
        errors, distances.min(axis=2)
    )
    membership_mask = indexes[:, None, :] == np.arange(centroids.shape[1])[:, None]
    assert np.array_equal(
        forest.totals(centroids),
        membership_mask @ np.dstack([point_sets, np.ones((3, num_points), int)]),
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    forest = CoverForest.build(
        np.random.default_rng(1).integers(-99, 99, (2, 400, 3)), leaf_points=1
    )
    child_offsets = 2 + lengths_to_offsets(forest.child_count)
    for node in np.flatnonzero(forest.child_count):
        children, limit = (
            np.arange(child_offsets[node], child_offsets[node + 1]),
            forest.reach[node] // 2,
        )
        assert np.array_equal(
            forest.start[children],
            forest.start[node] + lengths_to_offsets(forest.size[children])[:-1],
        )
        assert (
            forest.size[children].sum() == forest.size[node]
            and forest.reach[children].max() <= limit
        )
        child_centres = forest.points[forest.start[children]]
        assert all(
            ((a - b) ** 2).sum() > limit for a, b in combinations(child_centres, 2)
        )


def test_clusters_are_assigned_in_bulk_with_fewer_comparisons_than_points():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-(10**5), 10**5, (1, 16, 4))
    point_sets = np.repeat(centroids, 2_000, axis=1) + rng.integers(
        -99, 99, (1, 32_000, 4)
    )
    assignment = CoverForest.build(point_sets).assign(centroids)
    assert len(assignment.start) < 100 and assignment.comparisons < 2_000


def test_sample_codes_match_reference(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    assert to_multiset(queries.vector_codes(spark, sample_dir)) == to_multiset(
        reference_codes(rows)
    )


@pytest.mark.parametrize("count", [5, 200])
def test_handles_invalid_vectors_duplicates_null_ids_and_column_name_collisions(
    spark, tmp_path, count
):
    vectors = np.random.default_rng(count).normal(0, 0.01, (count, 32)).tolist()
    rows = [
        (i // 2, vector, [None, 1, 1, 2][i % 4]) for i, vector in enumerate(vectors)
    ]
    rows += [rows[3]] * count + [(None, vectors[0], None), (-5, None, 1)]
    rows += [
        (-1, [invalid_value, *vectors[0][1:]], 2)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    colliding_cols = {
        name: F.lit("extra")
        for name in ("code", "error", "vector", "kept", "forest", "count", "_group")
    }
    input_dir = write_table(
        make_df(spark, SCHEMA, rows).withColumns(colliding_cols).repartition(3),
        tmp_path,
        "embeddings",
    )
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "10"}):
        assert to_multiset(queries.vector_codes(spark, input_dir)) == to_multiset(
            reference_codes(rows)
        )


def test_results_are_independent_of_block_size(spark):
    vectors = np.random.default_rng(3).normal(0, 0.2, (300, 32)).tolist()
    df = make_df(
        spark, SCHEMA, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    small, large = (
        compress_vectors(df, QuantizationConfig(block_values=block_size))
        for block_size in (200, 10**6)
    )
    assert (
        to_multiset(small.codes) == to_multiset(large.codes)
        and small.codebooks_sha256() == large.codebooks_sha256()
    )


def test_short_vectors_are_zero_padded_and_reconstructed_from_codes(spark):
    rows = [(1, [1.0, -0.3, 2.0], 0), (2, [], 0)]
    restored_df = compress_vectors(
        make_df(spark, SCHEMA, rows), QuantizationConfig(parts=2, scale=2)
    ).restored()
    assert to_multiset(restored_df) == to_multiset(
        [(1, b"\0\0", 0, [1.25, -0.25, 2.25, 0.25]), (2, b"\1\1", 0, [0.25] * 4)]
    )


def test_returns_empty_result_when_no_vectors_are_valid(spark, tmp_path):
    codes_df = queries.vector_codes(
        spark,
        write_table(make_df(spark, SCHEMA, [(1, None, 1)]), tmp_path, "embeddings"),
    )
    assert (codes_df.columns, codes_df.count()) == (
        ["vec_id", "code", "error", "label_error", "codebooks_sha256"],
        0,
    )


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(make_df(spark, SCHEMA, [(1, [1e30] * 16, 1)]))


def test_saved_codebooks_encode_new_vectors_without_shuffle(spark, tmp_path):
    train_vectors, new_vectors = (
        np.random.default_rng(4).normal(0, 0.2, (2, 100, 32)).astype(np.float32)
    )
    compressed = compress_vectors(
        make_df(
            spark,
            SCHEMA,
            [(n, vector, 0) for n, vector in enumerate(train_vectors.tolist())],
        )
    )
    compressed.save(str(tmp_path / "codes"))
    loaded = CompressedVectors.load(spark, str(tmp_path / "codes"))
    assert to_multiset(loaded.restored()) == to_multiset(compressed.restored())
    assert loaded.codebooks_sha256() == compressed.codebooks_sha256()

    new_vectors[0, 5:] = 0
    rows = [
        (0, new_vectors[0, :5].tolist(), 0),
        *((n, new_vectors[n].tolist(), 0) for n in range(1, 100)),
        (100, None, 0),
    ]
    subvectors = (
        np.floor(256 * new_vectors).astype(int).reshape(100, 16, 2).swapaxes(0, 1)
    )
    distances = pairwise_squared_distances(subvectors, compressed.codebooks)
    expected = zip(
        range(100),
        map(bytes, distances.argmin(axis=2).T.tolist()),
        distances.min(axis=2).sum(axis=0),
    )
    codes_df = loaded.encode(make_df(spark, SCHEMA, rows)).codes
    assert to_multiset(codes_df) == to_multiset(
        list(expected)
    ) and "Exchange" not in get_physical_plan(codes_df)
    assert loaded.encode(make_df(spark, SCHEMA, [])).codes.count() == 0
    with pytest.raises(ValueError, match="at most 32"):
        loaded.encode(make_df(spark, SCHEMA, [(1, [0.0] * 33, 0)]))

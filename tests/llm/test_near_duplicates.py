import itertools
import logging
import math
import random
import re

import numpy as np
import pytest
import xxhash

from litlode.llm import hamming, jobs
from litlode.llm.binary_codes import Quantizer
from litlode.llm.direction_index import DirectionIndex
from litlode.llm.embedding_duplicates import group_duplicate_embeddings
from litlode.llm.groups import reduce_to_star_edges
from litlode.llm.simhash import drop_near_duplicates, group_near_duplicates
from litlode.session import TASK_INPUT_BYTES
from tests.files import sample_folder
from tests.llm.rows import make_edge_case_documents, make_documents, get_executed_plan

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_component_ids(adjacency: np.ndarray) -> list[int]:
    """Return the minimum node index in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (
            updated := np.minimum(
                labels, np.where(adjacency, labels, len(labels)).min(axis=1)
            )
        )
    ).any():
        labels = updated
    return labels.tolist()


def within_hamming_distance(values, distance: int) -> np.ndarray:
    values = np.array([value % 2**64 for value in values], np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= distance


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_vectors_at_cosine(
    rng, anchors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    noise = rng.standard_normal(anchors.shape)
    orthogonal = normalize_rows(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return cosines[:, None] * anchors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_star_edges_preserve_connected_components():
    nodes, roots = reduce_to_star_edges(
        np.array([9, 7, 5, 3, 20]), np.array([7, 5, 3, 11, -4])
    )
    assert dict(zip(nodes, roots)) == {-4: -4, 20: -4, 3: 3, 5: 3, 7: 3, 9: 3, 11: 3}


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((50, 3, 6)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for row_costs, thresholds in zip(costs, hamming.allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: row_costs[range(3), allocation].sum(),
        )


def test_correlated_bits_share_a_partition_and_skewed_partition_is_not_probed(spark):
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(1, 64, 4))
    values = [
        (rng.getrandbits(63) & ~correlated_mask | correlated_mask * rng.getrandbits(1),)
        for _ in range(4000)
    ]
    plan = hamming.plan_partitions(
        spark.createDataFrame(values, "fingerprint bigint"), len(values), 4, 4
    )
    assert sorted(plan[0].bits) == list(range(1, 64, 4))
    bits = np.array(values) >> np.arange(64) & 1
    thresholds = hamming.allocate_thresholds(
        np.stack([partition.costs(bits, len(values)) for partition in plan], axis=1)
    )
    assert (thresholds[:, 0] == -1).all() and (thresholds.sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "distance, partitions, cell_rows",
    [(4, None, 1024), (4, 3, 8), (0, None, 8), (6, 7, 16)],
)
def test_hamming_components_match_brute_force(spark, distance, partitions, cell_rows):
    rng = random.Random(distance)

    def flip_bits(value, max_flips):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )

    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    values += [flip_bits(value, 7) for value in values] + [
        flip_bits(values[5], 6) for _ in range(300)
    ]
    signed_values = sorted({value - (value >> 63 << 64) for value in values})
    df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint bigint"
    )
    adjacency = np.zeros((len(signed_values), len(signed_values)), bool)
    for src, dst in (
        hamming.find_spanning_edges(df, distance, partitions, cell_rows)
        .distinct()
        .collect()
    ):
        adjacency[signed_values.index(src), signed_values.index(dst)] = True
    assert reference_component_ids(adjacency | adjacency.T) == reference_component_ids(
        within_hamming_distance(signed_values, distance)
    )


def test_simhash_job_matches_brute_force(spark):
    texts = [
        row.text
        for row in jobs.read_table(spark, sample_folder(), "documents")
        .orderBy("doc_id")
        .collect()
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    expected = zip(
        itertools.count(),
        (f"{value:016x}" for value in fingerprints),
        reference_component_ids(within_hamming_distance(fingerprints, 4)),
    )
    assert sorted(jobs.simhash_duplicates(spark, sample_folder()).collect()) == list(
        expected
    )


def test_simhash_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark, "fingerprint", "member", "first", "rows")
    groups = {0: 0, 1: 0, 2: 0, 7: 6}
    expected = [
        (row.doc_id, reference_simhash(row.text), groups.get(row.doc_id, row.doc_id))
        for row in docs.collect()
    ]
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in group_near_duplicates(docs).collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        3,
        4,
        5,
        6,
        8,
        None,
    ]
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_hamming_join_task_count_scales_with_input_size(spark):
    def count_tasks(num_rows):
        edges_df = hamming.find_spanning_edges(
            spark.range(num_rows).selectExpr("xxhash64(id) AS fingerprint"), 4
        )
        return int(
            re.search(
                r"cell#\d+L, (\d+)\), REPARTITION_BY_NUM", get_executed_plan(edges_df)
            )[1]
        )

    spark.conf.set(TASK_INPUT_BYTES.key, 10 << 10)
    try:
        assert (count_tasks(100), count_tasks(1000)) == (10, 100)
    finally:
        spark.conf.unset(TASK_INPUT_BYTES.key)


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.9])
def test_quantized_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    rng, errors = np.random.default_rng(1), []
    anchor = normalize_rows(rng.standard_normal((1, 24)))
    pair = np.vstack(
        [anchor, sample_vectors_at_cosine(rng, anchor, np.array([cosine]))]
    )
    for quantizer in (Quantizer(24, seed) for seed in range(300)):
        estimate, bound = quantizer.estimate(
            *quantizer.encode(pair), np.array([0]), np.array([1])
        )
        assert abs(estimate.item() - cosine) < 3.5 * bound.item() < 0.35
        errors.append(estimate.item() - cosine)
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(len(errors))


@pytest.mark.parametrize("tile_rows", [1024, 24])
def test_embedding_groups_match_brute_force_near_threshold_and_in_dense_cluster(
    spark, tile_rows
):
    rng = np.random.default_rng(2)
    anchors = normalize_rows(rng.standard_normal((300, 48)))
    cluster = sample_vectors_at_cosine(
        rng,
        anchors[[0] * 300],
        np.concatenate([np.ones(50), rng.uniform(0.93, 1, 250)]),
    )
    vectors = np.vstack(
        [
            anchors,
            sample_vectors_at_cosine(rng, anchors, rng.uniform(0.89, 0.91, 300)),
            cluster,
        ]
    )
    adjacency = vectors @ vectors.T >= 0.9
    df = spark.createDataFrame(
        list(enumerate((vectors * rng.uniform(0.1, 9, (900, 1))).tolist())),
        VECTORS_SCHEMA,
    )
    expected = [
        (i, adjacency[i].sum() - 1, root, i == root)
        for i, root in enumerate(reference_component_ids(adjacency))
    ]
    assert (
        sorted(group_duplicate_embeddings(df, tile_rows=tile_rows).collect())
        == expected
    )


def sample_vectors_in_cone(
    rng, count: int, dimensions: int, mean_cosine: float
) -> np.ndarray:
    noise = rng.standard_normal((count, dimensions)) * math.sqrt(
        (1 - mean_cosine) / dimensions
    )
    return normalize_rows(noise + math.sqrt(mean_cosine / dimensions))


@pytest.mark.parametrize("tile_rows", [1024, 100])
def test_embedding_groups_match_brute_force_for_anisotropic_vectors(spark, tile_rows):
    rng = np.random.default_rng(3)
    axis = normalize_rows(np.ones((60, 48)))
    anchors = np.vstack(
        [
            sample_vectors_in_cone(rng, 400, 48, 0.7),
            sample_vectors_at_cosine(rng, axis, np.linspace(0.85, 1, 60)),
        ]
    )
    vectors = np.vstack(
        [
            anchors,
            sample_vectors_at_cosine(
                rng, anchors, rng.uniform(0.89, 0.91, len(anchors))
            ),
        ]
    )
    adjacency = vectors @ vectors.T >= 0.9
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    expected = [
        (i, adjacency[i].sum() - 1, root, i == root)
        for i, root in enumerate(reference_component_ids(adjacency))
    ]
    assert (
        sorted(group_duplicate_embeddings(df, tile_rows=tile_rows).collect())
        == expected
    )


def test_anisotropic_vectors_do_not_skew_index_buckets(spark, caplog):
    rng = np.random.default_rng(4)
    anchors = sample_vectors_in_cone(rng, 6000, 128, 0.7)
    vectors = np.vstack(
        [anchors, sample_vectors_at_cosine(rng, anchors[:300], np.full(300, 0.901))]
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    with caplog.at_level(logging.INFO, "litlode.llm.embedding_duplicates"):
        rows = (
            group_duplicate_embeddings(df, miss_rate=0.05, bucket_rows=32)
            .orderBy("vec_id")
            .collect()
        )
    degrees = np.array([row.n_links for row in rows])
    exact_degrees = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (
        degrees <= exact_degrees
    ).all() and degrees.sum() >= 0.9 * exact_degrees.sum()
    assert caplog.records[-1].args[0] < 0.2


def test_billion_isotropic_vectors_need_few_bands():
    index = DirectionIndex.planned(np.ones(1), np.array([1e9]), 1, 0.9, 1e-4, 256, 0)
    assert index.bands(np.ones(1)) < 100 and not index.in_core(np.ones(1))


@pytest.mark.parametrize("threshold", [0.2, 0.9])
def test_identical_vectors_at_centroid_are_grouped(spark, threshold):
    df = spark.createDataFrame(
        [(vec_id, [3.0, 4.0]) for vec_id in range(5)], VECTORS_SCHEMA
    )
    assert sorted(group_duplicate_embeddings(df, threshold).collect()) == [
        (i, 4, 0, i == 0) for i in range(5)
    ]


def test_grouping_handles_edge_case_embeddings(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_embeddings * 2),
        (-(2**62), [1.0, 2.0]),
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
    ]
    rows += [
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
    ]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS kept", "2 AS vector", "3 AS leader"
    )
    expected = {(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, None]}
    expected |= {(vec_id, 2, -(2**62), vec_id < 0) for vec_id in (-(2**62), 20, 21)}
    actual = group_duplicate_embeddings(df).collect()
    assert len(actual) == len(expected) and set(actual) == expected
    assert (
        group_duplicate_embeddings(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )

import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import embedding_dedup
from ledgerloom.llm.embedding_dedup import (
    PartitioningConfig,
    drop_similar_vectors,
    find_similar_vectors,
)
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, assert_extra_columns_preserved

SMALL_PARTITIONING = PartitioningConfig(cell_rows=12, block_rows=30)


def embeddings(spark, rows, element_type="DOUBLE"):
    schema = f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float64()))
    table = pa.table({"vec_id": ids, "embedding": vectors})
    names = [*CONFLICTING_COLUMNS, "vector", "length", "cell", "block"]
    extra_columns = [f"'extra' AS `{name.replace('`', '``')}`" for name in names]
    return (
        spark.createDataFrame(table, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def is_valid_embedding(vec_id, vector):
    is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
    return vec_id is not None and is_finite and any(vector)


def brute_force(rows, threshold):
    valid_indices = [i for i, row in enumerate(rows) if is_valid_embedding(*row)]
    n_links = [0] * len(rows)
    components = {vec_id: {vec_id} for vec_id, _ in rows}
    for dim in {len(rows[i][1]) for i in valid_indices}:
        indices = [i for i in valid_indices if len(rows[i][1]) == dim]
        matrix = np.array([rows[i][1] for i in indices])
        norms = np.sqrt((matrix * matrix).sum(axis=1))
        cosines = (matrix[:, None] * matrix).sum(axis=2) / (norms[:, None] * norms)
        for left, right in np.array(indices)[np.argwhere(cosines >= threshold)]:
            n_links[left] += int(left != right)
            if rows[right][0] not in (merged := components[rows[left][0]]):
                merged |= components[rows[right][0]]
                components.update(dict.fromkeys(merged, merged))
    for (vec_id, _), n in zip(rows, n_links, strict=True):
        yield vec_id, n, min(components[vec_id]), vec_id == min(components[vec_id])


def generate_clusters(rng, n_clusters, cluster_size, noise_std, dim=16):
    centroids = rng.normal(size=(n_clusters, 1, dim))
    return (
        centroids + noise_std * rng.normal(size=(n_clusters, cluster_size, dim))
    ).reshape(-1, dim)


def make_edge_case_rows():
    rng = np.random.default_rng(2)
    arc = [
        [math.cos(0.4 * step), math.sin(0.4 * step)] + [0.0] * 14 for step in range(12)
    ]
    clusters = [
        generate_clusters(rng, 1, 200, 0.05),
        generate_clusters(rng, 2, 90, 0.3),
        generate_clusters(rng, 40, 4, 0.3),
    ]
    vectors = np.concatenate([*clusters, rng.normal(size=(100, 16))]).tolist() + arc
    vectors += (
        rng.normal(size=(150, 3)).tolist()
        + [vectors[300]] * 70
        + [[2.0], [3.0], [-1.0]]
    )
    vectors = [np.float32(vector).tolist() for vector in vectors]
    vectors += [
        None,
        [],
        [0.0] * 16,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, -math.inf, 1.0],
    ] * 2
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True))
    return rows + [
        rows[0],
        (rows[1][0], vectors[250]),
        (None, vectors[2]),
        (-(2**62), arc[5]),
    ]


@pytest.mark.parametrize(
    ("threshold", "kind", "partitioning"),
    [
        (0.9, "FLOAT", SMALL_PARTITIONING),
        (0.9, "DOUBLE", PartitioningConfig()),
        (0.995, "DOUBLE", SMALL_PARTITIONING),
        (-0.2, "FLOAT", PartitioningConfig(cell_rows=50, block_rows=100)),
    ],
)
def test_edge_cases_match_brute_force(spark, threshold, kind, partitioning):
    rows = make_edge_case_rows()
    result_df = find_similar_vectors(
        embeddings(spark, rows, kind), threshold, partitioning
    )
    assert_same_rows(collect_sorted_rows(result_df), brute_force(rows, threshold))


def test_threshold_uses_double_precision_at_any_magnitude(spark):
    def make_vector(cosine, sign, scale):
        return [scale * cosine, scale * sign * math.sqrt(1 - cosine**2)]

    vectors = [
        [1e-300, 0.0],
        make_vector(0.9 + 1e-12, 1, 1e300),
        make_vector(0.9 - 1e-12, -1, 1.0),
    ]
    result_df = find_similar_vectors(embeddings(spark, list(enumerate(vectors))))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_replication_is_bounded_and_dense_cluster_skips_pairwise_comparison(
    spark, monkeypatch
):
    compared_ids = []
    original_map_groups = embedding_dedup.map_groups

    def spy_map_groups(tiles_df, *args):
        compared_ids.extend(vec_id for (vec_id,) in tiles_df.select("vec_id").collect())
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", spy_map_groups)
    rng = np.random.default_rng(4)
    vectors = np.concatenate(
        [
            generate_clusters(rng, 1, 3000, 0.1, 64),
            generate_clusters(rng, 30, 100, 0.28, 64),
        ]
    )
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    result_df = find_similar_vectors(
        embeddings_df, partitioning=PartitioningConfig(cell_rows=50, block_rows=100)
    )
    assert set(
        collect_sorted_rows(result_df.where("vec_id < 3000"), "n_links", "component_id")
    ) == {(2999, 0)}
    assert min(compared_ids) >= 3000 and len(compared_ids) < 4 * 3000


def test_deduplication_preserves_all_columns(spark):
    rows = [
        (3, [1.0, 0.0]),
        (2, [1.0, 0.1]),
        (5, [0.0, 1.0]),
        (None, [1.0, 0.0]),
        (7, None),
    ]
    deduplicated_df = drop_similar_vectors(embeddings(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "vec_id") == [(2,), (5,), (7,), (None,)]
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input_and_null_vectors(spark):
    assert find_similar_vectors(embeddings(spark, [])).collect() == []
    assert collect_sorted_rows(
        find_similar_vectors(embeddings(spark, [(1, None)]))
    ) == [(1, 0, 1, True)]

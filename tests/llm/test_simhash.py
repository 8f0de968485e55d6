import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from stageflow.llm.jobs import simhash_duplicates
from stageflow.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    cluster_by_simhash,
)
from stageflow.llm.tiles import with_component_id
from tests.llm.brute_force import find_min_reachable_ids
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    create_df_with_colliding_columns,
)
from tests.support.tables import in_order, get_query_plan, collect_sorted_rows


def naive_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def build_hamming_adjacency_matrix(
    fingerprints: list[int], max_distance: int
) -> np.ndarray:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(values ^ values[:, None]) <= max_distance


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [naive_fingerprint(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            find_min_reachable_ids(
                ids, build_hamming_adjacency_matrix(fingerprints, 4)
            ),
            strict=True,
        )
    )


def test_sample_clusters_match_brute_force(spark, corpus, corpus_dir):
    expected = compute_expected_groups(
        corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert collect_sorted_rows(simhash_duplicates(spark, corpus_dir)) == in_order(
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    )


@pytest.mark.parametrize(("list_rows", "distance"), [(2048, 4), (2, 4), (16, 6)])
def test_index_preserves_connected_components_for_any_posting_list_size(
    spark, list_rows, distance
):
    rng = random.Random(list_rows)
    fingerprints = set()
    for _ in range(100):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(fingerprint)
            positions = rng.sample(
                range(8), rng.choice([distance, distance, distance + 1])
            )
            fingerprint ^= sum(
                1 << 8 * position + rng.randrange(8) for position in positions
            )
    skewed_fingerprints = {fingerprint ^ rng.getrandbits(20) for _ in range(60)}
    nodes = [value - 2**63 for value in fingerprints | skewed_fingerprints]
    nodes_df = create_df_with_colliding_columns(
        spark, "node long", [(node,) for node in nodes]
    ).select("node")
    edges_df = find_fingerprint_edges(nodes_df, distance, list_rows)
    components_df = with_component_id(
        nodes_df.withColumn("id", F.col("node")), edges_df, "id"
    )
    expected = zip(
        nodes,
        find_min_reachable_ids(nodes, build_hamming_adjacency_matrix(nodes, distance)),
        strict=True,
    )
    assert collect_sorted_rows(components_df, "node", "component_id") == in_order(
        expected
    )


def test_clusters_edge_case_documents_by_text(spark, unhelpful_session):
    rows = [
        *make_edge_case_documents(),
        (1, "Two  Words"),
        (2, "two\twords"),
        (3, "É"),
        (4, "é"),
    ]
    rows.append((5, f"{dict(rows)[9004]} more"))
    clustered_rows = collect_sorted_rows(
        cluster_by_simhash(create_documents_df(spark, rows))
    )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in clustered_rows
    ]
    assert in_order(unsigned_rows) == in_order(compute_expected_groups(rows))
    assert {(9003, 9001), (2, 1), (4, 4), (9004, 5), (None, None)} <= {
        (row[0], row[2]) for row in clustered_rows
    }


def test_deduplication_keeps_one_full_row_per_cluster_with_one_shuffle(
    spark, unhelpful_session
):
    rows = [
        (7, prose(1)),
        (3, prose(1)),
        (3, prose(1)),
        (None, prose(1)),
        (3, prose(2)),
        (None, prose(3)),
        (8, None),
    ]
    documents_df = create_documents_df(spark, [*rows, (9, "")])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert (
        get_query_plan(deduplicated_df).split("LocalTableScan")[0].count("Exchange")
        == 1
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == in_order(
        [(3, prose(1)), (3, prose(2)), (None, prose(3)), (8, None)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(create_documents_df(spark, [])).collect() == []

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from strongroom.llm import jobs
from strongroom.llm.bit_slices import find_pairs_within_radius
from strongroom.llm.key_filter import FILTER_WORDS
from strongroom.llm.simhash import (
    SimHashConfig,
    build_fingerprint_edges,
    keep_one_per_group,
    find_near_duplicates,
)
from strongroom.operators.frames import create_local_frame
from tests.helpers import row_multiset
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(hashes)) << 63 - i
        for i, bits in enumerate(zip(*hashes))
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_clusters(fingerprints, radius):
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if distance(a, b) <= radius
        ),
    )


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = brute_force_clusters({fp for _, fp in fingerprints}, 3)
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            n for n, fp in fingerprints if fp in clusters[fingerprint] and n is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def generate_clustered_fingerprints(count, seed):
    """Generate distinct fingerprints, each derived by flipping a few bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_search_matches_brute_force_within_target_ranges(radius):
    probes = generate_clustered_fingerprints(1_500, 1)
    targets = generate_clustered_fingerprints(300, 1)
    bounds = np.random.default_rng(0).integers(0, len(targets) + 1, (2, len(probes)))
    starts, ends = np.sort(bounds, axis=0)
    pair_batches = find_pairs_within_radius(probes, targets, starts, ends, radius)
    expected = [
        (probe, target)
        for probe, start, end in zip(probes.tolist(), starts, ends)
        for target in targets[start:end].tolist()
        if distance(probe, target) <= radius
    ]
    assert (
        expected
        and [pair for a, b in pair_batches for pair in zip(a.tolist(), b.tolist())]
        == expected
    )


@pytest.mark.parametrize(
    "nearness",
    [
        SimHashConfig(),
        SimHashConfig(tile_size=16),
        SimHashConfig(radius=5, key_blocks=1),
    ],
    ids=str,
)
def test_edges_produce_same_components_as_all_pairs_comparison(
    spark, large_plans, nearness
):
    fingerprints = generate_clustered_fingerprints(500, 2).tolist()
    fingerprints_df = create_local_frame(spark, zip(fingerprints), "fingerprint bigint")
    edges = build_fingerprint_edges(fingerprints_df, nearness).collect()
    assert find_connected_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, nearness.radius
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    edges = build_fingerprint_edges(
        spark.range(1_024).toDF("fingerprint"), SimHashConfig()
    ).collect()
    assert len(set(find_connected_components(range(1_024), edges).values())) == 1
    assert len(edges) <= 10 * 1_024


def test_edge_case_clusters_match_brute_force_and_keep_one_row_each(spark, either_plan):
    variants = [
        (n, f"{generate_text('near', 600)} {generate_text(n, n % 7)}")
        for n in range(30)
    ]
    rows = [
        *make_edge_case_rows(),
        *variants,
        *[(None, generate_text("copied", 20))] * 20,
        (99, "two\twords"),
    ]
    docs = documents(spark, rows)
    expected = list(expected_rows(rows))
    actual = find_near_duplicates(docs).selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert row_multiset(actual) == Counter(expected)

    deduplicated_rows = keep_one_per_group(docs).collect()
    clusters = brute_force_clusters({int(fp, 16) for _, fp, _ in expected}, 3)
    min_id_by_cluster = {
        clusters[int(fp, 16)]: component_id for _, fp, component_id in expected
    }
    representatives = [
        (clusters[reference_fingerprint(text)], doc_id)
        for doc_id, text in deduplicated_rows
    ]
    assert Counter(representatives) == Counter(min_id_by_cluster.items())


def test_job_matches_brute_force_on_sample(spark, sample_folder):
    expected = Counter(expected_rows(read_sample_rows(sample_folder)))
    assert row_multiset(jobs.near_duplicate_groups(spark, sample_folder)) == expected


@pytest.mark.parametrize("words", [1_000, 4, 1], ids=["roomy", "crowded", "overfull"])
def test_dedup_result_is_independent_of_bloom_filter_saturation(
    spark, configure, words
):
    configure(FILTER_WORDS.name, words)
    originals = [(n, generate_text(n, 40)) for n in range(120)]
    duplicates = [*((n + 500, text) for n, text in originals[:40]), *originals[30:50]]
    docs = documents(spark, [*duplicates, (None, originals[0][1]), *originals])
    int_id_docs = docs.selectExpr("int(doc_id) AS doc_id", "text")
    assert row_multiset(keep_one_per_group(int_id_docs)) == dict.fromkeys(originals, 1)

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pricecast.llm import covering
from pricecast.llm.components import connected_components
from pricecast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from pricecast.sources.frames import create_small_df
from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority = [
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    ]
    return signed(sum(is_set << bit for bit, is_set in enumerate(majority)))


def reference_roots(fingerprints, max_distance):
    roots = {bits: bits for bits in fingerprints}
    for a, b in combinations(list(roots), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and roots[a] != roots[b]:
            low, high = sorted([roots[a], roots[b]])
            roots = {
                bits: low if root == high else root for bits, root in roots.items()
            }
    return roots


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    roots = reference_roots([bits for _, bits in fingerprints], 4)
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_root = {roots[bits]: doc_id for doc_id, bits in rows_with_id}
    return [
        (doc_id, bits, min_id_by_root.get(roots[bits])) for doc_id, bits in fingerprints
    ]


def test_each_syndrome_has_one_mask_and_projections_cover_any_four_bit_flips():
    assert [len(masks) for masks in covering.flip_masks_by_syndrome(1)] == [1] * 32
    projections, threshold = covering.build_covering_projections(4)
    flipped_fields = np.repeat(range(6), covering.FIELD_BITS)[
        list(combinations(range(64), 4))
    ]
    min_distances = np.min(
        [np.isin(flipped_fields, projection).sum(axis=1) for projection in projections],
        axis=0,
    )
    assert min_distances.max() == threshold == 1


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(4, 32_768), (4, 300), (2, 300), (5, 32_768)]
)
def test_similarity_edges_give_same_components_as_brute_force(
    spark, monkeypatch, distance, tile_rows
):
    monkeypatch.setattr(covering, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(covering, "CELL_ROWS", 1_000)
    rng = random.Random(distance)

    def flip_random_bits(bits, num_flips):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))

    fingerprints = {flip_random_bits(2**64 - 1, rng.randint(0, 6)) for _ in range(150)}
    for i in range(300):
        fingerprints |= {
            (bits := rng.getrandbits(64)),
            flip_random_bits(bits, distance + i % 3 // 2),
        }
    fingerprints = list(map(signed, fingerprints))
    edges = covering.find_similarity_edges(
        create_small_df(spark, zip(fingerprints), "fingerprint long"), distance
    )
    expected = [
        edge
        for edge in reference_roots(fingerprints, distance).items()
        if edge[0] != edge[1]
    ]
    assert_rows(connected_components(edges), expected)


def test_connected_components_maps_long_chain_to_one_root(spark, no_broadcasts):
    chain = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(101, 100)]
    roots = connected_components(create_small_df(spark, edges, "node long, root long"))
    assert_rows(roots, [(node, 0) for node in range(1, 60)] + [(101, 100)])


def test_groups_near_duplicates_and_keeps_lowest_id(spark, no_broadcasts):
    originals = [generate_text(900, seed) for seed in range(4)]
    texts = [
        *originals,
        originals[1] + " more",
        originals[2].replace("sk", "SK"),
        *["a b"] * 30,
    ]
    docs = documents(spark, texts)
    assert_rows(near_duplicate_groups(docs), reference_groups(enumerate(texts)))
    assert_rows(drop_near_duplicates(docs).select("doc_id"), zip([0, 1, 2, 3, 6]))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_rows(near_duplicate_groups(odd_docs), reference_groups(edge_case_rows()))
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_rows(
        deduplicated.select("doc_id"), zip([1, 4, 5, 6, 7, 8, 8, None, -9, 2**62])
    )
    assert drop_near_duplicates(no_docs).isEmpty()

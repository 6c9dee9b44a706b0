"""Tests for SimHash fingerprints and near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ordersift.llm import queries
from ordersift.llm.gray_index import GrayIndex, gray_rank
from ordersift.llm.simhash import fingerprint_groups, near_duplicate_groups
from ordersift.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
    words,
)


def compute_simhash(text: str | None) -> int:
    tokens = words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def brute_force_components(rows: list[tuple[int | None, int]]) -> list[tuple]:
    components = {code: {code} for _, code in rows}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 3 and components[left] is not components[
            right
        ]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            code,
            min(
                (
                    other_id
                    for other_id, other_code in rows
                    if other_code in components[code] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, code in rows
    ]


def collect_unsigned(df) -> list[tuple]:
    return [
        (doc_id, code % 2**64, component) for doc_id, code, component in df.collect()
    ]


def make_random_walk_hashes(seed: int, count: int) -> list[int]:
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(codes) < count:
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(set(codes))


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize(("count", "distance"), [(3, 3), (333, 0), (333, 3), (700, 7)])
def test_index_finds_all_pairs_within_hamming_distance(count, distance):
    index = GrayIndex(np.array(make_random_walk_hashes(count, count), np.uint64))
    leaves = index.leaves.tolist()
    pairs = combinations(range(len(leaves)), 2)
    expected = [
        (i, j) for i, j in pairs if (leaves[i] ^ leaves[j]).bit_count() <= distance
    ]
    assert (
        sorted(
            zip(*index.later_neighbours(np.arange(len(leaves)), distance), strict=True)
        )
        == expected
    )


def test_splitting_oversized_cells_preserves_connected_components(spark):
    rows = list(enumerate(make_random_walk_hashes(4, 400)))
    signed_rows = [(doc_id, code - 2**64 * (code >= 2**63)) for doc_id, code in rows]
    result = fingerprint_groups(
        create_local_df(spark, "doc_id bigint, fingerprint bigint", signed_rows),
        cell_size=16,
    )
    assert_same_rows(collect_unsigned(result), brute_force_components(rows))


def test_groups_duplicates_near_duplicates_and_edge_case_rows(spark, at_scale):
    rng = random.Random(5)
    original = make_random_text(rng, 600)
    rows = [(n, original.upper() if n % 2 else original) for n in range(10)]
    rows += [
        (n, f"{original} {make_random_text(rng, n)}") for n in range(10, 30)
    ] + make_edge_case_rows(100)
    expected = brute_force_components(
        [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    )
    assert_same_rows(
        collect_unsigned(near_duplicate_groups(make_df(spark, rows))), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    fingerprints = [
        (doc_id, compute_simhash(text))
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, f"{code:016x}", component)
        for doc_id, code, component in brute_force_components(fingerprints)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir).collect(), expected)

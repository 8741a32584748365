"""Tests for SimHash grouping against a reference implementation and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from tallyfolio.functions.frames import create_small_frame
from tallyfolio.llm.queries import simhash_components
from tallyfolio.llm.simhash import (
    HammingAnchors,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    find_simhash_groups,
)
from tallyfolio.sources.readers import table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_text,
)
from tests.support import collect_sorted_rows


def by_definition(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_close_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "a b c d",
        "a\x0bb\x1cc É",
        generate_text(1, 60_000),
    ],
    ids=hash,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint((text or "").encode(), 3) % 2**64 == by_definition(text)


@pytest.mark.parametrize(("check_bits", "distance"), [(5, 2), (6, 2), (4, 3), (5, 0)])
def test_anchors_find_each_near_duplicate_pair_exactly_once(
    spark, check_bits, distance
):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = sorted({0, 1, 30, 31, 32, 61, 62, 63, *rng.sample(range(64), 6)})
    neighbours = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(4)))
        for _ in range(300)
    }
    fingerprints = dict(enumerate(neighbours))
    rows = [
        ((value + 2**63) % 2**64 - 2**63, node) for node, value in fingerprints.items()
    ]
    pairs_df = find_near_duplicate_pairs(
        create_small_frame(spark, rows, "fingerprint long, node long"),
        distance,
        HammingAnchors(check_bits),
    )
    assert sorted(
        tuple(sorted(pair)) for pair in pairs_df.collect()
    ) == reference_close_pairs(fingerprints, distance)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    rows = pq.read_table(table_path(data_dir, "documents")).to_pylist()
    fingerprints = {row["doc_id"]: by_definition(row["text"]) for row in rows}
    components = reference_connected_components(
        fingerprints, reference_close_pairs(fingerprints, 2)
    )
    assert len(set(components.values())) < len(fingerprints)
    assert collect_sorted_rows(simhash_components(spark, data_dir)) == sorted(
        (i, f"{fingerprints[i]:016x}", components[i]) for i in fingerprints
    )


def test_keeps_one_document_per_group_with_chains_skew_and_edge_cases(
    spark, without_broadcasts
):
    words = generate_text(3, 900).split()
    chain = [" ".join(words[: 900 - 4 * step]) for step in range(25)]
    texts = [*EDGE_CASE_TEXTS, *chain, *[generate_text(4, 30)] * 120]
    fingerprints = dict(enumerate(map(by_definition, texts)))
    components = reference_connected_components(
        fingerprints, reference_close_pairs(fingerprints, 2)
    )
    assert any(
        (fingerprints[node] ^ fingerprints[root]).bit_count() > 2
        for node, root in components.items()
    )

    input_df = documents(spark, texts, repeated=[3])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == sorted(
        [*set(components.values()), 3]
    )


def test_empty_input_has_no_groups(spark):
    assert find_simhash_groups(documents(spark, [])).isEmpty()

import random
from itertools import combinations

import pytest
import xxhash

from pairlink.llm import jobs
from pairlink.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from tests.llm import support
from tests.llm.support import make_document, make_df, make_documents, random_text
from tests.support import assert_same_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[pos : pos + 3] for pos in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in bit_columns),
        2,
    )


def find_close_pairs(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def test_clusters_match_brute_force_on_typical_and_edge_case_documents(
    spark, medium_dir, tmp_path
):
    sliding_windows = [
        " ".join(random_text("drift", 2400).split()[n : n + 2000])
        for n in range(0, 120, 4)
    ]
    texts = ["One", "ONE  two", "one\ttwo", "É", "é", "a b c d", *sliding_windows]
    rows = [
        *support.read_table_rows(medium_dir),
        *support.edge_case_documents(),
        *make_documents(texts, 9000),
    ]
    fingerprints = [fingerprint(row[1]) for row in rows]
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 2))
    ids_by_component = {}
    for row, fp in zip(rows, fingerprints):
        ids_by_component.setdefault(components[fp], set()).update({row[0]} - {None})
    expected = [
        (row[0], f"{fp:016x}", min(ids_by_component[components[fp]], default=None))
        for row, fp in zip(rows, fingerprints)
    ]
    assert max(map(len, components.values())) > 5
    report = jobs.near_duplicates(spark, support.write_corpus(tmp_path, rows))
    assert_same_rows(report.collect(), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("radius", [2, 3])
def test_small_tiles_and_many_buckets_preserve_connected_components(spark, radius):
    rng = random.Random(radius)

    def flip_random_bits(centre):
        flipped = centre ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))
        )
        return flipped - 2**63

    centres = [rng.getrandbits(64) for _ in range(200)]
    fingerprints = [
        flip_random_bits(centre) for centre in centres * 5 + centres[:1] * 500
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    edges = build_fingerprint_edges(fingerprints_df, radius, tile_size=16).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, radius)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(0, 50)
    other_text = random_text(1, 50)
    rows = [
        make_document(None, text),
        make_document(3, text, source="b"),
        make_document(3, text, source="a"),
        make_document(4, text.upper()),
        make_document(None, other_text),
        make_document(7, None),
        make_document(8, ""),
    ]
    docs = support.with_conflicting_columns(
        make_df(spark, rows), "fingerprint", "leader"
    )
    expected = [(*rows[n], "extra", "extra") for n in (2, 4, 5)]
    deduplicated = drop_near_duplicates(docs)
    assert support.physical_plan(deduplicated).count("Exchange hashpartitioning") == 2
    assert_same_rows(deduplicated.collect(), expected)
    assert drop_near_duplicates(make_df(spark, [])).collect() == []

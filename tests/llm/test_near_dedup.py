"""Tests for near-duplicate clustering against a brute-force pairwise comparison, plus unit tests for its stages."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import near_dedup, queries
from marquee.llm.components import connected_components
from marquee.llm.corpus import read_corpus_table
from marquee.llm.kernels import shingles, texts, tiles
from marquee.plans.workspace import Scratch
from tests.comparing import rows
from tests.llm import samples


def tf_idf(distinct_texts):
    tokenized_texts = [text.lower().encode().split() for text in distinct_texts]
    shingle_counts = [
        Counter(tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)))
        for tokens in tokenized_texts
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    num_docs = len(shingle_counts)
    return [
        {
            key: tf * (1 + math.log(num_docs / doc_freq[key], max(num_docs, 2)))
            for key, tf in counts.items()
        }
        for counts in shingle_counts
    ]


def weighted_jaccard(a, b):
    overlap = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
    return overlap and overlap / (sum(a.values()) + sum(b.values()) - overlap)


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_duplicate_groups(docs):
    """Return a ``Counter`` of the expected output rows, computed by comparing all pairs of distinct texts."""
    input_rows = [(doc_id, text or "") for doc_id, text in rows(docs, "doc_id", "text")]
    distinct_texts = sorted({text for _, text in input_rows})
    vectors = dict(zip(distinct_texts, tf_idf(distinct_texts)))
    edges = [
        (a, b)
        for a, b in combinations(distinct_texts, 2)
        if weighted_jaccard(vectors[a], vectors[b]) >= 0.8
    ]
    expected = Counter()
    for members in {
        frozenset(members) for members in components(distinct_texts, edges).values()
    }:
        ids = sorted(
            (doc_id for doc_id, text in input_rows if text in members),
            key=lambda n: (n is None, n),
        )
        expected.update(
            (doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids)
        )
    return expected


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, small_dir):
    expected = brute_force_duplicate_groups(
        read_corpus_table(spark, small_dir, "documents")
    )
    assert Counter(rows(queries.near_duplicates(spark, small_dir))) == expected


def test_edge_case_rows_match_brute_force(odd_docs):
    expected = brute_force_duplicate_groups(odd_docs)
    assert Counter(rows(near_dedup.near_duplicate_classes(odd_docs))) == expected
    deduplicated_df = near_dedup.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes and set(
        rows(deduplicated_df)
    ) <= set(rows(odd_docs))
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        row[0] for row in expected.elements() if row[3]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert near_dedup.near_duplicate_classes(no_docs).isEmpty()


def test_large_clusters_and_transitive_chains_match_brute_force(
    spark, as_if_huge_corpus
):
    rng = random.Random(7)
    variants = [
        apply_random_edits(samples.generate_text(1, 160), rng, rng.randrange(6))
        for _ in range(120)
    ]
    chain = [samples.generate_text(2, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    shared_prefix_texts = [
        f"{samples.generate_text(3, 60)} {samples.generate_text(100 + n, 25)}"
        for n in range(15)
    ]
    corpus = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *[samples.generate_text(4, 20)] * 60,
        samples.generate_text(4, 20).upper(),
    ]
    rng.shuffle(corpus)
    docs = samples.documents(spark, enumerate(corpus)).coalesce(4)
    assert Counter(
        rows(near_dedup.near_duplicate_classes(docs))
    ) == brute_force_duplicate_groups(docs)


def test_finds_similar_pair_that_matches_no_pivot(spark):
    def make_vector_row(text_no, keys):
        serialized = np.array(keys, np.uint64).tobytes(), np.ones(len(keys)).tobytes()
        return text_no, float(len(keys)), float(len(keys)), *serialized, [77]

    schema = "text_no bigint, weight double, shared_weight double, keys binary, weights binary, buckets array<bigint>"
    bucket_rows = [
        make_vector_row(1, range(3)),
        make_vector_row(2, range(9)),
        make_vector_row(3, range(1, 10)),
        make_vector_row(4, range(50, 60)),
    ]
    with Scratch(spark) as scratch:
        assert rows(
            near_dedup._find_similar_components(
                spark.createDataFrame(bucket_rows, schema), 0.8, scratch
            )
        ) == [(3, 2)]


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 6), st.sampled_from([1.0, 1.5, 3.0]), min_size=1
        ),
        min_size=1,
    )
)
def test_delta_index_matches_full_vector_l1_distances(vectors):
    keys = [np.array(list(vector), np.uint64).tobytes() for vector in vectors]
    weights = [np.array(list(vector.values())).tobytes() for vector in vectors]
    delta_index = tiles.DeltaIndex(pa.table({"keys": keys, "weights": weights}))
    for i, a in enumerate(vectors):
        expected = [
            sum(abs(a.get(key, 0) - b.get(key, 0)) for key in a | b) for b in vectors
        ]
        assert delta_index.distances(i).tolist() == expected


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    with Scratch(spark) as scratch:
        actual = rows(
            connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint"), scratch
            )
        )
    assert actual == [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]


@pytest.mark.parametrize("factor", [1.0, 1.25, 4.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(factor):
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 2**63, 500).astype(np.uint64)
    weights = rng.uniform(1, 6, 500)
    a = (keys[:480], weights[:480])
    b = (keys[20:], factor * weights[20:])
    collision_rate = (
        shingles.weighted_samples(*a, 4000, 1) == shingles.weighted_samples(*b, 4000, 1)
    ).mean()
    assert collision_rate == pytest.approx(
        weighted_jaccard(dict(zip(*a)), dict(zip(*b))), abs=0.025
    )


@settings(deadline=None)
@given(st.lists(st.text("ab \n\x00é", max_size=60), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(input_texts):
    actual = texts.tokenize_words(pa.array(["skipped", *input_texts])[1:])
    expected = [text.encode().split() for text in input_texts]
    assert np.diff(actual.bounds).tolist() == [len(words) for words in expected]
    pairs = set(zip(actual.hashes.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )

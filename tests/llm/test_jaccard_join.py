"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from shelfsync.llm import tiles
from shelfsync.llm.chosen_path import JoinSettings
from shelfsync.llm.corpus import BROADCAST_BYTES_SETTING, expand_results_per_row
from shelfsync.llm.jaccard_join import drop_near_duplicates, jaccard_join
from shelfsync.llm.queries import near_duplicate_classes
from shelfsync.operators import graphs
from tests.llm.support import (
    NO_BROADCASTS,
    row_counts,
    random_words,
    edge_case_rows,
    reference_split_words,
    read_sample_rows,
    assert_passthrough_and_count_rows,
    make_df,
)
from tests.support import settings, capture_plan_metrics

COLUMNS = "doc_id", "class_id", "class_size", "n_links", "kept"
SMALL_TASK_SETTINGS = JoinSettings(bucket_limit=40, block_sets=16, block_shingles=2_000)


def brute_force(records, threshold=0.8, shingle_size=5) -> list[tuple]:
    shingle_sets = []
    for _, text in records:
        words = reference_split_words((text or "").lower()) or [text or ""]
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
            }
        )
    clusters = [{index} for index in range(len(shingle_sets))]
    degrees = defaultdict(int)
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for index in merged:
                clusters[index] = merged
    canonical_indices = [
        min(cluster, key=lambda i: (records[i][0] is None, records[i][0], i))
        for cluster in clusters
    ]
    return [
        (
            doc_id,
            records[canonical_index][0],
            len(clusters[index]),
            degrees[index],
            index == canonical_index,
        )
        for index, ((doc_id, _), canonical_index) in enumerate(
            zip(records, canonical_indices)
        )
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"typo{rng.randrange(10**9)}"
    return words


def corpus_with_near_duplicates() -> list[tuple]:
    """Build a corpus with a tree of edited copies, a dense cluster, a long chain, a shared prefix and unrelated texts."""
    rng = Random(5)
    edit_tree, cluster_base, shared_prefix, chain_source = (
        [random_words(rng, count)] for count in (150, 200, 30, 400)
    )
    for _ in range(120):
        edit_tree.append(
            apply_random_edits(rng, rng.choice(edit_tree), rng.randint(0, 3))
        )
    texts = [
        *edit_tree,
        *(
            apply_random_edits(rng, cluster_base[0], rng.choice([1, 1, 1, 3]))
            for _ in range(90)
        ),
        *(chain_source[0][start : start + 100] for start in range(0, 300, 7)),
        *(shared_prefix[0] + random_words(rng, 30) for _ in range(60)),
        *(random_words(rng, rng.randint(1, 80)) for _ in range(40)),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        (800, ", ".join(cluster_base[0]).upper()),
        *edge_case_rows(),
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    records = corpus_with_near_duplicates()
    records += records[:20]
    assert row_counts(
        expand_results_per_row(jaccard_join(make_df(spark, records))), *COLUMNS
    ) == Counter(brute_force(records))


def test_oversized_buckets_and_many_blocks_do_not_drop_or_duplicate_links(spark):
    records = corpus_with_near_duplicates()
    with settings(spark, NO_BROADCASTS):
        assert row_counts(
            expand_results_per_row(
                jaccard_join(make_df(spark, records), SMALL_TASK_SETTINGS)
            ),
            *COLUMNS,
        ) == Counter(brute_force(records))


def test_small_files_do_not_trigger_broadcast_above_limits(spark, monkeypatch):
    records = corpus_with_near_duplicates()
    monkeypatch.setattr(graphs, "_MOST_BROADCAST_EDGES", 0)
    broadcast_row_counts = capture_plan_metrics(
        monkeypatch, "BroadcastExchange", "numOutputRows"
    )
    with settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: "1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert row_counts(
            expand_results_per_row(
                jaccard_join(make_df(spark, records), SMALL_TASK_SETTINGS)
            ),
            *COLUMNS,
        ) == Counter(brute_force(records))
    assert not any(broadcast_row_counts)


def test_keeps_one_row_per_cluster(spark):
    records = corpus_with_near_duplicates()
    docs_df = make_df(spark, records)
    expected = [
        row for row, (*_, is_kept) in zip(records, brute_force(records)) if is_kept
    ]
    actual = assert_passthrough_and_count_rows(
        drop_near_duplicates(docs_df, JoinSettings(bucket_limit=64, block_sets=16)),
        docs_df,
    )
    assert actual == Counter(expected)


def test_matches_pairs_at_threshold_but_not_below(spark):
    """A 44-word text has 40 shingles and its 36-word prefix has 32, giving a Jaccard similarity of exactly 0.8."""
    rng, num_pairs = Random(6), 2_000
    texts = [random_words(rng, 44) for _ in range(2 * num_pairs)]
    prefixes = [
        words[: 36 if index < num_pairs else 35] for index, words in enumerate(texts)
    ]
    joined_df = jaccard_join(make_df(spark, enumerate(map(" ".join, texts + prefixes))))
    linked_ids = [
        doc_id
        for (doc_id,) in row_counts(joined_df.filter("n_links > 0 and kept"), "doc_id")
    ]
    assert (
        max(linked_ids) < num_pairs
        and len(linked_ids) >= JoinSettings().recall * num_pairs
    )


def test_large_near_duplicate_cluster_is_compared_in_linear_time(spark, monkeypatch):
    rng = Random(7)
    original_compare = tiles._compare
    input_counts = []
    monkeypatch.setattr(
        tiles,
        "_compare",
        lambda df, *args: input_counts.append(df.count())
        or original_compare(df, *args),
    )
    words = random_words(rng, 300)
    joined_df = jaccard_join(
        make_df(
            spark,
            [(n, " ".join(apply_random_edits(rng, words, 1))) for n in range(600)],
        ),
        SMALL_TASK_SETTINGS,
    )
    assert row_counts(joined_df, "class_id", "n_links") == {(0, 599): 600}
    assert sum(input_counts) < 2 * 600


def test_run_count_increases_with_path_depth_and_recall():
    assert (
        JoinSettings().runs_for(4)
        < JoinSettings().runs_for(12)
        < JoinSettings(recall=0.99999).runs_for(12)
    )
    assert JoinSettings(threshold=1).runs_for(40) == 1
    with pytest.raises(ValueError, match="threshold"):
        JoinSettings(recall=1)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_corpus(spark, data_dir):
    result_df = near_duplicate_classes(spark, data_dir)
    assert row_counts(result_df, *COLUMNS) == Counter(
        brute_force(read_sample_rows(data_dir))
    )

"""Test benchmark leak detection against brute-force edit distances between all items and documents."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelworks.llm import queries
from reelworks.llm.cgk import walks_for_recall
from reelworks.llm.decontamination import (
    ItemBlock,
    MatchConfig,
    find_closest_match,
    drop_leaks,
    find_leaks,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    with_extra_values,
)
from tests.rows import make_df

QUESTION = "Which river, in May, flows past the café of Zürich?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, generate_text(1, 40)),
    (2, generate_text(1, 40)),
    (None, generate_text(2, 9)),
    (3, "One"),
    (4, ""),
    (5, None),
]
LINES = [
    generate_text(20, 12),
    generate_text(21, 13),
    generate_text(22, 20),
    generate_text(23, 30),
]
BENCHMARK_ITEMS += [(6, "\n".join(LINES))]
CONTAMINATED_DOCS = [
    (
        1,
        f"{generate_text(3, 5)} “WHICH river in may\nflows — past the CAFÉ of ZÜRICH” {QUESTION}",
    ),
    *[(2, "river in May flows past the café of Zürich")] * 2,
    (3, f"{generate_text(4, 100_000)} {generate_text(1, 40)}"),
    (None, generate_text(2, 9)),
    (4, " ".join(LINES)),
    (5, " ".join(LINES[1:3])),
]
CLEAN_DOCS = [
    (10, "Which river, in May, flows"),
    (11, "past the café of Zürich?"),
    (12, generate_text(1, 30)),
    (13, LINES[0]),
]
CLEAN_DOCS += EDGE_CASE_ROWS


def reference_closest_match(pattern: list, text: list) -> tuple[int, int]:
    positions = np.arange(len(text) + 1)
    symbols = np.array(text)
    dp_row = np.zeros_like(positions)
    for symbol in pattern:
        dp_row = np.concatenate(
            [
                [dp_row[0] + 1],
                np.minimum(dp_row[1:] + 1, dp_row[:-1] + (symbols != symbol)),
            ]
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
    return int(dp_row.min()), int(dp_row.argmin())


def apply_random_edits(rng: Random, item: list[str], n_edits: int) -> list[str]:
    edited = list(item)
    for position in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
        new_word = rng.choice([*VOCABULARY[:200], "foreign"])
        edited[position : position + 1] = rng.choice(
            [[], [new_word], [new_word, edited[position]]]
        )
    return edited


def benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, item_id="bigint", text="string")
    )


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randrange(1, size)) for size in (80, 150)
        )
        assert find_closest_match(pattern, text) == reference_closest_match(
            pattern, text
        )


@pytest.mark.parametrize("size", [7, 14, 40, 64, 150])
def test_meets_target_recall_at_max_edits_without_false_positives(size):
    rng, config = Random(size), MatchConfig()
    items = [rng.choices(VOCABULARY[:200], k=size) for _ in range(4)]
    max_edits = config.allowed_edits(size)
    texts = [
        generate_text(n, n % 7).split()
        + apply_random_edits(rng, items[n % 4], max_edits + (n % 5 == 0))
        + generate_text(-n, n % 3).split()
        for n in range(200)
    ]
    closest = {
        (n, m): reference_closest_match(item, text)
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
    }
    expected = {
        pair + match for pair, match in closest.items() if match[0] <= max_edits
    }

    block = ItemBlock.of(pa.array(range(4)), pa.array(map(" ".join, items)), config)
    actual = set(block.copies(pa.array(map(" ".join, texts))))
    assert actual <= expected
    assert len(actual) >= config.recall * len(expected) > 100


def test_repetitions_increase_with_recall_and_exact_match_needs_one():
    assert walks_for_recall(30, 0, 0.99).repetitions == 1
    assert (
        1
        < walks_for_recall(30, 4, 0.8).repetitions
        < walks_for_recall(30, 4, 0.99).repetitions
    )


def test_find_leaks_ignores_case_and_punctuation(spark):
    leaks_df = find_leaks(
        documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS).coalesce(1),
        benchmark(spark, BENCHMARK_ITEMS),
    )
    exact_matches = [
        (1, 1, None, 10, 0, 15),
        (None, None, None, 9, 0, 9),
        (4, 6, None, 75, 0, 75),
    ]
    duplicate_matches = [(2, 1, None, 10, 1, 9), (3, 2, None, 40, 0, 100_040)]
    assert_rows_equal(
        leaks_df,
        [*exact_matches, *duplicate_matches, *duplicate_matches, (5, 6, 3, 20, 0, 33)],
    )


def test_drop_leaks_handles_multi_block_benchmark(spark):
    clean_df = drop_leaks(
        documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
        benchmark(spark, BENCHMARK_ITEMS),
        MatchConfig(block_bytes=600),
    )
    assert_rows_equal(clean_df, with_extra_values(CLEAN_DOCS))


def test_empty_corpus_or_benchmark_has_no_leaks(spark, no_documents):
    assert find_leaks(no_documents, benchmark(spark, BENCHMARK_ITEMS)).collect() == []
    assert drop_leaks(
        documents(spark, CONTAMINATED_DOCS), benchmark(spark, [])
    ).count() == len(CONTAMINATED_DOCS)


def test_finds_all_verbatim_leaks_in_sample(spark, data_dir):
    snapshot_dir = f"{data_dir}/sf0.01"
    docs = stored_rows(snapshot_dir, "documents", "doc_id", "text")
    items = stored_rows(snapshot_dir, "benchmark", "item_id", "text")
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    actual = {
        (leak.doc_id, leak.item_id)
        for leak in queries.benchmark_leaks(spark, snapshot_dir).collect()
    }
    assert verbatim <= actual
    assert 10 < len(actual) < 1.2 * len(verbatim)


def test_finds_leaks_in_cjk_text_without_spaces(spark):
    item = "一列火车每小时行驶六十公里，三个半小时以后它离车站有多远"
    rows = [
        (1, f"老师问我们{item}然后就下课了"),
        (2, item.replace("六十", "八十五")),
        (3, "火车离车站还有三公里"),
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        make_df(spark, [(7, item)], item_id="bigint", text="string"),
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_words", "edits"), [(1, 27, 0), (2, 27, 2)]
    )

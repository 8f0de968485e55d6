import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stageflow.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    smith_waterman,
)
from stageflow.llm.jobs import benchmark_contamination
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    create_df_with_colliding_columns,
)
from tests.support.tables import in_order, collect_sorted_rows

BENCHMARK_ITEM = prose(1, 40)
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def create_benchmark_items_df(spark, rows):
    return create_df_with_colliding_columns(spark, "item_id long, text string", rows)


def naive_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal = scores[row, column] + (2 if item[row] == passage[column] else -1)
        scores[row + 1, column + 1] = max(
            0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
        )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_naive_alignment(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == naive_alignment_score(item, passage)
        == naive_alignment_score(item, passage[start:end])
    )


def test_flags_sample_documents_containing_benchmark_items(spark, corpus, corpus_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = [
        normalize(text)
        for (text,) in corpus.sql("SELECT text FROM benchmark").fetchall()
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    }
    expected = in_order(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_detects_edited_copies_and_ignores_coincidental_overlaps(spark):
    words = BENCHMARK_ITEM.split()
    leaks = [
        BENCHMARK_ITEM.upper().replace(" ", ",\n"),
        " ".join("other" if i % 5 == 4 else word for i, word in enumerate(words)),
        " ".join(word for i, word in enumerate(words) if i % 6),
        " ".join(
            f"{word} indeed" if i % 4 == 3 else word for i, word in enumerate(words)
        ),
        " ".join(words[20:] + words[:20]),
        " ".join(words[9:22]),
    ]
    non_leaks = [
        " ".join(words[9:21]),
        " ".join(reversed(words)),
        " ".join(sorted(words)),
    ]
    rows = [
        (i, f"{prose(i + 10)} begin {text} end {prose(i + 50)}")
        for i, text in enumerate(leaks + non_leaks)
    ]
    flags = flag_contaminated(
        create_documents_df(spark, rows),
        create_benchmark_items_df(spark, [(1, BENCHMARK_ITEM), (2, prose(2, 30))]),
    )
    assert collect_sorted_rows(flags, "doc_id", "item_id") == [
        (i, 1 if i < len(leaks) else None) for i in range(len(rows))
    ]


def test_locates_frequently_leaked_item_at_any_offset(spark):
    rows = [
        (
            word_offset,
            f"{prose(word_offset, word_offset)} {BENCHMARK_ITEM} {prose(7, 30)}",
        )
        for word_offset in (*range(340, 540, 5), 30_000)
    ]
    leaks = find_leaks(
        create_documents_df(spark, rows),
        create_benchmark_items_df(spark, [(1, BENCHMARK_ITEM)]),
    )
    expected = [
        (
            doc_id,
            1.0,
            text.index(BENCHMARK_ITEM),
            text.index(BENCHMARK_ITEM) + len(BENCHMARK_ITEM) - 1,
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(leaks, "key.doc_id", "similarity", "start", "end")
        == expected
    )


def test_ignores_instruction_shared_by_many_items(spark):
    instruction = prose(3, 21)
    items = [(i, f"{instruction} task{i} {prose(100 + i, 20)}") for i in range(40)]
    items += [
        (50, f"{instruction} very short"),
        *[(i, BENCHMARK_ITEM) for i in range(60, 100)],
    ]
    cases = [
        (instruction, None),
        (items[7][1], 7),
        (BENCHMARK_ITEM, 99),
        *[(items[40][1], 50)] * 6,
    ]
    rows = [
        (i, f"{prose(i + 10)} begin {text} end") for i, (text, _) in enumerate(cases)
    ]
    flags = flag_contaminated(
        create_documents_df(spark, rows), create_benchmark_items_df(spark, items)
    )
    assert collect_sorted_rows(flags, "doc_id", "item_id") == list(
        enumerate(item_id for _, item_id in cases)
    )


def test_detects_item_with_little_unique_text(spark):
    items = [(i, f"{BENCHMARK_ITEM} {i}") for i in range(40)]
    flags = flag_contaminated(
        create_documents_df(spark, [(1, items[5][1])]),
        create_benchmark_items_df(spark, items),
    )
    assert collect_sorted_rows(flags, "item_id", "similarity") == [(5, 1.0)]


@pytest.mark.parametrize("verbatim", [4, 30])
def test_detects_edited_copies_alongside_verbatim_copies(spark, verbatim):
    # Synthetic edits: replace every fifth word.
    edited = " ".join(
        "other" if i % 5 == 4 else word for i, word in enumerate(BENCHMARK_ITEM.split())
    )
    cases = [(BENCHMARK_ITEM, 80)] * verbatim + [(edited, 57)] * 3
    rows = [
        (i, f"{prose(i + 10)} begin {text} end") for i, (text, _) in enumerate(cases)
    ]
    flags = flag_contaminated(
        create_documents_df(spark, rows),
        create_benchmark_items_df(spark, [(1, BENCHMARK_ITEM)]),
    )
    assert collect_sorted_rows(flags, "doc_id", "score") == list(
        enumerate(score for _, score in cases)
    )


@pytest.mark.parametrize("sharing", [16, 17])
def test_detects_reading_passage_shared_by_many_items(spark, sharing):
    instruction = prose(3, 21)
    words = prose(4, 200).split()
    items = [
        (i, f"{instruction} {' '.join(words)} task{i} {prose(100 + i, 9)}")
        for i in range(sharing)
    ]
    items += [(i, f"{instruction} task{i} {prose(100 + i, 20)}") for i in range(50, 70)]
    # Synthetic edits: replace every fifth word.
    edited = ["other" if i % 5 == 2 else word for i, word in enumerate(words)]
    cases = [
        (" ".join(words), 400),
        (" ".join(edited), 280),
        (" ".join(words[50:70]), 40),
        (instruction, None),
    ]
    rows = [(i, f"begin {text} end") for i, (text, _) in enumerate(cases)]
    leaks = find_leaks(
        create_documents_df(spark, rows), create_benchmark_items_df(spark, items)
    )
    expected = [
        (i, item_id, score)
        for i, (_, score) in enumerate(cases)
        if score
        for item_id in range(sharing)
    ]
    assert collect_sorted_rows(leaks, "key.doc_id", "item_id", "score") == expected


def test_scores_and_locates_full_span_of_long_copy(spark):
    items = [(1, prose(5, 1000)), (2, prose(6, 300))]
    words = items[0][1].split()
    # Synthetic insertion: add 600 filler words in the middle.
    with_insertion = " ".join([*words[:500], *["other"] * 600, *words[500:]])
    cases = [(1, items[0][1], 1.0), (2, items[1][1], 1.0), (1, with_insertion, 0.7)]
    prefix = f"{prose(8, 300)} "
    rows = [(i, f"{prefix}{text} {prose(9)}") for i, (_, text, _) in enumerate(cases)]
    leaks = find_leaks(
        create_documents_df(spark, rows), create_benchmark_items_df(spark, items)
    )
    expected = [
        (i, item_id, similarity, len(prefix), len(prefix + text) - 1)
        for i, (item_id, text, similarity) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(
            leaks, "key.doc_id", "item_id", "similarity", "start", "end"
        )
        == expected
    )


def test_flags_edge_case_rows_by_their_own_text(spark, unhelpful_session):
    clean = [*make_edge_case_documents(), (1, "yes or no")]
    contaminated = [
        (9007, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, "a b c d"),
    ]
    items = create_benchmark_items_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "yes or no"),
            (None, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (4, "A b, c d."),
        ],
    )
    documents = create_documents_df(spark, clean + contaminated)
    expected = [(doc_id, False) for doc_id, _ in clean] + [
        (doc_id, True) for doc_id, _ in contaminated
    ]
    assert collect_sorted_rows(
        flag_contaminated(documents, items), "doc_id", "contaminated"
    ) == in_order(expected)
    assert collect_sorted_rows(
        drop_contaminated(documents, items)
    ) == collect_sorted_rows(create_documents_df(spark, clean))


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_flags_nothing_when_either_input_is_empty(spark, documents, items):
    flags = flag_contaminated(
        create_documents_df(spark, documents), create_benchmark_items_df(spark, items)
    )
    assert collect_sorted_rows(flags, "contaminated", "similarity") == [
        (False, 0.0)
    ] * len(documents)

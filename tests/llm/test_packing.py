import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stageflow.llm.jobs import PACKING_TOKENIZER, packing_layout, tokenizer_path
from stageflow.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_best_fit,
    plan_best_fit,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    create_df_with_colliding_columns,
)
from tests.llm.test_token_counts import library_encoder
from tests.support.tables import in_order, collect_sorted_rows


def pack_best_fit_serially(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by serial best-fit-decreasing packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_validated_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def compute_expected_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = np.array([*library_encoder(PACKING_TOKENIZER)(text or ""), 0], "<u4")
        start = 0
        for chunk_index, chunk in enumerate(
            np.split(ids, range(len(ids) % capacity or capacity, len(ids), capacity))
        ):
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
            start += len(chunk)
    return in_order(chunks)


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=90)
        )
    )
)
def test_plan_matches_serial_best_fit_decreasing(case):
    capacity, lengths = case
    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_best_fit(Counter(lengths), capacity)
        for i in range(run.end_rank - run.first_rank)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_validated_sequence_lengths(placements) == pack_best_fit_serially(
        lengths, capacity
    )


def test_plan_stays_small_for_trillions_of_chunks():
    counts = {length: 10**12 // length + length % 7 for length in range(1, 2049)}
    assert len(list(plan_best_fit(counts, 2048))) < 20 * 2048


def test_sample_layout_matches_serial_packing(spark, corpus, corpus_dir):
    layout = packing_layout(spark, corpus_dir).collect()
    expected = compute_expected_chunks(
        corpus.sql("SELECT doc_id, text FROM documents").fetchall(), 2048
    )
    assert in_order(row[:5] for row in layout) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    sequence_lengths = get_validated_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in layout]
    )
    assert sequence_lengths == pack_best_fit_serially(
        [row.length for row in layout], 2048
    )


def test_edge_case_documents_round_trip_through_packed_sequences(
    spark, unhelpful_session
):
    rows = [
        *make_edge_case_documents(),
        (1, " a" * 255),
        (2, " a" * 256),
        (3, "a<|endoftext|>b"),
    ]
    chunks = tokenize_and_chunk(
        create_documents_df(spark, rows),
        tokenizer_path(PACKING_TOKENIZER),
        256,
        end_id=0,
    )
    packed = pack_best_fit(chunks, 256)
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(packed).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed.collect()
    ]
    assert in_order(actual) == compute_expected_chunks(rows, 256)


def test_duplicate_chunks_get_distinct_positions_and_keep_their_columns(spark):
    chunks = create_df_with_colliding_columns(
        spark,
        "doc_id long, piece int, length long",
        [(None, 0, 3)] * 7 + [(1, 0, 1)] * 3,
    )
    packed = pack_best_fit(chunks, 10)
    assert get_validated_sequence_lengths(
        collect_sorted_rows(packed, "sequence_id", "offset", "length")
    ) == [4, 10, 10]
    assert set(collect_sorted_rows(packed, "rank", "lane", "given")) == {
        ("extra", "extra", "extra")
    }


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_best_fit(
            create_df_with_colliding_columns(
                spark, "doc_id long, piece int, length long", [(1, 0, length)]
            ),
            10,
        )


def test_empty_input_returns_no_sequences(spark):
    chunks = tokenize_and_chunk(
        create_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER), 256, end_id=0
    )
    assert assemble_sequences(pack_best_fit(chunks, 256)).collect() == []

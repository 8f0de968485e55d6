from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from stageflow.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
    tokenizer_path,
)
from stageflow.llm.pre_tokens import TokenizerFile, split_pre_tokens
from stageflow.llm.token_counts import count_tokens
from tests.llm.corpus import create_documents_df, make_edge_case_documents, prose
from tests.support.tables import in_order, collect_sorted_rows

TOKENIZERS = (COUNTING_TOKENIZER, PACKING_TOKENIZER, "word_bpe_49k.json")
SPECIAL_STRINGS = ("<s>", "<|endoftext|>", "<0x41>")
FRAGMENTS = [
    *" \n\r\t.,'s1é▁\u00a0\u0085\u2003\u3000\u0301\x1c\x7fΣ日🙂",
    "  ",
    "the",
    *SPECIAL_STRINGS,
]


@cache
def library_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def compute_expected_counts(rows: list[tuple], name: str) -> list[tuple]:
    encode = library_encoder(name)
    return in_order(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_token_encoding_matches_full_text_encoding(name):
    encode = TokenizerFile.read(tokenizer_path(name)).pre_token_encoder()

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=6
        )
    )
    def assert_token_ids_match(texts):
        prefixed_texts = [
            f" {text}" if text and name.endswith(".model") else text for text in texts
        ]
        distinct, indexes, offsets = split_pre_tokens(
            pa.array(["skipped", *prefixed_texts])[1:]
        )
        token_ids = [
            encode(distinct).take(indexes[start:end]).flatten().to_pylist()
            for start, end in pairwise(offsets)
        ]
        assert token_ids == [library_encoder(name)(text) for text in texts]

    assert_token_ids_match()


def test_counting_vocabulary_pieces_do_not_span_pre_token_boundaries():
    processor = SentencePieceProcessor(model_file=tokenizer_path(COUNTING_TOKENIZER))
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(processor.vocab_size())
    ]
    assert len(split_pre_tokens(pa.array(pieces)).indexes) == len(pieces)


def test_rejects_tokenizer_incompatible_with_per_word_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="word by word"):
        TokenizerFile.read(str(tmp_path / "prefixing.json"))


def test_sample_token_counts_match_tokenizer_library(spark, corpus, corpus_dir):
    expected = compute_expected_counts(
        corpus.sql("SELECT doc_id, text FROM documents").fetchall(), COUNTING_TOKENIZER
    )
    assert collect_sorted_rows(document_token_counts(spark, corpus_dir)) == [
        (*row, row[2] > 4096) for row in expected
    ]


@pytest.mark.parametrize(
    ("name", "common_bytes"), list(zip(TOKENIZERS, (500, 0, 2**20), strict=True))
)
def test_counts_tokens_per_edge_case_row_for_any_broadcast_size(
    spark, unhelpful_session, name, common_bytes
):
    rows = [*make_edge_case_documents(), (1, "".join(FRAGMENTS)), *[(2, prose(2))] * 30]
    counts_df = count_tokens(
        create_documents_df(spark, rows), tokenizer_path(name), common_bytes
    )
    assert collect_sorted_rows(counts_df) == compute_expected_counts(rows, name)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_has_no_tokens(spark, rows):
    counts_df = count_tokens(
        create_documents_df(spark, rows), tokenizer_path(COUNTING_TOKENIZER)
    )
    assert collect_sorted_rows(counts_df) == [(1, 0, 0)] * len(rows)

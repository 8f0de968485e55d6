"""Cutting texts where no token can span the cut, so that each distinct part needs encoding only once.

A text is cut before a space that follows a visible character, and before a comma, full stop or line feed
that follows an ASCII letter. The ids of these pre-tokens, put end to end, are the ids of the whole text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stageflow.llm.batches import lengths_to_offsets
from stageflow.llm.tables import sanitize_text

Encoder = Callable[[list[str]], list[list[int]]]
ID_LISTS = pa.list_(pa.uint32())

SPACE = ord(" ")
PRE_TOKENS_PER_CALL = 4096
SCAN_BYTES = 2**18

# SentencePiece treats the start of its input specially. After this text, a pre-token is encoded as in mid-text.
ANCHOR = "a"
# Made-up text with every kind of cut, on which a tokenizer shows that it may be applied to pre-tokens.
PROBE_TEXT = "It's  two words, e.g. www.example.com.\nEnd\n\n  of 12 cafés,  ok "


class PreTokens(NamedTuple):
    """Text ``n`` consists of ``distinct[indexes[bounds[n] : bounds[n + 1]]]``."""

    distinct: pa.Array
    indexes: np.ndarray
    bounds: np.ndarray


def split_pre_tokens(texts: pa.Array) -> PreTokens:
    """Cut texts, none of them null, into pre-tokens. The cuts are new offsets into the same bytes."""
    content, text_starts = _to_byte_buffers(texts)
    is_cut = _safe_split_mask(content)
    is_cut[text_starts] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    coded = _from_byte_buffers(content, cuts).dictionary_encode()
    return PreTokens(
        coded.dictionary, coded.indices.to_numpy(), np.searchsorted(cuts, text_starts)
    )


def _to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts end to end, and where each starts and the last one ends."""
    texts = texts.cast(pa.string())
    _, offsets, content = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(content, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def _from_byte_buffers(content: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
    )


def _safe_split_mask(content: np.ndarray) -> np.ndarray:
    """For each byte and for the end, whether a cut may come before it."""
    padded = np.concatenate((np.zeros(3, np.uint8), content))
    scanned = [
        _pre_token_start_mask(padded[at : at + SCAN_BYTES + 3])
        for at in range(0, len(content), SCAN_BYTES)
    ]
    return np.concatenate([*scanned, [True]])


def _pre_token_start_mask(content: np.ndarray) -> np.ndarray:
    """For each byte but the first three, whether a pre-token starts at it.

    Unicode's other spaces, and the sign that SentencePiece writes for a space, have the lead bytes C2 and
    E1 to E3. No character with such a lead byte counts as visible, since leaving out a cut is always safe.
    """
    byte = content[3:]
    before = content[2:-1]
    two_before = content[1:-2]
    three_before = content[:-3]
    after_visible = (
        (before > SPACE)
        & (two_before != 0xC2)
        & ((three_before < 0xE1) | (three_before > 0xE3))
    )
    is_cut = (byte == SPACE) & after_visible
    stops = np.flatnonzero(
        (byte == ord(",")) | (byte == ord(".")) | (byte == ord("\n"))
    )
    is_cut[stops] = np.isin(before[stops], list(ascii_letters.encode()))
    return is_cut


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` .json file or a SentencePiece .model file, to be sent along with tasks."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a local file. Raises ``ValueError`` if the tokenizer is seen to join tokens across our cuts."""
        tokenizer = cls(Path(path).read_bytes(), Path(path).suffix == ".model")
        distinct, indexes, _ = split_pre_tokens(
            pa.array([tokenizer._lead + PROBE_TEXT])
        )
        by_parts = tokenizer.pre_token_encoder()(distinct).take(indexes).flatten()
        if [by_parts.to_pylist()] != _plain_encoder(tokenizer._load())([PROBE_TEXT]):
            raise ValueError(f"{path} does not encode a text word by word")
        return tokenizer

    def text(self) -> Column:
        """The ``text`` column, ready to be cut: SentencePiece reads a space before any text that is not empty."""
        return (
            F.when(F.col("text") != "", F.concat(F.lit(self._lead), sanitize_text()))
            .otherwise("")
            .alias("text")
        )

    def pre_token_encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Load the tokenizer, and return a function from pre-tokens to the ids of each."""
        library = self._load()
        if _is_lossless_byte_level(library):
            encode = partial(
                _encode_concatenated, library, _token_byte_lengths(library)
            )
        else:
            encode = partial(
                _encode_individually,
                _plain_encoder(library),
                ANCHOR if self.is_sentencepiece else "",
            )

        def encode_all(pre_tokens: pa.Array) -> pa.ListArray:
            calls = range(0, len(pre_tokens), PRE_TOKENS_PER_CALL)
            encoded = [
                encode(pre_tokens[start : start + PRE_TOKENS_PER_CALL])
                for start in calls
            ]
            return pa.chunked_array(encoded, ID_LISTS).combine_chunks()

        return encode_all

    @property
    def _lead(self) -> str:
        return " " if self.is_sentencepiece else ""

    def _load(self) -> SentencePieceProcessor | Tokenizer:
        if self.is_sentencepiece:
            return SentencePieceProcessor(model_proto=self.content)
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _plain_encoder(library: SentencePieceProcessor | Tokenizer) -> Encoder:
    if isinstance(library, SentencePieceProcessor):
        return lambda texts: library.encode(texts, num_threads=1)
    # A batch of one is encoded in the calling thread, and without the cost of offsets.
    return lambda texts: [
        library.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]


def _encode_individually(
    encode: Encoder, anchor: str, pre_tokens: pa.Array
) -> pa.ListArray:
    of_anchor, *encoded = encode(
        [anchor, *(anchor + text for text in pre_tokens.to_numpy(zero_copy_only=False))]
    )
    return pa.array([ids[len(of_anchor) :] for ids in encoded], ID_LISTS)


def _encode_concatenated(
    library: Tokenizer, token_bytes: np.ndarray, pre_tokens: pa.Array
) -> pa.ListArray:
    """A call costs as much as a word, so pre-tokens are joined at safe cuts, and told apart again by their bytes."""
    content, starts = _to_byte_buffers(pre_tokens)
    breaks = np.append(starts[~_safe_split_mask(content)[starts]], starts[-1])
    ids = np.fromiter(
        chain.from_iterable(
            _plain_encoder(library)(_from_byte_buffers(content, breaks).to_pylist())
        ),
        np.uint32,
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(lengths_to_offsets(token_bytes[ids]), starts), ids
    )


def _is_lossless_byte_level(library: SentencePieceProcessor | Tokenizer) -> bool:
    """Whether the tokens of any text stand for exactly its bytes."""
    if (
        not isinstance(library, Tokenizer)
        or library.normalizer
        or not isinstance(library.pre_tokenizer, ByteLevel)
    ):
        return False
    strips = any(
        added.lstrip or added.rstrip
        for added in library.get_added_tokens_decoder().values()
    )
    return not (strips or library.pre_tokenizer.add_prefix_space)


def _token_byte_lengths(library: Tokenizer) -> np.ndarray:
    """The length of each token by id. A byte-level vocabulary writes one character for each byte."""
    lengths = np.array(
        [len(library.id_to_token(number)) for number in range(library.get_vocab_size())]
    )
    for number, added in library.get_added_tokens_decoder().items():
        lengths[number] = len(added.content.encode())
    return lengths

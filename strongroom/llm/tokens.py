"""Tokenize documents and split the token ids into chunks that each fit a training sequence.

A tokenizer that ignores case and whitespace, and splits off punctuation, encodes a word the same
way in any context. Each distinct word in a batch is then tokenized only once, which is several
times faster. Other tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strongroom.llm.batches import (
    Batches,
    arrow_schema,
    rows_to_batch,
    map_batches,
    slice_batches,
)
from strongroom.llm.columns import text_or_empty

ID_BYTES = 4
TEXT_BATCH_SIZE = 256

# Larger batches re-tokenize fewer words, but a batch needs several times its size in memory.
BATCH_BYTES = 10 * 2**20

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# A plain word is a run of Latin-1 letters (stem) with optional trailing punctuation (tail).
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD = f"^(?P<stem>[{_LETTERS}]+)(?P<tail>[.,:;!?#$%&*)]*)$"

# Covers each kind of ASCII whitespace, between each class of character.
_PROBE_TEXT = (
    f" {_LETTERS} It's 12 3\tCAFÉS,  ! Done?! ß:; end.\n\nA\r\nb\x0bc\x0c4 's "
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split only if it exceeds ``max_tokens``.

    Returns one row per chunk: ``doc_id``, the zero-based chunk index ``piece``, the ``start`` token
    offset, ``length``, and ``ids`` as little-endian 32-bit integers. A null or empty text yields
    one chunk with just ``end_id``. The file, in ``tokenizers`` format, is only read on the driver.
    """
    if max_tokens < 1:
        raise ValueError("a piece has at least one token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = arrow_schema(_PIECE_SCHEMA)
    eos_bytes = _as_bytes([end_id])

    def split_into_chunks(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for chunk_idx, start in enumerate(range(0, len(ids) // ID_BYTES, max_tokens)):
            chunk = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
            yield doc_id, chunk_idx, start, len(chunk) // ID_BYTES, chunk

    def tokenize(batches: Batches) -> Batches:
        tokenizer = None
        for batch in slice_batches(batches, BATCH_BYTES):
            tokenizer = tokenizer or Tokenizer.from_str(tokenizer_json)
            encoded = encode_texts(tokenizer, batch["text"])
            for part in slice_batches([batch]):
                doc_chunks = (
                    split_into_chunks(doc_id, next(encoded) + eos_bytes)
                    for doc_id in part["doc_id"].tolist()
                )
                yield rows_to_batch(
                    (chunk for chunks in doc_chunks for chunk in chunks), schema
                )
            # Workers outlive the task, and would otherwise retain a batch's words in memory.
            del encoded
            pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return map_batches(texts, tokenize, _PIECE_SCHEMA)


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    """Encode each text as packed token ids, without truncation or padding."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None:
        if next(_encode_by_words(tokenizer, pa.array([_PROBE_TEXT]))) == _encode(
            tokenizer, _PROBE_TEXT
        ):
            return _encode_by_words(tokenizer, texts)
    return (_encode(tokenizer, text.as_py()) for text in texts)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_by_words(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    """Encode texts by tokenizing each distinct word once.

    Stems need no pre-tokenization, so they are normalized and passed directly to the model.
    """
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        ord(c): "".join(part for part, _ in pre_tokenize(normalize(c)))
        for c in _LETTERS
    }
    tokenize_word = tokenizer.model.tokenize

    def encode_stem(stem: str) -> bytes:
        return _as_bytes(
            [token.id for token in tokenize_word(stem.translate(char_map))]
        )

    words, word_indices = _distinct_words(texts)
    stems, tails = pc.extract_regex(words, _PLAIN_WORD).flatten()
    ids = pc.binary_join_element_wise(
        _encode_distinct(encode_stem, pc.ascii_lower(stems.fill_null(""))),
        _encode_distinct(
            lambda rest: _encode(tokenizer, rest), pc.coalesce(tails, words)
        ),
        b"",
    )
    for start in range(0, len(word_indices), TEXT_BATCH_SIZE):
        batch = word_indices[start : start + TEXT_BATCH_SIZE]
        offsets = pc.subtract(batch.offsets, batch.offsets[0])
        ids_by_word = pa.ListArray.from_arrays(offsets, ids.take(batch.flatten()))
        yield from pc.binary_join(ids_by_word, b"").tolist()


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Dictionary-encode the texts, returning the distinct words and each text's word indices."""
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.flatten().dictionary_encode()
    return dict_array.dictionary, pa.ListArray.from_arrays(
        words.offsets, dict_array.indices
    )


def _encode_distinct(encode: Callable[[str], bytes], strings: pa.Array) -> pa.Array:
    dict_array = strings.dictionary_encode()
    distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
    return pa.array(map(encode, distinct), pa.binary()).take(dict_array.indices)


def _as_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)

import math
import os
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strongroom.llm import jobs
from strongroom.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from strongroom.llm.tokens import tokenize_and_split, encode_texts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def tokenizer_file(name=jobs.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sequence_sizes(placements):
    """Return the size of each sequence, asserting that its pieces are contiguous from offset 0."""
    sizes = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return list(sizes.values())


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    gaps = []

    def sum_of_squares_after(sequence, length):
        new_gaps = [*gaps, 12]
        new_gaps[sequence] -= length
        return sum(n**2 for gap, n in Counter(new_gaps).items() if 0 < gap < 12)

    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(lengths, 12), strict=True
    ):
        candidates = [index for index, gap in enumerate(gaps) if gap >= length]
        if not candidates or len(gaps) < sum(lengths) / 12:
            candidates.append(len(gaps))
        assert sequence in candidates
        assert sum_of_squares_after(sequence, length) == min(
            sum_of_squares_after(c, length) for c in candidates
        )
        gaps += [12] * (sequence == len(gaps))
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= length


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_encoding_distinct_words_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    edge_cases = [*" \n\x1c\xa0\u0301ΣİAÉß7.,!^", "'s", "<|endoftext|>"]
    latin_words = st.text(st.characters(codec="latin-1", categories=["L"]), max_size=6)
    text_strategy = st.lists(
        st.sampled_from(edge_cases) | latin_words | st.text(max_size=3)
    ).map("".join)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(text_strategy, max_size=4))
    def check_encoding(texts):
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert list(encode_texts(tokenizer, pa.array(texts, pa.string()))) == expected

    check_encoding()


def test_packs_all_pieces_with_near_optimal_sequence_count(spark, sample_folder):
    rows = [*read_sample_rows(sample_folder), *make_edge_case_rows(), (7, "a " * 4_095)]
    expected = Counter()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4_096)):
            piece_tokens = ids[start : start + 4_096]
            expected[
                doc_id,
                piece,
                start,
                len(piece_tokens),
                zlib.crc32(pack_token_ids(piece_tokens)),
            ] += 1
    placements = jobs.packing_plan(documents(spark, rows)).collect()
    assert Counter(row[:5] for row in placements) == expected
    sizes = sequence_sizes(placements)
    assert max(sizes) == 4_096 and len(sizes) <= math.ceil(sum(sizes) / 4_096) + 1


def test_shards_stay_balanced_with_skewed_doc_ids(spark, large_plans):
    pieces_df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "1 + pmod(hash(id), 40) AS length",
    )
    placements = pack_pieces(
        pieces_df.selectExpr("*", "'old' AS offset"), 64, 600
    ).collect()
    sizes = sequence_sizes(placements)
    assert (
        len(placements) == 6_000
        and max(sizes) == 64
        and len(sizes) < 1.01 * sum(sizes) / 64
    )
    assert max(Counter(row.sequence_id % 10 for row in placements).values()) < 750


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(
            spark.range(1, 10).selectExpr("id AS doc_id", "0 AS piece", "id AS length"),
            8,
        )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = documents(spark, [(n, generate_text(n, n)) for n in range(25)])
    placements_df = pack_pieces(
        tokenize_and_split(docs, tokenizer_file(), 32, end_id=49_407), 32
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(placements_df).collect()
    }
    for piece in placements_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id

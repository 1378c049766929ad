"""Sparse term-frequency features built from words and their fixed-length prefix stems."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.llm.columns import text_or_empty
from strongroom.llm.ordinal import SparseRows

STEM_LENGTHS = (4, 5, 6, 7)


def normalized_text() -> Column:
    """Lowercase the text and replace runs of non-alphanumeric characters with spaces."""
    text = F.lower(F.make_valid_utf8(text_or_empty()))
    return F.regexp_replace(text, r"[^ \p{L}\p{M}\p{N}]+", " ").alias("words")


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, SparseRows]:
    """Return the terms and their frequencies in each text, normalized by its word count.

    If ``vocabulary`` is given, only its terms are counted. The texts must come from
    :func:`normalized_text`. Stems are marked with a trailing hyphen.
    """
    tokens = pc.split_pattern(texts, " ")
    non_empty = pc.not_equal(tokens.flatten(), "")
    text_idx = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    encoded = tokens.flatten().filter(non_empty).dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy().astype(np.intp)

    forms = pa.concat_arrays(
        [words, *(_stems(words, length) for length in STEM_LENGTHS)]
    )
    terms = forms.drop_null().unique() if vocabulary is None else vocabulary
    form_to_term = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    n_columns, flat_indices = max(len(terms), 1), []
    for word_to_term in np.split(form_to_term, 1 + len(STEM_LENGTHS)):
        term_ids = word_to_term[word_ids]
        flat_indices.append(
            text_idx[term_ids >= 0] * n_columns + term_ids[term_ids >= 0]
        )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, n_columns)
    frequencies = counts / np.bincount(text_idx, minlength=len(texts))[rows]
    return terms, SparseRows((len(texts), len(terms)), rows, columns, frequencies)


def _stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "-", ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)

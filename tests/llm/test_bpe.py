import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import jobs
from riskframe.llm.bpe import (
    BytePairCodec,
    decode_ids,
    encode_texts,
    merge_symbols,
    read_vocabulary,
)
from tests.llm.support import DOCS_SCHEMA, with_clashing_columns

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 \u3000'.,sta9éß中😀",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|end",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_every_document_matches_the_tokenizers_library(
    spark, corpus_dir, corpus_texts, tokenizer
):
    def compute_expected(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = {
        row[0]: row[1:] for row in jobs.token_round_trip(spark, corpus_dir).collect()
    }
    assert actual == {
        doc_id: compute_expected(text) for doc_id, text in corpus_texts.items()
    }


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_edge_case_texts_match_reference_and_round_trip(vocabulary, tokenizer, texts):
    ids = encode_texts(pa.array(texts), vocabulary[0])
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decode_ids(ids, vocabulary[1]).to_pylist() == texts


def test_lowest_rank_merges_first_and_leftmost_on_ties():
    ranks = [{0: 1, 1: 2}, {2: 0}, {}, {}, {}, {}, {}]
    merged_ids = [3, 4, 5]
    assert merge_symbols([0, 1, 2], ranks, merged_ids) == [0, 3]
    assert merge_symbols([0, 0, 0], ranks, merged_ids) == [4, 0]
    assert merge_symbols([], ranks, merged_ids) == []


@pytest.mark.parametrize("compiled", [False, True])
def test_encode_handles_nulls_duplicates_and_long_words(
    spark, table, tokenizer, compiled
):
    mixed_text = "".join(np.random.default_rng(0).choice(FRAGMENTS, 20_000))
    rows = [
        (None, None),
        (1, ""),
        (2, mixed_text),
        (2, mixed_text),
        (3, "ab" * 50_000),
        (4, " " * 50_000 + "x"),
    ]
    codec = BytePairCodec(spark, compiled=compiled)
    encoded = (
        with_clashing_columns(table(DOCS_SCHEMA, rows))
        .withColumn("ids", codec.encode("text"))
        .collect()
    )
    assert [row.ids for row in encoded] == [
        tokenizer.encode(text or "").ids for _, text in rows
    ]
    assert table(DOCS_SCHEMA, []).select(codec.decode(codec.encode("text"))).isEmpty()


def test_decode_handles_nulls_invalid_ids_and_incomplete_utf8(spark, table, tokenizer):
    partial_char_ids = tokenizer.encode("😀").ids[:1]
    ids_df = table(
        "ids array<int>",
        [(None,), ([],), ([0, None, -5, 99_999, 0],), (partial_char_ids,)],
    )
    decoded = [
        row[0] for row in ids_df.select(BytePairCodec(spark).decode("ids")).collect()
    ]
    assert decoded == ["", "", "!!", tokenizer.decode(partial_char_ids)]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

"""Test the backtracking BPE encoder and the decoder against the tokenizers library."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from tillwatch.llm import bpe

# Synthetic edge cases for normalisation, pre-tokenization and merge order.
AWKWARD = [
    "It's WE'LL 'S 12345 ½ Ⅷ ΟΔΟΣ İstanbul ß ẞ ﬁ",
    "e\u0301 \u0301e J\u030c 한글 \u1112\u1161\u11ab 漢字",
    "👩\u200d👩\u200d👧 a\x1cb\x85c\xa0d\u2028e\u200bf",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338 x</w>y </w>",
    *(
        "a" * length + " " + "!" * length + " " + "ha" * length
        for length in range(1, 40)
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary, memo_size=1000)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )


def assert_same_ids(encoder, reference, texts):
    actual = [
        np.frombuffer(packed, "<u4").tolist()
        for packed in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(text=st.text() | st.text("abeinst '!\n", max_size=200))
def test_encoder_matches_reference_on_arbitrary_text(encoder, library, text):
    assert_same_ids(encoder, library, [text])


def test_encoder_matches_reference_on_single_and_concatenated_tokens(
    encoder, library, vocabulary
):
    rng = Random(9)
    words = [token.removesuffix("</w>") for token in vocabulary.tokens]
    concatenated = ["".join(rng.choices(words, k=3)) for _ in range(20_000)]
    assert_same_ids(
        encoder, library, [" ".join(words), " ".join(concatenated), *AWKWARD]
    )


def test_encodes_and_decodes_dataframes_without_truncation(spark, vocabulary, library):
    long_text = generate_text(Random(10), 30_000)
    texts = [*EDGE_CASE_TEXTS, *AWKWARD, long_text, long_text.replace(" ", "")]
    encoded_df = bpe.encode_texts(
        documents(spark, texts, "tokens", "decoded", "ids"), vocabulary
    )
    unpacked_df = encoded_df.withColumn("list", bpe.unpack_tokens(col("tokens")))
    decoded_df = bpe.decode_tokens(unpacked_df, vocabulary)
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert collect_by_id(decoded_df, "list", "n_tokens", "decoded", "ids") == [
        (ids, len(ids), library.decode(ids, skip_special_tokens=False), "kept")
        for ids in expected
    ]
    assert bpe.encode_texts(documents(spark, []), vocabulary).collect() == []


def test_decoder_skips_null_and_unknown_ids(spark, vocabulary, library):
    packed = np.array([99_999, 320, 2**32 - 1, 512], "<u4").tobytes()
    df = table(
        spark,
        "doc_id long, tokens binary",
        enumerate([None, packed, packed[:4], packed]),
    )
    expected = library.decode([320, 512])
    assert (
        collect_by_id(bpe.decode_tokens(df.coalesce(1), vocabulary), "decoded")
        == ["", expected] * 2
    )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

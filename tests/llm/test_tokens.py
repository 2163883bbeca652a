import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from creaseline.llm.bpe import BytePairCodec
from creaseline.llm.perfect_hash import PerfectHash
from creaseline.llm.ranks import read_ranks
from creaseline.llm.token_counts import PieceCounter
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def coders(ranks):
    return BytePairCodec(ranks), brute_force.byte_pair_encoder(ranks)


@settings(deadline=None)
@given(st.lists(st.binary(), min_size=1, unique=True))
def test_perfect_hash_uses_every_slot_once(keys):
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(len(keys)))


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"])) | st.text("aest' \n1"),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(coders, texts):
    codec, reference_encode = coders
    packed = codec.encode_chunk(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()] == [
        *map(reference_encode, texts)
    ]
    assert codec.decode_chunk(packed).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_for_newly_assigned_unicode_letters_and_digits(
    coders,
):
    codec, reference_encode = coders
    unassigned = "".join(
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) == "Cn"
    )
    # An apostrophe starts a contraction after a letter or digit, but is grouped with any other preceding symbol.
    texts = [f"{char}'s" for char in regex.findall(r"[\p{L}\p{N}]", unassigned)] + [
        "it's"
    ]
    packed = codec.encode_chunk(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()] == [
        *map(reference_encode, texts)
    ]


def test_column_expressions_encode_and_decode_edge_case_texts(spark, coders):
    codec, reference_encode = coders
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        (np.array(reference_encode(text), "<u4").tobytes(), text.encode())
        for text in texts
    ]
    assert evaluate_column(spark, EDGE_CASE_TEXTS, codec.round_trip()) == expected
    assert evaluate_column(spark, EDGE_CASE_TEXTS, codec.decode(codec.encode())) == [
        text.encode() for text in texts
    ]
    assert evaluate_column(spark, [], codec.encode()) == []


@pytest.mark.parametrize("packed", [b"\xff\xff\xff\x00", b"\x01\x00"])
def test_decode_rejects_unknown_and_truncated_token_ids(coders, packed):
    with pytest.raises(ValueError):
        coders[0].decode_chunk(pa.array([packed]))


@given(
    st.sets(st.from_regex(rb" ?[abc]{0,4}", fullmatch=True)),
    st.from_regex(rb"[abc]{1,12}", fullmatch=True),
)
def test_automaton_count_matches_greedy_tokenization(pieces, word):
    assert PieceCounter(pieces).count_word(word) == brute_force.count_greedy_pieces(
        word, pieces
    )


def test_edge_case_texts_are_counted_without_truncation(spark, ranks):
    piece_counts = [
        [
            brute_force.count_greedy_pieces(word.encode(), ranks)
            for word in brute_force.split_words(text)
        ]
        for text in EDGE_CASE_TEXTS
    ]
    assert evaluate_column(spark, EDGE_CASE_TEXTS, PieceCounter(ranks).counts()) == [
        (len(counts), sum(counts), 0) for counts in piece_counts
    ]


def test_untokenizable_word_counts_as_one_unknown_token(spark):
    counts = PieceCounter.from_word_pieces(
        ["un", "una", "##aff", "##able", "b"]
    ).counts()
    assert evaluate_column(spark, ["baffable un", "unaffable x"], counts) == [
        (2, 4, 0),
        (2, 2, 2),
    ]
    assert evaluate_column(spark, [], counts) == []

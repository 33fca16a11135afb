import hashlib
import random
import sys
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fitmill.execution import create_small_dataframe
from fitmill.llm import bpe, pieces, queries
from fitmill.llm.transducers import BytesToTokens, TokensToText, utf8_step
from tests.helpers import collect_by_key, records, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents_df,
    physical_plan,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
CHARACTER_PARTS = [b"\xe0", b"\xed", b"\xf0\x9f", b"\xf4", b"\x90", b"\xa0\x80"]
ALL_CHARACTERS = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
PIECE_PARTS = [*pieces.CONTRACTIONS, *"'' \n\t\xa0\x1c\x85srelS1²!é語🙂\u088f", "  "]


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return bpe.Tokenizer(vocabulary.ranks, vocabulary.pattern)


def test_token_digests_match_tiktoken_for_all_documents(
    spark, small_tables, library_encoding
):
    result_df = queries.token_digests(spark, small_tables)
    assert "Exchange" not in physical_plan(result_df)
    actual = collect_by_key(result_df, "doc_id")
    for doc in read_input_rows(small_tables, "documents"):
        ids = library_encoding.encode_ordinary(doc["text"])
        assert actual[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }


def test_edge_case_rows_round_trip(spark, vocabulary, library_encoding):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "<|endoftext|> it's",
        "ab" * 5000,
        random_text(1, 100_000),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    rows = records(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    assert len(rows) == len(texts)
    assert_clashing_columns_kept(rows)
    for row in rows:
        assert row["token_ids"] == library_encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "")
    assert bpe.round_trip(docs_df.limit(0), vocabulary).count() == 0


def test_invalid_token_ids_decode_to_replacement_characters(spark):
    rows = [
        (0, None),
        (1, [65, None, 66]),
        (2, [999, -1]),
        (3, [0xC3]),
        (4, [0xC3, 0xA9]),
    ]
    decoded_df = bpe.decode(
        create_small_dataframe(spark, rows, "id int, token_ids array<int>"),
        bpe.Vocabulary(BYTE_VOCAB),
    )
    assert collect_sorted_tuples(decoded_df, "id", "decoded") == [
        (0, ""),
        (1, "A�B"),
        (2, "�" * 2),
        (3, "�"),
        (4, "é"),
    ]


def test_vocabulary_requires_a_token_for_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.characters(exclude_categories=["Cs"]) | st.sampled_from("aeinrst' \n=-0")
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(
    tokenizer, library_encoding, text
):
    ids = tokenizer.encode(pa.array([text]))
    assert ids.to_pylist() == [library_encoding.encode_ordinary(text)]
    assert tokenizer.decode(ids).to_pylist() == [text]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.lists(st.sampled_from(PIECE_PARTS)).map("".join)))
def test_batch_pretokenization_matches_regex_for_each_text(texts):
    actual = pieces.pretokenize(
        pa.array(["sliced off'", *texts, "s"]).slice(1, len(texts))
    ).to_pylist()
    assert actual == [
        [piece.encode() for piece in pieces.matches(text, pieces.SPLIT_PATTERN)]
        for text in texts
    ]


def test_pretokenization_matches_regex_for_all_code_points():
    (actual,) = pieces.pretokenize(pa.array([ALL_CHARACTERS])).to_pylist()
    assert [piece.decode() for piece in actual] == pieces.matches(
        ALL_CHARACTERS, pieces.SPLIT_PATTERN
    )


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(character_class):
    reference = tiktoken.Encoding(
        "bytes", pat_str=character_class, mergeable_ranks=BYTE_VOCAB, special_tokens={}
    )
    expected = set(reference.decode(reference.encode_ordinary(ALL_CHARACTERS)))
    assert not expected ^ set(pieces.matches(ALL_CHARACTERS, character_class))


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = BYTE_VOCAB | {token: 256 + index for index, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "toy", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={}
    )
    toy_tokenizer = bpe.Tokenizer(ranks, r"\w+")
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(200)]
    assert toy_tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_arc_cache_eviction_mid_batch_preserves_tokens(vocabulary, library_encoding):
    capped_tokenizer = bpe.Tokenizer(vocabulary.ranks, vocabulary.pattern)
    capped_tokenizer.encoder.most_arcs = 100
    texts = [random_text(seed, 80) + " 語り🙂 Привет" for seed in range(5)]
    assert capped_tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(library_encoding.encode_ordinary, texts)
    )
    assert len(capped_tokenizer.encoder.arcs) <= 100 + 5 * 80


@pytest.mark.parametrize(
    "piece",
    ["a" * 3000, "=" * 3001, "".join(random_text(2, 600).split())],
    ids=["a", "=", "letters"],
)
def test_lookahead_and_memory_stay_bounded(vocabulary, library_encoding, piece):
    transducer = BytesToTokens(vocabulary.ranks, most_arcs=100)
    state = 0
    emitted = []
    max_token_length = max(map(len, vocabulary.ranks))
    for bytes_read, byte in enumerate(piece.encode(), 1):
        state, tokens = transducer.feed(state, bytes([byte]))
        emitted += tokens
        assert (
            bytes_read - len(library_encoding.decode_bytes(emitted))
            <= 3 * max_token_length
        )
        assert len(transducer.arcs) <= 100 and len(transducer.states) <= 102
    assert [*emitted, *transducer.finish(state)] == library_encoding.encode_ordinary(
        piece
    )


@given(st.lists(st.binary(max_size=3) | st.sampled_from(CHARACTER_PARTS)))
def test_incremental_utf8_decoding_matches_python_for_any_chunking(chunks):
    text, pending = "", b""
    for chunk in chunks:
        decoded, pending = utf8_step(pending, chunk)
        text += decoded
    assert text + "�" * bool(pending) == b"".join(chunks).decode(errors="replace")


@given(
    st.lists(
        st.lists(st.binary(max_size=3) | st.sampled_from(CHARACTER_PARTS)).map(b"".join)
    )
)
def test_incomplete_utf8_sequence_does_not_leak_into_next_row(values):
    decoded = TokensToText(BYTE_VOCAB).run(
        pa.array(map(list, values), pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [value.decode(errors="replace") for value in values]


def test_stream_emits_character_on_its_final_token():
    assert list(TokensToText(BYTE_VOCAB).stream("a€".encode())) == ["a", "", "", "€"]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(PIECE_PARTS), max_size=30).map("".join), st.integers(1, 5)
)
def test_chunking_preserves_pretokenization(text, chunk_size):
    chunks = list(pieces.chunk_text(text, chunk_size))
    assert "".join(chunks) == text
    assert (
        pieces.pretokenize(pa.array(chunks)).values
        == pieces.pretokenize(pa.array([text])).values
    )


def test_chunked_encoding_of_long_text_matches_tiktoken(
    tokenizer, library_encoding, monkeypatch
):
    monkeypatch.setattr(bpe, "SLICE_BYTES", 200)
    text = (
        "".join(random.Random(0).choices(PIECE_PARTS, k=3000))
        + "x" * 700
        + random_text(1, 300)
    )
    ids = library_encoding.encode_ordinary(text)
    assert tokenizer.encode(pa.array([text])).to_pylist() == [ids]
    assert tokenizer.round_trip(pa.array([text])).to_pylist() == [
        {"token_bytes": struct.pack(f"<{len(ids)}I", *ids), "decoded": text}
    ]


def test_arcs_and_states_avoid_per_entry_python_allocations(vocabulary):
    transducer = BytesToTokens(vocabulary.ranks)
    rng = random.Random(0)
    words = pa.array(["".join(rng.choices("etaoinshrdlu", k=9)) for _ in range(5000)])
    tokens = transducer.run(words)
    transducer._start_afresh()
    blocks_before = sys.getallocatedblocks()
    assert transducer.run(words) == tokens
    assert (
        len(transducer.arcs) > 20_000
        and sys.getallocatedblocks() - blocks_before < len(transducer.arcs) / 4
    )

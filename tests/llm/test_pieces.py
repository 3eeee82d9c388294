"""Test encoding and decoding against the SentencePiece library."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starledger.llm import jobs, pieces
from starledger.llm.vocabulary import default_model_path
from starledger.runtime import create_literal_df
from tests.llm import corpus

FRAGMENTS = st.sampled_from([*" ae-=\n▁語", "    ", "aa", "th", "ing", "ла"])
TEXTS = st.text() | st.lists(FRAGMENTS, max_size=60).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


@given(st.lists(TEXTS, min_size=1, max_size=20))
@settings(deadline=None)
def test_token_ids_match_sentencepiece(vocabulary, library, texts):
    ids = pieces.encode_texts(vocabulary, pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    decoded = pieces.decode_ids(vocabulary, ids).cast(pa.string()).to_pylist()
    assert decoded == [text.replace("▁", " ") for text in texts]


def test_piece_pairs_and_long_unbroken_runs_match_sentencepiece(vocabulary, library):
    tokens = [
        library.id_to_piece(token_id) for token_id in range(library.get_piece_size())
    ]
    texts = [left + right for left, right in zip(tokens, tokens[7:] + tokens[:7])]
    texts += [" " * count + "x" for count in range(70)] + [
        "a" * 20_001,
        " " * 3000,
        "the" * 9000,
    ]
    assert pieces.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_segments_and_characters_can_span_index_chunks(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(pieces, "_INDEX_BYTES", 37)
    texts = [
        "ла語𝔘é" * 60,
        " " * 300,
        "internationalisation" * 20,
        "=" * 201 + "\n\n" + "-" * 99,
    ]
    assert pieces.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_token_ids_job_matches_sentencepiece(spark, small, library):
    rows = (
        jobs.token_ids(spark, small)
        .join(jobs.read_documents(spark, small), "doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == library.encode([row.text for row in rows])
    assert rows and all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in rows
    )


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        "<s> </s> <0x41> <unk>",
        "Many words. " * 100_000,
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, enumerate(texts)), "token_ids"
    )
    encoded_df = pieces.encode(docs, vocabulary)
    rows = encoded_df.withColumn(
        "again", pieces.decode_column("token_ids", vocabulary)
    ).collect()
    assert [row.again for row in rows] == texts
    assert [row.token_ids for row in rows[:2]] == [None, []]
    corpus.assert_conflicting_columns_preserved(rows)
    assert pieces.encode(docs.limit(0), vocabulary).collect() == []


def test_round_trip_check_flags_literal_whitespace_marker(spark, vocabulary):
    docs = corpus.create_documents_df(spark, enumerate(["a b", "a▁b", None]))
    encoded_df = pieces.encode_with_round_trip(docs, vocabulary)
    assert [row.round_trip for row in encoded_df.collect()] == [True, False, True]


def test_decodes_special_and_invalid_token_ids(spark, vocabulary, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    sequences = [
        [library.bos_id(), *word_ids, library.eos_id()],
        [*word_ids, lead_byte_id],
        [*word_ids, -1, None, 10**6],
    ]
    df = create_literal_df(spark, [[ids] for ids in sequences], "ids array<int>")
    texts = [
        text for (text,) in df.select(pieces.decode_column("ids", vocabulary)).collect()
    ]
    assert texts == ["word", "word�", "word" + " ⁇ " * 3]


def test_executors_do_not_need_sentencepiece_without_normalization(vocabulary):
    assert b"sentencepiece" not in cloudpickle.dumps([vocabulary, pieces.encode_texts])


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field with a single-byte tag and length."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def encode_piece_field(piece: str, score: float, piece_type: int) -> bytes:
    return field(
        1,
        field(1, piece.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
    )


def build_model_bytes(
    library, *, unigram: bool, byte_fallback: bool, normalising: bool
) -> bytes:
    """Build a serialized test model from the default model's pieces.

    Unigram scores are multiples of 1/8, so their sums have no rounding error and often tie.
    """
    rng, piece_fields = random.Random(0), []
    type_codes = {library.is_unknown: 2, library.is_control: 3, library.is_byte: 6}
    for token_id in range(library.get_piece_size()):
        piece_type = next(
            (code for has_type, code in type_codes.items() if has_type(token_id)), 1
        )
        score = -rng.randrange(24, 120) / 8 if unigram else library.get_score(token_id)
        if byte_fallback or not library.is_byte(token_id):
            piece_fields.append(
                encode_piece_field(library.id_to_piece(token_id), score, piece_type)
            )
    trainer_spec = field(
        2, bytes([0x18, 1 if unigram else 2, 0x98, 0x02, byte_fallback])
    )
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc" if normalising else "identity"
    )
    whitespace_spec = field(
        3, bytes([0x18, normalising or byte_fallback, 0x20, normalising, 0x28, 1])
    )
    return b"".join(
        [
            *piece_fields,
            trainer_spec,
            normalizer.serialized_model_proto(),
            whitespace_spec,
        ]
    )


@pytest.fixture(
    scope="module",
    params=[
        (True, True, False),
        (True, False, True),
        (False, False, False),
        (False, True, True),
    ],
    ids=[
        "unigram",
        "unigram_nfkc_no_bytes",
        "bpe_no_bytes_no_leading_space",
        "bpe_nfkc",
    ],
)
def other_model(request, library, tmp_path_factory):
    """Return a vocabulary and a SentencePiece processor loaded from the same model file."""
    path = tmp_path_factory.mktemp("models") / "other.model"
    options = dict(
        zip(("unigram", "byte_fallback", "normalising"), request.param, strict=True)
    )
    path.write_bytes(build_model_bytes(library, **options))
    return pieces.load_vocabulary(str(path)), SentencePieceProcessor(
        model_file=str(path)
    )


@given(st.lists(TEXTS, min_size=1, max_size=20))
@settings(deadline=None, max_examples=50)
def test_custom_model_encoding_and_decoding_match_sentencepiece(other_model, texts):
    vocabulary, processor = other_model
    ids = pieces.encode_texts(vocabulary, pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    decoded = pieces.decode_ids(vocabulary, ids).cast(pa.string()).to_pylist()
    assert decoded == [processor.decode(sequence) for sequence in ids.to_pylist()]


def test_custom_models_encode_across_index_chunks(other_model, monkeypatch):
    vocabulary, processor = other_model
    monkeypatch.setattr(pieces, "_INDEX_BYTES", 37)
    texts = [
        "ла語𝔘🜁🜂é" * 40,
        "internationalisation" * 20,
        "=" * 201 + " " * 99,
        "🜁",
        "🜂",
    ]
    assert pieces.encode_texts(
        vocabulary, pa.array(texts)
    ).to_pylist() == processor.encode(texts)


def test_custom_models_encode_on_executors(spark, small, other_model):
    vocabulary, processor = other_model
    edge_case_docs = corpus.create_documents_df(
        spark, enumerate(corpus.EDGE_CASE_TEXTS)
    )
    docs = (
        jobs.read_documents(spark, small)
        .select(edge_case_docs.columns)
        .union(edge_case_docs)
    )
    rows = pieces.encode(docs, vocabulary).collect()
    expected = [
        None if row.text is None else processor.encode(row.text) for row in rows
    ]
    assert [row.token_ids for row in rows] == expected


# Synthetic suffixes: one sets the model type to "word", the other adds a user-defined symbol.
@pytest.mark.parametrize(
    "ending", [field(2, b"\x18\x03"), encode_piece_field("<|turn|>", 0, 4)]
)
def test_rejects_unsupported_model(tmp_path, ending):
    model_path = tmp_path / "changed.model"
    model_path.write_bytes(Path(default_model_path()).read_bytes() + ending)
    with pytest.raises(ValueError, match="not BPE"):
        pieces.load_vocabulary(str(model_path))

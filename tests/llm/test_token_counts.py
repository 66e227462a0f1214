"""Tests for token counts against the unigram encoders of two tokenizer libraries."""

import struct
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallyline.llm.jobs import COUNTING_VOCABULARY, document_token_counts, read_table
from tallyline.llm.token_counts import TokenCounter, Vocabulary, count_tokens
from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import collect_sorted_rows


def build_unigram_encoder(vocabulary: Vocabulary) -> Unigram:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    return Unigram(
        [("<unk>", 0.0), *byte_pieces, *vocabulary.pieces], 0, vocabulary.byte_fallback
    )


def build_sentencepiece_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model with the given piece scores in protobuf wire format."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    unknown_piece = encode_field(1, b"<unk>") + b"\x18\x02"
    known_pieces = (
        encode_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    )
    return b"".join(encode_field(1, piece) for piece in [unknown_piece, *known_pieces])


def test_tie_break_prefers_longer_last_piece():
    def count_with_pieces(*pieces):
        char_pieces = [(character, -1.0) for character in "▁abc"]
        return TokenCounter(Vocabulary((*char_pieces, *pieces))).count("abc")

    assert count_with_pieces(("▁ab", -2.5), ("bc", -1.5)) == 3
    assert count_with_pieces(("▁a", -1.5), ("abc", -2.5)) == 2


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("within_pieces", ["abé", "abé▁"])
def test_counts_match_unigram_encoder_with_tied_scores(byte_fallback, within_pieces):
    rng = Random(7)
    for _ in range(40):
        pieces = {
            rng.choice("abé▁") + "".join(rng.choices(within_pieces, k=rng.randrange(4)))
            for _ in range(25)
        }
        scored_pieces = tuple(
            (piece, -float(rng.randint(1, 3))) for piece in sorted(pieces | {"▁"})
        )
        vocabulary = Vocabulary(scored_pieces, byte_fallback)
        counter = TokenCounter(vocabulary)
        encoder = build_unigram_encoder(vocabulary)
        for _ in range(40):
            text = "".join(rng.choices("aaabbé  😀\0", k=rng.randint(1, 30)))
            assert counter.count(text) == len(
                encoder.tokenize("▁" + text.replace(" ", "▁"))
            )


def test_counts_match_sentencepiece_unigram_models(tmp_path):
    rng = Random(8)
    for _ in range(20):
        suffixes = ("".join(rng.choices("abé", k=n % 4)) for n in range(30))
        pieces = [rng.choice("abé▁") + suffix for suffix in suffixes]
        model_proto = build_sentencepiece_model(
            {piece: -rng.randint(1, 4) / 2 for piece in ["▁", *pieces]}
        )
        (tmp_path / "unigram.model").write_bytes(model_proto)
        counter = TokenCounter(
            Vocabulary.from_sentencepiece(str(tmp_path / "unigram.model"))
        )
        model = SentencePieceProcessor(model_proto=model_proto)
        for _ in range(50):
            text = "".join(rng.choices("aaabbé  😀\n", k=rng.randrange(60)))
            assert counter.count(text) == len(model.encode(text))


def test_document_counts_match_unigram_and_approximate_bpe(
    spark, small_dir, tokenizer_dir
):
    model_file = f"{tokenizer_dir}/{COUNTING_VOCABULARY}"
    bpe = SentencePieceProcessor(model_file=model_file)
    encoder = build_unigram_encoder(Vocabulary.from_sentencepiece(model_file))
    docs_df = read_table(spark, small_dir, "documents")
    rows = document_token_counts(spark, small_dir).join(docs_df, "doc_id").collect()
    counts = [row.n_tokens for row in rows]
    assert counts == [len(encoder.tokenize(bpe.normalize(row.text))) for row in rows]
    assert sum(counts) == pytest.approx(
        sum(len(bpe.encode(row.text)) for row in rows), rel=0.03
    )


def test_count_tokens_handles_edge_cases(spark):
    vocabulary = Vocabulary((("▁", -2.0), ("a", -2.0), ("▁a", -1.0)))
    rows = [
        (1, None),
        (2, ""),
        (3, "a aa"),
        (3, "a aa"),
        (4, "a" * 500_000),
        (None, " "),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "n_tokens")
    counts = collect_sorted_rows(
        count_tokens(docs_df, vocabulary).select("doc_id", "n_tokens")
    )
    assert counts == [(1, 0), (2, 0), (3, 3), (3, 3), (4, 500_000), (None, 2)]
    assert count_tokens(create_documents_df(spark, []), vocabulary).isEmpty()

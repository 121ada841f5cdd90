"""Tests that check n-best segmentation against brute force and decoding against the SentencePiece library."""

import os
import random
import struct

import pytest
from pyspark.sql.functions import collect_list
from sentencepiece import SentencePieceProcessor

from blotter.llm.piece_encoding import (
    decode_pieces,
    encode_pieces,
    run_piece_encoding,
    expand_segmentations,
)
from blotter.llm.piece_model import DEFAULT_MODEL_FILE, SCORE_UNIT, PieceModel
from blotter.sources.parquet import load_table
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def all_segmentations(processor, text):
    if not text:
        return [[]]
    prefixes = [
        ([processor.piece_to_id(text[:size])], size) for size in range(1, len(text) + 1)
    ]
    if prefixes[0][0] == [processor.unk_id()]:
        prefixes.append(
            ([processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()], 1)
        )
    known_prefixes = [
        (ids, size) for ids, size in prefixes if ids != [processor.unk_id()]
    ]
    return [
        ids + suffix_ids
        for ids, size in known_prefixes
        for suffix_ids in all_segmentations(processor, text[size:])
    ]


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_n_best_segmentations_match_brute_force(spark, model, library, n_best):
    rng = random.Random(0)
    texts = ["a", "\n", "it is on to be", "aaaaaaaa", "  in  ", "数据 😀𐍈"]
    texts += [
        "".join(rng.choices("the rains  é\n", k=rng.randint(1, 11))) for _ in range(60)
    ]
    rows = (
        encode_pieces(make_docs_df(spark, enumerate(texts)), model, n_best)
        .withColumn("paths", expand_segmentations())
        .collect()
    )
    for row in rows:
        paths = all_segmentations(library, f" {row.text}".replace(" ", "▁"))
        score_by_path = {
            tuple(ids): model.scores[ids].sum() * SCORE_UNIT for ids in paths
        }
        top_scores = sorted(score_by_path.values(), reverse=True)[:n_best]
        assert [
            row.score,
            *(alternative.score for alternative in row.alternatives),
        ] == top_scores
        assert [score_by_path[tuple(ids)] for ids in row.paths] == top_scores and len(
            set(map(tuple, row.paths))
        ) == len(top_scores)


def build_unigram_model_file(scores):
    """Return a protobuf-serialised unigram model with the given piece scores and byte fallback enabled."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", 0.0, 2), *((f"<0x{byte:02X}>", 0.0, 6) for byte in range(256))]
    pieces += [(piece, score, 1) for piece, score in scores.items()]
    entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    byte_fallback = b"\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, byte_fallback)
        + encode_field(3, preserve_whitespace)
    )


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    pieces = sorted(
        {
            *"abc▁",
            *("".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(40)),
        }
    )
    (tmp_path / "own.model").write_bytes(
        build_unigram_model_file({piece: -rng.uniform(2, 9) for piece in pieces})
    )
    processor = SentencePieceProcessor(str(tmp_path / "own.model"))
    model = PieceModel.load(str(tmp_path / "own.model"))
    texts = ["".join(rng.choices("aabbcc é", k=rng.randint(1, 200))) for _ in range(50)]
    for row in (
        encode_pieces(make_docs_df(spark, enumerate(texts)), model, 8)
        .withColumn("paths", expand_segmentations())
        .collect()
    ):
        expected_paths = processor.nbest_encode_as_ids(row.text, 8)
        assert [sum(processor.get_score(ids)) for ids in row.paths] == pytest.approx(
            [sum(processor.get_score(ids)) for ids in expected_paths], abs=1e-3
        )
        assert processor.decode(row.paths) == [row.text] * len(expected_paths)


def test_sentencepiece_decodes_every_segmentation_to_original_text(
    spark, small, library
):
    result_df = run_piece_encoding(spark, small.path)
    assert "Exchange" not in get_physical_plan(result_df)
    docs_df = load_table(spark, small.path, "documents")
    rows = (
        result_df.withColumn("paths", expand_segmentations())
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == 200 and all(
        row.round_trip and library.decode(row.paths) == [row.text] * 4 for row in rows
    )
    assert sum(row.n_pieces for row in rows) <= sum(
        len(library.encode(row.text)) for row in rows
    )


def test_round_trip_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows())
    ).selectExpr("*", "'old' AS ids", "1 AS decoded")
    rows = decode_pieces(encode_pieces(docs_df, model), model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.round_trip and row.decoded == (row["text"] or "") for row in rows
    )
    assert_columns_preserved(rows)
    assert all(
        (row.ids, row.score, row.alternatives) == ([], 0.0, [])
        for row in rows
        if not row["text"]
    )
    assert encode_pieces(make_docs_df(spark, [(1, None)]), model).first().ids == []
    assert encode_pieces(make_docs_df(spark, []), model).collect() == []


def test_decodes_null_special_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_sequences = [
        None,
        [],
        [1, word_id, 2],
        [word_id, 0],
        [word_id, 99999],
        [word_id, None],
        [invalid_byte_id],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(
            [(ids,) for ids in id_sequences], "ids array<long>"
        ).coalesce(1),
        model,
    )
    assert decoded_df.select(collect_list("decoded")).first()[0] == [
        "",
        "",
        "word",
        *["word ⁇ "] * 3,
        "�",
    ]

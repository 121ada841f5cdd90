"""Tests for behaviour shared by all operators: single UDF evaluation, invalid UTF-8 handling and the CLI."""

from blotter.llm.__main__ import main
from blotter.llm.license_scan import scan_licenses
from blotter.llm.piece_encoding import decode_pieces, encode_pieces
from blotter.llm.piece_model import PieceModel
from blotter.llm.simhash_dedup import drop_near_duplicates
from blotter.sources.parquet import load_table
from tests.support.tables import get_physical_plan


def test_output_filter_evaluates_udf_once_and_input_filter_is_pushed_down(spark, small):
    scanned_df = scan_licenses(load_table(spark, small.path, "documents"))
    plan = get_physical_plan(
        scanned_df.where("n_words > 5 AND doc_id < 9").select("doc_id", "licenses")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert (
        "LessThan(doc_id,9)" in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_invalid_utf8_bytes_become_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    model = PieceModel.load()
    docs_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert (
        decode_pieces(encode_pieces(docs_df, model), model).first().decoded
        == "a\ufffdb"
    )


def test_supports_custom_column_names_and_id_types(spark):
    docs_df = spark.createDataFrame(
        [("b", "same words"), ("a", "Same  words"), ("c", "other")], ["u.r.l", "a b"]
    )
    deduplicated_df = drop_near_duplicates(
        docs_df, id_column="u.r.l", text_column="a b"
    )
    assert sorted(row[0] for row in deduplicated_df.collect()) == ["a", "c"]


def test_cli_writes_job_output(spark, small, tmp_path):
    main(["license_scan", small.path, str(tmp_path / "licenses")])
    assert spark.read.parquet(str(tmp_path / "licenses")).count() == 200

"""Test the predefined queries and the corpus pipeline on sample tables and synthetic cases."""

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedlake.llm import queries
from feedlake.storage.scratch import stage
from tests.comparing import assert_matches_definition
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_paragraphs,
    generate_text,
)


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.archive_round_trip]
)
def test_query_matches_reference_definition(spark, test_data, query):
    data_dir = str(test_data / "sf0.01")
    assert_matches_definition(query(spark, data_dir), query.__name__, data_dir)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.host_rule_verdicts,
            "n_words word_chars n_symbols n_dup_lines n_repeat_words",
        ),
        (queries.near_duplicate_groups, "n_shingles component_id kept"),
        (queries.source_mix, "size source_size target taken"),
        (queries.secret_spans, "n_assign n_access n_hex base_sha256 spans"),
        (queries.deduplicated_lines, "text n_removed_lines removed_lines"),
    ],
)
def test_query_returns_one_row_per_document(
    spark, test_data, written_plans, query, columns
):
    result_table = stage(query(spark, str(test_data / "sf0.001")), "result").toArrow()
    plans = "".join(written_plans)
    assert not re.search("Cartesian|NestedLoop|EvalPython|Pandas", plans)
    assert ("InArrow" in plans) == (query is queries.near_duplicate_groups)
    input_table = spark.read.parquet(
        str(test_data / "sf0.001" / "documents.parquet")
    ).toArrow()
    assert " ".join(result_table.column_names).startswith(f"doc_id {columns}")
    assert sorted(result_table["doc_id"].to_pylist()) == sorted(
        input_table["doc_id"].to_pylist()
    )


def test_digest_columns_match_known_values(spark, tmp_path):
    # These credentials are fake test data.
    text = "token = '3f9a1c7e5b2d8046fa3c9e71' q8Zr3LmX0vTk9BwYc2NfH7sJd4GpA6eU"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pattern_spans = "assign:0:33,hex:9:33"
    assert sorted(queries.secret_spans(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},entropy:35:67",
        ),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]
    piece = queries.packed_pieces(spark, str(tmp_path)).where("doc_id = 2").first()
    assert piece[:5] == (2, 0, 1, crc32(bytes([1, 0, 0, 0])), 1)


def test_held_out_accuracy(spark, test_data):
    scores_df = queries.quality_scores(spark, str(test_data / "sf0.01")).where(
        "held_out"
    )
    labels_df = spark.read.parquet(str(test_data / "sf0.01" / "labels.parquet"))
    positive_rates = dict(
        scores_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg("predicted"))
        .collect()
    )
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.95


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean_rows = [(n, generate_paragraphs(n, 8), f"source{n % 3}") for n in range(30)]
    dirty_rows = [
        (100, "spam " * 99, "source0"),
        (
            101,
            f"{generate_paragraphs(101, 5)}\n{generate_text('passage', 60)}",
            "source0",
        ),
        (
            102,
            f"{generate_paragraphs(102, 5)}\n{generate_text('passage', 60)}",
            "source1",
        ),
        (103, generate_text("original", 200), "source1"),
        (104, generate_text("original", 200) + " and more", "source2"),
    ]
    docs_df = documents(spark, [*clean_rows, *dirty_rows, *EDGE_CASE_DOCUMENTS])
    stage_outputs = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        apply_stage(spark, docs_df, "").write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs_df.collect()

    ids_by_stage = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    valid_ids = Counter(
        [*range(30), 101, 102, 103, 104, 9006, 9008, 9008, 9009, 9009, None, None, -5]
    )
    assert ids_by_stage["quality_rules"] == ids_by_stage["line_dedup"] == valid_ids
    assert ids_by_stage["near_dedup"] == valid_ids - Counter([104, 9008])
    texts = {row[:2] for row in stage_outputs["near_dedup"]}
    assert texts >= {
        *(row[:2] for row in clean_rows),
        dirty_rows[1][:2],
        (102, generate_paragraphs(102, 5)),
    }
    assert ids_by_stage["mixing"][0] == 2
    assert (
        Counter(row.doc_id for row in stage_outputs["packing"] if row.start == 0)
        == ids_by_stage["mixing"]
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert_columns_preserved(stage_outputs[name])


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

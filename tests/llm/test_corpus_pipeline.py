"""Tests that each pipeline stage removes its injected defects and leaves other documents unchanged."""

import pytest

import corpus_pipeline
from adtally.llm.runtime import checkpoint_to_storage
from adtally.sources.feeds import read_input
from adtally.sources.releases import list_published_releases, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    with_clashing_columns,
)
from tests.llm.tokens import library_ids

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeiostnrlm")


def make_clean_text(seed: int, n_words: int = 200) -> str:
    return prose(seed, n_words).translate(DIGITS_TO_LETTERS)


def table(spark, rows):
    full_rows = [
        (doc_id, text, "en" if text else None, None, text and len(text) or 0)
        for doc_id, text in rows
    ]
    return with_clashing_columns(spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA))


def test_each_stage_removes_its_target_defect(spark):
    line = make_clean_text(100, 9)
    passage = make_clean_text(101, 60)
    clean_texts = {doc_id: make_clean_text(doc_id) for doc_id in range(20)}
    dirty_texts = clean_texts | {
        doc_id: f"{clean_texts[doc_id]}\n{line}" for doc_id in (1, 2, 3)
    }
    dirty_texts |= {doc_id: f"{passage} {clean_texts[doc_id]}" for doc_id in (4, 5)}
    dirty_texts |= {
        30: "too short",
        31: make_clean_text(31).replace(" ", "$$$ "),
        32: clean_texts[6],
        33: apply_random_edits(clean_texts[7], 1, 2),
    }
    after_quality = {
        doc_id: text for doc_id, text in dirty_texts.items() if doc_id not in (30, 31)
    }
    after_line_dedup = after_quality | {1: clean_texts[1], 2: clean_texts[2]}
    after_doc_dedup = {doc_id: after_line_dedup[doc_id] for doc_id in clean_texts}
    after_span_dedup = after_doc_dedup | {5: clean_texts[5]}

    docs_df = table(spark, dirty_texts.items())
    for (_, stage), expected_texts in zip(
        corpus_pipeline.STAGES,
        [after_quality, after_line_dedup, after_doc_dedup, after_span_dedup],
    ):
        result_df = checkpoint_to_storage(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        assert {
            row.doc_id: row.text
            for row in result_df.filter(
                "n_chars = length(text) AND kept = 'mine'"
            ).collect()
        } == expected_texts
        docs_df = result_df
    token_counts = dict(
        corpus_pipeline.pack_sequences(spark, docs_df, "")
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert token_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in after_span_dedup.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_clean_text(1)),
        (50, make_clean_text(2)),
        (50, make_clean_text(2)),
    ]
    # The Jaccard join drops the duplicate row and one of the two edge-case texts that differ only in case.
    expected_count = {"quality_rules": 3, "jaccard_join": len(rows) - 2}.get(
        name, len(rows)
    )
    assert len(stage(spark, table(spark, rows), "").collect()) == expected_count
    assert stage(spark, table(spark, []), "").collect() == []


def test_pipeline_runs_end_to_end(spark, small_dir):
    pieces_df = corpus_pipeline.run(spark, small_dir)
    assert (
        0.5
        < pieces_df.select("doc_id").distinct().count()
        / read_input(spark, small_dir, "documents").count()
        < 0.95
    )
    assert pieces_df.filter(
        "octet_length(ids) != 4 * length OR offset + length > 1024"
    ).isEmpty()


def test_resumes_after_interruption_and_restarts_for_new_input(
    spark, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, data_dir):
        raise InterruptedError

    first_dir, other_dir, output_dir = (
        str(tmp_path / name) for name in ("first", "other", "output")
    )
    table(spark, [(1, make_clean_text(1)), (2, "too short")]).write.parquet(
        f"{first_dir}/documents.parquet"
    )
    table(spark, []).write.parquet(f"{other_dir}/documents.parquet")
    quality_stage, *_, packing_stage = corpus_pipeline.STAGES

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [quality_stage, ("packing", failing_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(spark, first_dir, output_dir, "april")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("quality_rules", failing_stage), packing_stage]
    )
    metrics = corpus_pipeline.publish(spark, first_dir, output_dir, "april")
    assert metrics["quality_rules"] == {
        "documents": 1,
        "chars": len(make_clean_text(1)),
    }
    assert metrics["packing"] == {
        "pieces": 1,
        "sequences": 1,
        "tokens": len(library_ids(make_clean_text(1))) + 1,
    }
    assert read_table(spark, f"{output_dir}/packing", "packing").first().doc_id == 1

    monkeypatch.setattr(corpus_pipeline, "STAGES", [quality_stage, packing_stage])
    corpus_pipeline.main([other_dir, output_dir, "--run-name", "april"])
    assert "packing: 0 pieces, 0 sequences, 0 tokens" in capsys.readouterr().out
    assert len(list_published_releases(spark, f"{output_dir}/packing")) == 2

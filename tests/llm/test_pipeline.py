"""Test the pipeline end to end on documents with injected test cases. The toxic sentence is synthetic test data."""

from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import packing
from ledgerloom.llm.documents import resolve_tokenizer_path
from ledgerloom.llm.queries import read_documents
from ledgerloom.llm.stored_run import CheckpointedRun
from tests.llm.corpus import EDGE_CASE_ROWS, frame, make_edge_case_df, generate_text
from tests.support.compare import assert_same_rows


def data_dir(spark, directory, rows):
    pq.write_table(
        make_edge_case_df(spark, rows).toArrow(), directory / "documents.parquet"
    )
    labels = [{"doc_id": doc_id, "toxic": int(doc_id == 20)} for doc_id in range(30)]
    pq.write_table(pa.Table.from_pylist(labels), directory / "labels.parquet")
    return str(directory)


def test_pipeline_applies_every_stage(spark, tmp_path):
    article = generate_text(3000, "article")
    passage = generate_text(60, "passage")
    injected_rows = [
        (20, f"{generate_text(20, 20)}. You idiot! I will kill you."),
        (21, article),
        (22, f"{article} appended"),
        (23, f"{generate_text(100, 23)}\n{passage}"),
        (24, f"{passage}\n{generate_text(100, 24)}"),
    ]
    layout = corpus_pipeline.run(
        spark, data_dir(spark, tmp_path, [*EDGE_CASE_ROWS, *injected_rows])
    )
    unchanged_rows = [
        row
        for row in EDGE_CASE_ROWS + injected_rows
        if row[0] not in (1, 3, 4, 20, 22, 24) and row != (None, None)
    ]
    cleaned_df = frame(spark, [*unchanged_rows, (24, generate_text(100, 24))])
    expected = packing.tokenize_and_split(
        cleaned_df, resolve_tokenizer_path(packing.WORD_TOKENIZER_FILE)
    )
    assert_same_rows(layout.drop("sequence_id", "offset"), expected)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, data_dir(spark, tmp_path, [])).count() == 0


def test_interrupted_export_resumes_and_tokenizes_cleaned_texts(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    passage = generate_text(60, "passage")
    unique_texts = [generate_text(100, seed) for seed in range(2)]
    rows = [
        (1, f"{unique_texts[0]}\n{passage}"),
        (2, f"{passage}\n{unique_texts[1]}"),
        (3, None),
        (4, ""),
    ]
    source = data_dir(spark, tmp_path, rows)
    target = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.export(spark, source, target)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    resumed_run = corpus_pipeline.export(spark, source, target)

    assert [step["rows"] for step in resumed_run.steps.values()] == [4, 3, 3, 3, 3, 1]
    (sequence,) = resumed_run.table("sequences").collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(packing.WORD_TOKENIZER_FILE))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in (rows[0][1], unique_texts[1], "")
    ]
    assert sorted(
        sequence.ids[start:end] for start, end in pairwise([*sequence.offsets, None])
    ) == sorted(expected)


def test_checkpointed_run_ignores_partial_output_and_rejects_changed_input(
    spark, tmp_path
):
    docs = read_documents(spark, data_dir(spark, tmp_path, EDGE_CASE_ROWS[:3]))
    target = str(tmp_path / "out")
    with pytest.raises(Exception, match="halfway"):
        CheckpointedRun(spark, target, docs).step(
            "ids", lambda: docs.selectExpr("bigint(raise_error('halfway')) AS doc_id")
        )
    assert_same_rows(
        CheckpointedRun(spark, target, docs).step("ids", lambda: docs.select("doc_id")),
        [(1,), (2,), (3,)],
    )
    with pytest.raises(ValueError, match="other input files"):
        CheckpointedRun(
            spark,
            target,
            read_documents(spark, data_dir(spark, tmp_path, EDGE_CASE_ROWS[:4])),
        )

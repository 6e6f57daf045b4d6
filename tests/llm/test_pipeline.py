"""Integration tests for the corpus pipeline. The injected texts and email addresses are synthetic."""

import numpy as np

import corpus_pipeline
from kithlex.llm.packing import assemble_sequences
from kithlex.llm.queries import SCHEMAS, read_corpus_table
from kithlex.sources.scratch import materialize
from tests.building import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import plain_tokenizer


def test_each_stage_removes_only_its_target_documents(spark, medium_dir):
    high_quality_ids = {
        doc_id for doc_id, quality, _ in read_rows(medium_dir, "labels") if quality
    }
    benchmark_items = [text for _, text in read_rows(medium_dir, "benchmark")]
    texts = [
        row[1]
        for row in read_rows(medium_dir, "documents")
        if row[0] in high_quality_ids and len(row[1]) > 1_000
    ]
    candidates = [
        text
        for text in texts
        if not any(map(str.isdigit, text))
        and not any(item in text for item in benchmark_items)
    ]
    clean_texts = list({text[:40]: text for text in candidates}.values())[:22]
    injected_texts = {
        100: "!! ".join(clean_texts[0].upper().split()),
        101: clean_texts[1],
        102: clean_texts[2].replace("\n", "  "),
        103: f"{clean_texts[20]} {benchmark_items[0]}",
        104: f"{clean_texts[21]} ann@example.com",
    }
    rows = [
        (doc_id, text, None, None, len(text))
        for doc_id, text in [*enumerate(clean_texts[:20]), *injected_texts.items()]
    ]
    docs_df, removed_ids = table(spark, SCHEMAS["documents"], rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, medium_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs_df = output_df
    assert removed_ids == [{100}, {101, 102}, {103}, set()]
    redacted = f"{clean_texts[21]} [EMAIL]"
    assert sorted(docs_df.collect()) == [
        *rows[:20],
        (104, redacted, None, None, len(redacted)),
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, medium_dir)
    assert {row.doc_id for row in packed_df.collect()} == {*range(20), 104}


def test_sequences_decode_to_redacted_texts_when_input_has_no_length_column(
    spark, small_dir
):
    texts = [
        f"{generate_prose(seed, num_words)} ann@example.com"
        for seed, num_words in enumerate([20, 300, 3_000, 40])
    ]
    docs_df = make_documents(spark, texts)
    assert (
        corpus_pipeline.filter_quality(spark, docs_df, small_dir).columns
        == docs_df.columns
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs_df = materialize(stage(spark, docs_df, small_dir))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(docs_df).collect()
    }
    ids_by_doc = [[] for _ in texts]
    for piece in docs_df.orderBy("piece").collect():
        ids_by_doc[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    redacted = [text.replace("ann@example.com", "[EMAIL]") for text in texts]
    assert [plain_tokenizer().decode(ids[:-1]) for ids in ids_by_doc] == redacted


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, small_dir):
    rows = [
        (doc_id or None, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    edge_case_df, empty_df = (
        with_conflicting_columns(table(spark, SCHEMAS["documents"], data))
        for data in (rows, [])
    )
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, edge_case_df, small_dir))
        assert name == "packing" or output_df.dtypes == edge_case_df.dtypes
        assert stage(spark, empty_df, small_dir).count() == 0
        counts[name] = output_df.count()
    assert (
        counts["quality"] <= len(rows) - 6
        and counts["near_duplicates"] == len(EDGE_CASE_TEXTS) - 2
    )
    assert (
        counts["decontamination"]
        == counts["personal_data"]
        == len(rows)
        < counts["packing"]
    )


def test_end_to_end_run_packs_most_sample_documents(spark, small_dir):
    num_packed_docs = (
        corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count()
    )
    assert (
        0.6
        < num_packed_docs / read_corpus_table(spark, small_dir, "documents").count()
        < 0.95
    )

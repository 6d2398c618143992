"""End-to-end tests for the corpus pipeline, using synthetic documents with known defects."""

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    to_multiset,
    documents,
    load_reference_encoder,
    generate_text,
)
from tillcast.llm.corpus import DOCUMENTS
from tillcast.sources.scratch import materialize_to_parquet

CYRILLIC = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстужвьыз")


def test_stages_drop_expected_documents_and_pack_the_rest(spark, tmp_path, byte_bpe):
    valid_rows = [
        (n, generate_text(n, 150, lang), lang, "web")
        for n, lang in enumerate([*SYLLABLES] * 35)
    ]
    valid_rows.append((500, generate_text("long", 8000), "en", "web"))
    invalid_rows = [
        (1001, "Too short.", "en", "web"),
        (1002, generate_text("junk").replace(" ", "### "), "en", "web"),
        (1003, generate_text("foreign").translate(CYRILLIC), None, "web"),
        (1004, valid_rows[0][1], "en", "mirror"),
        (1005, valid_rows[-1][1] + " more", "en", "mirror"),
    ]
    docs, dropped_ids = documents(spark, valid_rows + invalid_rows), {}
    docs.write.parquet(DOCUMENTS.path(str(tmp_path)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize_to_parquet(stage(spark, docs, str(tmp_path)), name)
        assert filtered_df.dtypes == docs.dtypes and not to_multiset(
            filtered_df
        ) - to_multiset(docs)
        dropped_ids[name] = sorted(
            row[0] for row in to_multiset(docs) - to_multiset(filtered_df)
        )
        docs = filtered_df
    assert dropped_ids == {
        "quality_rules": [1001, 1002],
        "language_id": [1003],
        "simhash_near_dedup": [1004, 1005],
    }

    encode = load_reference_encoder(byte_bpe)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert to_multiset(packed_df.groupBy("doc_id").sum("length")) == to_multiset(
        (row[0], len(encode(row[1])) + 1) for row in valid_rows
    )


def test_all_stages_handle_edge_case_documents(spark, odd_docs, tmp_path):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == odd_docs.columns
        docs = materialize_to_parquet(stage(spark, docs, str(tmp_path)), name)
    doc_id_counts = to_multiset(docs.filter("piece = 0").select("doc_id"))
    assert (
        doc_id_counts[None,],
        doc_id_counts[300,],
        doc_id_counts[-5,],
        doc_id_counts[100,],
    ) == (1, 2, 1, 0)


def test_language_filter_keeps_unlabelled_corpus(spark, tmp_path):
    docs = documents(spark, [(1, generate_text(1), None, None)])
    assert to_multiset(
        corpus_pipeline.filter_language(spark, docs, str(tmp_path))
    ) == to_multiset(docs)


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(DOCUMENTS.path(str(tmp_path)))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

import pytest

import corpus_pipeline
from litlode.llm import jobs
from litlode.storage import filesystem
from tests.files import sample_folder
from tests.llm.rows import make_edge_case_documents, make_documents


def test_pipeline_filters_deduplicates_and_packs_documents(spark):
    folder = sample_folder()
    chunks = corpus_pipeline.run(spark, folder).collect()
    retained_ids = {chunk.doc_id for chunk in chunks}
    texts = dict(
        jobs.read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    assert len({texts[doc_id] for doc_id in retained_ids}) == len(retained_ids)
    assert all(
        len(chunk.ids) == 4 * chunk.length and chunk.offset + chunk.length <= 2048
        for chunk in chunks
    )

    labels = jobs.read_table(spark, folder, "labels").collect()
    retained_texts = {texts[doc_id] for doc_id in retained_ids}

    def get_retention_rate(quality, toxic):
        is_retained = [
            texts[row.doc_id] in retained_texts
            for row in labels
            if (row.quality, row.toxic) == (quality, toxic)
        ]
        return sum(is_retained) / len(is_retained)

    assert (
        get_retention_rate(1, 0) > 0.98
        and get_retention_rate(0, 0) < 0.03
        and get_retention_rate(1, 1) < 0.15
    )


@pytest.mark.parametrize(
    "name, blanks_kept",
    [("quality", 0), ("toxicity", 3), ("near_duplicates", 1), ("packing", 3)],
)
def test_each_stage_handles_edge_case_documents(spark, name, blanks_kept):
    docs = make_edge_case_documents(spark, "score", "fingerprint", "length")
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, sample_folder("sf0.001")
    )
    rows = result_df.collect()
    assert sum(row.doc_id in (0, 1, 2) for row in rows) == blanks_kept
    assert sum(row.doc_id == 3 for row in rows) in {
        "near_duplicates": [1],
        "packing": [2],
    }.get(name, [0, 2])
    if name != "packing":
        assert result_df.columns == docs.columns and set(rows) <= set(docs.collect())


def test_intermediate_output_is_deleted_after_next_stage_is_written(spark, monkeypatch):
    input_files, exists_by_stage = [], []

    def recording_stage(spark, docs, sf_dir):
        input_files.append(docs.inputFiles()[0])
        exists_by_stage.append([filesystem.exists(spark, file) for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", recording_stage)] * 4)
    folder = sample_folder("sf0.001")
    assert (
        corpus_pipeline.run(spark, folder).count()
        == jobs.read_table(spark, folder, "documents").count()
    )
    assert exists_by_stage[2:] == [[True, False, True], [True, False, False, True]]


def test_empty_tables(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    with pytest.warns(UserWarning, match="base rate"):
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

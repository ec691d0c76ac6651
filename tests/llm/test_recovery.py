import pandas as pd
import pytest

import corpus_pipeline
from litlode.llm import jobs
from litlode.llm.embedding_duplicates import group_duplicate_embeddings
from tests.files import sample_folder
from tests.worker_loss import losing_shuffle_files


def planted_duplicates(spark, data_dir):
    """Group near-duplicates after adding a perturbed copy of each vector, since the sample data has none."""
    vectors_df = jobs.read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    perturbed_df = vectors_df.selectExpr(
        "-1 - vec_id", "transform(embedding, x -> float(x + 0.01))"
    )
    return group_duplicate_embeddings(vectors_df.union(perturbed_df)).where(
        "n_links > 0"
    )


@pytest.mark.parametrize(
    "job, keys",
    [
        (corpus_pipeline.run, ["doc_id", "piece"]),
        (planted_duplicates, ["vec_id"]),
        (jobs.likelihood_scores, ["doc_id"]),
        (jobs.phrase_collocations, ["lang", "rank"]),
        (jobs.whitened_embeddings, ["vec_id", "component"]),
    ],
)
def test_losing_shuffle_files_does_not_change_the_result(spark, job, keys):
    def run_job():
        return (
            job(spark, sample_folder("sf0.001"))
            .toPandas()
            .sort_values(keys, ignore_index=True)
        )

    expected = run_job()
    with losing_shuffle_files(spark) as affected_jobs:
        actual = run_job()
    assert affected_jobs and len(expected)
    pd.testing.assert_frame_equal(actual, expected)

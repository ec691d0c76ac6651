"""Tests that jobs which persist stages, iterate or number rows return the same results after shuffle file loss."""

import pytest

from litlode.plans import graph, mining, words
from tests.compare import assert_same_rows, rows_of
from tests.worker_loss import losing_shuffle_files


@pytest.mark.parametrize(
    "job",
    [mining.mine_with_stored_model, graph.term_components, words.corpus_word_counts],
)
def test_losing_shuffle_files_does_not_change_the_result(spark, odd, job):
    with losing_shuffle_files(spark) as affected_jobs:
        rows = rows_of(job(spark, odd.data_dir))
    assert affected_jobs and rows
    assert_same_rows(rows, getattr(odd, job.__name__))

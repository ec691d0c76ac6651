"""Brute-force reference implementations of the jobs in plain Python, sharing no code with the library.

`ExpectedResults(data_dir)` has one attribute per job, holding its expected rows as tuples in the job's column order.
"""

from functools import cache

import pyarrow.parquet as pq

from tests.brute_force.articles import ArticleJobs
from tests.brute_force.chains import ChainJobs
from tests.brute_force.feeds import FeedJobs
from tests.brute_force.findings import FindingJobs
from tests.brute_force.graphs import GraphJobs
from tests.brute_force.vocabularies import VocabularyJobs


@cache
def _read_rows(path):
    return pq.read_table(path).to_pylist()


class ExpectedResults(
    ArticleJobs, VocabularyJobs, FindingJobs, GraphJobs, ChainJobs, FeedJobs
):
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        return _read_rows(f"{self.data_dir}/{name}.parquet")

import pytest

from conftest import data_dir
from helpers import assert_same_rows
from reelcube import jobs
from reelcube.plans.reference_sql import reference_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name",
    [
        "load_title_basics_tsv",
        "load_title_akas_tsv",
        "load_title_ratings_tsv",
        "load_feed_files_strict",
        "merge_feed_ratings",
        "merge_feed_basics",
        "merge_feed_akas",
    ],
)
def test_delivery_jobs_match_reference_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), d, reference_sql(name))

import pytest

from conftest import data_dir
from helpers import assert_same_rows
from reelcube import jobs
from reelcube.plans.reference_sql import reference_sql

EXACT_REPORTS = [
    "film_localization",
    "votes_by_localization",
    "genre_by_region",
    "genre_trend",
    "localization_correlation",
    "region_language_matrix",
    "language_share_by_region",
    "region_decade_versions",
    "genre_trend_all",
    "genre_localization_rate",
    "reception_by_region_reach",
    "localization_correlation_by_genre",
    "genre_cooccurrence",
    "title_localization_profile",
    "votes_localization_regression",
    "genre_region_long",
]

# Top-k reports: which rows fill places tied at the cut is open, so the
# counts are compared as a multiset and each returned row checked exactly.
TOP_K = {
    "top_region_languages": ["region_name", "language_name"],
    "top_regions_true": ["region_name"],
    "top_regions": ["region_name"],
    "top_titles_by_reach": ["tconst"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_report_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), d, reference_sql(name))

"""Jobs store the warehouse tables that they read, and no others."""

import pytest

from conftest import data_dir
from reelcube import jobs
from reelcube.sources.raw import TITLE_AKAS_SCHEMA, TITLE_BASICS_SCHEMA, TITLE_RATINGS_SCHEMA
from reelcube.sources.storage import ROOT_SETTING

FACT_TABLES = {"counted_versions", "dim_region", "dim_language", "dim_time", "dim_title", "fact_film_version"}


@pytest.fixture
def root(spark, tmp_path):
    spark.conf.set(ROOT_SETTING, str(tmp_path))
    yield tmp_path
    spark.conf.unset(ROOT_SETTING)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("sentinel_genre_bridge", FACT_TABLES | {"dim_genre", "bridge_title_genre"}),
        ("insert_versions_by_sql", FACT_TABLES | {"dim_genre"}),
        ("extend_dim_region_from_feed", {"counted_versions", "dim_region"}),
        ("extend_dim_language_from_feed", {"counted_versions", "dim_language"}),
    ],
)
def test_only_needed_tables_are_stored(spark, root, job, tables):
    assert getattr(jobs, job)(spark, data_dir("sf0.001")).count() > 0
    stored = [path.name for path in root.glob("stored_warehouse/*/builds/*/*")]
    assert sorted(stored) == sorted(tables)

"""Audits must fail on tables that were broken on purpose, and name what is wrong."""

from dataclasses import replace

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from reelcube import jobs
from reelcube.plans import audits


@pytest.fixture(scope="module")
def warehouse(spark):
    return jobs.stored_warehouse(spark, data_dir("sf0.001"))


def failed(result) -> set[str]:
    return {r.check for r in result.where(~F.col("passed")).collect()}


def repeated(table):
    return table.unionByName(table.limit(1))


def with_null(table, column):
    return table.unionByName(table.limit(1).withColumn(column, F.lit(None).cast(table.schema[column].dataType)))


@pytest.mark.parametrize("table", ["dim_region", "dim_language", "dim_genre", "dim_time"])
def test_a_missing_or_second_unknown_member_is_found(warehouse, table):
    members = getattr(warehouse, table)
    key = members.columns[0]
    assert not failed(audits.audit_unknown_members(warehouse))
    for broken in (members.where(F.col(key) != 1), members.unionByName(members.where(F.col(key) == 1))):
        found = failed(audits.audit_unknown_members(replace(warehouse, **{table: broken})))
        assert len(found) == 1 and table in found.pop()


def test_versions_without_a_title_are_found(warehouse):
    assert not failed(audits.audit_orphan_titles(warehouse))
    title = warehouse.fact_film_version.first().title_id
    broken = replace(warehouse, dim_title=warehouse.dim_title.where(F.col("title_id") != title))
    assert failed(audits.audit_orphan_titles(broken))


@pytest.mark.parametrize(("table", "keys"), audits.UNIQUE_KEYS)
def test_repeated_keys_are_found(warehouse, table, keys):
    broken = replace(warehouse, **{table: repeated(getattr(warehouse, table))})
    assert f"{table}.{'+'.join(keys)}" in failed(audits.audit_unique_keys(broken))
    assert not failed(audits.audit_unique_keys(warehouse))


@pytest.mark.parametrize("table", [table for table, _ in audits.NOT_NULL_COLUMNS])
def test_nulls_are_found(warehouse, table):
    assert not failed(audits.audit_not_null_columns(warehouse))
    for column in dict(audits.NOT_NULL_COLUMNS)[table]:
        broken = replace(warehouse, **{table: with_null(getattr(warehouse, table), column)})
        found = failed(audits.audit_not_null_columns(broken))
        assert len(found) == 1 and column in found.pop()


@pytest.mark.parametrize(("child", "column", "parent"), audits.FOREIGN_KEYS)
def test_keys_without_a_member_are_found(warehouse, child, column, parent):
    rows = getattr(warehouse, child)
    strange = rows.limit(1).withColumn(column, F.lit(-5).cast("bigint"))
    broken = replace(warehouse, **{child: rows.unionByName(strange)})
    assert failed(audits.audit_foreign_keys(broken)) == {f"{child}.{column}"}

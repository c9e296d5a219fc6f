"""Runnable jobs: each reads the tables in a directory and returns its result.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``title_basics.parquet``, ``title_akas.parquet``, ``title_ratings.parquet``
and ``feed_lines.parquet``. Jobs whose work includes writing tables write below
the session's storage root (see :mod:`reelcube.sources.storage`) and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcube.plans import (
    approx,
    audits,
    build,
    history,
    languages,
    layout,
    markets,
    models,
    reports,
    setup,
    typed_tables,
    variants,
    version_text,
)
from reelcube.plans import feed as feed_plans
from reelcube.plans.warehouse import ReportView, StarBuild, Warehouse, movie_ids
from reelcube.sources import feed, storage
from reelcube.sources.raw import RawTables, read_feed_lines, read_title_withdrawals
from reelcube.streaming import feed_stream, warehouse_stream


def raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables.from_parquet(spark, tables_dir)


def report_view(spark: SparkSession, tables_dir: str) -> ReportView:
    return ReportView.from_raw(raw_tables(spark, tables_dir))


# --- reports ------------------------------------------------------------------


def top_region_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_region_languages(report_view(spark, tables_dir))


def top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_regions(report_view(spark, tables_dir))


def top_regions_true(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_regions_true(report_view(spark, tables_dir))


def film_localization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.film_localization(report_view(spark, tables_dir))


def votes_by_localization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.votes_by_localization(report_view(spark, tables_dir))


def genre_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.genre_by_region(report_view(spark, tables_dir))


def genre_region_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.genre_region_matrix(report_view(spark, tables_dir))


def genre_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.genre_trend(report_view(spark, tables_dir))


def localization_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.localization_correlation(report_view(spark, tables_dir))


def localization_correlation_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.localization_correlation_significance(report_view(spark, tables_dir))


def region_language_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_language_matrix(report_view(spark, tables_dir))


def language_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.language_share_by_region(report_view(spark, tables_dir))


def region_decade_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_decade_versions(report_view(spark, tables_dir))


def genre_trend_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.genre_trend_all(report_view(spark, tables_dir))


def genre_localization_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.genre_localization_rate(report_view(spark, tables_dir))


def reception_by_region_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reception_by_region_reach(report_view(spark, tables_dir))


def localization_correlation_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.localization_correlation_by_genre(report_view(spark, tables_dir))


def genre_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.genre_cooccurrence(report_view(spark, tables_dir))


def title_localization_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.title_localization_profile(report_view(spark, tables_dir))


def top_titles_by_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_titles_by_reach(report_view(spark, tables_dir))


def votes_localization_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.votes_localization_regression(report_view(spark, tables_dir))


def genre_region_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.genre_region_long(report_view(spark, tables_dir))


# --- warehouse tables -----------------------------------------------------------


def _written(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Write a job's table into a fresh run directory and return it read back."""
    return storage.write_parquet(df, storage.run_dir(spark, job))


def star(spark: SparkSession, tables_dir: str) -> StarBuild:
    return StarBuild(raw_tables(spark, tables_dir))


def _paths(tables_dir: str, *names: str) -> list[str]:
    return [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in names]


RAW_NAMES = ("title_basics", "title_akas", "title_ratings")


def stored_star(spark: SparkSession, tables_dir: str) -> StarBuild:
    """The star schema of these raw tables, each table built when first asked for and then read."""
    version = storage.input_version(spark, _paths(tables_dir, *RAW_NAMES))
    return build.stored_star(spark, raw_tables(spark, tables_dir), version)


def stored_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """All tables of :func:`stored_star`."""
    return stored_star(spark, tables_dir).warehouse()


def stage_basics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "stage_basics", star(spark, tables_dir).staged_basics)


def stage_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "stage_ratings", star(spark, tables_dir).staged_ratings)


def stage_akas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "stage_akas", star(spark, tables_dir).staged_akas)


def dim_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "dim_region", star(spark, tables_dir).dim_region)


def dim_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "dim_language", star(spark, tables_dir).dim_language)


def dim_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "dim_genre", star(spark, tables_dir).dim_genre)


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "dim_time", star(spark, tables_dir).dim_time)


def title_version_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).title_version_stats


def dim_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "dim_title", star(spark, tables_dir).dim_title)


def bridge_title_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "bridge_title_genre", star(spark, tables_dir).bridge_title_genre)


def fact_film_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "fact_film_version", star(spark, tables_dir).fact_film_version)


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.build_warehouse(spark, raw_tables(spark, tables_dir), build.warehouse_store(spark))


def localization_share_by_region_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.localization_share_by_region_decade(report_view(spark, tables_dir))


def localization_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "localization_cube", reports.localization_cube(report_view(spark, tables_dir)))


def local_title_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = _written(spark, "movie_names", version_text.movie_names(raw_tables(spark, tables_dir)))
    return _written(spark, "local_title_lookup", version_text.title_lookup(names))


def duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_tables(spark, tables_dir)
    names = _written(spark, "movie_names", version_text.movie_names(raw))
    return version_text.duplicate_movies(names, raw.title_basics)


def votes_growth_by_localization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.votes_growth_by_localization(report_view(spark, tables_dir), read_feed_lines(spark, tables_dir))


def feed_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_plans.delivery_lag(read_feed_lines(spark, tables_dir))


# --- audits ---------------------------------------------------------------------


def audit_unknown_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Reads the small dimensions only, so the other tables aren't worth writing.
    return audits.audit_unknown_members(star(spark, tables_dir).warehouse())


def audit_orphan_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_orphan_titles(stored_warehouse(spark, tables_dir))


def audit_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_unique_keys(stored_warehouse(spark, tables_dir))


def audit_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_not_null_columns(stored_warehouse(spark, tables_dir))


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_foreign_keys(stored_warehouse(spark, tables_dir))


def audit_fact_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_fact_count(raw_tables(spark, tables_dir), stored_warehouse(spark, tables_dir))


def audit_title_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_title_values(raw_tables(spark, tables_dir), stored_warehouse(spark, tables_dir))


def audit_raw_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_raw_keys(raw_tables(spark, tables_dir))


def orphan_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_versions(raw_tables(spark, tables_dir))


def duplicate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_versions(raw_tables(spark, tables_dir))


# --- deliveries -------------------------------------------------------------------


def _load_source(spark: SparkSession, tables_dir: str, source: str, job: str) -> DataFrame:
    lines = read_feed_lines(spark, tables_dir)
    out = storage.run_dir(spark, job)
    storage.write_parquet(feed.bad_records(lines, source), f"{out}/quarantine")
    typed = feed.good_records(lines, source).drop("received_at")
    return storage.write_parquet(typed, f"{out}/records")


def load_title_basics_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_source(spark, tables_dir, "title.basics", "load_title_basics_tsv")


def load_title_akas_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_source(spark, tables_dir, "title.akas", "load_title_akas_tsv")


def load_title_ratings_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_source(spark, tables_dir, "title.ratings", "load_title_ratings_tsv")


def load_feed_files_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load whole files only: one bad line rejects its file; report every file."""
    lines = read_feed_lines(spark, tables_dir)
    out = storage.run_dir(spark, "load_feed_files_strict")
    status = storage.write_parquet(feed.file_load_status(lines), f"{out}/files")
    accepted = status.where("loaded").select("file_path")
    for source in feed.SOURCE_FIELDS:
        rows = feed.good_records(lines, source).join(accepted, "file_path", "left_semi")
        storage.write_parquet(rows, f"{out}/rows/{source}")
    return status


def merge_feed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_tables(spark, tables_dir)
    merged = feed_plans.merge_feed_ratings(raw.title_ratings, read_feed_lines(spark, tables_dir))
    return _written(spark, "merge_feed_ratings", merged)


def merge_feed_basics(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_tables(spark, tables_dir)
    merged = feed_plans.merge_feed_basics(raw.title_basics, read_feed_lines(spark, tables_dir))
    return _written(spark, "merge_feed_basics", merged)


def merge_feed_akas(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_tables(spark, tables_dir)
    merged = feed_plans.merge_feed_akas(raw.title_akas, read_feed_lines(spark, tables_dir))
    return _written(spark, "merge_feed_akas", merged)


def _extended(spark: SparkSession, tables_dir: str, dimension: DataFrame, name: str, new_members) -> DataFrame:
    """A stored dimension and the members that deliveries add, of which only new ones are written."""
    version = storage.input_version(spark, _paths(tables_dir, *RAW_NAMES), *_paths(tables_dir, "feed_lines"))
    path = f"{storage.storage_root(spark)}/added_members/{name}/{version}"
    known = dimension.select(f"{name}_id", dimension.columns[1])
    before = storage.read_if_present(spark, path, known.schema)
    new = new_members(known.unionByName(before), raw_tables(spark, tables_dir), read_feed_lines(spark, tables_dir))
    new = storage.write_parquet(new, storage.run_dir(spark, "new_members"))
    if not new.isEmpty():
        new.write.mode("append").parquet(path)
    added = storage.read_if_present(spark, path, known.schema)
    return known.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))


def extend_dim_region_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    dimension = stored_star(spark, tables_dir).dim_region
    return _extended(spark, tables_dir, dimension, "region", feed_plans.new_regions)


def extend_dim_language_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    dimension = stored_star(spark, tables_dir).dim_language
    return _extended(spark, tables_dir, dimension, "language", feed_plans.new_languages)


def extend_dim_genre_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    dimension = stored_star(spark, tables_dir).dim_genre
    return _extended(spark, tables_dir, dimension, "genre", feed_plans.new_genres)


def refresh_warehouse_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine bad lines, write the merged raw tables, then build and publish."""
    raw = raw_tables(spark, tables_dir)
    lines = read_feed_lines(spark, tables_dir)
    out = storage.run_dir(spark, "refresh_warehouse_from_feed")
    for source in feed.SOURCE_FIELDS:
        storage.write_parquet(feed.bad_records(lines, source), f"{out}/quarantine/{source}")
    merged = feed_plans.merged_raw(raw, lines)
    basics = storage.write_parquet(merged.title_basics, f"{out}/title_basics")
    versions = feed_plans.marked_versions(raw.title_akas, lines, movie_ids(basics)).drop("withdrawn")
    versions = storage.write_parquet(versions, f"{out}/title_akas", ["movie"])
    ratings = storage.write_parquet(merged.title_ratings, f"{out}/title_ratings")
    written = RawTables(basics, versions.drop("movie"), ratings)
    return build.build_warehouse(spark, written, build.warehouse_store(spark), versions.where("movie").drop("movie"))


def warehouse_rollback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the warehouse, refresh it from the deliveries, and take the refresh back.

    Returns, for each table, the rows that SQL readers saw after each of the three steps.
    """
    store = build.warehouse_store(spark)
    build_warehouse(spark, tables_dir)
    setup.name_warehouse(spark, store)
    first = setup.named_contents(spark)
    refresh_warehouse_from_feed(spark, tables_dir)
    refreshed = setup.named_contents(spark)
    build.roll_back(spark, store)
    restored = setup.named_contents(spark)
    rows = [
        (name, first[name].rows, refreshed[name].rows, restored[name].rows, restored[name] == first[name]) for name in first
    ]
    columns = "table_name string, first_rows long, refreshed_rows long, restored_rows long, restored boolean"
    return spark.createDataFrame(rows, columns)


def incremental_fact_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact, with the versions of delivered titles replaced as it is read.

    Only those titles' rows are written, once for the same deliveries.
    """
    fact = stored_star(spark, tables_dir).fact_film_version
    raw, lines = raw_tables(spark, tables_dir), read_feed_lines(spark, tables_dir)

    def changed_rows(path: str) -> dict[str, DataFrame]:
        touched = storage.write_parquet(feed_plans.touched_titles(lines), f"{path}/touched")
        versions = feed_plans.touched_versions(fact, touched, raw, lines)
        return {"touched": touched, "versions": storage.write_parquet(versions, f"{path}/versions")}

    version = storage.input_version(spark, _paths(tables_dir, *RAW_NAMES, "feed_lines"))
    path = storage.keep_tables(spark, "incremental_fact_refresh", version, changed_rows)
    return feed_plans.replace_titles(fact, spark.read.parquet(f"{path}/touched"), spark.read.parquet(f"{path}/versions"))


def title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_tables(spark, tables_dir)
    return _written(spark, "title_history", history.title_history(raw.title_basics, read_feed_lines(spark, tables_dir)))


def title_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, notices = read_feed_lines(spark, tables_dir), read_title_withdrawals(spark, tables_dir)
    return _written(spark, "title_trace", history.title_trace(raw_tables(spark, tables_dir), lines, notices))


def market_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    stays = markets.market_history(raw_tables(spark, tables_dir), read_feed_lines(spark, tables_dir))
    return _written(spark, "market_history", stays)


def region_counts_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, notices = read_feed_lines(spark, tables_dir), read_title_withdrawals(spark, tables_dir)
    return markets.region_counts_by_delivery(raw_tables(spark, tables_dir), lines, notices)


def next_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest next markets of every movie; how well hidden ones were found is written beside them."""
    out = storage.run_dir(spark, "next_markets")
    movies = storage.write_parquet(markets.movie_markets(raw_tables(spark, tables_dir)), f"{out}/movies")
    hits = storage.write_parquet(markets.hidden_market_hits(movies), f"{out}/hidden_market_hits")
    return storage.write_parquet(markets.next_markets(movies, hits), f"{out}/next_markets")


def votes_after_market_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.votes_after_market_entry(market_history(spark, tables_dir), read_feed_lines(spark, tables_dir))


def apply_title_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take withdrawn titles out of the merged tables, and publish the warehouse without them."""
    applied = history.apply_withdrawals(
        raw_tables(spark, tables_dir),
        read_feed_lines(spark, tables_dir),
        read_title_withdrawals(spark, tables_dir),
        storage.run_dir(spark, "apply_title_withdrawals"),
    )
    build.build_warehouse(spark, applied.remaining, build.warehouse_store(spark), applied.movie_versions)
    return applied.report


def warehouse_build_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the warehouse before and after deliveries and withdrawals, and compare both."""
    build_warehouse(spark, tables_dir)
    apply_title_withdrawals(spark, tables_dir)
    return build.build_diff(spark, build.warehouse_store(spark))


# --- alternative models -----------------------------------------------------------


def wide_clean_akas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.wide_clean_akas(raw_tables(spark, tables_dir))


def wide_clean_basics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.wide_clean_basics(raw_tables(spark, tables_dir))


def wide_dim_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.WideModel(raw_tables(spark, tables_dir)).dim_region


def wide_dim_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.WideModel(raw_tables(spark, tables_dir)).dim_language


def wide_dim_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.WideModel(raw_tables(spark, tables_dir)).dim_genre


def wide_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.WideModel(raw_tables(spark, tables_dir)).dim_time


def wide_version_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.WideModel(raw_tables(spark, tables_dir)).version_stats


def wide_fact_localization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.WideModel(raw_tables(spark, tables_dir)).fact_localization()


def wide_fact_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = variants.WideModel(raw_tables(spark, tables_dir))
    fact = storage.write_parquet(model.fact_localization(), storage.run_dir(spark, "wide_fact_localization"))
    return model.fact_genre(fact)


def build_wide_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wide model's six tables as one publication, apart from the main warehouse."""
    model = variants.WideModel(raw_tables(spark, tables_dir))
    store = storage.storage_root(spark) + "/wide_model"
    build_id = storage.new_run_id()
    location = storage.build_location(store, build_id)
    written = {
        "dim_region": storage.write_parquet(model.dim_region, f"{location}/dim_region"),
        "dim_language": storage.write_parquet(model.dim_language, f"{location}/dim_language"),
        "dim_genre": storage.write_parquet(model.dim_genre, f"{location}/dim_genre"),
        "dim_time": storage.write_parquet(model.dim_time, f"{location}/dim_time"),
    }
    written["fact_localization"] = storage.write_parquet(model.fact_localization(), f"{location}/fact_localization")
    written["fact_genre"] = storage.write_parquet(
        model.fact_genre(written["fact_localization"]), f"{location}/fact_genre"
    )
    storage.publish(spark, store, build_id, location, {t: df.count() for t, df in written.items()})
    return build.published_counts(spark, store)


def sentinel_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = variants.sentinel_dims(star(spark, tables_dir).warehouse())
    out = storage.run_dir(spark, "sentinel_dims")
    for dimension in ("region", "language", "genre", "time"):
        storage.write_parquet(dims.where(F.col("dimension") == dimension), f"{out}/dim_{dimension}")
    return spark.read.schema(dims.schema).parquet(*[f"{out}/dim_{d}" for d in ("region", "language", "genre", "time")])


def sentinel_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.sentinel_fact(stored_star(spark, tables_dir))


def insert_versions_by_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The third design as typed tables, with the versions of delivered new movies inserted by SQL."""
    raw = raw_tables(spark, tables_dir)
    version = storage.input_version(spark, _paths(tables_dir, *RAW_NAMES, "feed_lines"))
    schema = f"third_design_{version}"
    typed_tables.create_tables(spark, schema, f"{storage.storage_root(spark)}/third_design/{version}")
    typed_tables.fill_tables(stored_star(spark, tables_dir), schema)
    lines = read_feed_lines(spark, tables_dir)
    movies = _written(spark, "new_movies", typed_tables.new_movies(raw, lines))
    versions = typed_tables.new_movie_versions(movies, raw, lines)
    typed_tables.insert_versions(_written(spark, "new_movie_versions", versions), schema)
    return typed_tables.named_versions(spark, schema)


def sentinel_genre_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = stored_star(spark, tables_dir)
    return variants.sentinel_genre_bridge(variants.sentinel_fact(wh), wh)


def model_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_tables(spark, tables_dir)
    return variants.model_reconciliation(raw, StarBuild(raw).dim_title)


# --- version text, approximations, models and layouts ----------------------------


def translated_title_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_text.translated_title_share(raw_tables(spark, tables_dir))


def version_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_text.version_type_counts(raw_tables(spark, tables_dir))


def original_version_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_text.original_version_anomalies(raw_tables(spark, tables_dir))


def approx_distinct_regions_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_regions_per_title(raw_tables(spark, tables_dir))


def approx_distinct_movies_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_movies_per_region(report_view(spark, tables_dir))


def approx_top_region_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_region_languages(raw_tables(spark, tables_dir))


def approx_vote_quantiles_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_vote_quantiles_by_level(report_view(spark, tables_dir))


def approx_versions_per_movie_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_versions_per_movie_quantiles(report_view(spark, tables_dir))


def votes_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_tables(spark, tables_dir)
    return models.votes_prediction_model(raw, ReportView.from_raw(raw))


def rating_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_tables(spark, tables_dir)
    return models.rating_prediction_model(raw, ReportView.from_raw(raw))


def fill_missing_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return languages.fill_missing_languages(raw_tables(spark, tables_dir))


def localized_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = stored_star(spark, tables_dir).fact_film_version
    return layout.write_localized_subset(fact, storage.run_dir(spark, "localized_subset"))


def fact_layout_for_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = storage.run_dir(spark, "fact_layout_for_reports")
    laid_out = layout.write_report_layout(stored_warehouse(spark, tables_dir), location)
    return laid_out.fact_film_version.select(layout.SUBSET_COLUMNS)


def genre_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = storage.run_dir(spark, "genre_versions")
    return layout.genre_versions(layout.write_join_layout(stored_warehouse(spark, tables_dir), "layouts", location))


def genre_by_largest_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = stored_warehouse(spark, tables_dir)
    by_market = layout.write_market_layout(wh.fact_film_version, storage.run_dir(spark, "markets"))
    return layout.genre_by_largest_regions(by_market, wh)


# --- streams ---------------------------------------------------------------------------


def _stream_dir(spark: SparkSession, name: str, tables_dir: str, *start_tables: str) -> str:
    """Where a stream keeps its progress and table, so that the next run goes on from there.

    Other starting tables, or another landing area, begin a new stream.
    """
    landing = _paths(tables_dir, "feed_lines")[0]
    version = storage.input_version(spark, _paths(tables_dir, *start_tables), landing)
    return f"{storage.storage_root(spark)}/{name}/{version}"


def _feed_path(tables_dir: str, table: str = "feed_lines") -> str:
    """The delivered lines, or another table that grows, as a streaming source path.

    A streaming file source watches a directory or a glob pattern; here the
    rows are one Parquet file, so it is named by a glob matching only itself.
    """
    return f"{tables_dir.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def stream_ratings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_stream.stream_ratings_upsert(
        spark, _feed_path(tables_dir), raw_tables(spark, tables_dir).title_ratings,
        _stream_dir(spark, "stream_ratings_upsert", tables_dir, "title_ratings"),
    )


def stream_feed_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_stream.stream_feed_validation_counts(
        spark, _feed_path(tables_dir), _stream_dir(spark, "stream_feed_validation_counts", tables_dir)
    )


def stream_new_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_stream.stream_new_titles(
        spark, _feed_path(tables_dir), raw_tables(spark, tables_dir).title_basics,
        _stream_dir(spark, "stream_new_titles", tables_dir, "title_basics"),
    )


def stream_localized_counts_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_stream.stream_localized_counts_by_region(
        spark, _feed_path(tables_dir), raw_tables(spark, tables_dir).title_akas,
        _stream_dir(spark, "stream_localized_counts_by_region", tables_dir, "title_akas"),
    )


def stream_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title dimension that follows deliveries and withdrawals, with each title's rows in the fact."""
    notices = storage.input_version(spark, [], *_paths(tables_dir, "title_withdrawals"))
    films = warehouse_stream.stream_warehouse(
        spark, _feed_path(tables_dir), _feed_path(tables_dir, "title_withdrawals"), raw_tables(spark, tables_dir),
        f"{_stream_dir(spark, 'stream_warehouse', tables_dir, *RAW_NAMES)}/{notices}",
    )
    return films.titles_with_fact_rows().drop("title_id")

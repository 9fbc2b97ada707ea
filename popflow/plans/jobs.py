"""Runnable jobs: each takes a Spark session and a folder of input tables and returns a DataFrame.

These are the entry points a scheduler calls. Every job reads the input tables it needs with
their declared schemas, applies the library's transformations with their default parameters, and
returns a lazy DataFrame; nothing is collected. Jobs that persist a stage write it under the
session's shared work folder (``spark.checkpoint.dir``) and return the table read back.

Inputs in the folder: ``registry_snapshots``, ``registry_deaths``, ``practice_status``,
``area_lookup``, ``estimate_cells``, ``od_moves`` and ``release_pages`` (one Parquet table each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from popflow.operators import compare, density, flows, mix, movements, official, quality, registry
from popflow.operators import panel as repair
from popflow.sources import pages, workbooks
from popflow.sources import registry as curation
from popflow.sources.tables import fresh_folder, read_table, write_table

T1 = "2023-06-01"
MONTHS = 12
YEAR = 2023


# Inputs -------------------------------------------------------------------------------------------


def raw_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registry_snapshots")


def curated_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.curate_snapshots(raw_snapshots(spark, tables_dir))


def curated_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.curate_deaths(read_table(spark, tables_dir, "registry_deaths"))


def curated_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.curate_practice_status(read_table(spark, tables_dir, "practice_status"))


def lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "area_lookup")


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "estimate_cells")


def od(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "od_moves")


def written(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to a table of its own in the shared work folder, and read back."""
    target = fresh_folder(spark, label)
    write_table(rows, target)
    return spark.read.schema(rows.schema).parquet(target)


# Workbooks and official estimates -----------------------------------------------------------------


def sheet_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbooks.sheet_titles(cells(spark, tables_dir))


def find_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbooks.find_header_rows(cells(spark, tables_dir))


def sheet_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbooks.sheet_headers(cells(spark, tables_dir))


def parse_estimate_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stacked raw table; sheets that lack an expected column are refused."""
    workbooks.require_headers(cells(spark, tables_dir))
    return written(spark, workbooks.parse_estimate_sheets(cells(spark, tables_dir)), "estimate-sheets")


def estimate_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbooks.header_check(cells(spark, tables_dir))


def sheet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cells of all sheets by column name, whose wide tables are written to the work folder as well."""
    workbooks.write_layouts(cells(spark, tables_dir), fresh_folder(spark, "sheet-layouts"))
    return workbooks.sheet_records(cells(spark, tables_dir))


def dataset_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.dataset_links(read_table(spark, tables_dir, "release_pages"))


def official_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, official.official_events(parse_estimate_sheets(spark, tables_dir), lookup(spark, tables_dir)), "official-events")


def official_events_all_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return official.official_events(parse_estimate_sheets(spark, tables_dir), None)


def official_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return official.official_event_totals(official_events(spark, tables_dir))


def official_components_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return official.official_components_of_change(official_events_all_areas(spark, tables_dir))


def population_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return official.population_pyramid(parse_estimate_sheets(spark, tables_dir))


# Registry curation and quality --------------------------------------------------------------------


def ingest_registry_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the snapshot feed into a fresh table partitioned by month and return it read back."""
    from popflow.streaming.upsert import ingest_snapshots, read_curated

    target = fresh_folder(spark, "curated-snapshots")
    quarantine = fresh_folder(spark, "quarantined-snapshots")
    ingest_snapshots(spark, curation_input(tables_dir, "registry_snapshots"), target, quarantine)
    return read_curated(spark, target)


def curation_input(tables_dir: str, name: str) -> str:
    from popflow.sources.tables import table_path

    return table_path(tables_dir, name)


def ingest_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = fresh_folder(spark, "curated-deaths")
    write_table(curated_deaths(spark, tables_dir), target)
    return spark.read.parquet(target)


def ingest_practice_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = fresh_folder(spark, "curated-status")
    write_table(curated_status(spark, tables_dir), target)
    return spark.read.parquet(target)


def practice_status_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.status_in_month(read_table(spark, tables_dir, "practice_status"), T1)


def status_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.status_frequencies(read_table(spark, tables_dir, "practice_status"))


def quarantine_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, quality.quarantine_snapshot_rows(raw_snapshots(spark, tables_dir)), "quarantined-rows")


def registry_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.registry_quality_report(raw_snapshots(spark, tables_dir))


def approx_distinct_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_persons(raw_snapshots(spark, tables_dir))


def practice_list_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.practice_list_sizes(raw_snapshots(spark, tables_dir))


def registry_age_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    own, other = (
        quality.age_consistency(read_table(spark, tables_dir, feed), feed) for feed in ("registry_snapshots", "neighbour_snapshots")
    )
    return own.unionByName(other)


def unreported_practice_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unreported_practice_months(curated_snapshots(spark, tables_dir), curated_status(spark, tables_dir))


def recovered_absences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.recovered_absences(curated_snapshots(spark, tables_dir), curated_status(spark, tables_dir))


def repaired_registry_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired panel, partitioned by month, for jobs that follow people over time."""
    panel = repair.repaired_panel(curated_snapshots(spark, tables_dir), curated_status(spark, tables_dir))
    target = fresh_folder(spark, "repaired-panel")
    write_table(panel.hint("rebalance", "attribute_period"), target, ("attribute_period",))
    return spark.read.schema(panel.schema).parquet(target).select(*panel.columns)


def arrival_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.arrival_retention(repaired_registry_panel(spark, tables_dir), curated_status(spark, tables_dir))


def stay_length_by_exit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.stay_lengths(repaired_registry_panel(spark, tables_dir), curated_deaths(spark, tables_dir), curated_status(spark, tables_dir))


def series_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from popflow.operators import breaks

    return breaks.series_breaks(practice_list_sizes(spark, tables_dir), curated_status(spark, tables_dir))


def registry_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all versions, partitioned by month; ``versions.registry_at`` reads any past state from it."""
    from popflow.sources import versions

    target = fresh_folder(spark, "snapshot-versions")
    versions.add_versions(spark, raw_snapshots(spark, tables_dir), target)
    return versions.read_versions(spark, target)


def registration_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.registration_spells(curated_snapshots(spark, tables_dir))


# Registry movements and counts --------------------------------------------------------------------


def person_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.person_movements(raw_snapshots(spark, tables_dir), curated_deaths(spark, tables_dir), T1, MONTHS)


def approx_migrant_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_migrant_age_quantiles(person_movements(spark, tables_dir))


def registry_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.registry_population(raw_snapshots(spark, tables_dir), T1)


def sorted_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.sorted_population(registry_population(spark, tables_dir))


def registry_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.registry_event_counts(raw_snapshots(spark, tables_dir), curated_deaths(spark, tables_dir), T1, MONTHS)


def migration_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.revision_history(raw_snapshots(spark, tables_dir), read_table(spark, tables_dir, "registry_deaths"), T1, MONTHS)


def net_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.net_migration(registry_event_counts(spark, tables_dir))


def event_proportions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.event_proportions(registry_event_counts(spark, tables_dir))


def events_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.events_by_age(registry_event_counts(spark, tables_dir))


def registry_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = registry.registry_events(raw_snapshots(spark, tables_dir), curated_deaths(spark, tables_dir), T1, MONTHS)
    return written(spark, events, "registry-events")


def registry_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.registry_balance_check(raw_snapshots(spark, tables_dir), curated_deaths(spark, tables_dir), T1, MONTHS)


def monthly_migration_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.monthly_migration_series(raw_snapshots(spark, tables_dir), curated_deaths(spark, tables_dir), MONTHS)


def monthly_adjusted_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.monthly_adjusted_series(
        raw_snapshots(spark, tables_dir), curated_deaths(spark, tables_dir), curated_status(spark, tables_dir), MONTHS
    )


def state_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.state_transitions(raw_snapshots(spark, tables_dir), T1, MONTHS)


def registry_internal_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.registry_internal_moves(raw_snapshots(spark, tables_dir), T1, MONTHS)


def practice_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.practice_transfers(raw_snapshots(spark, tables_dir), T1, MONTHS)


def traced_migrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    neighbour = read_table(spark, tables_dir, "neighbour_snapshots")
    return movements.traced_migrations(raw_snapshots(spark, tables_dir), curated_deaths(spark, tables_dir), neighbour, T1, MONTHS)


# Coverage adjustment ------------------------------------------------------------------------------


def migrant_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.migrant_records(
        raw_snapshots(spark, tables_dir), curated_deaths(spark, tables_dir), curated_status(spark, tables_dir), T1, MONTHS
    )


def adjusted_migrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, registry.adjusted_migrations(migrant_records(spark, tables_dir), T1), "adjusted-migrations")


def false_migrants_by_practice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.false_migrants_by_practice(migrant_records(spark, tables_dir))


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.coverage_summary(migrant_records(spark, tables_dir))


# Comparing the sources ----------------------------------------------------------------------------


def combine_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, adjusted = registry.registry_sources(
        raw_snapshots(spark, tables_dir), curated_deaths(spark, tables_dir), curated_status(spark, tables_dir), T1, MONTHS
    )
    return compare.combine_sources(official_events(spark, tables_dir), events, adjusted, lookup(spark, tables_dir), YEAR)


def combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined table written once to the shared work folder and read back.

    The comparison jobs read it several times (totals, bandwidths, grids); reading the small
    written table cuts the lineage back to the person-level inputs, so those are scanned once.
    """
    return written(spark, combine_sources(spark, tables_dir), "combined")


def refresh_comparison_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every table of the comparison as one set, to a new folder."""
    from popflow.plans.refresh import refresh_comparison

    return refresh_comparison(spark, tables_dir, fresh_folder(spark, "comparison"))


def compare_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_counts(combined(spark, tables_dir))


def age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.age_profile(combined(spark, tables_dir))


def density_bandwidth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return density.density_bandwidth(combined(spark, tables_dir))


def age_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return density.age_density(combined(spark, tables_dir))


def band_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.band_totals(combined(spark, tables_dir))


def band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, compare.band_profile(combined(spark, tables_dir)), "band-profile")


def ordered_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.ordered_band_profile(band_profile(spark, tables_dir))


def age_break_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.age_break_labels(combined(spark, tables_dir))


def population_coverage_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.population_coverage_ratio(combined(spark, tables_dir))


def source_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.source_gap_report(combined(spark, tables_dir))


def official_vs_registry_population_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.population_trend(official_events_all_areas(spark, tables_dir), raw_snapshots(spark, tables_dir))


def profile_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.profile_divergence(age_profile(spark, tables_dir))


def churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.churn_rate(combined(spark, tables_dir))


def state_share_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix.state_share_by_band(registry_event_counts(spark, tables_dir))


def blended_migration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix.blended_migration_profile(band_profile(spark, tables_dir), state_share_by_band(spark, tables_dir))


def raked_state_age_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix.raked_state_age_counts(band_profile(spark, tables_dir), state_share_by_band(spark, tables_dir))


def model_input_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix.model_input_shift(
        combined(spark, tables_dir), registry_population(spark, tables_dir), registry_event_counts(spark, tables_dir), lookup(spark, tables_dir)
    )


def whole_person_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from popflow.operators import rounding

    return rounding.whole_people(blended_migration_profile(spark, tables_dir))


# Internal moves -----------------------------------------------------------------------------------


def od_long_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.od_long_flows(flows.checked_od_moves(od(spark, tables_dir)), lookup(spark, tables_dir))


def flow_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.flow_shares(flows.checked_od_moves(od(spark, tables_dir)), lookup(spark, tables_dir))


def flow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.flow_counts(flows.checked_od_moves(od(spark, tables_dir)), lookup(spark, tables_dir))


def focus_net_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.focus_net_flows(flows.checked_od_moves(od(spark, tables_dir)), lookup(spark, tables_dir))


def internal_migration_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.internal_migration_totals(flows.checked_od_moves(od(spark, tables_dir)))


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.top_destinations(flows.checked_od_moves(od(spark, tables_dir)))


def flow_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.flow_band_profile(flows.checked_od_moves(od(spark, tables_dir)), lookup(spark, tables_dir))


def flow_distance_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.flow_distance_decay(flows.checked_od_moves(od(spark, tables_dir)), read_table(spark, tables_dir, "area_pairs"))


def gravity_flow_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from popflow.operators.gravity import gravity_flows

    return gravity_flows(flow_distance_decay(spark, tables_dir))


def validate_od_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.validate_od_moves(od(spark, tables_dir))


def registry_vs_official_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.registry_vs_official_flows(
        registry_internal_moves(spark, tables_dir), flows.checked_od_moves(od(spark, tables_dir)), lookup(spark, tables_dir)
    )


# Population-model inputs -------------------------------------------------------------------------


def migration_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from popflow.operators import models

    return models.migration_rate_model(
        raw_snapshots(spark, tables_dir), curated_deaths(spark, tables_dir), curated_status(spark, tables_dir), T1, MONTHS
    )


def bootstrap_profile_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    from popflow.operators import models

    return models.bootstrap_profile_intervals(migrant_records(spark, tables_dir))

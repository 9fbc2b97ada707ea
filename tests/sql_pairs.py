"""Which SQL statement states each job's result, and a comparison of a Spark result with it."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from popflow.operators import compare_sql, density_sql, flows_sql, mix_sql, official_sql, quality_sql, registry_sql
from popflow.plans import jobs
from popflow.sources import registry_sql as curation_sql
from popflow.sources import workbooks_sql

TABLES = (
    "registry_snapshots",
    "registry_deaths",
    "practice_status",
    "area_lookup",
    "estimate_cells",
    "od_moves",
    "release_pages",
)

PAIRS = {
    "sheet_titles": (jobs.sheet_titles, workbooks_sql.SHEET_TITLES_SQL),
    "find_header_rows": (jobs.find_header_rows, workbooks_sql.FIND_HEADER_ROWS_SQL),
    "sheet_headers": (jobs.sheet_headers, workbooks_sql.SHEET_HEADERS_SQL),
    "parse_estimate_sheets": (jobs.parse_estimate_sheets, workbooks_sql.PARSE_ESTIMATE_SHEETS_SQL),
    "dataset_links": (jobs.dataset_links, workbooks_sql.DATASET_LINKS_SQL),
    "official_events": (jobs.official_events, official_sql.OFFICIAL_EVENTS_SQL),
    "official_event_totals": (jobs.official_event_totals, official_sql.OFFICIAL_EVENT_TOTALS_SQL),
    "official_components_of_change": (jobs.official_components_of_change, official_sql.OFFICIAL_COMPONENTS_OF_CHANGE_SQL),
    "population_pyramid": (jobs.population_pyramid, official_sql.POPULATION_PYRAMID_SQL),
    "ingest_registry_snapshots": (jobs.ingest_registry_snapshots, curation_sql.INGEST_REGISTRY_SNAPSHOTS_SQL),
    "ingest_deaths": (jobs.ingest_deaths, curation_sql.INGEST_DEATHS_SQL),
    "ingest_practice_status": (jobs.ingest_practice_status, curation_sql.INGEST_PRACTICE_STATUS_SQL),
    "practice_status_calendar": (jobs.practice_status_calendar, curation_sql.PRACTICE_STATUS_CALENDAR_SQL),
    "status_frequencies": (jobs.status_frequencies, curation_sql.STATUS_FREQUENCIES_SQL),
    "quarantine_snapshot_rows": (jobs.quarantine_snapshot_rows, curation_sql.QUARANTINE_SNAPSHOT_ROWS_SQL),
    "practice_list_sizes": (jobs.practice_list_sizes, curation_sql.PRACTICE_LIST_SIZES_SQL),
    "registry_quality_report": (jobs.registry_quality_report, quality_sql.REGISTRY_QUALITY_REPORT_SQL),
    "registration_spells": (jobs.registration_spells, quality_sql.REGISTRATION_SPELLS_SQL),
    "recovered_absences": (jobs.recovered_absences, quality_sql.RECOVERED_ABSENCES_SQL),
    "unreported_practice_months": (jobs.unreported_practice_months, quality_sql.UNREPORTED_PRACTICE_MONTHS_SQL),
    "person_movements": (jobs.person_movements, registry_sql.PERSON_MOVEMENTS_SQL),
    "registry_event_counts": (jobs.registry_event_counts, registry_sql.REGISTRY_EVENT_COUNTS_SQL),
    "events_by_age": (jobs.events_by_age, registry_sql.EVENTS_BY_AGE_SQL),
    "net_migration": (jobs.net_migration, registry_sql.NET_MIGRATION_SQL),
    "event_proportions": (jobs.event_proportions, registry_sql.EVENT_PROPORTIONS_SQL),
    "registry_population": (jobs.registry_population, registry_sql.REGISTRY_POPULATION_SQL),
    "registry_events": (jobs.registry_events, registry_sql.REGISTRY_EVENTS_SQL),
    "sorted_population": (jobs.sorted_population, registry_sql.SORTED_POPULATION_SQL),
    "state_share_by_band": (jobs.state_share_by_band, mix_sql.STATE_SHARE_BY_BAND_SQL),
    "blended_migration_profile": (jobs.blended_migration_profile, mix_sql.BLENDED_MIGRATION_PROFILE_SQL),
    "registry_balance_check": (jobs.registry_balance_check, registry_sql.REGISTRY_BALANCE_CHECK_SQL),
    "migrant_records": (jobs.migrant_records, registry_sql.MIGRANT_RECORDS_SQL),
    "adjusted_migrations": (jobs.adjusted_migrations, registry_sql.ADJUSTED_MIGRATIONS_SQL),
    "coverage_summary": (jobs.coverage_summary, registry_sql.COVERAGE_SUMMARY_SQL),
    "false_migrants_by_practice": (jobs.false_migrants_by_practice, registry_sql.FALSE_MIGRANTS_BY_PRACTICE_SQL),
    "state_transitions": (jobs.state_transitions, registry_sql.STATE_TRANSITIONS_SQL),
    "registry_internal_moves": (jobs.registry_internal_moves, registry_sql.REGISTRY_INTERNAL_MOVES_SQL),
    "practice_transfers": (jobs.practice_transfers, registry_sql.PRACTICE_TRANSFERS_SQL),
    "monthly_migration_series": (jobs.monthly_migration_series, registry_sql.MONTHLY_MIGRATION_SERIES_SQL),
    "monthly_adjusted_series": (jobs.monthly_adjusted_series, registry_sql.MONTHLY_ADJUSTED_SERIES_SQL),
    "combine_sources": (jobs.combine_sources, compare_sql.COMBINE_SOURCES_SQL),
    "compare_counts": (jobs.compare_counts, compare_sql.COMPARE_COUNTS_SQL),
    "age_profile": (jobs.age_profile, compare_sql.AGE_PROFILE_SQL),
    "band_totals": (jobs.band_totals, compare_sql.BAND_TOTALS_SQL),
    "age_break_labels": (jobs.age_break_labels, compare_sql.AGE_BREAK_LABELS_SQL),
    "population_coverage_ratio": (jobs.population_coverage_ratio, compare_sql.POPULATION_COVERAGE_RATIO_SQL),
    "churn_rate": (jobs.churn_rate, compare_sql.CHURN_RATE_SQL),
    "profile_divergence": (jobs.profile_divergence, compare_sql.PROFILE_DIVERGENCE_SQL),
    "band_profile": (jobs.band_profile, compare_sql.BAND_PROFILE_SQL),
    "ordered_band_profile": (jobs.ordered_band_profile, compare_sql.ORDERED_BAND_PROFILE_SQL),
    "density_bandwidth": (jobs.density_bandwidth, density_sql.DENSITY_BANDWIDTH_SQL),
    "age_density": (jobs.age_density, density_sql.AGE_DENSITY_SQL),
    "od_long_flows": (jobs.od_long_flows, flows_sql.OD_LONG_FLOWS_SQL),
    "flow_shares": (jobs.flow_shares, flows_sql.FLOW_SHARES_SQL),
    "flow_counts": (jobs.flow_counts, flows_sql.FLOW_COUNTS_SQL),
    "flow_band_profile": (jobs.flow_band_profile, flows_sql.FLOW_BAND_PROFILE_SQL),
    "internal_migration_totals": (jobs.internal_migration_totals, flows_sql.INTERNAL_MIGRATION_TOTALS_SQL),
    "top_destinations": (jobs.top_destinations, flows_sql.TOP_DESTINATIONS_SQL),
    "focus_net_flows": (jobs.focus_net_flows, flows_sql.FOCUS_NET_FLOWS_SQL),
    "validate_od_moves": (jobs.validate_od_moves, flows_sql.VALIDATE_OD_MOVES_SQL),
    "registry_vs_official_flows": (jobs.registry_vs_official_flows, flows_sql.REGISTRY_VS_OFFICIAL_FLOWS_SQL),
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_rows, columns, duck_rel) -> list[str]:
    """Differences between a Spark result and a DuckDB result as multisets of rows."""
    problems = []
    dcols = [d[0] for d in duck_rel.description]
    if list(columns) != dcols:
        problems.append(f"columns differ: {list(columns)} vs {dcols}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rel.fetchall()), key=_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems

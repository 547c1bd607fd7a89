"""Jobs against their DuckDB reference statements over the whole test tables."""

from __future__ import annotations

import pytest

from pluvio import sqlref
from pluvio.operators import features, prep, reports
from pluvio.plans import incremental, jobs, training
from pluvio.sources import feed
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = {
    "upsert": (jobs.upsert_hourly_feed, lambda: sqlref.current_hourly_sql()),
    "silver": (jobs.build_silver_from_feed, lambda: sqlref.feed_silver_sql()),
    "gold": (jobs.build_gold, lambda: sqlref.feed_gold_sql()),
    "csv_round_trip": (jobs.locale_csv_round_trip, lambda: sqlref.feed_gold_sql()),
    "registered_table": (jobs.register_gold_table, lambda: sqlref.feed_gold_sql()),
    "cell_audit": (jobs.feed_cell_audit, lambda: feed.FEED_CELL_AUDIT_SQL),
    "quality": (jobs.station_quality_gate,
                lambda: sqlref.chain([("current_hourly", sqlref.current_hourly_sql())], feed.STATION_QUALITY_GATE_SQL)),
    "latest": (jobs.latest_observation, lambda: sqlref.over_gold(features.LATEST_OBSERVATION_SQL)),
    "dry_spell": (jobs.longest_dry_spell, lambda: sqlref.over_gold(features.LONGEST_DRY_SPELL_SQL)),
    "stations": (jobs.list_stations, lambda: sqlref.over_gold(reports.LIST_STATIONS_SQL)),
    "summary": (jobs.dataset_summary, lambda: sqlref.over_gold(reports.DATASET_SUMMARY_SQL)),
    "missing": (jobs.missing_profile, lambda: sqlref.over_gold(reports.MISSING_PROFILE_SQL)),
    "coverage": (jobs.station_coverage, lambda: sqlref.over_gold(reports.STATION_COVERAGE_SQL)),
    "rain_by_name": (jobs.rain_by_municipality, lambda: sqlref.over_gold(reports.RAIN_BY_MUNICIPALITY_SQL)),
    "climate": (jobs.climate_summary, lambda: sqlref.over_gold(reports.CLIMATE_SUMMARY_SQL)),
    "climate_year": (jobs.climate_summary_by_year, lambda: sqlref.over_gold(reports.CLIMATE_SUMMARY_BY_YEAR_SQL)),
    "target": (jobs.target_rate, lambda: sqlref.over_gold(reports.TARGET_RATE_SQL)),
    "preview": (jobs.ordered_preview, lambda: sqlref.over_gold(reports.ORDERED_PREVIEW_SQL)),
    "scatter": (jobs.binned_scatter, lambda: sqlref.over_gold(reports.BINNED_SCATTER_SQL)),
    "box": (jobs.box_stats_by_class, lambda: sqlref.over_gold(reports.BOX_STATS_BY_CLASS_SQL)),
    "split": (training.time_split, lambda: sqlref.over_gold(prep.TIME_SPLIT_SQL)),
    "medians": (training.training_medians, lambda: sqlref.over_gold(prep.TRAINING_MEDIANS_SQL)),
    "late_merge_silver": (incremental.silver_merge_from_feed, lambda: sqlref.feed_silver_sql()),
    "late_merge_gold": (incremental.incremental_gold_merge, lambda: sqlref.feed_gold_sql()),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, scale, case):
    root = f"{data_dir}/{scale}"
    job, sql = CASES[case]
    assert_same_rows(job(spark, root), duck(root).sql(sql()).df())

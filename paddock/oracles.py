"""Expected-result SQL (DuckDB) for the queries whose result SQL can state, keyed by query name."""

from __future__ import annotations

from paddock.plans import analytics as A
from paddock.plans import changes as C
from paddock.plans import reports as R


def oracle_sql() -> dict[str, str]:
    return {
        "fastest_lap_per_race": A.FASTEST_LAP_PER_RACE_SQL,
        "driver_race_lap_stats": A.DRIVER_RACE_LAP_STATS_SQL,
        "laps_led": A.LAPS_LED_SQL,
        "lap_time_consistency": A.LAP_TIME_CONSISTENCY_SQL,
        "positions_gained": A.POSITIONS_GAINED_SQL,
        "grid_vs_finish_season": A.GRID_VS_FINISH_SEASON_SQL,
        "constructor_reliability": A.CONSTRUCTOR_RELIABILITY_SQL,
        "circuit_lap_records": A.CIRCUIT_LAP_RECORDS_SQL,
        "driver_career_summary": A.DRIVER_CAREER_SUMMARY_SQL,
        "pit_stop_summary": A.PIT_STOP_SUMMARY_SQL,
        "lap_position_changes": A.LAP_POSITION_CHANGES_SQL,
        "gap_to_leader": A.GAP_TO_LEADER_SQL,
        "teammate_head_to_head": A.TEAMMATE_HEAD_TO_HEAD_SQL,
        "qualifying_best_times": A.QUALIFYING_BEST_TIMES_SQL,
        "race_time_reconciliation": A.RACE_TIME_RECONCILIATION_SQL,
        "season_calendar": A.SEASON_CALENDAR_SQL,
        "championship_progression": A.CHAMPIONSHIP_PROGRESSION_SQL,
        "points_rescore": A.POINTS_RESCORE_SQL,
        "constructor_pit_performance": A.CONSTRUCTOR_PIT_PERFORMANCE_SQL,
        "stint_summary": A.STINT_SUMMARY_SQL,
        "orphan_fact_report": R.ORPHAN_FACT_REPORT_SQL,
        "late_arrival_report": R.LATE_ARRIVAL_REPORT_SQL,
        "championship_leader_by_round": A.CHAMPIONSHIP_LEADER_BY_ROUND_SQL,
        "season_points_gap": A.SEASON_POINTS_GAP_SQL,
        "duplicate_delivery_report": R.DUPLICATE_DELIVERY_REPORT_SQL,
        "circuits_history": R.CIRCUITS_HISTORY_SQL,
        "constructors_history": R.CONSTRUCTORS_HISTORY_SQL,
        "drivers_history": R.DRIVERS_HISTORY_SQL,
        "constructor_history_scd_merge": R.CONSTRUCTORS_HISTORY_SQL,
        "results_change_feed": C.RESULTS_CHANGE_FEED_SQL,
    }


def oracle_sql_except_load_time() -> dict[str, str]:
    """Expected-result SQL for queries whose result is fixed except the load-time stamp column."""
    return {"one_result_per_driver_race": A.ONE_RESULT_PER_DRIVER_RACE_SQL}

"""Reference SQL per query, for checking the Spark jobs against DuckDB.

Each entry is a complete DuckDB query over the raw tables registered as views
under their own names.  The statements live beside the operators they check;
this module only assembles them.  Queries whose result depends on a fitted
model or on randomness have no entry.
"""

from __future__ import annotations

from kpiscope.operators import evaluation as ev
from kpiscope.operators import features as ft
from kpiscope.operators import modeling as mdl
from kpiscope.operators import matching as mt
from kpiscope.operators import panel as pn
from kpiscope.operators import peers as pr
from kpiscope.operators import portfolio as pf
from kpiscope.operators import quality as qa
from kpiscope.operators import reporting as rp
from kpiscope.operators import survival as sv
from kpiscope.operators import vintages as vt
from kpiscope.operators import warehouse as wh
from kpiscope.operators.panel import RISK_FEATURES
from kpiscope.streaming.alerts import RUNWAY_ALERTS_SQL

_LABELLED = f"""
SELECT tf.startup_id, CAST(l.archetype = 'at_risk' AS INTEGER) AS is_at_risk, {", ".join(RISK_FEATURES)}
FROM tf JOIN health_labels l USING (startup_id)
"""


def _labelled(body: str) -> str:
    return wh.sql_with(*wh.WAREHOUSE_CTES, ("tf", pn.TRAILING_BODY_SQL), ("labelled", _LABELLED), body=body)


def _warehouse(body: str) -> str:
    return wh.sql_with(*wh.WAREHOUSE_CTES, body=body)


def reference_queries() -> dict[str, str]:
    p = pf.portfolio_sql
    u = ev.us_predictions_sql
    s = sv.survival_sql
    return {
        "warehouse_load": wh.PANEL_SQL,
        "company_register": wh.COMPANY_REGISTER_SQL,
        "latest_health": wh.LATEST_HEALTH_SQL,
        "burn_efficiency_view": wh.BURN_EFFICIENCY_SQL,
        "constraint_check": wh.CONSTRAINT_CHECK_SQL,
        "trailing_features": _warehouse("SELECT * FROM (" + pn.TRAILING_BODY_SQL + ")"),
        "cash_runway_rebuild": _warehouse(pn.CASH_RUNWAY_BODY_SQL),
        "mom_growth_rebuild": _warehouse(pn.MOM_GROWTH_BODY_SQL),
        "efficiency_runway_report": p(pf.EFFICIENCY_RUNWAY_REPORT_SQL),
        "strategy_quadrants": p(pf.STRATEGY_QUADRANTS_SQL),
        "efficiency_ladder": p(pf.EFFICIENCY_LADDER_SQL),
        "sector_revenue": p(pf.SECTOR_REVENUE_SQL),
        "portfolio_efficiency": p(pf.PORTFOLIO_EFFICIENCY_SQL),
        "cash_cliff": p(pf.CASH_CLIFF_SQL),
        "distinct_sectors": p(pf.DISTINCT_SECTORS_SQL),
        "flag_top_fraction": p("SELECT * FROM scores"),
        "scalability_map": p(pf.SCALABILITY_MAP_SQL),
        "latest_snapshot": p(pf.LATEST_SNAPSHOT_SQL),
        "portfolio_snapshot": p(pf.PORTFOLIO_SNAPSHOT_SQL),
        "health_summary": p(pf.HEALTH_SUMMARY_SQL),
        "risk_histogram": p(pf.RISK_HISTOGRAM_SQL),
        "sector_risk_return": p(pf.SECTOR_RISK_RETURN_SQL),
        "sector_risk_bands": p(pf.SECTOR_RISK_BANDS_SQL),
        "company_risk_bands": p(pf.COMPANY_RISK_BANDS_SQL),
        "capital_efficiency": p(pf.CAPITAL_EFFICIENCY_SQL),
        "revenue_concentration": p(pf.REVENUE_CONCENTRATION_SQL),
        "top_riskiest": p(pf.TOP_RISKIEST_SQL),
        "insights_summary": p(pf.INSIGHTS_SUMMARY_SQL),
        "flag_quality": p(pf.FLAG_QUALITY_SQL),
        "flag_audit": p(pf.FLAG_AUDIT_SQL),
        "score_separation": p(pf.SCORE_SEPARATION_SQL),
        "classification_report": u(ev.CLASSIFICATION_REPORT_SQL),
        "roc_auc": u(ev.ROC_AUC_SQL),
        "roc_curve": u(ev.ROC_CURVE_SQL),
        "brier_score": u(ev.BRIER_SCORE_SQL),
        "calibration_curve": u(ev.CALIBRATION_CURVE_SQL),
        "intervention_economics": u(ev.INTERVENTION_ECONOMICS_SQL),
        "best_threshold": u(ev.BEST_THRESHOLD_SQL),
        "label_balance": qa.LABEL_BALANCE_SQL,
        "negative_age_rows": qa.NEGATIVE_AGE_ROWS_SQL,
        "global_parse_audit": qa.GLOBAL_PARSE_AUDIT_SQL,
        "impute_ages": ft.IMPUTE_AGES_SQL,
        "funding_features_ages": ft.US_FEATURES_SQL,
        "feature_describe": ft.FEATURE_DESCRIBE_SQL,
        "funding_features_dates": ft.FUNDING_FEATURES_DATES_SQL,
        "survival_durations": ft.SURVIVAL_DURATIONS_SQL,
        "funding_quartiles": s(sv.FUNDING_QUARTILES_SQL),
        "kaplan_meier_curves": s(sv.KAPLAN_MEIER_SQL),
        "median_survival": s(sv.MEDIAN_SURVIVAL_SQL),
        "class_weights": _labelled(mdl.CLASS_WEIGHTS_SQL),
        "standardize_features": _labelled(mdl.standardize_sql(RISK_FEATURES)),
        "metrics_upsert": wh.PANEL_SQL,
        "submission_stream_ingest": wh.PANEL_SQL,
        "reporting_scorecard": _warehouse(rp.REPORTING_SCORECARD_SQL),
        "portfolio_csv_extract": _warehouse(rp.COMPANY_MONTH_EXTRACT_SQL),
        "outcome_set_overlap": mt.outcome_set_overlap_sql(ft.GLOBAL_FEATURES_SQL),
        "runway_alerts_stream": RUNWAY_ALERTS_SQL,
        "revenue_vintages": vt.REVENUE_VINTAGES_SQL,
        "peer_benchmark": wh.sql_with(*wh.WAREHOUSE_CTES, ("tf", pn.TRAILING_BODY_SQL), body=pr.PEER_BENCHMARK_SQL),
        "unit_economics": _warehouse(pr.UNIT_ECONOMICS_SQL),
        "cash_cliff_stream": p(pf.CASH_CLIFF_SQL),
    }

"""Ready-to-run reports: each function reads the snapshot tables under a folder and runs one plan with its
default parameters.

Every function takes ``(spark, root)``, where ``root`` holds one ``<table>.parquet`` per table, and returns a
DataFrame; nothing is collected.  Use the plan functions in ``creditlens.plans`` directly for other parameters.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.loads.audit import AuditTrail
from creditlens.loads.drift import reconcile_load
from creditlens.loads.tables import ensure_table, overwrite_partitions
from creditlens.plans import (arrears, audit_reports, counterparties, default_model, events, filings, groups,
                              indicators, jobs, procedures, ratings, readiness, waivers, watch)
from creditlens.sources.tables import TABLE_KEYS, read_table, table_path
from creditlens.streaming.event_state import event_state
from creditlens.streaming.trigger_state import trigger_state, update_trigger_state


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Filings and the missing-communication trigger.

def filing_latest(spark, root):
    return filings.filing_latest(_t(spark, root, "fin_statement"))


def filing_with_turnover(spark, root):
    return filings.filing_with_turnover(_t(spark, root, "fin_statement"))


def trigger_rule1(spark, root):
    return filings.trigger_rule(filings.filing_with_turnover(_t(spark, root, "fin_statement")), 1)


def trigger_rule2(spark, root):
    return filings.trigger_rule(filings.filing_with_turnover(_t(spark, root, "fin_statement")), 2)


def trigger_rule3(spark, root):
    return filings.trigger_rule(filings.filing_with_turnover(_t(spark, root, "fin_statement")), 3)


def trigger_flags(spark, root):
    return filings.trigger_flags(_t(spark, root, "fin_statement"))


def trigger_activation(spark, root):
    fs = _t(spark, root, "fin_statement")
    previous = filings.trigger_flags(fs, "202512290000")
    return filings.trigger_activation(filings.trigger_flags(fs, "202512300000"), previous, "202512300000")


def filing_revisions(spark, root):
    return filings.filing_revisions(_t(spark, root, "fin_statement"))


# Arrears.

def arrears_worst(spark, root):
    return arrears.arrears_worst(_t(spark, root, "arrears_stock"), _t(spark, root, "watchlist"),
                                 _t(spark, root, "cpty_ref"))


def arrears_flags(spark, root):
    return arrears.arrears_flags(_t(spark, root, "arrears_stock"), _t(spark, root, "watchlist"),
                                 _t(spark, root, "cpty_ref"))


def arrears_reload_keys(spark, root):
    return arrears.arrears_reload_keys(_t(spark, root, "arrears_stock"))


def arrears_snapshot_dates(spark, root):
    return arrears.arrears_snapshot_dates(_t(spark, root, "arrears_stock"))


def arrears_days_quantiles(spark, root):
    return arrears.arrears_days_quantiles(_t(spark, root, "arrears_stock"))


def arrears_over_threshold(spark, root):
    return arrears.arrears_over_threshold(_t(spark, root, "arrears_stock"), _t(spark, root, "ref_param"))


# Waivers.

def waiver_latest(spark, root):
    return waivers.waiver_latest(_t(spark, root, "waiver_case"))


def waiver_latest_one(spark, root):
    return waivers.waiver_latest_one(_t(spark, root, "waiver_case"))


# Ratings.

def rating_latest(spark, root):
    return ratings.rating_latest(_t(spark, root, "rating_note"))


def rating_snapshot_keys(spark, root):
    return ratings.rating_snapshot_keys(_t(spark, root, "rating_note"))


def rating_rank_stage(spark, root):
    return ratings.rating_rank_stage(_t(spark, root, "rating_note"), _t(spark, root, "ref_param"))


def rating_change(spark, root):
    return ratings.rating_change(_t(spark, root, "rating_note"), _t(spark, root, "ref_param"),
                                 _t(spark, root, "cpty_ref"))


def rating_stage_migration(spark, root):
    return ratings.rating_stage_migration(_t(spark, root, "rating_note"), _t(spark, root, "ref_param"), _t(spark, root, "cpty_ref"))


# Groups in default.

def exposure_global(spark, root):
    return groups.exposure_global(_t(spark, root, "exposure"))


def group_members(spark, root):
    return groups.group_members(_t(spark, root, "cpty_ref"), _t(spark, root, "watchlist"))


def group_doubtful(spark, root):
    return groups.group_doubtful(_t(spark, root, "cpty_ref"), _t(spark, root, "watchlist"))


def group_sizes(spark, root):
    return groups.group_sizes(_t(spark, root, "cpty_ref"), _t(spark, root, "watchlist"))


def group_rep_before(spark, root):
    return groups.group_rep_before(_t(spark, root, "cpty_ref"), _t(spark, root, "watchlist"),
                                   _t(spark, root, "exposure"))


def group_rep_after(spark, root):
    return groups.group_rep_after(_t(spark, root, "cpty_ref"), _t(spark, root, "watchlist"),
                                  _t(spark, root, "exposure"))


def group_representative(spark, root):
    return groups.group_representative(_t(spark, root, "cpty_ref"), _t(spark, root, "watchlist"),
                                       _t(spark, root, "exposure"))


def group_exposure_monthly(spark, root):
    return groups.group_exposure_monthly(_t(spark, root, "cpty_ref"), _t(spark, root, "exposure"))


def group_ultimate_head(spark, root):
    return counterparties.group_ultimate_head(_t(spark, root, "cpty_ref"))


def slot_unit_pick(spark, root):
    return counterparties.slot_unit_pick(_t(spark, root, "cpty_ref"), _t(spark, root, "ref_param"))


# Indicators.

def month_daily_keys(spark, root):
    return indicators.month_daily_keys(_t(spark, root, "indicator_alert"))


def indicator_last_breach(spark, root):
    return indicators.indicator_last_breach(_t(spark, root, "indicator_alert"))


def indicator_month(spark, root):
    return indicators.indicator_month(_t(spark, root, "indicator_alert"))


def indicator_days(spark, root):
    return indicators.indicator_days(_t(spark, root, "indicator_alert"))


def indicator_child_min(spark, root):
    return indicators.indicator_child_min(_t(spark, root, "indicator_alert"))


def indicator_carry(spark, root):
    return indicators.indicator_carry(_t(spark, root, "indicator_alert"))


def indicator_breach_episodes(spark, root):
    return indicators.indicator_breach_episodes(_t(spark, root, "indicator_alert"))


# Credit events.

def event_first_active(spark, root):
    return events.event_first_active(_t(spark, root, "risk_event"))


def event_last_dates(spark, root):
    return events.event_last_dates(_t(spark, root, "risk_event"))


def event_snapshot_changes(spark, root):
    return events.event_snapshot_changes(_t(spark, root, "risk_event"))


def event_flags(spark, root):
    return events.event_flags(_t(spark, root, "risk_event"))


def event_counterparties_approx(spark, root):
    return events.event_counterparties_approx(_t(spark, root, "risk_event"))


# Watch list and default status.

def watch_current_previous(spark, root):
    return watch.watch_current_previous(_t(spark, root, "watchlist"))


def watch_status_discrepancy(spark, root):
    return watch.watch_status_discrepancy(_t(spark, root, "watchlist"))


def pp_flag_normalise(spark, root):
    return watch.pp_flag_normalise(_t(spark, root, "watchlist"))


def status_latest(spark, root):
    return watch.status_latest(_t(spark, root, "mdc_status"))


def status_only(spark, root):
    return watch.status_only(_t(spark, root, "mdc_status"), _t(spark, root, "watchlist"))


def past_due_30(spark, root):
    return watch.past_due(_t(spark, root, "watchlist"), _t(spark, root, "risk_event"), days=30)


def past_due_60(spark, root):
    return watch.past_due(_t(spark, root, "watchlist"), _t(spark, root, "risk_event"), days=60)


def watch_default_curve(spark, root):
    return watch.watch_default_curve(_t(spark, root, "watchlist"))


# Audit log.

def audit_recent(spark, root):
    return audit_reports.audit_recent(_t(spark, root, "audit_log"))


def audit_next_ids(spark, root):
    return audit_reports.audit_next_ids(_t(spark, root, "audit_log"))


def audit_unfinished_runs(spark, root):
    return audit_reports.audit_unfinished_runs(_t(spark, root, "audit_log"))


def audit_load_summary(spark, root):
    return audit_reports.audit_load_summary(_t(spark, root, "audit_log"))


def job_run_calendar(spark, root):
    return audit_reports.job_run_calendar(_t(spark, root, "audit_log"))


# Whole jobs.  Their result tables live under a ``warehouse`` folder.

def default_warehouse(spark: SparkSession, root: str) -> str:
    """A folder for result tables in the one that the setting ``spark.creditlens.warehouse`` names, by default in Spark's
    own warehouse.  Each application and input folder has its own, so ready-made runs never mix."""
    folder = spark.conf.get("spark.creditlens.warehouse", None) or spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{folder.rstrip('/')}/creditlens-{spark.sparkContext.applicationId}-{tag}"


def _table(root: str, name: str) -> str:
    """Catalog name of a job's result table, distinct per input folder."""
    return f"{name}_{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:8]}"


def bref_triggers_job(spark, root):
    """First run on 2025-12-29 (no earlier result), then the run of 2025-12-30 carrying activations forward."""
    fs = _t(spark, root, "fin_statement")
    wh, table = default_warehouse(spark, root), _table(root, "bref_triggers")
    jobs.bref_triggers_job(spark, fs, wh, "202512290000", table)
    return jobs.bref_triggers_job(spark, fs, wh, "202512300000", table).distinct()


def arrears_detail_job(spark, root):
    return jobs.arrears_detail_job(spark, _t(spark, root, "arrears_stock"), _t(spark, root, "watchlist"),
                                   _t(spark, root, "cpty_ref"), default_warehouse(spark, root),
                                   table=_table(root, "arrears_detail"))


def dc_waiver_job(spark, root):
    return jobs.dc_waiver_job(spark, _t(spark, root, "waiver_case"), default_warehouse(spark, root),
                              table=_table(root, "dc_waiver"))


def bankruptcy_monthly_job(spark, root):
    return jobs.bankruptcy_monthly_job(spark, _t(spark, root, "cpty_ref"), _t(spark, root, "watchlist"),
                                       _t(spark, root, "exposure"), default_warehouse(spark, root),
                                       table=_table(root, "raf_bankruptcy"))


def rating_downgrade_job(spark, root):
    return jobs.rating_downgrade_job(spark, _t(spark, root, "rating_note"), _t(spark, root, "ref_param"),
                                     _t(spark, root, "cpty_ref"), default_warehouse(spark, root),
                                     table=_table(root, "rating_downgrade"))


def reference_history_job(spark, root):
    return jobs.reference_history_job(spark, _t(spark, root, "cpty_ref"), default_warehouse(spark, root), _table(root, "reference_history"))


def global_event_job(spark, root):
    return jobs.global_event_job(spark, _t(spark, root, "risk_event"), _t(spark, root, "cpty_ref"), default_warehouse(spark, root),
                                 table=_table(root, "global_event"))


def warehouse_load_job(spark, root):
    """All source tables; audit ids follow those of the source's own audit log."""
    tables = {t: _t(spark, root, t) for t in TABLE_KEYS}
    above = tables["audit_log"].agg(F.coalesce(F.max("cod_log"), F.lit(-1))).first()[0]
    return jobs.warehouse_load_job(spark, tables, f"{default_warehouse(spark, root)}/sources", above, _table(root, ""))


def credit_file_job(spark, root):
    tables = {t: _t(spark, root, t) for t in TABLE_KEYS if t != "audit_log"}
    return jobs.credit_file_job(spark, tables, default_warehouse(spark, root), table=_table(root, "credit_file"))


def snapshot_delta_job(spark, root):
    tables = {t: _t(spark, root, t) for t in jobs.RECORD_IDS}
    return jobs.snapshot_delta_job(spark, tables, default_warehouse(spark, root), table=_table(root, "snapshot_delta"))


def breach_month_to_date_job(spark, root):
    return jobs.breach_month_to_date_job(spark, _t(spark, root, "indicator_alert"), default_warehouse(spark, root), _table(root, "breach_month_to_date"))


def trigger_state_stream(spark, root):
    """All files of the filing table streamed in.  Each call starts a state of its own."""
    path, work = table_path(root, "fin_statement"), f"{default_warehouse(spark, root)}/trigger_state-{uuid.uuid4()}"
    update_trigger_state(spark, f"{path[:-1]}[{path[-1]}]", _t(spark, root, "fin_statement").schema, work)
    return trigger_state(spark, work)


def run_readiness(spark, root):
    return readiness.run_readiness({t: _t(spark, root, t) for t in readiness.WATCH_INPUTS})


def audit_export_job(spark, root):
    path = f"{default_warehouse(spark, root)}/exports/audit_recent"
    return jobs.audit_export_job(spark, _t(spark, root, "audit_log"), path)


def event_state_stream(spark, root):
    """All files of the event table streamed in; latest state per event id.  Each call starts a state of its own."""
    schema = _t(spark, root, "risk_event").schema
    work = f"{default_warehouse(spark, root)}/event_state-{uuid.uuid4()}"
    # As a pattern, the path may name a single file as well as a folder of files.
    path = table_path(root, "risk_event")
    return event_state(spark, f"{path[:-1]}[{path[-1]}]", schema, work)


# Procedures and the combined watch view.

def procedure_type(spark, root):
    return procedures.procedure_type(_t(spark, root, "risk_event"), _t(spark, root, "exposure"),
                                     _t(spark, root, "cpty_ref"))


def management_structure(spark, root):
    return procedures.management_structure(_t(spark, root, "risk_event"), _t(spark, root, "cpty_ref"),
                                           _t(spark, root, "ref_param"), _t(spark, root, "exposure"))


def management_entity_v1(spark, root):
    return procedures.management_entity_v1(_t(spark, root, "risk_event"), _t(spark, root, "cpty_ref"),
                                           _t(spark, root, "ref_param"), _t(spark, root, "exposure"))


def procedure_since(spark, root):
    return procedures.procedure_since_runs(_t(spark, root, "risk_event"), _t(spark, root, "exposure"),
                                           _t(spark, root, "cpty_ref"))


def watch_view(spark, root):
    return watch.watch_view(_t(spark, root, "watchlist"), _t(spark, root, "mdc_status"),
                            _t(spark, root, "risk_event"), _t(spark, root, "cpty_ref"))


def global_watch_job(spark, root):
    """First run on 2025-12-30, then the run of 2025-12-31 dating procedure types against it."""
    args = [_t(spark, root, t) for t in ("watchlist", "mdc_status", "risk_event", "exposure", "cpty_ref",
                                         "ref_param")]
    wh, table = default_warehouse(spark, root), _table(root, "global_watch")
    jobs.global_watch_job(spark, *args, wh, "202512300000", table=table)
    return jobs.global_watch_job(spark, *args, wh, "202512310000", table=table)


def trigger_flags_v1(spark, root):
    return filings.trigger_flags_v1(_t(spark, root, "fin_statement"))


def load_reconcile(spark, root):
    """Trigger flags of 2025-12-30 loaded into a result table, then the computed and stored counts compared."""
    wh, table = default_warehouse(spark, root), _table(root, "bref_reconcile")
    flags = filings.trigger_flags(_t(spark, root, "fin_statement"), "202512300000")
    ensure_table(spark, table, flags.schema, ["key_partition"], f"{wh}/{table}")
    n = overwrite_partitions(flags, table)
    audit = AuditTrail(spark, wh, "load_reconcile")
    return reconcile_load(spark, table, "key_partition", {"202512300000": n}, audit)


def default_status_model(spark, root):
    return default_model.default_status_model(_t(spark, root, "mdc_status"), _t(spark, root, "arrears_stock"),
                                              _t(spark, root, "risk_event"), _t(spark, root, "watchlist"))

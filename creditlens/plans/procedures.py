"""Court and amicable procedures: procedure type, managing structure, and the date since which the type holds.

* ``procedure_type`` -- per counterparty with a complete global exposure row (the four global attributes and an
  amount, on the latest month-end exposure snapshot up to the run): 'LIQ' when an active liquidation ('LJ')
  event exists or the latest active DM01 event is older than the latest active DT/DN event; 'AMI' when an active
  event of the amicable code list exists; otherwise null.
* ``management_structure`` -- type, code and label of the managing unit.  Amicable: type 'AMI'; when an active
  safeguard event exists (SA, S2, SG, RJ, PC1) or the first active DM01 event is later than the first active
  DT/DN event ("first" = lowest event id), the unit of the counterparty's principal role slot when that unit is
  part of its relation model, with its label; otherwise 'CIB' / 'BUSINESS'.  Liquidation: type 'CTX' when the
  counterparty's unit code ends in 19 or 35, else 'AMI'; code and label the slot unit (19), 'LRG' / 'Legal
  Restructuring Group' (35), else 'CIB' / 'BUSINESS'.
* ``management_entity_v1`` -- the earlier single-label form of the same decision.
* ``procedure_since`` -- the previous run's date when the type is unchanged (both null counts as unchanged),
  else the run date.

Every event condition is one conditional aggregate of a single ``groupBy`` per counterparty over the event
snapshot, instead of one ranked self join per condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.calendar import key_to_date
from creditlens.functions.rules import in_any, slot_pick
from creditlens.plans.counterparties import PRINCIPAL_ROLE, unit_labels
from creditlens.plans.events import SAFEGUARD_CODES
from creditlens.plans.groups import exposure_global
from creditlens.sources.tables import snapshot

# Event codes that open an amicable procedure when active (exact case).
AMICABLE_CODES = ["DT", "DN", "AM", "AR3", "CAD", "CB", "CC", "CDX", "CE", "CMA", "CMD", "CN", "CPS", "D1", "DA", "DC",
                  "DE", "DH", "DI", "DM00", "DM01", "DM02", "DM03", "DM04", "DM05", "DM06", "DM07", "DM08", "DP", "DR",
                  "DUR", "G1", "GR", "IB", "IF", "IJU", "IM", "IO", "IP", "IR", "LS", "MA", "NA", "NR", "NT", "PC",
                  "PC1", "PCO", "PE", "PH", "PP", "PRP", "PSU", "RAD", "RG", "RJ", "RP", "RT", "S2", "SA", "SD", "SG",
                  "SI"]

# Managing structure defaults: business line, litigation, legal restructuring.
BUSINESS = ("CIB", "BUSINESS")
LEGAL_RESTRUCTURING = ("LRG", "Legal Restructuring Group")

# Single-label management entities of the earlier form.
ENTITY_BUSINESS = "CIB_Business"
ENTITY_RESTRUCTURING = "DRAS_ Restructuring"
ENTITY_LITIGATION = "DRAS"
ENTITY_LEGAL = "LRG"

TYPE_COLUMNS = ["cod_tiers_r4", "cod_raf", "phasys_type", "key_partition"]
STRUCTURE_COLUMNS = ["cod_tiers_r4", "cod_raf", "phasys_type", "dsc_entity_structure_type",
                     "dsc_entity_structure_code", "dsc_entity_structure_label"]


def latest_exposure_key(exposure: DataFrame, run_key: str) -> str | None:
    """Latest month-end exposure key at or below the run key (one-row aggregate, used as a literal)."""
    return exposure.where(F.col("partition_key") <= run_key).agg(F.max("partition_key")).first()[0]


def _event_summary(risk_event: DataFrame, exposure: DataFrame, cpty_ref: DataFrame, key: str,
                   expo_key: str | None) -> DataFrame:
    """Per counterparty of the event snapshot: its code and every event condition the procedure rules use.

    The events are first reduced to one row per counterparty (partial aggregation, so a very active
    counterparty costs one row per task); only then are the code and the exposure eligibility joined on.  The
    conditions that need a complete exposure row hold when the event condition holds and the row exists.
    """
    expo_key = expo_key or latest_exposure_key(exposure, key)
    eligible = (exposure_global(exposure).where((F.col("partition_key") == F.lit(expo_key))
                                                & F.col("mt_expo_global").isNotNull())
                .select(F.col("cod_raf").alias("x_raf")).distinct())
    codes = (snapshot(cpty_ref, key).select(F.col("cod_tiers_r4").alias("c_id"), F.col("cd_raf").alias("c_raf"))
             .dropDuplicates(["c_id"]))
    code, act = F.col("cod_type_event"), F.col("cod_statut") == "ACT"
    first = F.struct("id", "date_event")

    def any_(cond):
        return F.coalesce(F.bool_or(cond), F.lit(False))

    per_cpty = snapshot(risk_event, key).groupBy("cod_tiers_r4").agg(
        F.max("cod_raf").alias("e_raf"),
        any_(act & (code == "LJ")).alias("lj_any"),
        F.max(F.when(act & (code == "DM01"), F.col("date_event"))).alias("dm01_any"),
        F.max(F.when(act & code.isin("DT", "DN"), F.col("date_event"))).alias("dtdn_any"),
        any_(act & code.isin(*AMICABLE_CODES)).alias("amicable_any"),
        any_(act & code.isin(*SAFEGUARD_CODES)).alias("safeguard"),
        F.min(F.when(act & (code == "DM01"), first)).alias("first_dm01"),
        F.min(F.when(act & code.isin("DT", "DN"), first)).alias("first_dtdn"))
    j = (per_cpty.join(codes, per_cpty["cod_tiers_r4"] == codes["c_id"], "left")
         .withColumn("cod_raf", F.coalesce("e_raf", "c_raf")).drop("c_id", "c_raf", "e_raf")
         .where(F.col("cod_raf").isNotNull()))
    j = j.join(eligible, j["cod_raf"] == eligible["x_raf"], "left")
    ok = F.col("x_raf").isNotNull()
    return j.select(
        "cod_tiers_r4", "cod_raf", ok.alias("eligible"), (ok & F.col("lj_any")).alias("lj"),
        F.when(ok, F.col("dm01_any")).alias("last_dm01"), F.when(ok, F.col("dtdn_any")).alias("last_dtdn"),
        (ok & F.col("amicable_any")).alias("amicable"), "safeguard", "first_dm01", "first_dtdn")


def _type(summary: DataFrame) -> F.Column:
    return (F.when(F.col("lj"), F.lit("LIQ"))
            .when(F.col("last_dm01") < F.col("last_dtdn"), F.lit("LIQ"))
            .when(F.col("amicable"), F.lit("AMI")))


def procedure_type(risk_event: DataFrame, exposure: DataFrame, cpty_ref: DataFrame, key: str = "202512310000",
                   expo_key: str | None = None) -> DataFrame:
    """Procedure type of every counterparty of the event snapshot that has a complete global exposure row."""
    s = _event_summary(risk_event, exposure, cpty_ref, key, expo_key).where(F.col("eligible"))
    return s.select("cod_tiers_r4", "cod_raf", _type(s).alias("phasys_type"), F.lit(key).alias("key_partition"))


def _slot_units(cpty_ref: DataFrame, ref_param: DataFrame, key: str, label_key: str) -> DataFrame:
    """Per counterparty code: its unit code, and the managing unit of its relation model (with label) when the
    unit of its principal role slot is part of that model."""
    c = snapshot(cpty_ref, key).select(
        F.col("cd_raf").alias("s_raf"), "cd_ufo_comm",
        F.when(in_any(slot_pick("ctrres", "cosgst", PRINCIPAL_ROLE), "model_ctrres"), F.col("coufid"))
        .alias("slot_unit")).dropDuplicates(["s_raf"])
    labels = unit_labels(ref_param, label_key)
    return c.join(labels, c["slot_unit"] == labels["l_unit"], "left").drop("l_unit").withColumnRenamed(
        "unit_label", "slot_label")


def _structure_inputs(risk_event, cpty_ref, ref_param, exposure, key, label_key, expo_key):
    s = _event_summary(risk_event, exposure, cpty_ref, key, expo_key).where(F.col("eligible"))
    s = s.withColumn("phasys_type", _type(s))
    units = _slot_units(cpty_ref, ref_param, key, label_key)
    return s.join(units, s["cod_raf"] == units["s_raf"], "left").drop("s_raf")


def _restructuring() -> F.Column:
    return F.col("safeguard") | F.coalesce(F.col("first_dm01.date_event") > F.col("first_dtdn.date_event"),
                                           F.lit(False))


def management_structure(risk_event: DataFrame, cpty_ref: DataFrame, ref_param: DataFrame, exposure: DataFrame,
                         key: str = "202512310000", label_key: str = "202512300000",
                         expo_key: str | None = None) -> DataFrame:
    """Type, code and label of the structure managing each counterparty's procedure."""
    j = _structure_inputs(risk_event, cpty_ref, ref_param, exposure, key, label_key, expo_key)
    t = F.col("phasys_type")
    ctx19 = F.coalesce(F.col("cd_ufo_comm").endswith("19"), F.lit(False))
    lrg35 = F.coalesce(F.col("cd_ufo_comm").endswith("35"), F.lit(False))
    ami = t == "AMI"
    liq = t == "LIQ"
    st_type = F.when(ami, F.lit("AMI")).when(liq, F.when(ctx19 | lrg35, F.lit("CTX")).otherwise(F.lit("AMI")))
    st_code = (F.when(ami, F.when(_restructuring(), F.col("slot_unit")).otherwise(F.lit(BUSINESS[0])))
               .when(liq, F.when(ctx19, F.col("slot_unit")).when(lrg35, F.lit(LEGAL_RESTRUCTURING[0]))
                     .otherwise(F.lit(BUSINESS[0]))))
    st_label = (F.when(ami, F.when(_restructuring(), F.col("slot_label")).otherwise(F.lit(BUSINESS[1])))
                .when(liq, F.when(ctx19, F.col("slot_label")).when(lrg35, F.lit(LEGAL_RESTRUCTURING[1]))
                      .otherwise(F.lit(BUSINESS[1]))))
    return j.select("cod_tiers_r4", "cod_raf", "phasys_type", st_type.alias("dsc_entity_structure_type"),
                    st_code.alias("dsc_entity_structure_code"), st_label.alias("dsc_entity_structure_label"))


def management_entity_v1(risk_event: DataFrame, cpty_ref: DataFrame, ref_param: DataFrame, exposure: DataFrame,
                         key: str = "202512310000", label_key: str = "202512300000",
                         expo_key: str | None = None) -> DataFrame:
    """Earlier form: one management-entity label per counterparty instead of the structure triple."""
    j = _structure_inputs(risk_event, cpty_ref, ref_param, exposure, key, label_key, expo_key)
    t = F.col("phasys_type")
    entity = (F.when(t == "AMI", F.when(_restructuring(), F.lit(ENTITY_RESTRUCTURING)).otherwise(F.lit(ENTITY_BUSINESS)))
              .when(t == "LIQ", F.when(F.col("cd_ufo_comm").endswith("19"), F.lit(ENTITY_LITIGATION))
                    .when(F.col("cd_ufo_comm").endswith("35"), F.lit(ENTITY_LEGAL)).otherwise(F.lit(ENTITY_BUSINESS)))
              .otherwise(F.lit(ENTITY_BUSINESS)))
    return j.select("cod_tiers_r4", "cod_raf", "phasys_type", entity.alias("mgmt_entity"))


def procedure_since(current: DataFrame, previous: DataFrame, run_key: str) -> DataFrame:
    """``current`` (any columns, including cod_tiers_r4 and phasys_type) with ``phasys_type_date``: the previous
    row's date when its type is unchanged (null-safe), else the run date.  ``previous`` holds cod_tiers_r4,
    phasys_type and phasys_type_date of the earlier run, at most one row per counterparty."""
    p = previous.select(F.col("cod_tiers_r4").alias("p_id"), F.col("phasys_type").alias("p_type"),
                        F.col("phasys_type_date").alias("p_date"))
    j = current.join(p, current["cod_tiers_r4"] == p["p_id"], "left")
    since = F.when(F.col("phasys_type").eqNullSafe(F.col("p_type")), F.col("p_date")).otherwise(
        key_to_date(F.lit(run_key)))
    return j.select(*[current[c] for c in current.columns], since.alias("phasys_type_date"))


def first_run_state(types: DataFrame, key: str) -> DataFrame:
    """State of a first run: every type dated at its own run date."""
    return types.select("cod_tiers_r4", "phasys_type", key_to_date(F.lit(key)).alias("phasys_type_date"))


def procedure_since_runs(risk_event: DataFrame, exposure: DataFrame, cpty_ref: DataFrame,
                         previous_key: str = "202512300000", run_key: str = "202512310000") -> DataFrame:
    """Procedure types of ``run_key`` dated against the types of ``previous_key`` (taken as a first run)."""
    prev = first_run_state(procedure_type(risk_event, exposure, cpty_ref, previous_key), previous_key)
    cur = procedure_type(risk_event, exposure, cpty_ref, run_key).select("cod_tiers_r4", "cod_raf", "phasys_type")
    return procedure_since(cur, prev, run_key)


# Independent statement in plain SQL (default keys), used by the tests as an oracle.
PROCEDURE_TYPE_SQL = """
WITH lk AS (SELECT max(partition_key) AS k FROM exposure WHERE partition_key <= '202512310000'),
ex AS (SELECT DISTINCT attribute_value_2 AS cod_raf FROM exposure, lk
       WHERE partition_key = lk.k AND flexible_key_name = 'CptyReport' AND attribute_value_1 = '000'
         AND attribute_value_3 = 'GLOBAL' AND attribute_value_4 = '0D' AND net_mnt IS NOT NULL),
c AS (SELECT cod_tiers_r4, min(cd_raf) AS cd_raf FROM cpty_ref WHERE key_partition = '202512310000'
      GROUP BY cod_tiers_r4),
e AS (SELECT cod_tiers_r4, max(cod_raf) AS e_raf,
             bool_or(cod_statut = 'ACT' AND cod_type_event = 'LJ') AS lj,
             max(CASE WHEN cod_statut = 'ACT' AND cod_type_event = 'DM01' THEN date_event END) AS dm,
             max(CASE WHEN cod_statut = 'ACT' AND cod_type_event IN ('DT', 'DN') THEN date_event END) AS dt,
             bool_or(cod_statut = 'ACT' AND cod_type_event IN (""" + ", ".join(f"'{c}'" for c in AMICABLE_CODES) + """))
               AS ami
      FROM risk_event WHERE key_partition = '202512310000' GROUP BY cod_tiers_r4)
SELECT e.cod_tiers_r4, coalesce(e.e_raf, c.cd_raf) AS cod_raf,
       CASE WHEN lj THEN 'LIQ' WHEN dm < dt THEN 'LIQ' WHEN ami THEN 'AMI' END AS phasys_type,
       '202512310000' AS key_partition
FROM e LEFT JOIN c ON e.cod_tiers_r4 = c.cod_tiers_r4
WHERE coalesce(e.e_raf, c.cd_raf) IN (SELECT cod_raf FROM ex)
"""

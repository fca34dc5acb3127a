"""Chance of default status per counterparty, learnt from the recorded default status.

Features per counterparty of one snapshot, each from one aggregation of its source (no per-row Python):

* arrears -- rows, largest days overdue (own and group), total and largest unpaid amount, rows over 90 days;
* events -- active events, active past-due (IMX/DAX), forbearance (F), significant-arrears (AR*), court (DM01,
  DT, DN, LJ) and safeguard events, and days since the latest active event;
* watch history -- current and previous level, open and closed rows.

Label: the status of the counterparty's status record with the largest id is 'D'.  A logistic regression
(Spark ML, distributed training) is fitted on a deterministic hash split of the counterparties (about 80 %);
every counterparty is scored, and the split it belongs to is returned with its score so the held-out part can be
evaluated.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.calendar import key_to_date
from creditlens.operators.lineage import cut_lineage
from creditlens.sources.tables import snapshot

# Share of counterparties (by hash of their id) used for training; the rest is held out.
TRAIN_SHARE = 0.8

FEATURES = ["n_arrears", "max_days", "max_group_days", "sum_arrears", "max_arrears", "n_over_90", "n_active",
            "n_past_due", "n_forbearance", "n_sig_arrears", "n_court", "n_safeguard", "days_since_event",
            "wl_current", "wl_previous", "n_open", "n_closed"]


def default_features(mdc_status: DataFrame, arrears_stock: DataFrame, risk_event: DataFrame, watchlist: DataFrame,
                     key: str = "202512310000") -> DataFrame:
    """One row per counterparty with a status record at ``key``: label and features (nulls as 0)."""
    s = snapshot(mdc_status, key)
    label = (s.groupBy("cod_tiers_r4").agg(F.max(F.struct("id", "status")).alias("r"))
             .select("cod_tiers_r4", F.coalesce(F.col("r.status") == "D", F.lit(False)).cast("double").alias("label")))
    ev = snapshot(risk_event, key)
    code, act = F.col("cod_type_event"), F.col("cod_statut") == "ACT"
    events = ev.groupBy(F.col("cod_tiers_r4").alias("e_id")).agg(
        F.count_if(act).alias("n_active"),
        F.count_if(act & code.isin("IMX", "DAX")).alias("n_past_due"),
        F.count_if(act & (code == "F")).alias("n_forbearance"),
        F.count_if(act & code.startswith("AR")).alias("n_sig_arrears"),
        F.count_if(act & code.isin("DM01", "DT", "DN", "LJ")).alias("n_court"),
        F.count_if(act & code.isin("SA", "S2", "SG", "RJ", "PC1")).alias("n_safeguard"),
        F.datediff(key_to_date(F.lit(key)), F.max(F.when(act, F.col("date_event")))).alias("days_since_event"))
    # Arrears are keyed by counterparty code; the events carry both codes.
    codes = ev.where(F.col("cod_raf").isNotNull()).groupBy("cod_raf").agg(
        F.max("cod_tiers_r4").alias("a_id"))
    arr = (arrears_stock.where(F.col("partition_key") <= key)
           .where(F.col("partition_key") == arrears_stock.where(F.col("partition_key") <= key)
                  .agg(F.max("partition_key")).first()[0]))
    arr_agg = arr.groupBy(F.col("idtierloctxt").alias("a_raf")).agg(
        F.count(F.lit(1)).alias("n_arrears"), F.max("nbjourimp").alias("max_days"),
        F.max("nbjourimptiers").alias("max_group_days"), F.sum("mtarriere").alias("sum_arrears"),
        F.max("mtarriere").alias("max_arrears"), F.count_if(F.col("nbjourimp") > 90).alias("n_over_90"))
    arr_ids = arr_agg.join(codes, arr_agg["a_raf"] == codes["cod_raf"]).drop("a_raf", "cod_raf")
    arr_ids = arr_ids.groupBy("a_id").agg(*[F.max(c).alias(c) for c in
                                            ["n_arrears", "max_days", "max_group_days", "sum_arrears",
                                             "max_arrears", "n_over_90"]])
    w = snapshot(watchlist, key)
    open_ = F.col("date_end_wl").isNull()
    watch = w.groupBy(F.col("cod_tiers_r4").alias("w_id")).agg(
        F.max(F.when(open_, F.struct("id", "wl_level"))).alias("cur"),
        F.max(F.when(~open_, F.struct("id", "wl_level"))).alias("prev"),
        F.count_if(open_).alias("n_open"), F.count_if(~open_).alias("n_closed"))
    watch = watch.select("w_id", F.col("cur.wl_level").alias("wl_current"), F.col("prev.wl_level").alias("wl_previous"),
                         "n_open", "n_closed")
    j = (label.join(events, label["cod_tiers_r4"] == events["e_id"], "left")
         .join(arr_ids, F.col("cod_tiers_r4") == arr_ids["a_id"], "left")
         .join(watch, F.col("cod_tiers_r4") == watch["w_id"], "left"))
    return j.select("cod_tiers_r4", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                               for c in FEATURES])


def train_split(id_col: str = "cod_tiers_r4") -> F.Column:
    """Deterministic split: True for the training part (about TRAIN_SHARE of the ids)."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(1000)) < int(TRAIN_SHARE * 1000)


def default_status_model(mdc_status: DataFrame, arrears_stock: DataFrame, risk_event: DataFrame,
                         watchlist: DataFrame, key: str = "202512310000") -> DataFrame:
    """Score every counterparty: columns cod_tiers_r4, label, p_default, in_training."""
    # Scaling, every step of the fit and scoring read the features, so they are computed once.
    data = cut_lineage(default_features(mdc_status, arrears_stock, risk_event, watchlist, key).withColumn(
        "in_training", train_split()))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(data.where(F.col("in_training")))
    return data.select("cod_tiers_r4", "label", score_column(model).alias("p_default"), "in_training")


def score_column(model) -> F.Column:
    """The fitted pipeline's probability of default as a plain Column expression.

    The logistic function of the standardised features is written out from the fitted means, deviations,
    coefficients and intercept (a handful of numbers), so scoring stays inside generated code and carries no
    model object into the tasks.
    """
    scaler, lr = model.stages[1], model.stages[2]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    coef = lr.coefficients.toArray()
    z = F.lit(float(lr.intercept))
    for name, m, sd, c in zip(FEATURES, mean, std, coef):
        if sd > 0 and c != 0:
            z = z + F.lit(float(c)) * ((F.col(name) - F.lit(float(m))) / F.lit(float(sd)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

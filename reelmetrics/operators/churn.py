"""Churn: features, a stratified split, the MLlib model, thresholds and metrics.

Scores are kept at 5 decimal places, so threshold search and ROC AUC work on
at most 100,001 distinct values: both aggregate per distinct score first and
then run a small window over those, never over user rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.scores import digit_score, risk_tier
from reelmetrics.operators.warehouse import Warehouse

NUMERIC_FEATURES = ["total_watch_seconds", "session_count", "avg_completion_rate", "days_since_last_active"]
CATEGORICAL_FEATURES = ["plan", "region", "device"]
CHURN_STATUSES = ["cancelled", "expired"]
NEVER_ACTIVE_DAYS = 999
MODEL_VERSION = "churn_logreg_v1"
F1_EPSILON = 1e-9
DEFAULT_THRESHOLD = 0.5

_FAR_FUTURE = "9999-12-31"


def latest_subscription(subs: DataFrame, undated_wins: bool) -> DataFrame:
    """Per user the latest subscription by start date, ties to the greatest id.

    ``undated_wins`` ranks an undated subscription above every dated one (the
    churn label's reading); otherwise undated ones count only when no dated one
    exists.  A max over a struct combines map-side, so a user with many rows
    costs nothing extra.
    """
    start = F.col("start_date")
    order_date = (F.coalesce(start, F.lit(_FAR_FUTURE).cast("date")) if undated_wins
                  else F.coalesce(start, F.lit("0001-01-01").cast("date")))
    best = F.max(F.struct(order_date.alias("_d"), F.col("subscription_id").alias("_id"),
                          F.col("plan").alias("plan"), F.col("status").alias("status"),
                          start.alias("start_date")))
    return (subs.groupBy("user_id").agg(best.alias("_s"))
            .select("user_id", F.col("_s._id").alias("subscription_id"), "_s.plan", "_s.status",
                    "_s.start_date"))


def churn_features(wh: Warehouse, engagement: DataFrame) -> DataFrame:
    """One feature row and churn label per user with at least one subscription."""
    subs = wh.fact_subscription
    latest = latest_subscription(subs, undated_wins=True)
    users = wh.dim_user.select("user_id", "region", "device").join(latest, on="user_id", how="inner")
    activity = (engagement.groupBy("user_id")
                .agg(F.sum("total_watch_seconds").cast("double").alias("_watch"),
                     F.sum("session_count").alias("_sessions"),
                     F.avg("completion_rate").alias("_completion"),
                     F.max("full_date").alias("_last")))
    newest = engagement.agg(F.max("full_date")).scalar()
    joined = (users.join(activity, on="user_id", how="left")
              .withColumn("_days", F.datediff(newest, F.col("_last"))))
    fallback = joined.agg(F.coalesce(F.max("_days"), F.lit(NEVER_ACTIVE_DAYS))).scalar()
    return joined.withColumn("_fallback", fallback).select(
        "user_id",
        F.coalesce("_watch", F.lit(0.0)).alias("total_watch_seconds"),
        F.coalesce("_sessions", F.lit(0)).cast("long").alias("session_count"),
        F.coalesce("_completion", F.lit(0.0)).alias("avg_completion_rate"),
        F.coalesce("_days", "_fallback").cast("int").alias("days_since_last_active"),
        "plan", "region", "device", "status",
        F.col("status").isin(CHURN_STATUSES).cast("int").alias("churn"),
    )


def stratified_split(df: DataFrame, label: str = "churn", test_share: float = 0.2, seed: int = 42,
                     id_col: str = "user_id") -> DataFrame:
    """Add ``is_test``: per class exactly round(n * test_share) rows, chosen by a seeded hash.

    The cut is found by a two-level radix select on the hash: bucket counts per
    class (at most 65,536 rows each) locate the bucket holding the cut, and only
    that bucket's members are ranked, so no step gathers a whole class.
    """
    h = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(2 ** 31))
    hashed = df.withColumn("_h", h).withColumn("_b", (F.col("_h") / F.lit(2 ** 15)).cast("long"))
    buckets = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    by_class = Window.partitionBy(label)
    ordered = by_class.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (buckets.withColumn("_cum", F.sum("_n").over(ordered))
           .withColumn("_total", F.sum("_n").over(by_class))
           .withColumn("_k", F.floor(F.col("_total") * F.lit(test_share) + F.lit(0.5)).cast("long"))
           .withColumn("_before", F.col("_cum") - F.col("_n")))
    cut = (cum.where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
           .select(label, F.col("_b").alias("_cut_b"), (F.col("_k") - F.col("_before")).alias("_take")))
    edge = (hashed.join(F.broadcast(cut), on=label, how="inner").where(F.col("_b") == F.col("_cut_b"))
            .withColumn("_r", F.row_number().over(Window.partitionBy(label).orderBy("_h", id_col)))
            .where(F.col("_r") <= F.col("_take")).select(id_col, F.lit(True).alias("_edge_test")))
    flagged = (hashed.join(F.broadcast(cut), on=label, how="left")
               .join(edge, on=id_col, how="left"))
    is_test = (F.col("_b") < F.coalesce(F.col("_cut_b"), F.lit(-1))) | F.coalesce(F.col("_edge_test"), F.lit(False))
    return flagged.withColumn("is_test", is_test).drop("_h", "_b", "_cut_b", "_take", "_edge_test")


def _class_weights(train: DataFrame, label: str) -> DataFrame:
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = train.agg(F.count(F.lit(1))).scalar()
    return counts.select(label, (total / (F.lit(2.0) * F.col("_nc"))).alias("weight"))


def churn_pipeline(n_train: int, label: str = "churn") -> MLPipeline:
    """Standardised numerics, one-hot categories (unseen levels all zero), weighted L2 logistic regression.

    ``regParam = 1 / n`` with class weights summing to n matches an inverse
    regularisation strength of 1 on the summed loss.
    """
    idx = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    hot = [f"{c}_hot" for c in CATEGORICAL_FEATURES]
    return MLPipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True),
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="_numeric"),
        StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_scaled", *hot], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, weightCol="weight",
                           regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False,
                           maxIter=1000, tol=1e-6),
    ])


def _as_training(df: DataFrame, label: str) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES], *CATEGORICAL_FEATURES,
                     F.col(label).cast("double").alias(label), *[c for c in df.columns if c == "user_id"])


def train_churn_model(train: DataFrame, label: str = "churn") -> PipelineModel:
    """Fit the churn pipeline on the training rows."""
    data = _as_training(train, label)
    weighted = data.join(F.broadcast(_class_weights(data, label)), on=label, how="inner")
    n_train = weighted.count()
    return churn_pipeline(n_train, label).fit(weighted)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the unrounded churn probability ``p``."""
    scored = model.transform(_as_training(features, "churn").drop("churn").join(
        features.select("user_id", "churn"), on="user_id", how="inner"))
    return scored.withColumn("p", vector_to_array("probability")[1])


def churn_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every subscribed user's probability (5 places), tier, features used and model version."""
    scored = score(model, features).select("user_id", "p")
    return features.join(scored, on="user_id", how="inner").select(
        "user_id",
        F.round(F.col("p"), 5).cast("decimal(6,5)").alias("churn_probability"),
        risk_tier("p").alias("risk_tier"),
        F.struct(*[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
                 *[F.col(c) for c in CATEGORICAL_FEATURES]).alias("features_used"),
        F.lit(MODEL_VERSION).alias("model_version"),
    )


def stand_in_scores(features: DataFrame) -> DataFrame:
    """The digit-based stand-in probability and tier for each churn population user."""
    p = digit_score("user_id")
    return features.select("user_id", "churn", p.alias("churn_probability")).withColumn(
        "risk_tier", risk_tier("churn_probability"))


def _per_score(scored: DataFrame, score_col: str, label: str) -> DataFrame:
    return (scored.groupBy(F.col(score_col).cast("double").alias("score"))
            .agg(F.count_if(F.col(label) == 1).cast("long").alias("pos"),
                 F.count_if(F.col(label) != 1).cast("long").alias("neg")))


def best_f1_threshold(scored: DataFrame, score_col: str = "p", label: str = "churn") -> DataFrame:
    """The score threshold with the greatest F1 on the precision-recall curve (ties to the lowest).

    Candidates run from the top score down to the highest one that reaches full
    recall.  Without positives (or rows) the threshold is 0.5 and the rest null.
    """
    per = _per_score(scored, score_col, label)
    desc = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positives = per.agg(F.sum("pos")).scalar()
    full_recall = per.agg(F.min(F.when(F.col("pos") > 0, F.col("score")))).scalar()
    cum = (per.withColumn("tp", F.sum("pos").over(desc)).withColumn("fp", F.sum("neg").over(desc))
           .where(F.col("score") >= full_recall))
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    rec = F.col("tp") / positives
    curve = cum.select("score", prec.alias("precision"), rec.alias("recall")).withColumn(
        "f1", F.lit(2.0) * F.col("precision") * F.col("recall")
        / (F.col("precision") + F.col("recall") + F.lit(F1_EPSILON)))
    best = curve.select(F.lit(0).alias("_priority"), F.col("score").alias("threshold"), "precision", "recall", "f1")
    fallback = scored.sparkSession.range(1).select(
        F.lit(1).alias("_priority"), F.lit(DEFAULT_THRESHOLD).alias("threshold"),
        *[F.lit(None).cast("double").alias(c) for c in ("precision", "recall", "f1")])
    return (best.unionByName(fallback).orderBy("_priority", F.desc("f1"), F.asc("threshold")).limit(1)
            .drop("_priority"))


def classification_metrics(scored: DataFrame, threshold: float, score_col: str = "p",
                           label: str = "churn") -> DataFrame:
    """Accuracy, precision, recall and F1 at p >= threshold, plus rank-based ROC AUC (ties half)."""
    s = F.col(score_col).cast("double")
    y = F.col(label)
    t = F.lit(float(threshold))
    pred = s >= t
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & (y == 1)).alias("tp"), F.count_if(pred & (y != 1)).alias("fp"),
        F.count_if(~pred & (y == 1)).alias("fn"), F.count_if(~pred & (y != 1)).alias("tn"))
    per = _per_score(scored, score_col, label)
    asc = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    auc = (per.withColumn("_neg_below", F.coalesce(F.sum("neg").over(asc), F.lit(0)))
           .agg(F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") * F.lit(0.5))).alias("_u"),
                F.sum("pos").alias("_P"), F.sum("neg").alias("_N")))
    roc = auc.select(F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_u") / (F.col("_P") * F.col("_N")))).scalar()
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    out = counts.select(
        t.cast("double").alias("threshold"),
        F.when(F.col("n") > 0, (F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"), roc.alias("roc_auc"))
    return out.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                       F.lit(2.0) * F.col("precision") * F.col("recall")
                                       / (F.col("precision") + F.col("recall"))).otherwise(0.0)) \
              .select("threshold", "accuracy", "precision", "recall", "f1", "roc_auc")

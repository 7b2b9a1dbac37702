import random

from pyspark.sql import functions as F

from reelmetrics.operators import churn


def _brute(scores, labels):
    pos = sum(labels)
    best = None
    full_recall = min(s for s, y in zip(scores, labels) if y == 1)
    for t in sorted(set(scores), reverse=True):
        if t < full_recall:
            break
        tp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 1)
        fp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 0)
        p, r = tp / (tp + fp), tp / pos
        f1 = 2 * p * r / (p + r + 1e-9)
        if best is None or f1 > best[1] or (f1 == best[1] and t < best[0]):
            best = (t, f1)
    t = best[0]
    pairs = [(a, b) for a, ya in zip(scores, labels) if ya == 1 for b, yb in zip(scores, labels) if yb == 0]
    auc = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in pairs) / len(pairs)
    return t, best[1], auc


def test_threshold_and_auc_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"U{i}", round(rng.random(), 2), int(rng.random() < 0.4)) for i in range(300)]
    scored = spark.createDataFrame(rows, "user_id string, p double, churn int")
    t, f1, auc = _brute([r[1] for r in rows], [r[2] for r in rows])
    best = churn.best_f1_threshold(scored).first()
    assert best.threshold == t and abs(best.f1 - f1) < 1e-12
    metrics = churn.classification_metrics(scored, best.threshold).first()
    assert abs(metrics.roc_auc - auc) < 1e-12


def test_threshold_without_positives_is_half(spark):
    scored = spark.createDataFrame([("U1", 0.3, 0), ("U2", 0.9, 0)], "user_id string, p double, churn int")
    row = churn.best_f1_threshold(scored).first()
    assert row.threshold == 0.5 and row.f1 is None


def test_stratified_split_counts_and_stability(spark):
    rows = [(f"U{i:05d}", int(i % 3 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "user_id string, churn int")
    split = churn.stratified_split(df).cache()
    counts = {r.churn: r.n for r in split.where("is_test").groupBy("churn").agg(F.count("*").alias("n")).collect()}
    sizes = {1: sum(1 for r in rows if r[1] == 1), 0: sum(1 for r in rows if r[1] == 0)}
    for cls, n in sizes.items():
        assert abs(counts[cls] - n * 0.2) <= 1
    again = churn.stratified_split(df.orderBy(F.desc("user_id")).repartition(5))
    assert split.where("is_test").select("user_id").exceptAll(again.where("is_test").select("user_id")).count() == 0


def test_model_finds_planted_signal(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        churned = int(rng.random() < 0.4)
        watch = rng.gauss(100.0, 20.0) if churned else rng.gauss(900.0, 150.0)
        rows.append((f"U{i}", watch, int(watch / 50), 0.5, rng.randint(0, 30) + 40 * churned,
                     rng.choice(["Basic", "Premium"]), rng.choice(["North", "South"]), "TV", churned))
    feats = spark.createDataFrame(rows, "user_id string, total_watch_seconds double, session_count long, "
                                        "avg_completion_rate double, days_since_last_active int, plan string, "
                                        "region string, device string, churn int")
    model = churn.train_churn_model(feats)
    path = spark.sparkContext._jsc.sc().getCheckpointDir().get() + "/planted_model"
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel
    scored = churn.score(PipelineModel.load(path), feats)
    auc = churn.classification_metrics(scored, 0.5).first().roc_auc
    assert auc > 0.95
    out = churn.churn_scores(PipelineModel.load(path), feats)
    tiers = {r.risk_tier for r in out.collect()}
    assert tiers <= {"low", "medium", "high"} and out.count() == 400

"""Golden cases and brute-force checks of the operators on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pairclass.functions.keys import split_fraction, utc_day
from pairclass.functions.parse import parse_int, parse_real
from pairclass.operators.current import latest_rows, merge_latest
from pairclass.operators.features import MinMaxRanges, category_maps, label_index
from pairclass.operators.metrics import confusion, roc_auc, roc_auc_binned, roc_points
from pairclass.operators.naive_bayes import NaiveBayesModel
from pairclass.operators.running import running_sums
from pairclass.operators.split import weighted_split
from pairclass.plans.quality import lowest_keys


def test_parse_rule(spark):
    cases = [
        ("3", 3, 3.0), (" 3 ", 3, 3.0), ("\t-3.7", -3, -3.7), ("3.7", 3, 3.7), (".5", 0, 0.5), ("3.", 3, 3.0),
        ("+4", 4, 4.0), ("-.5", 0, -0.5), ("1e2", None, None), ("NaN", None, None), ("?", None, None),
        ("", None, None), ("0,5", None, None), ("−3", None, None), (" 3", None, None),
        ("2147483648", None, 2147483648.0), ("2147483647.9", 2147483647, 2147483647.9), (None, None, None),
        ("class", None, None), ("3.0.1", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t STRING")
    got = df.select(parse_int("t").alias("i"), parse_real("t").alias("r")).collect()
    for (text, want_i, want_r), row in zip(cases, got):
        assert row.i == want_i, text
        if want_r is None:
            assert row.r is None, text
        else:
            assert row.r == pytest.approx(want_r, rel=1e-6), text


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_golden(spark):
    df = spark.createDataFrame([(0.9, 1), (0.6, 1), (0.6, 0), (0.4, 1), (0.1, 0)], "score DOUBLE, label INT")
    assert roc_auc(df, "score").first()["auc"] == pytest.approx(0.75)
    assert roc_auc_binned(df, "score").first()["auc"] == pytest.approx(0.75)


def test_auc_of_groups_that_span_many_batches(spark):
    rnd = random.Random(8)
    rows = [(g, k, rnd.randint(0, 40) / 8, rnd.randint(0, 1)) for g, k in [("a", 1), ("a", None), (None, 1), (None, None)] for _ in range(150)]
    df = spark.createDataFrame(rows, "g STRING, k INT, score DOUBLE, label INT")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = {(r.g, r.k): r.auc for r in roc_auc(df, "score", groups=["g", "k"]).collect()}
        whole = roc_auc(df, "score").first()["auc"]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == {key: pytest.approx(_brute_auc([r[2:] for r in rows if r[:2] == key])) for key in found} and len(found) == 4
    assert whole == pytest.approx(_brute_auc([r[2:] for r in rows]))


def test_auc_against_brute_force_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = []
    for g, n in (("hot", 3000), ("a", 40), ("b", 7), ("one_class", 5)):
        for _ in range(n):
            s = round(rnd.random(), 2)
            y = 1 if g == "one_class" else int(rnd.random() < s)
            rows.append((g, s, y))
    df = spark.createDataFrame(rows, "g STRING, score DOUBLE, label INT")
    got = {r.g: r for r in roc_auc(df, "score", groups=["g"]).collect()}
    binned = {r.g: r.auc for r in roc_auc_binned(df, "score", groups=["g"]).collect()}
    for g in ("hot", "a", "b", "one_class"):
        want = _brute_auc([(s, y) for gg, s, y in rows if gg == g])
        if want is None:
            assert got[g].auc is None and binned[g] is None
        else:
            assert got[g].auc == pytest.approx(want, abs=1e-12)
            assert binned[g] == pytest.approx(want, abs=1e-9)
    # the area under the ROC points equals the AUC
    pts = roc_points(df.where("g = 'hot'"), "score").orderBy(F.col("threshold").desc()).collect()
    area, x0, y0 = 0.0, 0.0, 0.0
    for p in pts:
        area += (p.fpr - x0) * (p.tpr + y0) / 2
        x0, y0 = p.fpr, p.tpr
    assert area == pytest.approx(got["hot"].auc, abs=1e-12)


def test_running_sums_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "x", "x", "y", "z"]), k, float(rnd.randint(0, 5))) for k in range(600)]
    df = spark.createDataFrame(rows, "g STRING, k INT, v DOUBLE")
    for desc in (False, True):
        got = {(r.g, r.k): r.cum_v for r in running_sums(df, ["g"], "k", ["v"], descending=desc, buckets=7).collect()}
        for g, k, _ in rows:
            want = sum(v for gg, kk, v in rows if gg == g and ((kk >= k) if desc else (kk <= k)))
            assert got[(g, k)] == want


def test_confusion_counts(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)], "prediction INT, label INT")
    r = confusion(df, "prediction").first()
    assert (r.tp, r.fp, r.tn, r.fn, r.n_scored) == (1, 1, 2, 1, 5)
    assert r.accuracy == pytest.approx(0.6) and r.tpr == pytest.approx(0.5) and r.tnr == pytest.approx(2 / 3)


def test_naive_bayes_golden(spark):
    train = spark.createDataFrame([(1.0, 0.0, 0), (1.0, 0.5, 0), (0.0, 1.0, 1)], "a DOUBLE, b DOUBLE, label INT")
    import math

    m = NaiveBayesModel.fit(train, ["a", "b"], smoothing=1.0)
    assert [math.exp(p) for p in m.log_prior] == pytest.approx([0.6, 0.4])
    assert [math.exp(t) for t in m.log_theta[0]] == pytest.approx([2 / 3, 1 / 3])
    assert [math.exp(t) for t in m.log_theta[1]] == pytest.approx([1 / 3, 2 / 3])
    m = NaiveBayesModel.fit(train, ["a", "b"], smoothing=0.5)
    assert [math.exp(p) for p in m.log_prior] == pytest.approx([0.625, 0.375])
    assert [math.exp(t) for t in m.log_theta[0]] == pytest.approx([5 / 7, 2 / 7])
    assert [math.exp(t) for t in m.log_theta[1]] == pytest.approx([1 / 4, 3 / 4])
    with pytest.raises(ValueError):
        NaiveBayesModel.fit(spark.createDataFrame([(-1.0, 0)], "a DOUBLE, label INT"), ["a"])


def test_naive_bayes_agrees_with_mllib(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rnd = random.Random(11)
    rows = [(i, rnd.random(), rnd.random() * 2, rnd.randint(0, 3) / 3, int(rnd.random() < 0.4)) for i in range(400)]
    df = spark.createDataFrame(rows, "id INT, a DOUBLE, b DOUBLE, c DOUBLE, label INT")
    ours = NaiveBayesModel.fit(df, ["a", "b", "c"], smoothing=0.5)
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    ml = NaiveBayes(smoothing=0.5, modelType="multinomial").fit(vec.withColumn("label", F.col("label").cast("double")))
    assert list(ml.pi.toArray()) == pytest.approx(list(ours.log_prior), abs=1e-12)
    assert ml.theta.toArray().tolist()[1] == pytest.approx(list(ours.log_theta[1]), abs=1e-12)
    a = {r.id: r.prediction for r in ours.transform(df).collect()}
    b = {r.id: r.prediction for r in ml.transform(vec).select("id", "prediction").collect()}
    assert all(a[i] == int(b[i]) for i in a)
    p = {r.id: r.p for r in ml.transform(vec).select("id", vector_to_array("probability")[1].alias("p")).collect()}
    assert all(abs(r.probability - p[r.id]) < 1e-9 for r in ours.transform(df).collect())


def test_logistic_agrees_with_mllib(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    from pairclass.operators.logistic import LogisticModel

    rnd = random.Random(2)
    rows = []
    for i in range(500):
        a, b = rnd.gauss(0, 1), rnd.gauss(0, 3)
        rows.append((i, a, b, int(rnd.random() < 1 / (1 + 2.718 ** -(1.5 * a - 0.2 * b)))))
    df = spark.createDataFrame(rows, "id INT, a DOUBLE, b DOUBLE, label INT")
    ours = LogisticModel.fit(df, ["a", "b"], max_iter=100, reg=0.01, l1_ratio=0.8)
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    ml = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.8).fit(
        vec.withColumn("label", F.col("label").cast("double")))
    assert list(ours.weights) == pytest.approx(list(ml.coefficients), abs=1e-9)
    assert ours.intercept == pytest.approx(ml.intercept, abs=1e-9)
    scored = ours.transform(df).collect()
    assert {r.prediction for r in scored} == {0, 1}


def test_minmax_and_label_index(spark):
    df = spark.createDataFrame([(-1.0, 5.0), (0.0, 5.0), (1.0, 5.0), (1.0, 5.0), (-2.0, 5.0)], "x DOUBLE, k DOUBLE")
    r = MinMaxRanges.fit(df, ["x", "k"])
    got = r.transform(df).collect()
    assert [g.x for g in got][:2] == pytest.approx([1 / 3, 2 / 3])
    assert all(g.k == 0.5 for g in got)
    labels = spark.createDataFrame([(10,), (2,), (1,), (1,), (3,)], "label INT")
    order = [r.label for r in label_index(labels).orderBy("label_index").collect()]
    assert order == ["1", "10", "2", "3"]


def test_category_maps(spark):
    df = spark.createDataFrame(
        [(-2.0, 5.0, 1.0, None), (-1.0, 6.0, 2.0, 7.0), (0.0, 7.0, 3.0, None), (1.0, 8.0, 4.0, 7.0),
         (1.0, 5.0, 5.0, 0.0)], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE").repartition(3)
    got = {(r.feature, r.value): r.category for r in category_maps(df, ["a", "b", "c", "d"]).collect()}
    assert {k: v for k, v in got.items() if k[0] == "a"} == {("a", 0.0): 0, ("a", -2.0): 1, ("a", -1.0): 2,
                                                              ("a", 1.0): 3}
    assert {k: v for k, v in got.items() if k[0] == "b"} == {("b", 5.0): 0, ("b", 6.0): 1, ("b", 7.0): 2,
                                                              ("b", 8.0): 3}
    assert not any(k[0] == "c" for k in got)
    assert {k: v for k, v in got.items() if k[0] == "d"} == {("d", 0.0): 0, ("d", 7.0): 1}


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "pair_id")
    a = {r.pair_id: r.u for r in df.select("pair_id", split_fraction("pair_id").alias("u")).collect()}
    b = {r.pair_id: r.u for r in df.repartition(7).select("pair_id", split_fraction("pair_id").alias("u")).collect()}
    assert a == b and all(0 <= u < 1 for u in a.values())
    parts = weighted_split(df, [0.6, 0.4], "pair_id")
    ids = [set(r.pair_id for r in p.collect()) for p in parts]
    assert not (ids[0] & ids[1]) and len(ids[0] | ids[1]) == 3000
    assert 0.55 < len(ids[0]) / 3000 < 0.65


def test_latest_rows_and_merge(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0, "a"), (1, t0 + dt.timedelta(days=1), "b"), (2, t0, "c"), (2, t0, "c")]
    df = spark.createDataFrame(rows, "pair_id BIGINT, loaded_at TIMESTAMP, v STRING")
    cur = {r.pair_id: r.v for r in latest_rows(df).collect()}
    assert cur == {1: "b", 2: "c"}
    older = spark.createDataFrame([(1, t0 - dt.timedelta(days=3), "old")], df.schema)
    merged = merge_latest(latest_rows(df), older)
    assert {r.pair_id: r.v for r in merged.collect()} == cur
    again = merge_latest(merged, df)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_lowest_keys_matches_sort(spark):
    rnd = random.Random(9)
    rows = [(rnd.randint(0, 50), rnd.randint(0, 3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k INT, j INT").repartition(5)
    got = [(r.k, r.j) for r in lowest_keys(df, ["k", "j"], 20).collect()]
    assert got == sorted(set(rows))[:20]


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30)
    df = spark.createDataFrame([(ts,)], "t TIMESTAMP")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        day_ny = df.select(utc_day("t").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert df.select(utc_day("t").alias("d")).first().d == day_ny


def test_keyed_table_merges_on_read_and_compacts(spark, scratch):
    from pairclass.operators.upsert import KeyedTable

    t0 = dt.datetime(2024, 1, 1)
    schema = "pair_id BIGINT, loaded_at TIMESTAMP, v STRING"
    steps = [
        [(1, t0, "a"), (2, t0, "b")],
        [(1, t0 + dt.timedelta(days=2), "a2"), (3, t0, "c")],
        [(1, t0 + dt.timedelta(days=1), "older"), (2, t0 + dt.timedelta(days=1), "b2")],
        [(4, t0, "d")],
    ]
    table = KeyedTable(spark, f"{scratch}/t", compact_every=3)
    seen = []
    for i, rows in enumerate(steps):
        assert table.upsert(spark.createDataFrame(rows, schema), step=i)
        seen += rows
        want = sorted((r.pair_id, r.v) for r in latest_rows(spark.createDataFrame(seen, schema)).collect())
        assert sorted((r.pair_id, r.v) for r in table.read().collect()) == want
    assert not table.upsert(spark.createDataFrame(steps[0], schema), step=0)
    assert sorted((r.pair_id, r.v) for r in table.read(1).collect()) == [(1, "a2"), (2, "b"), (3, "c")]
    assert {r.pair_id: r.v for r in table.read().collect()}[1] == "a2"


def test_random_split_fallback_and_column_operators(spark):
    from pairclass.operators.columns import drop_columns, rename_columns, select_columns
    from pairclass.operators.features import feature_columns
    from pairclass.operators.split import train_test

    df = spark.range(0, 2000).withColumn("x", F.col("id") * 2).withColumn("_c6", F.lit(1))
    train, test = train_test(df, 0.7, key=None, seed=5)
    a = {r.id for r in train.collect()}
    b = {r.id for r in test.collect()}
    assert not (a & b) and len(a | b) == 2000 and 0.6 < len(a) / 2000 < 0.8
    keyed_train, keyed_test = train_test(df.withColumnRenamed("id", "pair_id"), 0.7, key="pair_id")
    assert keyed_train.count() + keyed_test.count() == 2000
    assert feature_columns(df, ["_c6"]) == ["id", "x"]
    out = select_columns(rename_columns(drop_columns(df, ["x"]), {"_c6": "label"}), "label", "id")
    assert out.columns == ["label", "id"]


def test_decode_labels_undoes_label_index(spark):
    from pairclass.operators.features import decode_labels

    labels = spark.createDataFrame([(10,), (2,), (1,), (1,), (3,)], "label INT")
    order = [r.label for r in label_index(labels).orderBy("label_index").collect()]
    preds = spark.createDataFrame([(float(i),) for i in range(len(order))], "prediction DOUBLE")
    got = [r.predictedLabel for r in decode_labels(preds, "prediction", order).orderBy("prediction").collect()]
    assert got == order

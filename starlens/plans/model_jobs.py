"""Model-based jobs: matrix factorisation, rating biases and top-N lists.

The factor model is Spark ML's ALS fitted on dense integer IDs (see
:mod:`starlens.operators.ids`): explicit feedback, rank 2, 20 iterations and
a regularisation of 0.223 scaled by each entity's row count. ALS exchanges
factor blocks by shuffle and checkpoints its lineage into the session's
checkpoint folder, so long fits survive lost executors.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import pair_bucket, round9, strip_ws
from starlens.operators import als
from starlens.operators import biases as bias_ops
from starlens.operators import business as biz
from starlens.operators import evaluate as ev
from starlens.operators import ids
from starlens.operators import neighbors as nb
from starlens.operators import stats
from starlens.operators import reviews as rv
from starlens.operators.nearest import nearest_items
from starlens.operators.skew import salted_join
from starlens.plans import outputs
from starlens.plans.rating_jobs import _lines, _split
from starlens.session import checkpoint, run_dir, work_dir
from starlens.sources import rating_lines as rl
from starlens.sources.tables import read_table

U, I = "user_id", "business_id"
RANK, MAX_ITER, REG, SEED = 2, 20, 0.223, 1
_CODES = {U: ("user", "user_idx"), I: ("business", "business_idx")}
_DECODE = {"user_idx": ("user", U), "business_idx": ("business", I)}


def _blocks(spark: SparkSession) -> int:
    """ALS blocks per side: one per core, so every block update runs in parallel."""
    return max(2, spark.sparkContext.defaultParallelism)


def _encoded(spark: SparkSession, tables_dir: str):
    """``(index, train, test, encoded_train)``; the index is checkpointed once."""
    return _encode(_split(spark, tables_dir)[0])


def _encode(ratings: DataFrame):
    train = rl.train_rows(ratings)
    index = checkpoint(ids.build_id_index(ratings))
    return index, train, rl.test_rows(ratings), ids.encode_ids(train, index, _CODES)


def _fit(spark: SparkSession, encoded: DataFrame, rank=RANK, reg=REG, max_iter=MAX_ITER) -> ALSModel:
    work_dir(spark)  # ALS checkpoints its factor lineage there
    return als.train_als(
        encoded, rank=rank, max_iter=max_iter, reg=reg, seed=SEED, blocks=_blocks(spark)
    )


def als_predictions(spark: SparkSession, tables_dir: str):
    """``(predictions, test)`` of the factor model for warm test pairs."""
    ratings, _, test = _split(spark, tables_dir)
    return predict_by_factors(ratings), test


def predict_by_factors(ratings: DataFrame) -> DataFrame:
    """``user_id, business_id, prediction`` of the factor model for the warm test pairs of ``ratings``."""
    index, _, test, enc = _encode(ratings)
    model = _fit(ratings.sparkSession, enc)
    requests = ids.encode_ids(stats.request_pairs(test).select(U, I), index, _CODES)
    scored = als.predict_als(model, requests)
    return ids.decode_ids(scored, index, _DECODE).select(U, I, "prediction")


def als_cf_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model-based job: rank-2 factorisation, warm pairs only, dot-product predictions.

    Writes the sorted prediction lines, the report over the scored test rows,
    the five-bucket histogram and the line quarantine under ``out_dir``, by
    default a new folder of the run.
    """
    preds, test = als_predictions(spark, tables_dir)
    return finish_als_job(preds, test, _lines(spark, tables_dir), out_dir)


def finish_als_job(preds: DataFrame, test: DataFrame, lines: DataFrame | None, out_dir: str | None) -> DataFrame:
    """Write the outputs of :func:`als_cf_job`, the quarantine only if ``lines`` are given; return the predictions."""
    spark = preds.sparkSession
    preds = checkpoint(preds)
    base = (out_dir or run_dir(spark, "als_cf_job")).rstrip("/")
    outputs.write_predictions(preds, f"{base}/predictions")
    errors = ev.prediction_errors(test, preds)
    scored_test = test.join(preds.select(U, I), [U, I], "left_semi")
    report = ev.evaluation_report(scored_test, preds).withColumn(
        "n_test", F.lit(test.count()).cast("bigint")
    )
    outputs.write_table(report, f"{base}/report")
    outputs.write_table(ev.error_histogram(errors), f"{base}/histogram")
    if lines is not None:
        outputs.write_table(rl.rating_line_quarantine(lines), f"{base}/quarantine")
    return preds


def train_als_factors(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """``kind, key, factors``: the user and business factor vectors of the fitted model.

    The model is saved as a new committed version in ``model_dir``, by default
    a new folder of the run, so later jobs can score with
    :func:`load_factor_model` without refitting.
    """
    index, _, _, enc = _encoded(spark, tables_dir)
    model = _fit(spark, enc)
    outputs.save_model(spark, model, model_dir or run_dir(spark, "train_als_factors"))
    table = als.factor_table(model)
    keys = index.select("kind", F.col("idx"), "key")
    return table.join(keys, ["kind", "idx"]).select("kind", "key", "factors")


def load_factor_model(spark: SparkSession, model_dir: str) -> ALSModel:
    """The newest committed model saved by :func:`train_als_factors`."""
    return outputs.load_model(spark, model_dir)


def _rank_top(cands: DataFrame, n: int, score: F.Column) -> DataFrame:
    """Keep each user's ``n`` best candidates by ``score`` desc, business ID asc."""
    w = Window.partitionBy(U).orderBy(score.desc(), F.col(I).asc())
    return (
        cands.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(U, F.col("rank").cast("int"), I, F.col("score").cast("double"))
    )


def als_top_n_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each train user's ``n`` unrated train businesses with the highest factor score."""
    index, _, _, enc = _encoded(spark, tables_dir)
    model = _fit(spark, enc)
    rated = enc.select("user_idx", "business_idx").distinct()
    cands = als.top_n_unrated(model, rated, n)
    decoded = ids.decode_ids(cands, index, _DECODE)
    return _rank_top(decoded, n, F.col("score"))


def compare_item_cf_and_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models' RMSE over the test rows that both of them predict."""
    from starlens.plans.rating_jobs import item_cf_job

    cf = item_cf_job(spark, tables_dir).select(U, I, F.col("prediction").alias("_cf"))
    model_preds, test = als_predictions(spark, tables_dir)
    m = model_preds.select(U, I, F.col("prediction").alias("_als"))
    rows = test.join(cf, [U, I]).join(m, [U, I])

    def sq(c: str) -> F.Column:
        return (F.col("stars") - F.col(c)) * (F.col("stars") - F.col(c))

    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_common"),
        F.sqrt(F.avg(sq("_cf"))).alias("rmse_item_cf"),
        F.sqrt(F.avg(sq("_als"))).alias("rmse_als"),
    )


def precision_at_k_als(spark: SparkSession, tables_dir: str, k: int = 10, min_stars: float = 4.0) -> DataFrame:
    """Precision and recall at ``k`` of the factor model's lists against liked test pairs."""
    _, train, test = _split(spark, tables_dir)
    pairs = train.select(U, I).distinct()
    relevant = (
        test.where(F.col("stars") >= min_stars)
        .select(U, I)
        .distinct()
        .join(train.select(U).distinct(), U, "left_semi")
        .join(train.select(I).distinct(), I, "left_semi")
        .join(pairs, [U, I], "left_anti")
    )
    recs = als_top_n_recommendations(spark, tables_dir, k).select(U, I, F.lit(1).alias("_hit"))
    per_user = (
        relevant.join(recs, [U, I], "left")
        .groupBy(U)
        .agg(F.count(F.lit(1)).alias("_rel"), F.count("_hit").alias("_hits"))
    )
    return per_user.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.avg(F.col("_hits") / F.lit(float(k))).alias("precision_at_10"),
        F.avg(F.col("_hits") / F.col("_rel")).alias("recall_at_10"),
    )


GRID_RANKS = (2, 5, 10)
GRID_REGS = (0.05, 0.223, 1.0)


def als_parameter_search(spark: SparkSession, tables_dir: str, folds: int = 3, parallelism: int = 3) -> DataFrame:
    """Cross-validated RMSE for every (rank, regularisation) of the grid.

    Folds come from a hash of the user-business pair (salt ``fold``), so a
    pair's repeats stay in one fold. Every fit runs distributed; up to
    ``parallelism`` fits are submitted at once (as Spark ML's cross-validator
    does), each is scored on its held-out fold right away into one
    ``(count, sum of squares)`` row, and its cached factors are released
    before the next fit, so memory holds only the fits in flight.
    """
    ratings, train, _ = _split(spark, tables_dir)
    index = checkpoint(ids.build_id_index(ratings))
    with_fold = train.withColumn("fold", pair_bucket("fold", F.col(U), F.col(I)) % folds)
    enc = checkpoint(
        ids.encode_ids(with_fold, index, _CODES).select("user_idx", "business_idx", "stars", "fold")
    )

    def score(task):
        rank, reg, f = task
        model = _fit(spark, enc.where(F.col("fold") != f), rank=rank, reg=reg)
        scored = als.predict_als(model, enc.where(F.col("fold") == f))
        err = F.col("stars") - F.col("prediction")
        row = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse")).first()
        model.userFactors.unpersist()
        model.itemFactors.unpersist()
        return rank, reg, row["n"], row["sse"]

    tasks = [(rank, reg, f) for rank in GRID_RANKS for reg in GRID_REGS for f in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = list(pool.map(score, tasks))
    totals: dict[tuple[int, float], list[float]] = {}
    for rank, reg, n, sse in scores:
        acc = totals.setdefault((rank, reg), [0, 0.0])
        acc[0] += n
        acc[1] += sse or 0.0
    rows = [
        (rank, float(reg), int(n), (sse / n) ** 0.5 if n else None)
        for (rank, reg), (n, sse) in sorted(totals.items())
    ]
    return spark.createDataFrame(rows, "rank int, reg_param double, n_scored bigint, rmse double")


def implicit_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, business_id, c``: clean reviews plus distinct tips per pair."""
    r = rv.clean_reviews(read_table(spark, tables_dir, "reviews")).select(U, I)
    t = biz.dedupe_tips(read_table(spark, tables_dir, "tips")).select(
        strip_ws(F.col(U)).alias(U), strip_ws(F.col(I)).alias(I)
    )
    return r.unionByName(t).groupBy(U, I).agg(F.count(F.lit(1)).cast("double").alias("c"))


def implicit_als_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` unobserved businesses per user under an implicit-preference factor model.

    Confidence is ``1 + 40 c`` for the review-plus-tip count ``c``; rank 10,
    regularisation 0.1, 10 iterations.
    """
    sig = checkpoint(implicit_signals(spark, tables_dir))
    u_idx = ids.dense_rank_by(sig.select(U).distinct(), [F.col(U)], "user_idx")
    i_idx = ids.dense_rank_by(sig.select(I).distinct(), [F.col(I)], "business_idx")
    u_idx, i_idx = checkpoint(u_idx), checkpoint(i_idx)
    enc = sig.join(u_idx, U).join(i_idx, I).select("user_idx", "business_idx", "c")
    work_dir(spark)
    model = als.train_als(
        enc, rank=10, max_iter=10, reg=0.1, seed=SEED, blocks=_blocks(spark),
        implicit=True, alpha=40.0, rating_col="c",
    )
    cands = als.top_n_unrated(model, enc.select("user_idx", "business_idx"), n)
    decoded = cands.join(u_idx, "user_idx").join(i_idx, "business_idx")
    return _rank_top(decoded, n, F.col("score"))


def baseline_biases(spark: SparkSession, tables_dir: str, reg: float = 10.0) -> DataFrame:
    """``kind, key, bias``: regularised user and business biases around the global mean."""
    _, train, _ = _split(spark, tables_dir)
    return bias_ops.fit_biases(train, reg=reg)


def bias_baseline_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, reg: float = 10.0) -> DataFrame:
    """Predict every distinct test pair by ``mu + b_u + b_i`` (a missing bias counts 0).

    The biases are those of :func:`baseline_biases`; with ``out_dir`` the
    evaluation report over all test rows is written there.
    """
    _, train, test = _split(spark, tables_dir)
    biases = bias_ops.fit_biases(train, reg=reg)
    mu = stats.global_mean(train).select("global_mean").scalar()
    b_u = biases.where(F.col("kind") == "user").select(F.col("key").alias(U), F.col("bias").alias("_bu"))
    b_i = biases.where(F.col("kind") == "business").select(F.col("key").alias(I), F.col("bias").alias("_bi"))
    preds = (
        stats.request_pairs(test)
        .join(b_u, U, "left")
        .join(b_i, I, "left")
        .select(
            U,
            I,
            (F.coalesce(mu, F.lit(0.0)) + F.coalesce(F.col("_bu"), F.lit(0.0)) + F.coalesce(F.col("_bi"), F.lit(0.0)))
            .cast("double")
            .alias("prediction"),
        )
    )
    if out_dir is not None:
        outputs.write_table(ev.evaluation_report(test, preds), f"{out_dir.rstrip('/')}/report")
    return preds


def item_cf_top_n_recommendations(spark: SparkSession, tables_dir: str, n: int = 10, k: int = 50) -> DataFrame:
    """Each user's ``n`` best unrated businesses under the symmetric neighbourhood formula.

    A user's train cell (u, j) votes for every business i that keeps j among
    its ``k`` neighbours; votes are summed per (u, i) with map-side partial
    aggregation, rated businesses are removed, and a per-user top-n window
    (which Spark limits per partition before the shuffle) keeps the list.
    """
    _, train, _ = _split(spark, tables_dir)
    s = train.select(U, I, "stars")
    means = stats.item_means(s)
    cells = checkpoint(stats.user_item_sums(s, means, U, I))
    norms = nb.number_items(stats.item_norms(s))
    edges = nb.symmetric_edges(nb.name_items(nb.top_k_symmetric(nearest_items(cells, norms, k), k), norms))
    # Edge (i, j): j is a neighbour of i; cells of j vote for i.
    votes = checkpoint(edges.select(F.col("neighbor").alias("_j"), F.col("item").alias("_i"), "w"))
    c = cells.select(F.col(U).alias("_u"), F.col(I).alias("_j"), "cnt", "sum_dev")
    joined = salted_join(c, votes, ["_j"])
    agg = joined.groupBy("_u", "_i").agg(
        F.sum(F.abs(F.col("w")) * F.col("cnt")).alias("_d"),
        F.sum(F.col("w") * F.col("sum_dev")).alias("_num"),
    )
    rated = cells.select(F.col(U).alias("_u"), F.col(I).alias("_i"))
    cands = (
        agg.where(F.col("_d") > 0)
        .join(rated, ["_u", "_i"], "left_anti")
        .join(means.select(F.col(I).alias("_i"), "item_mean"), "_i")
        .select(
            F.col("_u").alias(U),
            F.col("_i").alias(I),
            (F.col("item_mean") + F.col("_num") / F.col("_d")).alias("score"),
        )
    )
    return _rank_top(cands, n, round9(F.col("score")))

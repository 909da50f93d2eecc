"""Jobs that fit, score, save and explain the six regressors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import pct_change, safe_div
from barsmith.operators import forecast as fc
from barsmith.operators import models as md
from barsmith.operators import signals as sg
from barsmith.operators.evaluation import best_model, leaderboard, regression_metrics
from barsmith.operators.features import FEATURE_NAMES, feature_matrix, forecast_rows, time_split
from barsmith.operators.indicators import KEYS, ORDER
from barsmith.operators.reports import dashboard_series
from barsmith.operators.series_models import predict_each_series
from barsmith.plans.common import output_dir, shared_features, write_table


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design matrix with the split flag, written once for the iterative fits."""
    frame = md.model_frame(shared_features(spark, data_dir))
    return write_table(frame, f"{output_dir(spark, 'model_frame')}/frame")


def _fit_and_save(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fit one model, save it with its scaling, and return its test predictions."""
    regressor, preds = md.fit_one(_frame(spark, data_dir), name)
    regressor.save(spark, output_dir(spark, "models"))
    return preds


def fit_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_save(spark, data_dir, "linear")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_save(spark, data_dir, "random_forest")


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_save(spark, data_dir, "gradient_boosting")


def fit_deep_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_save(spark, data_dir, "deep_boosting")


def fit_kernel_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_save(spark, data_dir, "kernel_svr")


def fit_neural_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_save(spark, data_dir, "neural_network")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _train_and_score(spark: SparkSession, frame: DataFrame, out: str, names=md.MODEL_NAMES) -> tuple[DataFrame, dict]:
    """Fit the named models, save them, and write their test predictions and metrics."""
    fitted, parts = {}, []
    for name, (regressor, preds) in md.fit_scored(frame, names).items():
        regressor.save(spark, f"{out}/models")
        fitted[name] = regressor
        parts.append(write_table(preds.withColumn("model", F.lit(name)), f"{out}/predictions/{name}"))
    long = _union(parts).select("instrument_id", "model", "trade_date", "actual", "prediction")
    write_table(regression_metrics(long), f"{out}/metrics")
    return long, fitted


def train_and_score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six models, each on its own scaling; writes predictions, metrics and models."""
    long, _ = _train_and_score(spark, _frame(spark, data_dir), output_dir(spark, "train_and_score"))
    return long


def _selected_forecast(feats: DataFrame, board: DataFrame, fitted: dict, out: str) -> DataFrame:
    """Five forecast steps per instrument with its chosen model, written as a table.

    Only one row per instrument is scored per step, and each model scores only the
    instruments that chose it.
    """
    choice = best_model(board).select("instrument_id", "chosen", "warning")
    start = write_table(fc.latest_rows(feats).join(choice, "instrument_id"), f"{out}/start")
    path = _union([
        fc.recursive_forecast_scored(start.where(F.col("chosen") == name), scorer, inputs=FEATURE_NAMES).withColumn("model", F.lit(name))
        for name, scorer in fitted.items()
    ])
    dates = fc.future_business_dates(start.select("instrument_id", F.col("trade_date").alias("last_date")))
    path = path.join(dates, ["instrument_id", "step"]).join(start.select("instrument_id", "warning"), "instrument_id")
    return write_table(
        path.select("instrument_id", "model", "warning", F.col("step").cast("int"), "forecast_date", "last_close", "prediction"),
        f"{out}/forecast",
    )


def forecast_with_selected_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-step recursive forecast per instrument with the model chosen for it.

    The six models are fitted and scored as in ``train_and_score_models``;
    each instrument's model is the best-ranked one not flagged as overfit
    (rank 1 with ``warning`` set when all are).  The forecast starts from the
    instrument's last feature row and feeds predictions back into sma_5,
    ema_12 and ema_26 from step 2 on, as the stand-in forecast does.
    """
    feats = shared_features(spark, data_dir)
    out = output_dir(spark, "selected_forecast")
    frame = write_table(md.model_frame(feats), f"{out}/frame")
    _, fitted = _train_and_score(spark, frame, out)
    return _selected_forecast(feats, leaderboard(spark.read.parquet(f"{out}/metrics")), fitted, out)


def advise(feats: DataFrame, out: str, names: Sequence[str] = md.MODEL_NAMES) -> DataFrame:
    """One advisory record per instrument from the best of the named models.

    Everything on the way is written under ``out``: models, predictions, metrics,
    leaderboard, forecast, dashboard, and the forest's importances.  An instrument without
    test rows has no ranking, and so no record.
    """
    spark = feats.sparkSession
    frame = write_table(md.model_frame(feats), f"{out}/frame")
    _, fitted = _train_and_score(spark, frame, out, names)
    board = write_table(leaderboard(spark.read.parquet(f"{out}/metrics")), f"{out}/leaderboard")
    forecast = _selected_forecast(feats, board, fitted, out)
    write_table(dashboard_series(feats), f"{out}/dashboard")
    if "random_forest" in fitted:
        rows = md.feature_importance({"random_forest": fitted["random_forest"].model})
        write_table(spark.createDataFrame(rows, "model string, feature string, importance double"), f"{out}/importances")
    last = forecast.where(F.col("step") == fc.HORIZON).select("instrument_id", "model", "warning", F.col("prediction").alias("forecast_price"))
    profile = sg.instrument_profile(feats, carry=("symbol", "macd", "macd_signal"))
    signal = F.col("signal")
    report = (
        profile.join(last, "instrument_id")
        .join(board.select("instrument_id", "model", "r2"), ["instrument_id", "model"])
        .withColumn("expected_return_pct", pct_change("forecast_price", "last_close"))
        .withColumn("signal", sg.trade_signal(F.col("expected_return_pct")))
        .select(
            "instrument_id", "symbol", "last_date", "last_close", "model", "r2", "warning", "forecast_price",
            "expected_return_pct", "signal",
            sg.plan_rule(1, signal).alias("position_size"),
            (sg.plan_rule(2, signal) * F.col("forecast_price")).alias("target_price"),
            (sg.plan_rule(3, signal) * F.col("last_close")).alias("stop_loss"),
            (sg.plan_rule(4, signal) * F.col("last_close")).alias("reentry_price"),
            "momentum_5", "momentum_20",
            sg.risk_level(F.col("recent_std")).alias("risk"),
            safe_div("recent_std", "overall_std").alias("relative_volatility"),
            sg.rsi_zone(F.col("last_rsi")).alias("rsi_zone"),
            sg.macd_bias(F.col("macd"), F.col("macd_signal")).alias("macd_bias"),
            sg.band_regime(F.col("last_width"), F.col("mean_width")).alias("band_regime"),
        )
    )
    return write_table(report, f"{out}/advice")


def market_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis: features, six trained models, choice, forecast and advice."""
    return advise(shared_features(spark, data_dir), output_dir(spark, "market_analysis"))


def save_models_before(feats: DataFrame, cutoff: str, folder: str, names: Sequence[str] = md.MODEL_NAMES) -> bool:
    """Fit the named models on all rows dated before ``cutoff`` and save them in ``folder``.

    Returns whether there were rows to learn from.
    """
    spark = feats.sparkSession
    frame = md.model_frame(feats.where(F.col("trade_date") < F.lit(cutoff).cast("date"))).withColumn("is_test", F.lit(False))
    frame = write_table(frame, f"{output_dir(spark, 'history')}/frame")
    if frame.isEmpty():
        return False
    for regressor, _ in md.fit_scored(frame, names).values():
        regressor.save(spark, folder)
    return True


def score_with_saved(feats: DataFrame, folder: str, names: Sequence[str] = md.MODEL_NAMES) -> DataFrame:
    """Predictions and errors of the models saved in ``folder`` for every feature row."""
    spark = feats.sparkSession
    frame = feature_matrix(feats, KEYS, ORDER)
    scored = [md.load_regressor(spark, folder, name)(frame).withColumn("model", F.lit(name)) for name in names]
    return _union(scored).select(
        "instrument_id", "trade_date", "model", F.col("label").alias("actual"), "prediction",
        (F.col("prediction") - F.col("label")).alias("error"),
    )


def score_new_bars(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01") -> DataFrame:
    """Score the sessions from ``cutoff`` on with models fitted and saved before it."""
    feats, folder = shared_features(spark, data_dir), output_dir(spark, "saved_models")
    trained = save_models_before(feats, cutoff, folder)
    new = feats.where(F.col("trade_date") >= F.lit(cutoff).cast("date"))
    if not trained:
        return spark.createDataFrame([], "instrument_id long, trade_date date, model string, actual double, prediction double, error double")
    return write_table(score_with_saved(new, folder), f"{output_dir(spark, 'scores')}/scores")


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the three tree models, all 46 features, ranked per model."""
    frame = _frame(spark, data_dir)
    fitted = md.fit_scored(frame, ("random_forest", "gradient_boosting", "deep_boosting"))
    rows = md.feature_importance({name: regressor.model for name, (regressor, _) in fitted.items()})
    table = spark.createDataFrame(rows, "model string, feature string, importance double")
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature")))
    return table.select("model", "feature", "importance", rank.cast("int").alias("rank"))


def forecast_skill(feats: DataFrame, out: str, horizon: int = 5, names: Sequence[str] = md.MODEL_NAMES) -> DataFrame:
    """Errors of each instrument's own models at forecasting, against keeping today's close.

    Training and test predictions are written under ``out``, and the errors come from there.
    An instrument without training or test rows has none.
    """
    rows = write_table(forecast_rows(feats, horizon), f"{out}/rows")
    predictions = write_table(predict_each_series(rows, KEYS, ORDER, names), f"{out}/predictions")

    def error(column: str, test: bool) -> Column:
        return F.sqrt(F.avg(F.when(F.col("is_test") == test, (F.col(column) - F.col("label")) ** 2)))

    errors = predictions.groupBy("instrument_id", "model").agg(
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_if("is_test").alias("n_test"),
        error("prediction", False).alias("train_rmse"),
        error("close", False).alias("naive_train_rmse"),
        error("prediction", True).alias("test_rmse"),
        error("close", True).alias("naive_test_rmse"),
    )
    return errors.where("n_test > 0").withColumn("skill", 1 - safe_div("test_rmse", "naive_test_rmse"))


def forecast_skill_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether models of an instrument's own past forecast better than its last close."""
    return forecast_skill(shared_features(spark, data_dir), output_dir(spark, "forecast_skill"))


FOLDS = 4


def walk_forward(feats: DataFrame, out: str, names: Sequence[str] = md.MODEL_NAMES) -> DataFrame:
    """Metrics and ranks of trained models on four growing histories, by instrument.

    Fold k learns from the first (k + 3) eighths of every series, pooled, and is tested on
    the eighth after them.  The fits of all folds run side by side.  The test predictions
    are written under ``out``, and all figures come from there.
    """
    spark = feats.sparkSession
    rows = time_split(feats).withColumn("_eighths", F.array(*[F.floor(F.col("n") * i / 8) for i in range(4, 4 + FOLDS + 1)]))
    rows = write_table(feature_matrix(rows, keep=["rn", "_eighths"]), f"{out}/rows")

    def fold(k: int) -> DataFrame:
        start, end = F.get("_eighths", F.lit(k - 1)), F.get("_eighths", F.lit(k))
        return rows.where(F.col("rn") < end).withColumn("is_test", F.col("rn") >= start).drop("rn", "_eighths")

    def fitted(k: int, name: str) -> None:
        predictions = md.fit_one(fold(k), name)[1].select("*", F.lit(k).alias("fold"), F.lit(name).alias("model"))
        write_table(predictions, f"{out}/predictions/{k}-{name}")

    some = [k for k in range(1, FOLDS + 1) if not fold(k).where(~F.col("is_test")).isEmpty()]
    if not some:
        return spark.createDataFrame(
            [], "instrument_id long, fold int, model string, n_test long, rmse double, mae double, r2 double, rank int, mean_rank double"
        )
    md.side_by_side(spark, [lambda k=k, name=name: fitted(k, name) for name in reversed(names) for k in some])
    predictions = spark.read.parquet(*[f"{out}/predictions/{k}-{name}" for k in some for name in names])
    keys = ("instrument_id", "fold")
    metrics = write_table(regression_metrics(predictions, keys), f"{out}/metrics")
    board = leaderboard(metrics, keys).join(metrics.select(*keys, "model", F.col("n").alias("n_test")), [*keys, "model"])
    mean_rank = F.avg("rank").over(Window.partitionBy("instrument_id", "model"))
    return board.select(*keys, "model", "n_test", "rmse", "mae", "r2", "rank", mean_rank.alias("mean_rank"))


def walk_forward_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the six regressors do over time, refitted on four growing histories."""
    return walk_forward(shared_features(spark, data_dir), output_dir(spark, "walk_forward"))

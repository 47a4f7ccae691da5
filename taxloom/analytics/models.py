"""Spark ML models trained on features derived from each taxpayer's filing history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from taxloom.analytics.history import aggregate_by_taxpayer_year, taxpayer_year_window
from taxloom.functions.amounts import safe_divide
from taxloom.schema import AMOUNT_TYPE, ValidationStatus
from taxloom.sources.scratch import checkpoint

_REGULARISATION = 1e-3
_WEIGHT_DECIMALS = 6
_MAX_DEDUCTION_RATIO = 3.0


@dataclass(frozen=True)
class RiskScores:
    """Per-taxpayer ``risk`` scores and the ROC AUC, which is None unless both classes occur."""

    scores: DataFrame
    area_under_roc: float | None

    def __str__(self) -> str:
        return f"area under the ROC curve: {_format_metric(self.area_under_roc)}"


@dataclass(frozen=True)
class Forecast:
    """Income forecasts, their RMSLE, and the RMSLE of a last-known-income baseline."""

    forecasts: DataFrame
    error: float | None
    last_income_error: float | None

    def __str__(self) -> str:
        return (
            f"root mean square log error: {_format_metric(self.error)},"
            f" against {_format_metric(self.last_income_error)} for the last known income"
        )


def predict_invalid_filings(filings: DataFrame, year: int = 2015) -> RiskScores:
    """Predict the probability that each filing in ``year`` is invalid.

    Trains a logistic regression on earlier years, with features derived from the taxpayer's
    validation statuses before each filing. Statuses from ``year`` are used only for evaluation.
    If either class is missing from the training data, falls back to the smoothed base rate.
    """
    status = F.col("estadovalidacion")
    label = F.col("label")
    yearly = aggregate_by_taxpayer_year(
        filings.filter(F.col("ejercicio") <= year),
        filings=F.count("*"),
        label=F.max(
            F.when(status == ValidationStatus.INVALID, 1.0).when(
                status == ValidationStatus.VALID, 0.0
            )
        ),
    )
    labelled_count = F.count(label).over(_prior_years_window())
    invalid_count = F.zeroifnull(F.sum(label).over(_prior_years_window()))
    features = [
        F.log((invalid_count + 0.5) / (labelled_count - invalid_count + 1.5)),
        F.zeroifnull(F.try_divide(invalid_count, labelled_count)),
        F.zeroifnull(F.last(label, ignorenulls=True).over(_prior_years_window())),
        labelled_count == 0,
    ]
    examples = checkpoint(
        yearly.select(
            "rfc_anon",
            (F.col("ejercicio") == year).alias("is_target"),
            F.zeroifnull(F.sum("filings").over(_prior_years_window())).alias(
                "prior_filings"
            ),
            label,
            _feature_array(features).alias("features"),
        )
    )
    # Histories are short, so the examples aggregate to a few distinct weighted rows.
    # Sorting them makes the fit independent of input row order.
    training = checkpoint(
        examples.filter("not is_target and label is not null")
        .groupBy("features", "label")
        .count()
        .sortWithinPartitions("features", "label")
    )
    num_examples, num_positives = (
        training.selectExpr("sum(count)", "sum(count * label)").fillna(0).first()
    )
    if 0 < num_positives < num_examples:
        estimator = LogisticRegression(
            weightCol="count", regParam=_REGULARISATION, tol=1e-5
        )
        risk = 1 / (
            1 + F.exp(-_linear_score(estimator.fit(_with_feature_vector(training))))
        )
    else:
        risk = F.lit((num_positives + 1) / (num_examples + 2))

    scored = examples.filter("is_target").withColumn("risk", risk)
    auc = _area_under_roc(scored.filter("label is not null"))
    return RiskScores(scored.select("rfc_anon", "prior_filings", "risk"), auc)


def forecast_income(filings: DataFrame, year: int = 2015) -> Forecast:
    """Forecast each taxpayer's income in ``year`` from its income in earlier years.

    A linear regression models the change in log income between successive filings as reversion
    to the taxpayer's typical level and, for short histories, to the population's. If the change
    is constant in the training data, that constant is used; with no training data, zero is used.
    """
    income = F.avg("it_aa").cast(AMOUNT_TYPE)
    yearly_income = aggregate_by_taxpayer_year(
        filings.filter("it_aa > 0"), it_aa=income
    )
    history = yearly_income.filter(F.col("ejercicio") < year).withColumn(
        "level", F.log("it_aa")
    )
    window = taxpayer_year_window()
    log_income = F.col("level")
    count = F.count("*").over(window)
    mean = F.avg(log_income).over(window)
    horizon = F.lead("ejercicio", 1, year).over(window).cast("bigint") - F.col(
        "ejercicio"
    )
    features = [
        F.percentile(log_income, 0.5).over(window) - log_income,
        mean - log_income,
        mean / count,
        1 / count,
        F.log1p(horizon),
    ]
    log_change = F.lead(log_income).over(window) - log_income
    examples = checkpoint(
        history.withColumns({"features": _feature_array(features), "label": log_change})
    )
    training = examples.filter("label is not null")
    latest = examples.filter("label is null")
    stddev, drift = training.selectExpr(
        "zeroifnull(stddev_pop(label))", "avg(label)"
    ).first()
    if stddev > 1e-6:
        estimator = LinearRegression(solver="normal", regParam=_REGULARISATION)
        prediction = _linear_score(estimator.fit(_with_feature_vector(training)))
    else:
        prediction = F.lit(drift or 0.0)

    forecast = F.exp(log_income + prediction)
    is_in_range = (forecast > 0) & (forecast < float("inf"))
    forecasts = latest.select(
        "rfc_anon",
        F.col("ejercicio").alias("last_year"),
        F.col("it_aa").alias("last_income"),
        F.when(is_in_range, forecast).otherwise(F.exp(log_income)).alias("forecast"),
    )
    with_actuals = forecasts.join(
        yearly_income.filter(F.col("ejercicio") == year), "rfc_anon"
    )
    errors = with_actuals.agg(_rmsle("forecast"), _rmsle("last_income")).first()
    return Forecast(forecasts, *errors)


def segment_taxpayers(
    filings: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster taxpayers into peer groups by income, deduction ratio and loss frequency.

    Runs k-means to convergence on the standardised features with ``num_runs`` different seeds
    and keeps the model with the lowest training cost.
    """
    income = F.sum("it_aa")
    features = {
        "log_income": F.log(safe_divide(income, F.count("*"))),
        "deduction_ratio": F.least(
            safe_divide(F.sum("td_aa"), income), F.lit(_MAX_DEDUCTION_RATIO)
        ),
        "loss_share": F.avg((F.col("td_aa") > F.col("it_aa")).cast("double")),
    }
    taxpayers = checkpoint(
        filings.filter("it_aa > 0 and td_aa >= 0")
        .groupBy("rfc_anon")
        .agg(*[feature.alias(name) for name, feature in features.items()])
    )
    stddevs = dict(
        zip(features, taxpayers.agg(*map(F.stddev_pop, features)).first(), strict=True)
    )
    scaled = [F.col(name) / stddev for name, stddev in stddevs.items() if stddev]
    if not scaled:
        return taxpayers.withColumn("segment", F.lit(0))

    points = _with_feature_vector(
        taxpayers.withColumn("features", _feature_array(scaled))
    )
    models = [
        KMeans(k=num_segments, seed=seed, initSteps=3, maxIter=1000).fit(points)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).selectExpr(
        *taxpayers.columns, "prediction as segment"
    )


def _prior_years_window() -> WindowSpec:
    return taxpayer_year_window().rowsBetween(Window.unboundedPreceding, -1)


def _feature_array(features: Sequence[Column]) -> Column:
    return F.array(*[feature.cast("double") for feature in features])


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the model's linear predictor as a column expression.

    Weights are rounded because their low-order bits depend on task completion order.
    """
    intercept, *weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    terms = [F.get("features", index) * weight for index, weight in enumerate(weights)]
    return sum(terms, F.lit(intercept))


def _area_under_roc(labelled: DataFrame) -> float | None:
    min_label, max_label = labelled.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)


def _rmsle(prediction_col: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.log(safe_divide(prediction_col, "it_aa")), 2)))


def _format_metric(value: float | None) -> str:
    return "not measurable" if value is None else f"{value:.4f}"

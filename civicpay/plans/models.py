"""Learned estimates over the staged tables: missing employment types and payment volumes.

Both are fitted with Spark: the employment model is a ``pyspark.ml``
pipeline whose logistic-regression fit is a series of distributed
aggregations, and the volume trend is a closed-form least-squares fit made
of one grouped aggregation per reason.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from civicpay.functions.text import nan_to_null
from civicpay.plans.reports import employment_mix

EMPLOYMENT_TYPES = ("F", "P")
CATEGORICAL = ("salary_or_hourly", "department", "job_titles")
# Categories are hashed to this many features, so no list of job titles is gathered anywhere.
HASHED = 1 << 14
# Numeric pay columns and the scale that brings each near 1.
NUMERIC_SCALE = {"typical_hours": 40.0, "annual_salary": 100000.0, "hourly_rate": 50.0}


# ------------------------------------------------------- employment types

def _with_features(roster: DataFrame) -> DataFrame:
    """Numeric pay columns scaled, with NULL/NaN as 0 plus a presence flag each."""
    cols = {}
    for name, scale in NUMERIC_SCALE.items():
        value = nan_to_null(F.col(name).cast("double"))
        cols[f"__{name}"] = F.coalesce(value / F.lit(scale), F.lit(0.0))
        cols[f"__has_{name}"] = value.isNotNull().cast("double")
    return roster.withColumns(cols)


def _pipeline(reg_param: float = 0.01) -> Pipeline:
    hasher = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="__categories", numFeatures=HASHED)
    numeric = [f"__{n}" for n in NUMERIC_SCALE] + [f"__has_{n}" for n in NUMERIC_SCALE]
    assembler = VectorAssembler(inputCols=["__categories", *numeric],
                                outputCol="__features")
    model = LogisticRegression(featuresCol="__features", labelCol="__label",
                               predictionCol="__prediction", probabilityCol="__probability",
                               rawPredictionCol="__raw", regParam=reg_param, maxIter=100)
    return Pipeline(stages=[hasher, assembler, model])


def has_valid_employment_type(roster: DataFrame) -> DataFrame:
    return roster.filter(F.col("full_or_part_time").isin(*EMPLOYMENT_TYPES))


def fit_employment_model(labelled: DataFrame) -> PipelineModel:
    """Fit full-time (1) versus part-time (0) on lines whose type is F or P."""
    rows = _with_features(has_valid_employment_type(labelled)).withColumn(
        "__label", (F.col("full_or_part_time") == "F").cast("double"))
    return _pipeline().fit(rows)


def predict_employment_type(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """``lines`` with ``predicted_full_or_part_time`` and ``probability_full_time`` added."""
    scored = model.transform(_with_features(lines))
    prob = vector_to_array(F.col("__probability"))[1]
    return scored.select(
        *lines.columns,
        F.when(F.col("__prediction") == 1.0, F.lit("F")).otherwise(F.lit("P"))
         .alias("predicted_full_or_part_time"),
        prob.alias("probability_full_time"))


def employment_type_imputation(roster: DataFrame) -> DataFrame:
    """Roster lines whose employment type is missing or not F/P, with a predicted type.

    The model learns from the lines that have F or P: pay basis, department,
    job title and the pay columns (hours, salary, rate, and which are set).
    """
    fpt = F.col("full_or_part_time")
    model = fit_employment_model(roster)
    unknown = roster.filter(fpt.isNull() | ~fpt.isin(*EMPLOYMENT_TYPES))
    return predict_employment_type(model, unknown)


def impute_employment_type(roster: DataFrame) -> DataFrame:
    """The roster with every missing or invalid employment type replaced by its prediction."""
    predicted = employment_type_imputation(roster)
    filled = predicted.withColumn("full_or_part_time", F.col("predicted_full_or_part_time"))
    return has_valid_employment_type(roster).unionByName(filled.select(*roster.columns))


def imputed_employment_mix(roster: DataFrame) -> DataFrame:
    """Full-time and part-time shares per department after imputing missing types.

    Every line now counts as F or P, so each department's shares add to 1;
    compared with the plain mix, it shows how much the unknown lines could
    move each department's share.
    """
    return employment_mix(impute_employment_type(roster))


# ---------------------------------------------------------- volume forecast

def reimbursement_volume_forecast(monthly: DataFrame, horizon: int = 3,
                                  history: int | None = None) -> DataFrame:
    """Next ``horizon`` months' payment count per reason from a linear trend.

    ``monthly`` holds (month ``yyyy-MM``, description, count).  For each
    reason a least-squares line is fitted to its counts over all
    months from the first to the last of the series (or the last ``history``), a month without payments
    counting 0, and extended forward; forecasts below 0 are 0.  Months
    without payments need no rows: they add to the sums only through the
    fixed month positions, so the fit is one grouped aggregation.
    """
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    schema = "description string, month string, horizon int, forecast double, trend double"
    if last is None:
        return monthly.sparkSession.createDataFrame([], schema)
    if history is None:
        months = [int(m[:-3]) * 12 + int(m[-2:]) for m in (first, last)]
        history = max(months[1] - months[0] + 1, 2)
    end = F.to_date(F.lit(f"{last}-01"))
    t = F.months_between(F.to_date(F.concat(F.col("month"), F.lit("-01"))), end).cast("int")
    recent = monthly.withColumn("__t", t).filter(F.col("__t") > -history)
    positions = range(-(history - 1), 1)
    n, sx, sxx = history, float(sum(positions)), float(sum(x * x for x in positions))
    fits = recent.groupBy("description").agg(
        F.sum("count").cast("double").alias("__sy"),
        F.sum(F.col("__t") * F.col("count")).cast("double").alias("__sxy"))
    slope = (F.lit(n) * F.col("__sxy") - F.lit(sx) * F.col("__sy")) / F.lit(n * sxx - sx * sx)
    fitted = fits.withColumn("trend", slope).withColumn(
        "__intercept", (F.col("__sy") - F.col("trend") * F.lit(sx)) / F.lit(n))
    ahead = fitted.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    value = F.col("__intercept") + F.col("trend") * F.col("horizon")
    out = ahead.select(
        "description",
        F.date_format(F.add_months(end, F.col("horizon")), "yyyy-MM").alias("month"),
        "horizon",
        F.greatest(value, F.lit(0.0)).alias("forecast"),
        "trend")
    return out.orderBy("description", "horizon")

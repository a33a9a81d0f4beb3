"""A failure-risk score for pending payments, trained on settled payments.

Labels come from the latest version of each payment whose status has
settled: FAILED is 1, PROCESSED is 0. Features describe the payment and
its payee: country and department (one-hot), gross pay, deduction share,
period month, and the share of the payee's earlier payments that failed (a
share, since counts grow past the range that the model learned from). A
logistic regression is fitted with Spark ML (distributed gradient steps over
the partitions) on earlier pay years and applied to pending payments.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ("country_code", "department")
SCORE_KEYS = ("transaction_id", "employee_id", "period_id")
# Payments without a known pay date count as the newest.
UNKNOWN_YEAR = 9999
NUMERIC = ("gross", "deduction_share", "month", "prior_failed_share")


def one_row_per_period(periods: DataFrame) -> DataFrame:
    """The calendar with one row per period id, so features never multiply payments."""
    return periods.groupBy("period_id").agg(
        F.min("period_year").alias("period_year"),
        F.min("period_month").alias("period_month"),
        F.min("pay_date").alias("pay_date"),
    )


def one_row_per_employee(employees: DataFrame) -> DataFrame:
    """One row per employee id, so differing records never multiply payments."""
    columns = ("country_code", "department", "full_name", "salary_usd")
    return (
        employees.groupBy("employee_id").agg(F.min(F.struct(*columns)).alias("record"))
        .select("employee_id", "record.*")
    )


def payment_features(latest_enriched: DataFrame) -> DataFrame:
    """Model features per payment; ``label`` is 1.0 for FAILED, 0.0 for PROCESSED."""
    settled = F.col("status").isin("FAILED", "PROCESSED")
    failed = (F.col("status") == "FAILED").cast("int")
    processed = (F.col("status") == "PROCESSED").cast("int")
    # Payee history: payments of the same payee in earlier periods only.
    per_period = latest_enriched.groupBy("employee_id", "period_id").agg(
        F.sum(failed).alias("_f"), F.sum(processed).alias("_p"), F.min("pay_date").alias("_paid")
    )
    w = Window.partitionBy("employee_id").orderBy("_paid", "period_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_failed = F.coalesce(F.sum("_f").over(w), F.lit(0))
    prior_processed = F.coalesce(F.sum("_p").over(w), F.lit(0))
    # One failed and one processed payment are added, so that a new payee starts at a half.
    history = per_period.select(
        "employee_id",
        "period_id",
        ((prior_failed + 1.0) / (prior_failed + prior_processed + 2.0)).alias("prior_failed_share"),
    )
    base = latest_enriched.select(
        "transaction_id",
        "employee_id",
        "period_id",
        "status",
        F.coalesce("country_code", F.lit("?")).alias("country_code"),
        F.coalesce("department", F.lit("?")).alias("department"),
        F.coalesce(F.col("gross_pay_usd").cast("double"), F.lit(0.0)).alias("gross"),
        F.coalesce(
            F.try_divide(F.col("deductions_usd"), F.col("gross_pay_usd")).cast("double"),
            F.lit(0.0),
        ).alias("deduction_share"),
        F.coalesce(F.col("period_month").cast("double"), F.lit(0.0)).alias("month"),
        F.when(settled, failed.cast("double")).alias("label"),
        F.coalesce(F.year("pay_date"), F.lit(UNKNOWN_YEAR)).alias("pay_year"),
    )
    hist = history.withColumnRenamed("employee_id", "_he").withColumnRenamed("period_id", "_hp")
    same = base["employee_id"].eqNullSafe(hist["_he"]) & base["period_id"].eqNullSafe(hist["_hp"])
    return base.join(hist, same, "left").drop("_he", "_hp")


def fit_failure_model(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on rows with a label."""
    stages = []
    for c in CATEGORICAL:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}_ix" for c in CATEGORICAL],
            outputCols=[f"{c}_oh" for c in CATEGORICAL],
            handleInvalid="keep",
        )
    )
    stages.append(
        VectorAssembler(
            inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features"
        )
    )
    stages.append(
        LogisticRegression(
            featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True
        )
    )
    labelled = features.where(F.col("label").isNotNull())
    return Pipeline(stages=stages).fit(labelled)


def score_pending(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Risk of failing (probability of label 1) for each pending payment."""
    scored = model.transform(features.where(F.col("status") == "PENDING"))
    return scored.select(
        *SCORE_KEYS,
        vector_to_array("probability")[1].alias("failure_risk"),
    )


def score_pending_by_year(features: DataFrame) -> DataFrame:
    """Score each pending payment with a model of the settled payments of earlier pay years.

    One model is fitted per pay year that has pending payments. Payments of
    a first year have nothing earlier to learn from and get a risk of 0.5.
    """
    pending = features.where(F.col("status") == "PENDING")
    scored = pending.limit(0).select(*SCORE_KEYS, F.lit(0.5).alias("failure_risk"))
    # A calendar has few years, so they are listed on the driver.
    for (year,) in sorted(pending.select("pay_year").distinct().collect()):
        earlier = features.where(F.col("label").isNotNull() & (F.col("pay_year") < year))
        of_year = features.where(F.col("pay_year") == year)
        if earlier.isEmpty():
            risks = of_year.where(F.col("status") == "PENDING").select(
                *SCORE_KEYS, F.lit(0.5).alias("failure_risk")
            )
        else:
            risks = score_pending(fit_failure_model(earlier), of_year)
        scored = scored.unionByName(risks)
    return scored


def later_year_auc(features: DataFrame) -> float:
    """Area under the ROC curve on the newest pay year of a model fitted on the years before."""
    labelled = features.where(F.col("label").isNotNull() & (F.col("pay_year") < UNKNOWN_YEAR))
    newest = labelled.agg(F.max("pay_year")).first()[0]
    model = fit_failure_model(labelled.where(F.col("pay_year") < newest))
    scored = model.transform(labelled.where(F.col("pay_year") == newest))
    return BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)

"""Late-return risk: a logistic regression trained on past returns.

Training rows are closed loans with a due date, labelled late when returned
after the due date.  Features per loan: the loan period granted and
whether the due date precedes the loan date, the loan year and month, the
borrower's age and membership tenure at the loan date, the folded item
type, and smoothed late-return rates of the borrower and of the item.
The model is trained on the later half of the loans, with rates from loans
returned before that half began, so no loan's own outcome shapes its rates.
Open loans are scored with the fitted model and rates over all closed loans.
An open loan already past due is late for certain and scores 1; one without a
due date can never be late and scores 0.  Training and scoring are Spark ML
jobs, distributed like the rest of the plan.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.operators.loans import distinct_loans, with_item_type

# Weight of the overall late rate in the smoothed member and item rates.
PRIOR_WEIGHT = 5.0
NUMERIC_FEATURES = ["loan_days", "due_before_loan", "borrower_age", "tenure_years", "loan_month",
                    "loan_year", "member_late_rate", "item_late_rate"]


def _history(loans: DataFrame) -> DataFrame:
    closed = distinct_loans(loans, F.col("loan_return_date").isNotNull() & F.col("loan_due_date").isNotNull())
    return closed.withColumn("label", (F.col("loan_return_date") > F.col("loan_due_date")).cast("double"))


def _rates(history: DataFrame, key: str, prefix: str) -> DataFrame:
    return history.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).cast("double").alias(f"{prefix}_n"),
        F.sum("label").alias(f"{prefix}_late"))


def _smoothed(prefix: str, prior):
    n = F.coalesce(F.col(f"{prefix}_n"), F.lit(0.0))
    late = F.coalesce(F.col(f"{prefix}_late"), F.lit(0.0))
    return (late + F.lit(PRIOR_WEIGHT) * prior) / (n + F.lit(PRIOR_WEIGHT))


def loan_features(rows: DataFrame, history: DataFrame, members: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Feature columns for loans ``rows`` using outcome rates from ``history``."""
    prior = history.select(F.coalesce(F.avg("label"), F.lit(0.0))).scalar()
    people = members.select("member_id", "dob", "date_joined")
    f = (with_item_type(rows, catalogue).join(people, "member_id", "left")
         .join(_rates(history, "member_id", "m"), "member_id", "left")
         .join(_rates(history, "item_id", "i"), "item_id", "left"))
    return f.select(
        "*",
        F.coalesce(F.datediff("loan_due_date", "loan_date"), F.lit(0)).cast("double").alias("loan_days"),
        F.coalesce(F.col("loan_due_date") < F.col("loan_date"), F.lit(False)).cast("double").alias("due_before_loan"),
        F.year("loan_date").cast("double").alias("loan_year"),
        F.coalesce(F.datediff("loan_date", "dob") / 365.25, F.lit(0.0)).alias("borrower_age"),
        F.coalesce(F.datediff("loan_date", "date_joined") / 365.25, F.lit(0.0)).alias("tenure_years"),
        F.month("loan_date").cast("double").alias("loan_month"),
        F.coalesce(_smoothed("m", prior), prior).alias("member_late_rate"),
        F.coalesce(_smoothed("i", prior), prior).alias("item_late_rate"),
        F.coalesce(F.col("item_type"), F.lit("(unknown)")).alias("item_kind"),
    )


def late_return_stages() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="item_kind", outputCol="item_kind_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["item_kind_ix"], outputCols=["item_kind_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["item_kind_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01),
    ])


def fit_late_return_model(history: DataFrame, members: DataFrame, catalogue: DataFrame,
                          max_rows: int = 5_000_000) -> PipelineModel:
    """Fit on the later half of ``history``, or on a sample of about ``max_rows`` of its loans."""
    cutoff = history.select(F.percentile_approx("loan_date", 0.5)).first()[0]
    later = history.where(F.col("loan_date") >= F.lit(cutoff))
    sample = later.sample(min(1.0, max_rows / max(later.count(), 1)), seed=1)
    known = history.where(F.col("loan_return_date") < F.lit(cutoff))
    return late_return_stages().fit(loan_features(sample, known, members, catalogue).checkpoint())


def score_loans(model: PipelineModel, rows: DataFrame, history: DataFrame, members: DataFrame,
                catalogue: DataFrame) -> DataFrame:
    """``rows`` with ``late_probability`` from ``model``."""
    feats = loan_features(rows, history, members, catalogue)
    scored = model.transform(feats)
    return scored.withColumn("late_probability", vector_to_array("probability")[1])


def late_return_risk(loans: DataFrame, members: DataFrame, catalogue: DataFrame,
                     as_of, model_dir: str) -> DataFrame:
    """Every open loan with the probability, as of a date, that it is returned late.

    The fitted pipeline is saved to ``model_dir`` and scoring uses the saved
    model, which is the artifact a scheduled scoring job would reuse.
    """
    history = _history(loans).checkpoint()
    fit_late_return_model(history, members, catalogue).write().save(model_dir)
    model = PipelineModel.load(model_dir)
    open_ = distinct_loans(loans, F.col("loan_return_date").isNull())
    today = F.lit(as_of).cast("date")
    scored = score_loans(model, open_.where(F.col("loan_due_date") >= today), history, members, catalogue)
    certain = (open_.where(F.col("loan_due_date").isNull() | (F.col("loan_due_date") < today))
               .withColumn("late_probability", F.col("loan_due_date").isNotNull().cast("double")))
    cols = ["loan_id", "member_id", "item_id", "loan_date", "loan_due_date", "late_probability"]
    return scored.select(*cols).unionByName(certain.select(*cols))

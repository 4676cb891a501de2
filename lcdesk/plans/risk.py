"""Risk of missing the negotiation due date, learned from past invoices.

The model learns from invoices that were open at earlier month ends, as they
looked then: from only the documents that had arrived. How each fared is known
today if its due date has passed. It was *late* when it was not negotiated on or before
that date. So nothing that arrived afterwards, such as a belated receipt, can give an outcome
away, and past invoices look to the model as open ones do now. An invoice open at several
month ends is learned from at each.

A logistic regression (Spark ML, trained on the executors) uses:

* amount (log), currency,
* whether a receipt exists, days from tax invoice to receipt, receipt on a weekend,
* the four receipt match checks,
* days from invoice issue to L/C expiry, and days left until the due date,
* the buyer's share of late invoices among those whose due date had passed by then (smoothed toward the overall rate).

Open invoices (not negotiated, due date not yet passed) get ``risk_score``,
the predicted probability of being late.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcdesk.operators.keyed import spread_unmatched
from lcdesk.plans.reconcile import as_of_literal

FEATURES = [
    "log_amount", "is_krw", "has_receipt", "receipt_lag_days", "receipt_on_weekend_f",
    "date_match_f", "currency_match_f", "amount_match_f", "invoice_no_match_f",
    "days_to_expiry", "days_left", "buyer_late_rate",
]

# What is kept of a reconciliation row for the model.
OBSERVED = [
    "invoice_no", "lc_no", "status", "negotiation_date", "due_date", "invoice_issue_date", "lc_expiry_date", "invoice_currency", "invoice_amount",
    "receipt_issued", "receipt_issue_date", "receipt_on_weekend", "date_match", "currency_match", "amount_match", "invoice_no_match",
]

# Pseudo-count that pulls a buyer with few past invoices toward the overall late rate.
SMOOTHING = 10.0


def is_late() -> Column:
    return F.col("negotiation_date").isNull() | (F.col("negotiation_date") > F.col("due_date"))


def observed(recon: DataFrame, registered_lcs: DataFrame, seen_on: Column) -> DataFrame:
    """Reconciliation rows with a due date, the buyer's code, and the date on which they looked like this."""
    codes = registered_lcs.select(F.col("lc_no").alias("__lc"), "applicant_code")
    rows = recon.where(F.col("due_date").isNotNull()).select(*OBSERVED, seen_on.alias("seen_on"))
    return rows.join(codes, spread_unmatched(rows["lc_no"], rows["invoice_no"]) == codes["__lc"], "left").drop("__lc")


def open_invoices(rows: DataFrame, base_rate: float) -> DataFrame:
    """The observed rows that were open, with the model's features. Every one is from what was known on its ``seen_on``."""
    past = rows.where(F.col("due_date") < F.col("seen_on")).groupBy(F.col("seen_on").alias("__on"), F.col("applicant_code").alias("__app"))
    buyers = past.agg(F.sum(is_late().cast("double")).alias("__late"), F.count(F.lit(1)).alias("__n"))
    still_open = rows.where(F.col("negotiation_date").isNull() & (F.col("due_date") >= F.col("seen_on")))
    j = still_open.join(buyers, (F.col("seen_on") == F.col("__on")) & F.col("applicant_code").eqNullSafe(F.col("__app")), "left")

    def f(c: str | Column) -> Column:
        return F.coalesce((F.col(c) if isinstance(c, str) else c).cast("double"), F.lit(0.0))

    # Every feature has a value: a missing amount, currency or flag becomes 0,
    # so no invoice is dropped from training or scoring.
    return j.select(
        "*",
        F.log1p(F.greatest(f("invoice_amount"), F.lit(0.0))).alias("log_amount"),
        f(F.col("invoice_currency") == F.lit("KRW")).alias("is_krw"),
        f("receipt_issued").alias("has_receipt"),
        F.coalesce(F.datediff("receipt_issue_date", "invoice_issue_date"), F.lit(-1)).cast("double").alias("receipt_lag_days"),
        f("receipt_on_weekend").alias("receipt_on_weekend_f"),
        f("date_match").alias("date_match_f"),
        f("currency_match").alias("currency_match_f"),
        f("amount_match").alias("amount_match_f"),
        f("invoice_no_match").alias("invoice_no_match_f"),
        f(F.datediff("lc_expiry_date", "invoice_issue_date")).alias("days_to_expiry"),
        f(F.datediff("due_date", "seen_on")).alias("days_left"),
        ((f("__late") + F.lit(SMOOTHING * base_rate)) / (f("__n") + F.lit(SMOOTHING))).alias("buyer_late_rate"),
    ).drop("__on", "__app", "__late", "__n")


def train_late_model(data: DataFrame) -> PipelineModel:
    """Fit the pipeline on rows with the features and their outcome, ``late``."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(data)


def late_negotiation_risk(recon: DataFrame, past: DataFrame, registered_lcs: DataFrame, as_of: str) -> DataFrame:
    """Open invoices with the predicted probability of missing their negotiation due date.

    ``past`` holds the reconciliations of earlier dates as :func:`observed` then. Of today's, only the outcomes are learned from.
    """
    today = as_of_literal(as_of)
    outcomes = recon.where(F.col("due_date") < today).select("invoice_no", is_late().cast("double").alias("late"))
    stats = outcomes.agg(F.avg("late").alias("rate")).first()
    base = float(stats["rate"] or 0.0)
    cols = ["invoice_no", "lc_no", "applicant_code", "status", "due_date", "invoice_currency", "invoice_amount"]
    now = open_invoices(observed(recon, registered_lcs, today), base)
    known = open_invoices(past, base).join(outcomes, "invoice_no")
    if known.select("late").distinct().count() < 2:
        # One outcome only: nothing to learn, every open invoice carries the observed rate.
        return now.select(*cols, F.lit(base).alias("risk_score"))
    return train_late_model(known).transform(now).select(*cols, vector_to_array(F.col("probability"))[1].alias("risk_score"))

"""Learned payment behaviour: days to first payment and late-payment risk.

Invoices are the newest submission of each job order (all years) with an
invoice date.  Features come from the submission only (dates, anchor label,
terms, rate, salary); payment data only forms the labels.  Training uses
Spark ML's distributed gradient-boosted trees; job orders with number
divisible by five are held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.functions import payment_term_days
from splitledger.operators.rows import latest_per_key
from splitledger.plans.staging import anchor_date, newest_submission_order

FEATURES = ["f_inv_day", "f_inv_doy", "f_anchor_start", "f_anchor_offer", "f_start_gap",
            "f_term_days", "f_rate", "f_salary", "f_offer_day"]


def payment_invoices(raw: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Newest submission per job order with invoice date, due date, first payment and features."""
    latest = latest_per_key(raw.where(F.col("job_order_number").isNotNull()),
                            ["job_order_number"], newest_submission_order())
    label = F.col("reference_date_for_terms")
    inv = latest.withColumn("inv_date", anchor_date(label, F.col("work_start_date"),
                                                    F.col("offer_signature_date"))).where(F.col("inv_date").isNotNull())
    term = payment_term_days(F.col("invoice_payment_terms"))
    first_paid = (raw_payments.where(F.col("Job_Order_Number").isNotNull())
                  .groupBy(F.col("Job_Order_Number").alias("job_order_number"))
                  .agg(F.min(F.to_date("Payment_Received_Date")).alias("first_payment_date")))
    epoch = F.lit("1970-01-01").cast("date")
    return inv.join(first_paid, "job_order_number", "left").select(
        "job_order_number", "inv_date", F.date_add("inv_date", term).alias("inv_due_date"),
        "first_payment_date",
        F.datediff("inv_date", epoch).cast("double").alias("f_inv_day"),
        F.dayofyear("inv_date").cast("double").alias("f_inv_doy"),
        (label == "Work Start Date").cast("double").alias("f_anchor_start"),
        (label == "Offer Signature Date").cast("double").alias("f_anchor_offer"),
        F.coalesce(F.datediff("work_start_date", "offer_signature_date"), F.lit(0)).cast("double").alias("f_start_gap"),
        F.coalesce(term, F.lit(-1)).cast("double").alias("f_term_days"),
        F.coalesce(F.col("billing_percentage_rate"), F.lit(0)).cast("double").alias("f_rate"),
        F.coalesce(F.col("candidate_base_salary"), F.lit(0)).cast("double").alias("f_salary"),
        F.coalesce(F.datediff("offer_signature_date", epoch), F.datediff("inv_date", epoch)).cast("double")
        .alias("f_offer_day"),
        (F.col("job_order_number") % 5 == 0).alias("held_out"))


def days_to_payment_model(invoices: DataFrame, seed: int = 7) -> DataFrame:
    """Predict days from invoice date to first payment for every invoice."""
    data = invoices.withColumn("label", F.datediff("first_payment_date", "inv_date").cast("double"))
    train = data.where(F.col("label").isNotNull() & ~F.col("held_out"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(labelCol="label", lossType="absolute", maxIter=60, maxDepth=5, stepSize=0.2, seed=seed),
    ]).fit(train)
    return model.transform(data).select(
        "job_order_number", "inv_date", F.col("prediction").cast("double").alias("predicted_days"))


def late_payment_risk(invoices: DataFrame, seed: int = 7) -> DataFrame:
    """Probability that an invoice is paid after its due date, for every invoice with a due date."""
    data = (invoices.where(F.col("inv_due_date").isNotNull())
            .withColumn("label", F.when(F.col("first_payment_date").isNotNull(),
                                        (F.col("first_payment_date") > F.col("inv_due_date")).cast("double"))))
    train = data.where(F.col("label").isNotNull() & ~F.col("held_out"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", maxIter=40, maxDepth=4, stepSize=0.2, seed=seed),
    ]).fit(train)
    return model.transform(data).select(
        "job_order_number", "inv_due_date", vector_to_array("probability")[1].alias("p_late"))

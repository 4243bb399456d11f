"""Scores of how unusual each clean transfer's amount is for its sender.

Amounts are compared on the log scale.  A sender's history is every other
clean transfer of that sender (leave-one-out, so an outlier cannot hide
itself), summarised by count, sum and sum of squares; the sender's mean and
variance are shrunk towards the population's with ``prior_weight``
pseudo-transfers, so new senders get population-like expectations and
regular senders their own.  The score is the resulting z value; with the
default threshold a transfer far outside the sender's habits is flagged even
when it is well below any fixed cap.

Histories are aggregates per sender joined back to the transfers, so a
sender with a huge number of transfers costs no single task more than its
share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.schemas import TRANSACTION_COLUMNS

#: Keeps scores finite when all amounts are equal.
LEAST_VARIANCE = 1e-9


def transaction_amount_outliers(silver_txns: DataFrame, prior_weight: float = 5.0,
                                threshold: float = 3.5) -> DataFrame:
    """One row per clean transaction id with its score.

    Columns: the eight transaction columns, sender_history (other
    transfers of the sender), expected_amount, z_score and is_outlier.
    """
    txns = silver_txns.dropDuplicates(["transaction_id"]).withColumn("_x", F.log(F.col("amount").cast("double")))
    # Population mean and variance: one struct-valued scalar subquery, so a
    # single pass over the transfers serves both statistics.
    pop = txns.agg(F.struct(F.avg("_x").alias("mu"), F.greatest(F.coalesce(F.var_samp("_x"), F.lit(1.0)), F.lit(LEAST_VARIANCE)).alias("var"))).scalar()
    mu0, var0 = pop["mu"], pop["var"]
    per_sender = txns.groupBy(F.col("sender_user_id").alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_x").alias("_sx"), F.sum(F.col("_x") * F.col("_x")).alias("_sxx")
    )
    j = txns.join(per_sender, F.col("sender_user_id") == F.col("_s"))
    n = F.col("_n") - 1
    sx = F.col("_sx") - F.col("_x")
    sxx = F.col("_sxx") - F.col("_x") * F.col("_x")
    own_mean = F.when(n > 0, sx / n)
    own_ss = F.when(n > 1, F.greatest(sxx - n * own_mean * own_mean, F.lit(0.0))).otherwise(F.lit(0.0))
    k = F.lit(float(prior_weight))
    mean = (F.coalesce(sx, F.lit(0.0)) + k * mu0) / (n + k)
    var = (own_ss + k * var0) / (F.greatest(n - 1, F.lit(0)) + k)
    z = (F.col("_x") - mean) / F.sqrt(var)
    return j.select(
        *TRANSACTION_COLUMNS,
        n.cast("long").alias("sender_history"),
        F.exp(mean).alias("expected_amount"),
        z.alias("z_score"),
        (F.abs(z) > threshold).alias("is_outlier"),
    )

"""De-duplication of repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.operators.partitions import tasks_for


def distinct_payments(payment: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """Each payment once.  Rows sharing a payment_id are identical copies.

    With ``cluster_by`` (a column that is equal on all copies of a payment and
    not skewed, such as rental_id) the rows are hash-partitioned on it once,
    and the de-duplication and a following aggregation on that column reuse the
    same partitioning, saving a shuffle.  There are partitions for the number of
    payments, so a task's share does not grow with the table.
    """
    if cluster_by:
        return payment.repartition(tasks_for(payment), cluster_by).dropDuplicates([cluster_by, "payment_id"])
    return payment.dropDuplicates(["payment_id"])


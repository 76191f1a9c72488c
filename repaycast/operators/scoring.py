"""Class-prior scoring: the baseline every fitted model must beat.

The prior model scores every loan with the share of training loans in each
class. It needs no features, so it is also the yardstick for the
evaluation metrics and the fallback forecast when no fitted model exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repaycast.schemas import N_CLASSES


def class_counts(labelled: DataFrame, label_col: str = "label", n_classes: int = N_CLASSES) -> DataFrame:
    """One row: ``counts`` (loans per class, array of length n_classes) and ``n`` (all loans).

    A single pass with map-side partial aggregation; the result has one row
    whatever the input size.
    """
    label = F.col(label_col)
    return labelled.agg(
        F.array(*[F.count_if(label == k) for k in range(n_classes)]).alias("counts"),
        F.count(F.lit(1)).alias("n"),
    )


def prior_scores(labelled: DataFrame, label_col: str = "label", n_classes: int = N_CLASSES) -> DataFrame:
    """One row with ``probabilities``: each class's share of ``labelled`` (0 where absent)."""
    return class_counts(labelled, label_col, n_classes).select(
        F.transform("counts", lambda c: F.try_divide(c.cast("double"), F.col("n"))).alias("probabilities"))


def as_constant(one_row: DataFrame) -> Column:
    """Use a one-row, one-column DataFrame as a value inside another query.

    Spark runs it once as a scalar subquery and inlines the result, so no join
    or broadcast of a growing table is involved.
    """
    return one_row.scalar()


def score_with_prior(loans: DataFrame, labelled: DataFrame, label_col: str = "label",
                     n_classes: int = N_CLASSES) -> DataFrame:
    """Attach the class-prior ``probabilities`` of ``labelled`` to every row of ``loans``."""
    return loans.withColumn("probabilities", as_constant(prior_scores(labelled, label_col, n_classes)))

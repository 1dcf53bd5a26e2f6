"""The review rule: a review counts when its order id has 32 characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_ID_LENGTH = 32


def is_valid_review(order_id: Column) -> Column:
    """True when the order id is exactly 32 characters; spaces count, case kept."""
    return F.length(order_id) == ORDER_ID_LENGTH


def valid_reviews(order_reviews: DataFrame) -> DataFrame:
    """Order id and score of every valid review row, repeats kept.

    The score is not checked: a null score stays null.
    """
    return (order_reviews
            .where(is_valid_review(F.col("order_id")))
            .select("order_id", "review_score"))

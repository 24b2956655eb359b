"""Clean reviews: trim comments, parse timestamps, drop exact duplicates and add response times.

A score without a comment is a valid review, and one review may cover several orders, so no unique
key is enforced and only exact duplicates are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.cleaning.screen import CleaningSpec, TableRules
from martforge.functions.text import blank_to_null
from martforge.functions.times import days_between, is_before, parse_time
from martforge.operators.rules import filled, in_range, unique
from martforge.sources.schemas import EXPORTS, REVIEW_COMMENTS, REVIEW_TIMES

CREATED, ANSWERED = REVIEW_TIMES
REVIEW_COLUMNS = tuple(EXPORTS["reviews"].names)
VALID_SCORE = "BETWEEN 1 AND 5"


def _parse_reviews(staged: DataFrame) -> DataFrame:
    comments = {name: blank_to_null(name) for name in REVIEW_COMMENTS}
    timestamps = {name: parse_time(F.col(name)) for name in REVIEW_TIMES}
    return staged.select(*REVIEW_COLUMNS).withColumns(comments | timestamps)


SCREEN = CleaningSpec(parse=_parse_reviews)
RULES = TableRules(
    guaranteed=[unique(*REVIEW_COLUMNS)],
    expected=[
        *filled("review_id", "order_id", "review_score"),
        *in_range(VALID_SCORE, "review_score"),
    ],
)


def clean_reviews(staged: DataFrame) -> DataFrame:
    """Clean reviews, deduplicating rows that are identical after trimming and parsing."""
    return enrich_reviews(SCREEN.apply(staged))


def enrich_reviews(reviews: DataFrame) -> DataFrame:
    """Add row-level comment flags, a timeline flag and the response time to parsed reviews."""
    created = F.col(CREATED)
    answered = F.col(ANSWERED)
    return reviews.withColumns(
        {
            "has_review_title": F.col("review_comment_title").isNotNull(),
            "has_review_message": F.col("review_comment_message").isNotNull(),
            "answer_before_review_creation": is_before(answered, created),
            "response_time_days": days_between(created, answered),
        }
    )

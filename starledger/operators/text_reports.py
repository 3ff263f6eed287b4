"""Sentiment, term and topic reports on review text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.measures import sentiment_counts, share_of_total
from starledger.operators.ranking import top_per_group
from starledger.operators.sampling import eligible_parents, filter_eligible_reviews
from starledger.operators.sentiment import NEGATIVE_RATINGS, POSITIVE_RATINGS
from starledger.operators.vocabulary import fit_vocabulary
from starledger.schemas import MONTH


def sentiment_by_rating(labelled_df: DataFrame) -> DataFrame:
    """Break down sentiment labels by whole-star rating to show where the model and the ratings disagree."""
    return (
        labelled_df.groupBy(
            F.floor("rating").cast("int").alias("stars"), "sentiment_label"
        )
        .agg(
            F.count("*").alias("review_count"),
            F.avg("sentiment_score").alias("avg_score"),
        )
        .select(
            "stars",
            "sentiment_label",
            "review_count",
            share_of_total("review_count", "stars").alias("share_of_stars"),
            "avg_score",
        )
    )


def sentiment_accuracy(labelled_df: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics, using clearly positive or negative ratings as ground truth.

    ``decided_share`` is the fraction of non-neutral predictions, and ``accuracy`` covers only those. Most
    reviews are positive, so per-class recall is also reported. ``brier_score`` is the mean squared
    error of the predicted probability: 0 at best, and 0.25 for a model that always predicts 0.5.
    """
    is_rated_positive = F.col("rating").isin(*POSITIVE_RATINGS)
    prediction = F.col("sentiment_label")
    is_non_neutral = prediction != "neutral"
    is_correct = (
        prediction == F.when(is_rated_positive, "positive").otherwise("negative")
    ).cast("double")
    return labelled_df.filter(
        F.col("rating").isin(*NEGATIVE_RATINGS, *POSITIVE_RATINGS)
    ).agg(
        F.count("*").alias("review_count"),
        F.avg(is_non_neutral.cast("double")).alias("decided_share"),
        F.avg(F.when(is_non_neutral, is_correct)).alias("accuracy"),
        F.avg(F.when(is_rated_positive, is_correct)).alias("positive_recall"),
        F.avg(F.when(~is_rated_positive, is_correct)).alias("negative_recall"),
        F.avg(
            (F.col("positive_probability") - is_rated_positive.cast("double")) ** 2
        ).alias("brier_score"),
    )


def parent_sentiment(labelled_df: DataFrame) -> DataFrame:
    """Aggregate sentiment by parent, including the number of reviews whose text contradicts their rating."""
    is_positive, is_negative = (
        F.col("sentiment_label") == label for label in ("positive", "negative")
    )
    contradicts_rating = (is_negative & (F.col("rating") >= 4)) | (
        is_positive & (F.col("rating") <= 2)
    )
    return labelled_df.groupBy("parent_asin", "parent_title").agg(
        *sentiment_counts(),
        ((F.count_if(is_positive) - F.count_if(is_negative)) / F.count("*")).alias(
            "net_sentiment"
        ),
        F.avg("rating").alias("avg_rating"),
        F.count_if(contradicts_rating).alias("contradicting_reviews"),
    )


def sentiment_top_terms(labelled_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` terms by document frequency for each main category and sentiment."""
    group_cols = ["main_category", "sentiment_label"]
    counts = (
        labelled_df.select(
            *group_cols, F.explode(F.array_distinct("terms")).alias("term")
        )
        .groupBy(*group_cols, "term")
        .agg(F.count("*").alias("review_count"))
    )
    ranked_df = top_per_group(counts, group_cols, [F.desc("review_count"), "term"], n)
    return ranked_df.select(*group_cols, "place", "term", "review_count")


def parent_key_terms(
    reviews: DataFrame, n: int = 7, min_reviews: int = 20
) -> DataFrame:
    """Return the top ``n`` vocabulary terms by TF-IDF for each parent with enough reviews.

    The vocabulary size is capped, which bounds both the broadcast size and the rows ranked per
    parent. The ``terms`` column is read more than once, so materialize the input first.
    """
    idf = F.log((reviews.agg(F.count("*")).scalar() + 1) / (F.col("review_count") + 1))
    idf_weights = fit_vocabulary(reviews).select("term", idf.alias("rarity"))
    scored_df = (
        filter_eligible_reviews(reviews, eligible_parents(reviews, min_reviews))
        .select("parent_asin", F.explode("terms").alias("term"))
        .join(F.broadcast(idf_weights), "term")
        .groupBy("parent_asin", "term", "rarity")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("score", F.col("occurrences") * F.col("rarity"))
    )
    ranked_df = top_per_group(scored_df, ["parent_asin"], [F.desc("score"), "term"], n)
    return ranked_df.select("parent_asin", "place", "term", "occurrences", "score")


def topic_sentiment_monthly(enriched_df: DataFrame) -> DataFrame:
    """Aggregate review volume, sentiment and average rating by month and topic."""
    return enriched_df.groupBy(*MONTH, "dominant_topic", "topic_keywords").agg(
        F.count("*").alias("review_count"),
        *sentiment_counts(),
        F.avg("rating").alias("avg_rating"),
    )

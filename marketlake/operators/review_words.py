"""Words that set bad reviews apart from good ones."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import lenient_int
from ..plans.session import ensure_checkpoint_dir


@F.pandas_udf(T.StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    """Letters and their accents as separate characters (Unicode NFD), for which Spark has no function."""
    return text.map(lambda t: t if t.isascii() else unicodedata.normalize("NFD", t))


def words(text: Column) -> Column:
    """Distinct words of a text that isn't null: runs of letters, in lower case and without accents."""
    plain = F.lower(F.regexp_replace(_decomposed(text), r"\p{M}+", ""))
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(r"(\p{L}+)"), F.lit(1)))


def complaint_words(reviews: DataFrame) -> DataFrame:
    """(word, bad_reviews, good_reviews, weight): how much more often bad reviews hold a word than good ones.

    Scores of 1 and 2 are bad, 4 and 5 good; others are left out.  A word of the
    title or message counts once per review, and a review once per order that it
    is filed for.  ``weight`` is the log of the ratio between the shares of bad
    and of good reviews that hold the word, each smoothed by one review, so
    complaints are positive.
    """
    score = lenient_int("review_score", reviews.schema["review_score"].dataType)
    judged = reviews.select("order_id", "review_id", score.alias("score"), F.concat_ws(" ", "review_comment_title", "review_comment_message").alias("text"))
    judged = judged.where("score in (1, 2, 4, 5)").dropDuplicates(["order_id", "review_id"]).select((F.col("score") < 3).alias("bad"), words(F.col("text")).alias("words"))
    # The empty word stands for the review itself.
    held = judged.where(F.size("words") > 0).select("bad", F.explode(F.array_append("words", F.lit(""))).alias("word"))
    counts = held.groupBy("word").agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews"))
    ensure_checkpoint_dir(reviews.sparkSession)
    counts = counts.checkpoint(eager=True)
    bad, good = (counts.where("word = ''").select("bad_reviews", "good_reviews").first() or (0, 0))
    weight = F.log((F.col("bad_reviews") + 1) / F.lit(bad + 2)) - F.log((F.col("good_reviews") + 1) / F.lit(good + 2))
    return counts.where("word != ''").withColumn("weight", weight)

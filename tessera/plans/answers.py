"""Who answers whose questions, and how soon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.links import link_ranks
from tessera.operators.quantiles import exact_medians
from tessera.plans.posts import POST_FIRST_LANGUAGE_SQL, label_posts
from tessera.tables import load, stored


def answer_links(posts: DataFrame) -> DataFrame:
    """A link from asker to answerer for each answer; unknown and wiki owners left out."""
    answers = posts.where("post_type = 2").select("parent_id", F.col("owner_user_id").alias("dst"))
    asked = posts.select(F.col("post_id").alias("parent_id"), F.col("owner_user_id").alias("src"))
    # Comparing with a null owner gives null, which drops the link.
    return answers.where("dst <> -1").join(asked.where("src <> -1"), "parent_id").where("src <> dst").select("src", "dst")


def answerer_rank(spark: SparkSession, root: str) -> DataFrame:
    """Users by whose questions they answer: an answer counts more when the asker ranks high."""
    return link_ranks(answer_links(load(spark, root, "posts"))).withColumnRenamed("node", "user_id")


def language_answer_times(spark: SparkSession, root: str) -> DataFrame:
    """Per year and language: questions, answered questions, and the median seconds to the first answer."""
    posts = load(spark, root, "posts").where("creation_date IS NOT NULL")
    questions = label_posts(posts.where("post_type = 1"), load(spark, root, "languages"), carry=("creation_date",))
    answers = posts.where("post_type = 2").groupBy(F.col("parent_id").alias("post_id"))
    firsts = answers.agg(F.min("creation_date").alias("answer_date"))
    wait = F.unix_micros("answer_date") - F.unix_micros("creation_date")
    waits = stored(
        questions.join(firsts, "post_id", "left").select(F.year("creation_date").alias("year"), "language", wait.alias("wait")),
        "answer-waits",
    )
    counts = waits.groupBy("year", "language").agg(F.count(F.lit(1)).alias("questions"), F.count("wait").alias("answered"))
    medians = exact_medians(waits, ["year", "language"], "wait")
    return counts.join(medians, ["year", "language"], "left").select(
        "year", "language", "questions", "answered", (F.col("median") / 1e6).alias("median_wait")
    )


LANGUAGE_ANSWER_TIMES_SQL = f"""
WITH firsts AS (SELECT parent_id, min(creation_date) AS answer_date FROM posts
                WHERE post_type = 2 AND creation_date IS NOT NULL GROUP BY 1)
SELECT CAST(year(p.creation_date) AS INTEGER) AS year, l.language, count(*) AS questions,
       count(answer_date) AS answered,
       median((epoch_us(answer_date) - epoch_us(p.creation_date)) / 1e6) AS median_wait
FROM posts p JOIN ({POST_FIRST_LANGUAGE_SQL}) l USING (post_id) LEFT JOIN firsts f ON f.parent_id = p.post_id
WHERE p.post_type = 1 AND p.creation_date IS NOT NULL GROUP BY 1, 2
"""

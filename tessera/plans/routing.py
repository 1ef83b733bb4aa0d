"""Who could answer the questions that nobody has answered yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import tag_list
from tessera.tables import load, stored

#: Users named for each question.
NAMED = 5


def tag_skills(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """(tag, user_id, skill): how many different questions with a tag each user answered.

    ``questions`` has question_id and tags, ``answers`` question_id and user_id.
    """
    answered = answers.where("user_id IS NOT NULL AND user_id != -1").distinct()
    tagged = answered.join(questions, "question_id").select("user_id", F.explode("tags").alias("tag"))
    return tagged.groupBy("tag", "user_id").agg(F.count("*").alias("skill"))


def within_reach(asked: DataFrame, skills: DataFrame, most: DataFrame, floors: DataFrame) -> DataFrame:
    """(set, user_id): users whose skills may add up to a set's ``floor``, and few others.

    ``asked`` has set, tag and the set's number of tags n; ``most`` the
    greatest skill in each tag, and the skill and user_id of the ``last`` of
    its leaders; a set without a floor takes every sum above 0.  Skills are
    whole numbers from 1.  Users found as leaders of a tag are left out, as
    their sums are known.

    A tag gives nobody more than its greatest skill.  So whoever reaches the
    floor has, in one of the tags that give more than floor / n, at least an
    even share of what the other tags leave open.  Skills are indexed by their
    power of two, so the join brings up little more than those.  Of them, those
    stay who reach the floor with the most that the join can have missed.
    """
    bounded = asked.join(most, "tag").hint("merge").join(floors, "set", "left").withColumn("floor", F.coalesce("floor", F.lit(1)))
    tags = Window.partitionBy("set")
    low = F.col("most") < F.col("floor") / F.col("n")
    left_open = F.col("floor") - F.sum(F.when(low, F.col("most")).otherwise(0)).over(tags)
    bounded = bounded.withColumn("least", F.ceil(left_open / F.count_if(~low).over(tags)))
    # The most that a tag gives to a user whom the join doesn't bring up for it.
    bounded = bounded.withColumn("missed", F.least(F.col("least") - 1, "most"))
    bounded = bounded.withColumn("needed", F.col("floor") - F.sum("missed").over(tags)).where("most >= least")

    level = lambda c: F.floor(F.log2(c)).cast("int")
    levels = F.explode(F.sequence(level("least"), level("most")))
    indexed = skills.withColumn("level", level("skill"))
    found = bounded.withColumn("level", levels).hint("merge").join(indexed, ["tag", "level"]).where("skill >= least")
    leads = F.expr("skill > last.skill OR skill = last.skill AND user_id <= last.user_id")
    gain = F.sum(F.col("skill") - F.col("missed"))
    gains = found.groupBy("set", "needed", "user_id").agg(gain.alias("gain"), F.bool_or(leads).alias("leads"))
    return gains.where("gain >= needed AND NOT leads").select("set", "user_id")


def best_for_tags(wanted: DataFrame, skills: DataFrame, count: int) -> DataFrame:
    """(tags, best): the ``count`` users with the greatest sums of skills over each set of ``tags``, best first.

    Not every user with some skill is added up.  First come the ``count`` best
    users of each single tag.  The last of the best ``count`` among them has a
    sum that others must reach too, so only those follow who may do so.  Both
    sides of the joins grow with the posts, so none is broadcast, however well
    its file is compressed.
    """
    sets = stored(wanted.select("tags", F.monotonically_increasing_id().alias("set")), "tag-sets")
    asked = stored(sets.select("set", F.size("tags").alias("n"), F.explode("tags").alias("tag")), "tags-asked")

    def scores(able: DataFrame) -> DataFrame:
        tagged = able.hint("merge").join(asked.select("set", "tag"), "set")
        return tagged.hint("merge").join(skills, ["tag", "user_id"]).groupBy("set", "user_id").agg(F.sum("skill").alias("score"))

    def best(scored: DataFrame) -> DataFrame:
        order = Window.partitionBy("set").orderBy(F.desc("score"), "user_id")
        return scored.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= count)

    down = Window.partitionBy("tag").orderBy(F.desc("skill"), "user_id")
    leaders = stored(skills.withColumn("place", F.row_number().over(down)).where(F.col("place") <= count), "tag-leaders")
    reached = stored(best(scores(asked.join(leaders, "tag").select("set", "user_id").distinct())), "best-leaders")
    floors = reached.where(F.col("place") == count).select("set", F.col("score").alias("floor"))
    most = leaders.groupBy("tag").agg(F.max("skill").alias("most"), F.max_by(F.struct("skill", "user_id"), "place").alias("last"))
    others = scores(within_reach(asked, skills, most, floors))
    # Some leaders come up again, with the same score and so in the same place.
    top = best(others.unionByName(reached.drop("place"))).groupBy("set")
    found = top.agg(F.sort_array(F.collect_set(F.struct("place", "user_id", "score"))).alias("best"))
    return sets.hint("merge").join(found, "set").select("tags", "best")


def question_routing(spark: SparkSession, root: str) -> DataFrame:
    """The users best placed to answer each unanswered question, by what they answered under its tags."""
    posts = load(spark, root, "posts")
    tags = F.array_sort(F.array_distinct(tag_list("tags"))).alias("tags")
    questions = posts.where("post_type = 1").select(F.col("post_id").alias("question_id"), F.col("owner_user_id").alias("asker"), tags)
    answers = posts.where("post_type = 2").select(F.col("parent_id").alias("question_id"), F.col("owner_user_id").alias("user_id"))
    skills = stored(tag_skills(questions.drop("asker"), answers), "tag-skills")
    open_ones = stored(questions.where(F.size("tags") > 0).join(answers, "question_id", "left_anti"), "open-questions")
    # One more than needed, as the asker may be among them.
    best = best_for_tags(open_ones.select("tags").distinct(), skills, NAMED + 1)
    others = F.filter("best", lambda user: ~user.user_id.eqNullSafe(F.col("asker")))
    named = open_ones.hint("merge").join(best, "tags").select("question_id", F.posexplode(F.slice(others, 1, NAMED)).alias("i", "user"))
    return named.select("question_id", (F.col("i") + 1).alias("place"), "user.user_id", "user.score")


QUESTION_ROUTING_SQL = """
WITH tagged AS (SELECT DISTINCT post_id, owner_user_id AS asker, unnest(regexp_extract_all(lower(tags), '<([^<>]*)>', 1)) AS tag
                FROM posts WHERE post_type = 1),
tags AS (SELECT * FROM tagged WHERE tag <> ''),
answered AS (SELECT DISTINCT parent_id, owner_user_id AS user_id FROM posts WHERE post_type = 2 AND owner_user_id <> -1),
skills AS (SELECT tag, user_id, count(*) AS skill FROM answered JOIN tags ON post_id = parent_id GROUP BY 1, 2),
scores AS (SELECT post_id, user_id, sum(skill) AS score FROM tags JOIN skills USING (tag)
           WHERE user_id IS DISTINCT FROM asker
             AND post_id NOT IN (SELECT parent_id FROM posts WHERE post_type = 2 AND parent_id IS NOT NULL) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY score DESC, user_id) AS place FROM scores)
SELECT post_id AS question_id, CAST(place AS INTEGER) AS place, user_id, CAST(score AS BIGINT) AS score FROM ranked WHERE place <= 5
"""

"""Q&A post reports over ``posts`` and the ``languages`` dictionary.

A post's language is the first dictionary entry (smallest ``ord``, among
rows with no null field) whose ``<name>`` occurs in its tags, case ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import tag_list
from tessera.operators import relational as rel
from tessera.operators.joins import first_dictionary_match
from tessera.operators.userfn import fold_by_key
from tessera.tables import load, stored

#: Years of the language report, as [first, last] inclusive.
REPORT_YEARS = (2010, 2020)
REPORT_TOP_N = 10


def posts_table(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "posts")


def complete_dictionary(languages: DataFrame) -> DataFrame:
    """Dictionary rows with no null field."""
    return languages.dropna(how="any")


def label_posts(posts: DataFrame, languages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(post_id, *carry, language)`` for every post whose tags name a language."""
    return first_dictionary_match(posts, "post_id", "tags", complete_dictionary(languages), carry=carry)


def post_first_language(spark: SparkSession, root: str) -> DataFrame:
    return label_posts(posts_table(spark, root), load(spark, root, "languages"))


POST_FIRST_LANGUAGE_SQL = """
SELECT post_id, arg_min(l.name, l.ord) AS language
FROM posts p JOIN (SELECT * FROM languages WHERE ord IS NOT NULL AND name IS NOT NULL AND info_url IS NOT NULL) l
  ON contains(lower(p.tags), '<' || lower(l.name) || '>')
GROUP BY post_id
"""


def mentions_by_year(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Posts per (year, language), over posts with a date and a language."""
    dated = posts.where(F.col("creation_date").isNotNull()).select("post_id", "creation_date", "tags")
    labelled = label_posts(dated, languages, carry=("creation_date",))
    return labelled.groupBy(F.year("creation_date").alias("year"), "language").agg(
        F.count(F.lit(1)).alias("posts")
    )


def language_mentions_by_year(spark: SparkSession, root: str) -> DataFrame:
    return mentions_by_year(posts_table(spark, root), load(spark, root, "languages"))


LANGUAGE_MENTIONS_BY_YEAR_SQL = f"""
SELECT CAST(year(p.creation_date) AS INTEGER) AS year, f.language, CAST(count(*) AS BIGINT) AS posts
FROM ({POST_FIRST_LANGUAGE_SQL}) f JOIN posts p ON p.post_id = f.post_id
WHERE p.creation_date IS NOT NULL GROUP BY 1, 2
"""


def top_languages(
    posts: DataFrame,
    languages: DataFrame,
    years: tuple[int, int] = REPORT_YEARS,
    n: int = REPORT_TOP_N,
) -> DataFrame:
    """The ``n`` most mentioned languages per year, years in [first, last].

    Years are whole calendar years, half-open: [first-01-01, (last+1)-01-01).
    The filter is on the raw timestamp so it reaches the Parquet scan.  Each
    post counts once, for its first language; ties go to the smaller name
    and never add a row.  Output is ordered by Year desc, Count desc, Language.
    """
    lo = f"{years[0]}-01-01 00:00:00"
    hi = f"{years[1] + 1}-01-01 00:00:00"
    in_range = posts.where(
        (F.col("creation_date") >= F.to_timestamp(F.lit(lo))) & (F.col("creation_date") < F.to_timestamp(F.lit(hi)))
    )
    counts = mentions_by_year(in_range, languages).select(
        F.col("year").cast("bigint").alias("Year"),
        F.col("language").alias("Language"),
        F.col("posts").alias("Count"),
    )
    top = rel.top_n_per_group(counts, ["Year"], [F.desc("Count"), F.asc("Language")], n).drop("rank")
    return top.orderBy(F.desc("Year"), F.desc("Count"), F.asc("Language"))


def top_languages_by_year_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The language report computed straight from the stored tables."""
    return top_languages(posts_table(spark, root), load(spark, root, "languages"))


TOP_LANGUAGES_BY_YEAR_SQL = f"""
WITH f AS ({POST_FIRST_LANGUAGE_SQL}),
c AS (SELECT CAST(year(p.creation_date) AS BIGINT) AS Year, f.language AS Language, CAST(count(*) AS BIGINT) AS Count
      FROM f JOIN posts p ON p.post_id = f.post_id
      WHERE p.creation_date >= TIMESTAMPTZ '2010-01-01 00:00:00+00' AND p.creation_date < TIMESTAMPTZ '2021-01-01 00:00:00+00'
      GROUP BY 1, 2)
SELECT Year, Language, Count FROM (
  SELECT *, row_number() OVER (PARTITION BY Year ORDER BY Count DESC, Language ASC) AS rn FROM c)
WHERE rn <= 10 ORDER BY Year DESC, Count DESC, Language ASC
"""


def main_languages(labelled: DataFrame, languages: DataFrame) -> DataFrame:
    """(user_id, year, language) from questions (user_id, year, language): what each user asked about most.

    Ties go to the language that comes first in the dictionary.
    """
    first = complete_dictionary(languages).groupBy(F.col("name").alias("language")).agg(F.min("ord").alias("ord"))
    counts = labelled.groupBy("user_id", "year", "language").agg(F.count(F.lit(1)).alias("n")).join(first, "language")
    return counts.groupBy("user_id", "year").agg(F.max_by("language", F.struct("n", -F.col("ord"))).alias("language"))


def language_migration(spark: SparkSession, root: str) -> DataFrame:
    """How many users moved from one main language to another, or stayed, from each year to the next.

    ``from_language`` is null for users who had none the year before.
    """
    asked = posts_table(spark, root).where("post_type = 1 AND creation_date IS NOT NULL AND owner_user_id != -1")
    asked = asked.select("post_id", "tags", F.col("owner_user_id").alias("user_id"), F.year("creation_date").alias("year"))
    languages = load(spark, root, "languages")
    main = stored(main_languages(label_posts(asked, languages, carry=("user_id", "year")), languages), "main-languages")
    before = main.select("user_id", (F.col("year") + 1).alias("year"), F.col("language").alias("from_language"))
    moves = main.join(before, ["user_id", "year"], "left").groupBy("year", "from_language", F.col("language").alias("to_language"))
    return moves.agg(F.count(F.lit(1)).alias("users"))


LANGUAGE_MIGRATION_SQL = f"""
WITH asked AS (SELECT owner_user_id AS user_id, year(creation_date) AS year, f.language, count(*) AS n
               FROM posts p JOIN ({POST_FIRST_LANGUAGE_SQL}) f USING (post_id)
               WHERE post_type = 1 AND creation_date IS NOT NULL AND owner_user_id <> -1 GROUP BY 1, 2, 3),
names AS (SELECT name AS language, min(ord) AS ord FROM languages WHERE ord IS NOT NULL AND info_url IS NOT NULL GROUP BY 1),
main AS (SELECT DISTINCT ON (user_id, year) user_id, year, language FROM asked JOIN names USING (language)
         ORDER BY user_id, year, n DESC, ord)
SELECT CAST(a.year AS INTEGER) AS year, b.language AS from_language, a.language AS to_language, count(*) AS users
FROM main a LEFT JOIN main b ON b.user_id = a.user_id AND b.year = a.year - 1 GROUP BY 1, 2, 3
"""


def posts_in_date_range(
    spark: SparkSession, root: str, lo: str = "2010-01-01 00:00:00", hi: str = "2020-12-31 00:00:00"
) -> DataFrame:
    """Posts created in [lo, hi], both bounds inclusive, as written."""
    return rel.filter_date_range(posts_table(spark, root), "creation_date", lo, hi).select(
        "post_id", "creation_date"
    )


POSTS_IN_DATE_RANGE_SQL = """
SELECT post_id, creation_date FROM posts
WHERE creation_date BETWEEN TIMESTAMPTZ '2010-01-01 00:00:00+00' AND TIMESTAMPTZ '2020-12-31 00:00:00+00'
"""


def describe_posts(spark: SparkSession, root: str) -> DataFrame:
    return rel.describe_columns(posts_table(spark, root), ["score", "view_count", "comment_count"])


DESCRIBE_POSTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count({c}) AS BIGINT) AS n, AVG({c}) AS mean,
       STDDEV_SAMP({c}) AS stddev, CAST(MIN({c}) AS BIGINT) AS min, CAST(MAX({c}) AS BIGINT) AS max FROM posts"""
    for c in ["score", "view_count", "comment_count"]
)


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Posts per lower-cased tag; a tag repeated in one post counts once."""
    posts = posts_table(spark, root)
    return (
        posts.select(F.explode(F.array_distinct(tag_list("tags"))).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


TAG_FREQUENCY_SQL = """
SELECT tag, CAST(count(*) AS BIGINT) AS posts FROM (
  SELECT DISTINCT post_id, unnest(regexp_extract_all(lower(tags), '<([^<>]*)>', 1)) AS tag FROM posts)
WHERE tag <> '' GROUP BY tag
"""


# --- a user-defined aggregate: zero, step, merge -------------------------------------

#: Accumulator of :func:`user_fold_by_key`: (posts, total score, best score).
SCORE_ACC_TYPE = T.ArrayType(T.LongType())
SCORE_ZERO = [0, 0, None]


def score_step(acc: list, score) -> list:
    """Fold one post's score into (posts, total, best)."""
    s = int(score)
    best = s if acc[2] is None else max(acc[2], s)
    return [acc[0] + 1, acc[1] + s, best]


def score_merge(a: list, b: list) -> list:
    """Combine two partial accumulators."""
    best = [x for x in (a[2], b[2]) if x is not None]
    return [a[0] + b[0], a[1] + b[1], max(best) if best else None]


def user_fold_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per post type: number of posts, total and best score, as a caller's fold."""
    posts = posts_table(spark, root).select("post_type", "score")
    folded = fold_by_key(posts, ["post_type"], "score", SCORE_ZERO, score_step, score_merge, SCORE_ACC_TYPE)
    return folded.select(
        "post_type",
        F.col("acc")[0].alias("posts"),
        F.col("acc")[1].alias("total_score"),
        F.col("acc")[2].alias("best_score"),
    )


USER_FOLD_BY_KEY_SQL = """
SELECT post_type, CAST(count(*) AS BIGINT) AS posts, CAST(SUM(score) AS BIGINT) AS total_score,
       CAST(MAX(score) AS BIGINT) AS best_score FROM posts GROUP BY post_type
"""

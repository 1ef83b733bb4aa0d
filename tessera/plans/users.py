"""Relational examples over the social network's ``users`` table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational as rel
from tessera.operators.userfn import flat_map_rows
from tessera.tables import load


def users_table(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "users")


def female_contacts_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean social contacts of users whose gender is exactly ``'female'``, per age."""
    users = rel.select_where(users_table(spark, root), F.col("gender") == "female")
    return rel.group_aggregate(users, ["age"], [F.avg("social_contacts").alias("avg_contacts")])


FEMALE_CONTACTS_BY_AGE_SQL = """
SELECT age, AVG(social_contacts) AS avg_contacts FROM users WHERE gender = 'female' GROUP BY age
"""


def select_even_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with an even id; repeated rows stay repeated."""
    return rel.select_where(users_table(spark, root), F.pmod(F.col("user_id"), F.lit(2)) == 0)


SELECT_EVEN_USERS_SQL = "SELECT user_id, age, social_contacts, gender FROM users WHERE user_id % 2 = 0"


def distinct_age_gender(spark: SparkSession, root: str) -> DataFrame:
    return rel.project_distinct(users_table(spark, root), ["age", "gender"])


DISTINCT_AGE_GENDER_SQL = "SELECT DISTINCT age, gender FROM users"


def mean_contacts_by_parity(spark: SparkSession, root: str) -> DataFrame:
    return rel.mean_by_parity(users_table(spark, root), "social_contacts")


MEAN_CONTACTS_BY_PARITY_SQL = """
SELECT CAST(((social_contacts % 2) + 2) % 2 AS INTEGER) AS parity, AVG(social_contacts) AS mean
FROM users WHERE social_contacts IS NOT NULL GROUP BY 1
"""

#: Output of :func:`user_attributes`: one row per known attribute of a user.
ATTRIBUTE_SCHEMA = "user_id bigint, attribute string, value bigint"


def user_attributes(batch: pd.DataFrame) -> pd.DataFrame:
    """A sample map function: unpivot a user's known numbers into rows.

    Each user row yields zero, one or two rows, one for each of age and
    social_contacts that is present.
    """
    parts = []
    for attr in ("age", "social_contacts"):
        known = batch[batch[attr].notna()]
        parts.append(
            pd.DataFrame(
                {"user_id": known["user_id"], "attribute": attr, "value": known[attr].astype("int64")}
            )
        )
    return pd.concat(parts, ignore_index=True)


def user_flat_map_rows(spark: SparkSession, root: str) -> DataFrame:
    """Runs :func:`user_attributes` over every users row as a flat map."""
    users = users_table(spark, root).select("user_id", "age", "social_contacts")
    return flat_map_rows(users, user_attributes, ATTRIBUTE_SCHEMA)


USER_FLAT_MAP_ROWS_SQL = """
SELECT user_id, 'age' AS attribute, CAST(age AS BIGINT) AS value FROM users WHERE age IS NOT NULL
UNION ALL
SELECT user_id, 'social_contacts', social_contacts FROM users WHERE social_contacts IS NOT NULL
"""

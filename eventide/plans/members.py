"""Batch joins, lookups and top-n over members, their city rows and engagement actions.

Joins are written without hints: when one side turns out small at run time, adaptive query
execution measures it and switches to a broadcast join; otherwise both sides shuffle on the
key, and skewed partitions (a hot key, or the null key of an outer join) are split by AQE.
Only tables of a fixed, known size (a literal code table) are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import utc_day
from eventide.operators import relational

_JOIN_COLS = ("member_id", "name", "city", "since_ms")


def _members(spark, root):
    return tables.table(spark, root, "members", "member_id", "name")


def _cities(spark, root):
    return tables.table(spark, root, "member_cities", "member_id", "city", "since_ms")


def member_city_inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Each member paired with each of their city rows."""
    return _members(spark, root).join(_cities(spark, root), "member_id", "inner").select(*_JOIN_COLS)


def member_city_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Members with their city rows; members without any keep null city fields."""
    return _members(spark, root).join(_cities(spark, root), "member_id", "left").select(*_JOIN_COLS)


def member_city_right_join(spark: SparkSession, root: str) -> DataFrame:
    """City rows with their member; rows of unknown members keep a null name."""
    return _members(spark, root).join(_cities(spark, root), "member_id", "right").select(*_JOIN_COLS)


def member_city_full_join(spark: SparkSession, root: str) -> DataFrame:
    """Members and city rows, unmatched rows of both sides kept; the key is coalesced."""
    return _members(spark, root).join(_cities(spark, root), "member_id", "full").select(*_JOIN_COLS)


MEMBER_CITY_INNER_JOIN_SQL = "SELECT m.member_id, m.name, c.city, c.since_ms FROM members m JOIN member_cities c USING (member_id)"
MEMBER_CITY_LEFT_JOIN_SQL = "SELECT m.member_id, m.name, c.city, c.since_ms FROM members m LEFT JOIN member_cities c USING (member_id)"
MEMBER_CITY_RIGHT_JOIN_SQL = "SELECT c.member_id, m.name, c.city, c.since_ms FROM members m RIGHT JOIN member_cities c USING (member_id)"
MEMBER_CITY_FULL_JOIN_SQL = """
SELECT coalesce(m.member_id, c.member_id) AS member_id, m.name, c.city, c.since_ms
FROM members m FULL JOIN member_cities c ON m.member_id = c.member_id
"""


def member_city_cross_join(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct member name with every distinct city (the cartesian product is the
    result itself; both inputs are reduced to their distinct values first)."""
    names = _members(spark, root).select("name").filter(F.col("name").isNotNull()).distinct()
    cities = _cities(spark, root).select("city").filter(F.col("city").isNotNull()).distinct()
    return names.crossJoin(cities)


MEMBER_CITY_CROSS_JOIN_SQL = """
SELECT n.name, c.city FROM (SELECT DISTINCT name FROM members WHERE name IS NOT NULL) n,
     (SELECT DISTINCT city FROM member_cities WHERE city IS NOT NULL) c
"""


def broadcast_set(spark: SparkSession, root: str) -> DataFrame:
    """Every member row with the sorted set of known cities.

    The set is computed once (distinct cities, then one sorted array) and attached as a
    scalar subquery, so each task receives it once.
    """
    known = (
        _cities(spark, root).select("city").filter(F.col("city").isNotNull()).distinct()
        .agg(F.sort_array(F.collect_list("city")).alias("cities"))
    )
    return tables.table(spark, root, "members", "member_id").select(
        "member_id", known.scalar().alias("cities")
    )


BROADCAST_SET_SQL = """
SELECT member_id, (SELECT list(DISTINCT city ORDER BY city) FROM member_cities WHERE city IS NOT NULL) AS cities
FROM members
"""


def city_map(spark: SparkSession, root: str) -> DataFrame:
    """member_id -> winning city: the row with the largest since_ms, then the greatest
    non-null city. ``max`` of a struct compares field by field with nulls lowest."""
    return _cities(spark, root).groupBy("member_id").agg(
        F.max(F.struct("since_ms", "city")).getField("city").alias("city")
    )


def action_city_broadcast_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each action with its member's city from the lookup map; misses kept, rows never multiply
    (the map has one row per member)."""
    acts = tables.actions(spark, root, "action_id", "user_id")
    lookup = city_map(spark, root).withColumn("matched", F.lit(True))
    joined = acts.join(lookup, acts["user_id"] == lookup["member_id"], "left")
    return joined.select(
        "action_id", "user_id", "city", F.coalesce(F.col("matched"), F.lit(False)).alias("matched")
    )


_CITY_MAP_SQL = """
SELECT member_id, city FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY since_ms DESC, city DESC NULLS LAST) AS rn
  FROM member_cities) WHERE rn = 1
"""

ACTION_CITY_BROADCAST_LOOKUP_SQL = f"""
WITH a AS (SELECT DISTINCT ON (action_id) action_id, user_id FROM feed_actions ORDER BY action_id),
     m AS ({_CITY_MAP_SQL})
SELECT a.action_id, a.user_id, m.city, m.member_id IS NOT NULL AS matched
FROM a LEFT JOIN m ON a.user_id = m.member_id
"""

# The literal code table of action kinds: (code, kind).
ACTION_CODES = [("click", "click"), ("reveal", "impression"), ("share", "share")]


def action_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    """Actions and distinct feeds per kind, looked up in a three-row literal code table."""
    codes = spark.createDataFrame(ACTION_CODES, "code string, kind string")
    acts = tables.actions(spark, root, "action_id", "feed_id", "action")
    joined = acts.join(F.broadcast(codes.withColumnRenamed("kind", "code_kind")),
                       acts["kind"] == codes["code"], "left")
    return (
        joined.select(F.coalesce(F.col("code_kind"), F.lit("unknown")).alias("kind"), "feed_id")
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n_actions"), F.count_distinct("feed_id").alias("n_feeds"))
    )


ACTION_KIND_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT ON (action_id) * FROM feed_actions ORDER BY action_id),
     c(code, kind) AS (VALUES ('click', 'click'), ('reveal', 'impression'), ('share', 'share'))
SELECT coalesce(c.kind, 'unknown') AS kind, count(*) AS n_actions, count(DISTINCT a.feed_id) AS n_feeds
FROM a LEFT JOIN c ON lower(trim(a.action)) = c.code GROUP BY 1
"""


def member_activity_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per member city and UTC day: clicks, impressions, distinct active users and their ratio."""
    acts = tables.actions(spark, root, "action_id", "user_id", "action", "action_ms").filter(
        F.col("kind").isin("click", "reveal")
    )
    lookup = city_map(spark, root)
    joined = acts.join(lookup, acts["user_id"] == lookup["member_id"], "left")
    out = joined.groupBy("city", utc_day(F.col("action_ms")).alias("day")).agg(
        F.count_if(F.col("kind") == "click").alias("clicks"),
        F.count_if(F.col("kind") == "reveal").alias("reveals"),
        F.count_distinct("user_id").alias("users"),
    )
    return out.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"), F.col("reveals")))


MEMBER_ACTIVITY_BY_CITY_SQL = f"""
WITH a AS (SELECT DISTINCT ON (action_id) *, lower(trim(action)) AS kind FROM feed_actions ORDER BY action_id),
     m AS ({_CITY_MAP_SQL})
SELECT m.city, CAST(make_timestamp((a.action_ms // 86400000) * 86400000 * 1000) AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'reveal') AS reveals,
       count(DISTINCT a.user_id) AS users,
       CASE WHEN count(*) FILTER (WHERE kind = 'reveal') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE kind = 'click') / count(*) FILTER (WHERE kind = 'reveal') END AS ctr
FROM a LEFT JOIN m ON a.user_id = m.member_id WHERE kind IN ('click', 'reveal') GROUP BY 1, 2
"""


def group_top_n(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Per member name, the ``n`` youngest (null ages last, then member_id)."""
    m = tables.table(spark, root, "members", "member_id", "name", "age").filter(F.col("name").isNotNull())
    return relational.group_first_n(
        m, ["name"], [F.col("age").asc_nulls_last(), F.col("member_id").asc()], n
    ).select("name", "pos", "member_id", "age")


GROUP_TOP_N_SQL = """
SELECT name, pos, member_id, age FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY age ASC NULLS LAST, member_id)::INTEGER AS pos
  FROM members WHERE name IS NOT NULL) WHERE pos <= 2
"""


def global_top_n(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` oldest members: age descending, name ascending (nulls last), member_id."""
    m = tables.table(spark, root, "members", "member_id", "name", "age").filter(F.col("age").isNotNull())
    order = [F.col("age").desc(), F.col("name").asc_nulls_last(), F.col("member_id").asc()]
    top = m.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), "member_id", "name", "age")


GLOBAL_TOP_N_SQL = """
SELECT row_number() OVER (ORDER BY age DESC, name ASC NULLS LAST, member_id)::INTEGER AS pos, member_id, name, age
FROM members WHERE age IS NOT NULL ORDER BY age DESC, name ASC NULLS LAST, member_id LIMIT 20
"""

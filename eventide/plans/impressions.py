"""Impressions and the clicks they lead to: features as they stood at each impression, and the
impression that each click is credited to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.history import looking_back
from eventide.plans.engagement import FEED_FIELDS, HOUR_MS, clicks_and_reveals, ratio

USER_FIELDS = ("rt_u_click", "rt_u_reveal", "rt_u_rpt")
# Counts of each feature group: whose actions they are of, and how long before the impression they begin.
SPANS = {"rt_f_": ("feed", None), "rt_f_2h_": ("feed", 2 * HOUR_MS), "rt_f_4h_": ("feed", 4 * HOUR_MS), "rt_u_": ("user", None)}


def impression_features(spark: SparkSession, root: str) -> DataFrame:
    """For every impression, clicks, impressions and their ratio of its feed (ever, in the last 2 and 4 hours)
    and of its user before that moment.

    A count over a time span is the count before its end less the count before its start. So an action
    becomes points on its feed's and its user's time line, and an impression two more where its spans
    start; one backward look along all time lines answers every point.
    """
    acts = clicks_and_reveals(spark, root, "user_id", "feed_id")
    shown = F.col("kind") == "reveal"

    def point(who: str, before: int, counts: bool):
        return F.struct(
            F.lit(who).alias("who"), F.col(f"{who}_id").alias("key"), (F.col("action_ms") - before).alias("ms"), F.lit(before).alias("before"),
            (~shown & F.lit(counts)).cast("long").alias("click"), (shown & F.lit(counts)).cast("long").alias("reveal"),
        )

    always = F.array(point("feed", 0, True), point("user", 0, True))
    starts = F.array(*[point(who, span, False) for who, span in SPANS.values() if span])
    points = acts.select("action_id", "user_id", "feed_id", "action_ms", "kind", F.inline(F.when(shown, F.concat(always, starts)).otherwise(always)))
    found = looking_back(points, ["who", "key"], "ms", {"clicks": (F.sum, F.col("click")), "reveals": (F.sum, F.col("reveal"))}, False)

    def before(who: str, span: int, column: str):
        return F.max(F.when((F.col("who") == who) & (F.col("before") == span), F.col(column)))

    counts = []
    for prefix, (who, span) in SPANS.items():
        for name, column in (("click", "clicks"), ("reveal", "reveals")):
            count = before(who, 0, column) - (before(who, span, column) if span else F.lit(0))
            counts.append(count.alias(f"{prefix}{name}"))
    out = found.where("kind = 'reveal'").groupBy("action_id").agg(
        *[F.max(c).alias(c) for c in ("user_id", "feed_id", "action_ms")], *counts,
    )
    out = out.withColumns({f"{p}rpt": ratio(F.col(f"{p}click"), F.col(f"{p}reveal")) for p in SPANS})
    return out.select("action_id", "user_id", "feed_id", "action_ms", *FEED_FIELDS, *USER_FIELDS)


def _counts_sql(prefix: str, window: str) -> str:
    click, reveal = (f"count(*) FILTER (WHERE kind = '{kind}') OVER {window}" for kind in ("click", "reveal"))
    known = "user_id IS NOT NULL" if prefix == "rt_u_" else "true"
    return f"""CASE WHEN {known} THEN {click} END AS {prefix}click, CASE WHEN {known} THEN {reveal} END AS {prefix}reveal,
       CASE WHEN {known} THEN CASE WHEN {reveal} = 0 THEN 0.0 ELSE {click} / {reveal} END END AS {prefix}rpt"""


ACTIONS_SQL = """WITH a AS (
  SELECT *, lower(trim(action)) AS kind FROM (SELECT DISTINCT ON (action_id) * FROM feed_actions ORDER BY action_id)
  WHERE lower(trim(action)) IN ('click', 'reveal')
)"""
IMPRESSION_FEATURES_SQL = f"""{ACTIONS_SQL}, f AS (
SELECT action_id, user_id, feed_id, action_ms, kind,
       {_counts_sql("rt_f_", "ever")}, {_counts_sql("rt_f_2h_", "two")}, {_counts_sql("rt_f_4h_", "four")}, {_counts_sql("rt_u_", "person")}
FROM a WINDOW ever AS (PARTITION BY feed_id ORDER BY action_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              two AS (PARTITION BY feed_id ORDER BY action_ms RANGE BETWEEN 7200000 PRECEDING AND 1 PRECEDING),
              four AS (PARTITION BY feed_id ORDER BY action_ms RANGE BETWEEN 14400000 PRECEDING AND 1 PRECEDING),
              person AS (PARTITION BY user_id ORDER BY action_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT * EXCLUDE (kind) FROM f WHERE kind = 'reveal'
"""


def click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every click with the latest impression of the same user and feed at or before it, if there is one,
    and the time between them. Clicks without a user have none."""
    acts = clicks_and_reveals(spark, root, "user_id", "feed_id")
    shown = F.when(F.col("kind") == "reveal", F.struct("action_ms", "action_id"))
    known = looking_back(acts, ["user_id", "feed_id"], "action_ms", {"credited": (F.max, shown)}, True)
    nobody = acts.where("user_id IS NULL")
    clicks = known.unionByName(nobody, allowMissingColumns=True).where("kind = 'click'")
    return clicks.select(
        "action_id", "user_id", "feed_id", "action_ms", F.col("credited.action_id").alias("reveal_id"),
        F.col("credited.action_ms").alias("reveal_ms"), (F.col("action_ms") - F.col("credited.action_ms")).alias("wait_ms"),
    )


CLICK_ATTRIBUTION_SQL = f"""{ACTIONS_SQL}, c AS (
SELECT *, max(CASE WHEN kind = 'reveal' AND user_id IS NOT NULL THEN {{'ms': action_ms, 'id': action_id}} END)
       OVER (PARTITION BY user_id, feed_id ORDER BY action_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r FROM a)
SELECT action_id, user_id, feed_id, action_ms, r.id AS reveal_id, r.ms AS reveal_ms, action_ms - r.ms AS wait_ms
FROM c WHERE kind = 'click'
"""

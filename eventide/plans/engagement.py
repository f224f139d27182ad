"""Engagement records: per-feed and per-user click/impression features, profile patches,
daily top feeds, JSON round trips and sinks for actions and features.

An action is trimmed and lower-cased: 'click' is a click, 'reveal' an impression.
Actions are deduplicated by action_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import tables
from eventide.functions.time import utc_day
from eventide.operators.relational import group_first_n
from eventide.sources import topic
from eventide.sources.tables_io import materialize, write_table
from eventide.session import work_dir

AS_OF_MS = 1773014400000  # 2026-03-09 00:00 UTC
HOUR_MS = 3_600_000

# The nine fields of a feed engagement record, in record order.
FEED_FIELDS = (
    "rt_f_click", "rt_f_reveal", "rt_f_rpt",
    "rt_f_2h_click", "rt_f_2h_reveal", "rt_f_2h_rpt",
    "rt_f_4h_click", "rt_f_4h_reveal", "rt_f_4h_rpt",
)
FEED_SCHEMA = T.StructType([
    T.StructField(f, T.DoubleType() if f.endswith("rpt") else T.LongType()) for f in FEED_FIELDS
])


def ratio(clicks: Column, reveals: Column) -> Column:
    return F.when(reveals == 0, F.lit(0.0)).otherwise(clicks.cast("double") / reveals)


def clicks_and_reveals(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    acts = tables.actions(spark, root, "action_id", "action", "action_ms", *cols)
    return acts.filter(F.col("kind").isin("click", "reveal"))


def engagement_features(spark: SparkSession, root: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Per feed: clicks, impressions and ratio over all time and the last 2 and 4 hours."""
    acts = clicks_and_reveals(spark, root, "feed_id").filter(F.col("action_ms") < as_of_ms)
    aggs = []
    for tag, since in (("", None), ("2h_", as_of_ms - 2 * HOUR_MS), ("4h_", as_of_ms - 4 * HOUR_MS)):
        within = F.lit(True) if since is None else F.col("action_ms") >= since
        aggs.append(F.count_if(within & (F.col("kind") == "click")).alias(f"rt_f_{tag}click"))
        aggs.append(F.count_if(within & (F.col("kind") == "reveal")).alias(f"rt_f_{tag}reveal"))
    out = acts.groupBy("feed_id").agg(*aggs)
    for tag in ("", "2h_", "4h_"):
        out = out.withColumn(f"rt_f_{tag}rpt", ratio(F.col(f"rt_f_{tag}click"), F.col(f"rt_f_{tag}reveal")))
    return out.select("feed_id", *FEED_FIELDS)


def _features_sql(key: str, prefix: str, horizons) -> str:
    cols = []
    for tag, since in horizons:
        cond = "" if since is None else f" AND action_ms >= {since}"
        c = f"count(*) FILTER (WHERE kind = 'click'{cond})"
        r = f"count(*) FILTER (WHERE kind = 'reveal'{cond})"
        cols += [f"{c} AS {prefix}{tag}click", f"{r} AS {prefix}{tag}reveal",
                 f"CASE WHEN {r} = 0 THEN 0.0 ELSE {c} / {r} END AS {prefix}{tag}rpt"]
    return f"""
WITH a AS (SELECT DISTINCT ON (action_id) *, lower(trim(action)) AS kind FROM feed_actions ORDER BY action_id)
SELECT {key}, {', '.join(cols)} FROM a
WHERE kind IN ('click', 'reveal') AND action_ms < {AS_OF_MS} AND {key} IS NOT NULL GROUP BY {key}
"""


ENGAGEMENT_FEATURES_SQL = _features_sql(
    "feed_id", "rt_f_", [("", None), ("2h_", AS_OF_MS - 2 * HOUR_MS), ("4h_", AS_OF_MS - 4 * HOUR_MS)]
)


def user_engagement_features(spark: SparkSession, root: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Per user: clicks, impressions and their ratio before the as-of time."""
    acts = clicks_and_reveals(spark, root, "user_id").filter(
        (F.col("action_ms") < as_of_ms) & F.col("user_id").isNotNull()
    )
    out = acts.groupBy("user_id").agg(
        F.count_if(F.col("kind") == "click").alias("rt_u_click"),
        F.count_if(F.col("kind") == "reveal").alias("rt_u_reveal"),
    )
    return out.withColumn("rt_u_rpt", ratio(F.col("rt_u_click"), F.col("rt_u_reveal")))


USER_ENGAGEMENT_FEATURES_SQL = _features_sql("user_id", "rt_u_", [("", None)])


def feed_profile_patch(spark: SparkSession, root: str) -> DataFrame:
    """Profiles after applying every patch of their feed in (patch_ms, patch_id) order.

    Each field ends with the value of the last patch that writes it - a merge with the field
    non-zero, or a set naming it - so the ordered fold is one aggregate per feed: for every
    field, the newest writing patch's value. Patches of unknown feeds go to a quarantine
    folder; the patched profiles are written as a new table version and read back.
    """
    profiles = tables.table(spark, root, "feed_profiles", "feed_id", *FEED_FIELDS, "updated_ms")
    patches = tables.table(spark, root, "feature_patches", "patch_id", "feed_id", "patch_ms", "op", "set_field",
                           *FEED_FIELDS)
    write_table(patches.join(profiles.select("feed_id"), "feed_id", "left_anti"),
                work_dir(spark, "feed_profile_patch-quarantine"))
    known = patches.join(profiles.select("feed_id"), "feed_id", "left_semi")
    aggs = [F.count(F.lit(1)).alias("n_patches"), F.max("patch_ms").alias("last_patch_ms")]
    for f in FEED_FIELDS:
        writes = ((F.col("op") == "merge") & (F.col(f) != 0)) | ((F.col("op") == "set") & (F.col("set_field") == f))
        aggs.append(F.max(F.when(writes, F.struct("patch_ms", "patch_id", f))).getField(f).alias(f"_new_{f}"))
    applied = known.groupBy("feed_id").agg(*aggs)
    out = profiles.join(applied, "feed_id", "left").select(
        "feed_id",
        *[F.coalesce(F.col(f"_new_{f}"), F.col(f)).alias(f) for f in FEED_FIELDS],
        F.coalesce(F.col("n_patches"), F.lit(0)).alias("n_patches"),
        F.greatest(F.col("updated_ms"), F.col("last_patch_ms")).alias("updated_ms"),
    )
    return materialize(out, "feed_profile_patch").select("feed_id", *FEED_FIELDS, "n_patches", "updated_ms")


FEED_PROFILE_PATCH_SQL = """
WITH p AS (SELECT * FROM feature_patches WHERE feed_id IN (SELECT feed_id FROM feed_profiles)),
     agg AS (SELECT feed_id, count(*) AS n_patches, max(patch_ms) AS last_patch_ms,
""" + ",\n".join(
    f"  arg_max({f}, (patch_ms, patch_id)) FILTER (WHERE (op = 'merge' AND {f} <> 0) OR (op = 'set' AND set_field = '{f}')) AS n_{f}"
    for f in FEED_FIELDS
) + """
  FROM p GROUP BY feed_id)
SELECT f.feed_id, """ + ", ".join(f"coalesce(a.n_{c}, f.{c}) AS {c}" for c in FEED_FIELDS) + """,
       coalesce(a.n_patches, 0) AS n_patches, greatest(f.updated_ms, coalesce(a.last_patch_ms, f.updated_ms)) AS updated_ms
FROM feed_profiles f LEFT JOIN agg a USING (feed_id)
"""


def _ratio_digits(over: str, under: str) -> list[Column]:
    """Sort keys that order the fraction of two counts exactly, for counts below 2^31: its whole part
    and two binary digits of 32 bits, where a double would round close fractions to equal ones."""
    digits, rest = [f"{over} div {under}"], f"{over} % {under}"
    for _ in range(2):
        digits.append(f"shiftleft({rest}, 32) div {under}")
        rest = f"shiftleft({rest}, 32) % {under}"
    return [F.expr(digit) for digit in digits]


def engagement_top_feeds(spark: SparkSession, root: str, n: int = 10, min_reveals: int = 50) -> DataFrame:
    """Per UTC day, the ``n`` feeds with the highest click-through ratio (reveals >= 50)."""
    acts = clicks_and_reveals(spark, root, "feed_id")
    per = acts.groupBy(utc_day(F.col("action_ms")).alias("day"), "feed_id").agg(
        F.count_if(F.col("kind") == "click").alias("clicks"),
        F.count_if(F.col("kind") == "reveal").alias("reveals"),
    ).filter(F.col("reveals") >= min_reveals).withColumn("ctr", F.col("clicks") / F.col("reveals"))
    order = [*[digit.desc() for digit in _ratio_digits("clicks", "reveals")], F.col("clicks").desc(), F.col("feed_id").asc()]
    return group_first_n(per, ["day"], order, n).select("day", "pos", "feed_id", "clicks", "reveals", "ctr")


ENGAGEMENT_TOP_FEEDS_SQL = """
WITH a AS (SELECT DISTINCT ON (action_id) *, lower(trim(action)) AS kind FROM feed_actions ORDER BY action_id),
     d AS (SELECT CAST(make_timestamp((action_ms // 86400000) * 86400000 * 1000) AS DATE) AS day, feed_id,
                  count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'reveal') AS reveals
           FROM a WHERE kind IN ('click', 'reveal') GROUP BY 1, 2 HAVING count(*) FILTER (WHERE kind = 'reveal') >= 50)
SELECT day, pos, feed_id, clicks, reveals, ctr FROM (
  SELECT *, clicks / reveals AS ctr,
         row_number() OVER (PARTITION BY day ORDER BY clicks / reveals DESC, clicks DESC, feed_id)::INTEGER AS pos FROM d)
WHERE pos <= 10
"""


def json_codec(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's nine fields as a JSON object, its key count, and whether parsing it back
    gives exactly the stored values."""
    p = tables.table(spark, root, "feed_profiles", "feed_id", *FEED_FIELDS)
    record = F.struct(*FEED_FIELDS)
    j = p.select("feed_id", record.alias("_rec"), F.to_json(record).alias("json"))
    back = F.from_json(F.col("json"), FEED_SCHEMA)
    return j.select(
        "feed_id", "json",
        F.json_object_keys(F.col("json")).alias("_keys"),
        (back == F.col("_rec")).alias("same"),
    ).select("feed_id", "json", F.size("_keys").alias("n_keys"), "same")


def topic_sink(spark: SparkSession, root: str, batch_id: int = 0) -> DataFrame:
    """Per-feed features published as unkeyed JSON messages to topic 'feed-features'.

    Messages are written to the topic folder as batch ``batch_id``; a replay of the batch
    overwrites it, so no extra messages appear. Returns the messages read back.
    """
    features = engagement_features(spark, root)
    msgs = topic.as_messages(features, "feed-features", F.to_json(F.struct(*features.columns)))
    folder = work_dir(spark, "topic_sink")
    topic.write_topic_batch(msgs, folder, batch_id)
    return topic.read_topic_batches(spark, folder).select("topic", "key", "value")


ROUTES = ("click", "reveal", "share")


def routed_sink(spark: SparkSession, root: str) -> DataFrame:
    """Each action written to the folder of its route (click, reveal, share, unknown), then
    read back; every action lands in exactly one route."""
    acts = tables.actions(spark, root, "action_id", "user_id", "feed_id", "action", "action_ms")
    route = F.when(F.col("kind").isin(*ROUTES), F.col("kind")).otherwise(F.lit("unknown"))
    routed = acts.select(route.alias("route"), "action_id", "user_id", "feed_id", "action", "action_ms")
    stored = materialize(routed, "routed_sink", partition_by=["route"])
    return stored.select("route", "action_id", "user_id", "feed_id", "action", "action_ms")


ROUTED_SINK_SQL = """
SELECT CASE WHEN lower(trim(action)) IN ('click', 'reveal', 'share') THEN lower(trim(action)) ELSE 'unknown' END AS route,
       action_id, user_id, feed_id, action, action_ms
FROM (SELECT DISTINCT ON (action_id) * FROM feed_actions ORDER BY action_id)
"""

"""What to show next: feeds alike in who clicks them, and how likely an impression is to be clicked."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.engagement import FEED_FIELDS, clicks_and_reveals
from eventide.plans.impressions import ACTIONS_SQL, USER_FIELDS, click_attribution, impression_features
from eventide.sources.tables_io import materialize

RELATED = 10
LAST_DAY_MS = 1_772_928_000_000   # 2026-03-08 00:00 UTC
PENALTY = 0.0005                  # on the sum of squared weights


def alike(clicks: DataFrame, most: int = RELATED) -> DataFrame:
    """For every feed of ``clicks`` (``user_id, feed_id``), up to ``most`` others with the highest cosine
    similarity of their sets of users; of equally similar ones, those with smaller ids.

    Users are shared out over the tasks, which add up the pairs of feeds that their users clicked before
    they shuffle them. The work grows with the squares of the numbers of feeds that users clicked.
    """
    clicked = materialize(clicks.distinct(), "clicked_feeds")
    users = clicked.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_users"))
    one, other = clicked.withColumnRenamed("feed_id", "a"), clicked.withColumnRenamed("feed_id", "b")
    pairs = one.join(other, "user_id").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both"))
    sized = pairs.join(users.toDF("a", "n_a"), "a").join(users.toDF("b", "n_b"), "b")

    def side(feed: str, related: str):
        return F.struct(F.col(feed).alias("feed_id"), F.col(related).alias("related_id"), F.col(f"n_{related}").alias("n_related"))

    both = sized.select("n_both", (F.col("n_both") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("similarity"),
                        F.inline(F.array(side("a", "b"), side("b", "a"))))
    # Squared similarities to one feed differ by n_both^2 / n_related alone. Its whole part and its fraction
    # order them exactly, where rounded square roots could tie or swap.
    square = F.col("n_both") * F.col("n_both")
    rest = square % F.col("n_related")
    best = Window.partitionBy("feed_id").orderBy(((square - rest) / F.col("n_related")).desc(), (rest / F.col("n_related")).desc(), "related_id")
    return both.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= most).select(
        "feed_id", "pos", "related_id", "n_both", "similarity",
    )


def related_feeds(spark: SparkSession, root: str) -> DataFrame:
    """For every clicked feed, the ten feeds most alike in who clicks them."""
    clicks = clicks_and_reveals(spark, root, "user_id", "feed_id").where("kind = 'click' AND user_id IS NOT NULL")
    return alike(clicks.select("user_id", "feed_id"))


RELATED_FEEDS_SQL = f"""{ACTIONS_SQL}, c AS (
  SELECT DISTINCT user_id, feed_id FROM a WHERE kind = 'click' AND user_id IS NOT NULL
), u AS (SELECT feed_id, count(*) AS n FROM c GROUP BY feed_id), p AS (
  SELECT x.feed_id, y.feed_id AS related_id, count(*) AS n_both FROM c x JOIN c y ON x.user_id = y.user_id AND x.feed_id <> y.feed_id
  GROUP BY ALL
), s AS (
  SELECT p.*, n_both / sqrt(f.n * r.n) AS similarity,
         row_number() OVER (PARTITION BY p.feed_id ORDER BY CAST(n_both * n_both AS DOUBLE) / r.n DESC, related_id) AS pos
  FROM p JOIN u f ON f.feed_id = p.feed_id JOIN u r ON r.feed_id = related_id
)
SELECT feed_id, CAST(pos AS INT) AS pos, related_id, n_both, similarity FROM s WHERE pos <= 10
"""


def click_probability(training: DataFrame, scored: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Add ``p_click`` to ``scored`` by logistic regression of ``clicked`` on the array ``x`` over ``training``,
    with ``penalty`` times the sum of squared weights. If all outcomes are equal, it is that outcome, 0 or 1;
    without any, null."""
    seen = training.agg(F.min(F.col("clicked").cast("double")), F.max(F.col("clicked").cast("double"))).first()
    if seen[0] == seen[1]:
        return scored.withColumn("p_click", F.lit(seen[0]).cast("double"))
    # The estimator halves its penalty. Weights are penalised as they are, not those of standardised columns.
    fit = LogisticRegression(featuresCol="v", labelCol="label", regParam=2 * penalty, standardization=False, tol=1e-14, maxIter=1000)
    model = fit.fit(training.select(array_to_vector("x").alias("v"), F.col("clicked").cast("double").alias("label")))
    # Scored by columns, so that the returned rows carry the weights alone and not the model with its summary.
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    products = F.zip_with("x", weights, lambda x, w: x * w)
    margin = F.aggregate(products, F.lit(float(model.intercept)), lambda total, x: total + x)
    return scored.withColumn("p_click", 1 / (1 + F.exp(-margin)))


def click_prediction(spark: SparkSession, root: str, since_ms: int = LAST_DAY_MS) -> DataFrame:
    """How likely each impression from ``since_ms`` on is to be clicked, learnt from the impressions and
    clicks before it, with whether it was."""
    counts = [F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))) for c in (*FEED_FIELDS, *USER_FIELDS)]
    shown = impression_features(spark, root).select("action_id", "action_ms", F.array(*counts).alias("x"))
    credited = click_attribution(spark, root).where("reveal_id IS NOT NULL")
    first = credited.groupBy(F.col("reveal_id").alias("action_id")).agg(F.min("action_ms").alias("click_ms"))
    examples = materialize(shown.join(first, "action_id", "left"), "click_examples")

    earlier = F.col("action_ms") < since_ms
    training = examples.where(earlier).select("x", F.coalesce(F.col("click_ms") < since_ms, F.lit(False)).alias("clicked"))
    scored = examples.where(~earlier).select("action_id", F.col("click_ms").isNotNull().alias("clicked"), "x")
    return click_probability(training, scored).drop("x")

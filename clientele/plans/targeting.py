"""Whom to address: segments of similar customers, and who will answer a campaign."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.rows import row_total
from clientele.operators.features import PopulationScaler, apply_scaling, scale_stats
from clientele.operators.windows import global_rank
from clientele.plans.customers import current_customers
from clientele.plans.models import model_input
from clientele.session import run_path, stored
from clientele.sources.tables import CAMPAIGN_FLAGS, PRODUCT_COLUMNS, PURCHASE_COLUMNS, TEXT_COLUMNS

BEHAVIOUR = ["recency", *PRODUCT_COLUMNS, *PURCHASE_COLUMNS]
SETTLED = 0.001                                    # share of customers that may still lie nearer to another mean
MAX_TURNS = 100

ANSWER_NUMBERS = ["year_birth", "income", "enrolled", *BEHAVIOUR, "total_spend", "log_spend", *CAMPAIGN_FLAGS, "complain"]
GROUPS = 10


def _constant(centres: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in centre]) for centre in centres])


def _apart(centre: Column) -> Column:
    """Euclidean distance of ``_x`` from a centre."""
    squares = F.zip_with("_x", centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    """Distance from and number (from 0) of the nearest centre; ties go to the first."""
    return F.array_min(F.transform(_constant(centres), lambda centre, i: F.struct(
        _apart(centre).alias("distance"), i.alias("place"))))


def _scaled(customers: DataFrame, stats: dict) -> DataFrame:
    """With ``_x``: the behaviour in standard deviations from the mean, as one array; missing counts as the mean."""
    scaled = apply_scaling(customers.select("*", *[F.col(c).alias(f"_{c}") for c in stats]),
                           {f"_{c}": s for c, s in stats.items()})
    return scaled.select(*customers.columns, F.array(*[F.coalesce(f"_{c}", F.lit(0.0)) for c in stats]).alias("_x"))


def find_segments(customers: DataFrame, k: int = 5, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Divide customers into ``k`` segments of similar behaviour.

    Returns the customers (id, segment, distance from the segment's mean) and the
    segments: segment, customers, the mean of each behaviour column, and what
    ``assign_segments`` needs.  Seeded k-means gives the first centres.  Means then
    move until nearly all customers are nearest to their own.  A segment that has lost
    all its members starts again at the customer farthest from any mean, so none
    is empty if there are ``k`` different behaviours.  Number 1 spends most.
    """
    stats = scale_stats(customers, BEHAVIOUR)
    spend = row_total(PRODUCT_COLUMNS).cast("double").alias("spend")
    points = _scaled(customers, stats).select("id", spend, *BEHAVIOUR, "_x")
    points = model_input(stored(points.withColumns({f"x{i}": F.col("_x")[i] for i in range(len(BEHAVIOUR))})))
    size = points.count()
    if not size:
        centres = []
    else:
        names = [f"x{i}" for i in range(len(BEHAVIOUR))]
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(points)
        centres = [c.tolist() for c in KMeans(k=k, seed=seed, maxIter=50).fit(vectors).clusterCenters()]
    groups = []
    for _ in range(MAX_TURNS if centres else 0):
        near = points.withColumn("_near", _nearest(centres))      # cheaper to find again than to store each turn
        groups = near.groupBy("_near.place").agg(
            F.count("*").alias("customers"), F.avg("spend").alias("spend"),
            F.array(*[F.round(F.avg(F.col("_x")[i]), 9) for i in range(len(BEHAVIOUR))]).alias("mean"),
            F.max(F.struct("_near.distance", "_x")).alias("farthest"),
            *[F.avg(c).alias(c) for c in BEHAVIOUR]).orderBy("place").collect()
        means = [g["mean"] for g in groups]
        far = max(g["farthest"] for g in groups)
        if len(groups) < k and far["distance"] > 1e-9:
            centres = [*means, far["_x"]]
            continue
        own = _looked_up("_near.place", {g["place"]: i for i, g in enumerate(groups)})
        moved = near.where(_nearest(means)["place"] != own).count()
        if moved <= SETTLED * size:
            break
        centres = means
    order = sorted(groups, key=lambda g: (-g["spend"], g["mean"]))
    number = {g["place"]: i + 1 for i, g in enumerate(order)}
    schema = (f"segment int, customers long, {', '.join(f'{c} double' for c in BEHAVIOUR)}, "
              "mean array<double>, behaviour_mean array<double>, behaviour_std array<double>")
    scale = [[float(stats[c][i] or 0.0) for c in BEHAVIOUR] for i in (0, 1)]
    segments = customers.sparkSession.createDataFrame(
        [(number[g["place"]], g["customers"], *[g[c] for c in BEHAVIOUR], g["mean"], *scale) for g in order], schema)
    if not groups:
        return customers.select("id", F.lit(1).alias("segment"), F.lit(0.0).alias("distance")), segments
    segment = _looked_up("_near.place", number)
    own_mean = F.element_at(_constant([g["mean"] for g in order]), segment)
    return near.select("id", segment.alias("segment"), _apart(own_mean).alias("distance")), segments


def _looked_up(column: str, mapping: dict[int, int]) -> Column:
    return F.coalesce(*[F.when(F.col(column) == a, F.lit(b)) for a, b in mapping.items()])


def assign_segments(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """id, segment and distance of customers by the means saved in ``segments``."""
    rows = segments.orderBy("segment").collect()
    stats = {c: (rows[0]["behaviour_mean"][i], rows[0]["behaviour_std"][i]) for i, c in enumerate(BEHAVIOUR)}
    near = _scaled(customers, stats).withColumn("_near", _nearest([r["mean"] for r in rows]))
    return near.select("id", (F.col("_near.place") + 1).alias("segment"), F.col("_near.distance").alias("distance"))


def customer_segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Segment of every current customer; writes the segments' profile and means."""
    customers = stored(current_customers(spark, data_dir, ["id", *BEHAVIOUR]))
    members, segments = find_segments(customers, k, seed)
    folder = run_path(spark, "customer_segments", data_dir)
    segments.coalesce(1).write.parquet(f"{folder}/segments")
    members.write.parquet(f"{folder}/members")
    return spark.read.parquet(f"{folder}/members")


def _answer_features(customers: DataFrame) -> DataFrame:
    spend = row_total(PRODUCT_COLUMNS).cast("double")
    own = customers.withColumns({"enrolled": F.unix_date("enrollment_date"), "total_spend": spend,
                                 "log_spend": F.log1p(F.greatest(spend, F.lit(0.0)))})
    return own.select("id", "response", *TEXT_COLUMNS, *[F.col(c).cast("double").alias(c) for c in ANSWER_NUMBERS])


def fit_answer_model(customers: DataFrame) -> PipelineModel:
    """Logistic model of ``response`` on a customer's other columns; missing numbers count as average."""
    filled = ", ".join(f"coalesce({c}, 0D) AS _{c}" for c in ANSWER_NUMBERS)
    coded = [f"_{c}_code" for c in TEXT_COLUMNS]
    flags = [f"_{c}_flags" for c in TEXT_COLUMNS]
    return Pipeline(stages=[
        PopulationScaler(featureCols=ANSWER_NUMBERS, keyCol="id"),
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        StringIndexer(inputCols=TEXT_COLUMNS, outputCols=coded, handleInvalid="keep"),
        OneHotEncoder(inputCols=coded, outputCols=flags),
        VectorAssembler(inputCols=[*[f"_{c}" for c in ANSWER_NUMBERS], *flags], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="response", regParam=0.001, maxIter=200),
    ]).fit(model_input(stored(_answer_features(customers))))


def score_answers(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """id, response and score (0 to 1, higher: likelier to answer) of customers."""
    scored = model.transform(_answer_features(customers))
    return scored.select("id", "response", F.round(vector_to_array("probability")[1], 12).alias("score"))


def lift_by_decile(scored: DataFrame) -> DataFrame:
    """Responses in ten groups of falling score (ties: the smaller id), against the rate of all.

    Sizes differ by one at most, larger groups first; empty groups have no row.
    """
    ranked = global_rank(scored, [F.desc("score"), F.asc("id")])
    size = scored.count()
    each, more = divmod(size, GROUPS)
    place = F.col("rank") - 1
    early = F.floor(place / (each + 1))
    late = F.lit(more) + F.floor((place - more * (each + 1)) / max(1, each))
    groups = ranked.groupBy((F.when(place < more * (each + 1), early).otherwise(late) + 1).cast("int").alias("decile")).agg(
        F.count("*").alias("customers"), F.sum("response").cast("long").alias("responses"))
    rate = F.col("responses") / F.col("customers")
    overall = (scored.agg(F.sum("response")).first()[0] or 0) / max(1, size)
    return groups.select("decile", "customers", "responses", rate.alias("response_rate"),
                         F.try_divide(rate, F.lit(float(overall))).alias("lift"))


def response_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better the top scores answer than everyone, on customers held out of the fit.

    Every fifth id is held out.  Saves the fitted model and a target list: the
    score of every current customer.
    """
    customers = stored(current_customers(spark, data_dir))
    held_out = F.pmod("id", F.lit(5)) == 0
    folder = run_path(spark, "response_targeting", data_dir)
    model = fit_answer_model(customers.where(~held_out))
    model.write().save(f"{folder}/model")
    score_answers(customers, model).select("id", "response", "score").write.parquet(f"{folder}/targets")
    return lift_by_decile(spark.read.parquet(f"{folder}/targets").where(held_out))

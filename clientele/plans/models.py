"""Drivers of in-store purchases: feature table, preparation, models and rankings.

The model input is every current customer (ages over 120 blanked, the
placeholder income removed) with store purchases as the target and 21
numeric features.  Missing features are filled from the five nearest
customers, then standardised; lasso, ridge, univariate F tests and a
random forest rank the features.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.operators.columns import exclude_values
from clientele.operators.features import impute_scale_pipeline, standardize as scale_columns
from clientele.operators.inference import dispersion_index as dispersion
from clientele.operators.inference import f_test as univariate_f_test
from clientele.operators.knn import knn_impute as neighbour_fill
from clientele.plans.customers import AS_OF_YEAR, CURRENT_CUSTOMERS_SQL, INCOME_SENTINEL
from clientele.plans.profile import cleaned_profile_frame
from clientele.session import cut_lineage, run_path, stored
from clientele.sources.tables import CAMPAIGN_FLAGS, OTHER_FLAGS, PRODUCT_COLUMNS, read_records

TARGET = "num_store"
KEY = "id"
# The 21 model features, in model order.
FEATURES = ["age", "age_at_enrollment", "income", "recency", *PRODUCT_COLUMNS,
            "num_deals", "num_web", "num_catalog", "num_web_visits", *CAMPAIGN_FLAGS, *OTHER_FLAGS]
LASSO_ALPHA = 0.01
RIDGE_ALPHA = 1.0
FOREST_TREES = 100
FOREST_DEPTH = 10
FOREST_SEED = 42
SCORING_ALPHA = 1.0                                # of the lasso that scores new customers
NEW_SINCE = "2014-09-01 00:00:00"
ROWS_PER_PARTITION = 5_000
MAX_MODEL_PARTITIONS = 2_000
FOREST_PARTITIONS = 6                              # of a large forest's input, at least
FOREST_PARTITION_ROWS = 200_000


def store_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target and 21 features per current customer, placeholder income removed."""
    profile = cleaned_profile_frame(spark, data_dir)
    kept = exclude_values(profile, {"income": [INCOME_SENTINEL]})
    return kept.select(KEY, TARGET, *FEATURES)


STORE_FEATURE_TABLE_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
aged AS (SELECT *, {AS_OF_YEAR} - year_birth AS a,
                CAST(year(enrollment_date) AS BIGINT) - year_birth AS ae FROM current_customers)
SELECT id, num_store, CASE WHEN a > 120 THEN NULL ELSE a END AS age,
       CASE WHEN a > 120 THEN NULL ELSE ae END AS age_at_enrollment, income, recency,
       mnt_wines, mnt_fruits, mnt_meat, mnt_fish, mnt_sweets, mnt_gold,
       num_deals, num_web, num_catalog, num_web_visits,
       accepted_cmp3, accepted_cmp4, accepted_cmp5, accepted_cmp1, accepted_cmp2, response, complain
FROM aged WHERE income IS NULL OR income <> 666666
"""


def dispersion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance-to-mean ratio of each model feature before imputation and scaling."""
    return dispersion(store_feature_table(spark, data_dir), FEATURES)


DISPERSION_INDEX_SQL = f"""
WITH features AS ({STORE_FEATURE_TABLE_SQL}),
wide AS (SELECT {", ".join(f"CASE WHEN avg({f}) = 0 THEN NULL ELSE var_samp({f}) / avg({f}) END AS {f}"
                           for f in FEATURES)} FROM features)
SELECT * FROM wide UNPIVOT INCLUDE NULLS (dispersion_index FOR feature IN ({", ".join(FEATURES)}))
"""


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features with missing cells filled from the five nearest customers."""
    table = store_feature_table(spark, data_dir)
    return neighbour_fill(table, FEATURES, KEY, k=5, keep=[TARGET]).select(KEY, TARGET, *FEATURES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features standardised with the population std; nulls kept."""
    table = store_feature_table(spark, data_dir)
    scaled = scale_columns(table, FEATURES)
    return scaled.select(KEY, TARGET, *[F.col(f).cast("double").alias(f) for f in FEATURES])


STANDARDIZE_SQL = f"""
WITH features AS ({STORE_FEATURE_TABLE_SQL}),
s AS (SELECT {", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURES)} FROM features)
SELECT id, num_store, {", ".join(
    f"CASE WHEN {f} IS NULL THEN NULL WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS {f}"
    for f in FEATURES)}
FROM features, s
"""


def fit_prepared_matrix(table: DataFrame, model_dir: str,
                        lasso_alpha: float | None = None) -> tuple[DataFrame, PipelineModel]:
    """Fit impute-then-scale on ``table``, save the fitted pipeline, apply it.

    With ``lasso_alpha`` the pipeline ends in a lasso for store purchases, whose
    predictions it adds as ``predicted``.

    The stages are fitted in order on the same rows, reusing the imputed
    table for the scaler and the output, so neighbours are searched once.
    The fitted pipeline (neighbour imputer with its donor rows, and the
    scaler's means and deviations) is saved under ``model_dir`` so new rows
    can be prepared the same way later.
    """
    imputer, scaler = impute_scale_pipeline(FEATURES, KEY, f"{model_dir}/donors").getStages()
    imputer_model = imputer.fit(table)
    imputed = stored(imputer_model.transform(table))
    scaler_model = scaler.fit(imputed)
    stages = [imputer_model, scaler_model]
    prepared = scaler_model.transform(imputed)
    if lasso_alpha is not None:
        regression = fit_lasso(model_input(prepared), FEATURES, TARGET, lasso_alpha).setPredictionCol("predicted")
        stages += [VectorAssembler(inputCols=FEATURES, outputCol="_features"), regression]
    model = PipelineModel(stages=stages)
    model.write().save(f"{model_dir}/pipeline")
    return prepared.select(KEY, TARGET, *[F.col(f).cast("double").alias(f) for f in FEATURES]), model


def prepared_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features imputed then standardised by one fitted, saved pipeline."""
    table = stored(store_feature_table(spark, data_dir))
    prepared, _ = fit_prepared_matrix(table, run_path(spark, "feature_pipeline", data_dir))
    return prepared


def model_input(df: DataFrame) -> DataFrame:
    """Persist a model table hash-partitioned and sorted by id.

    Fits read it many times (one pass per tree level, one fit per
    elimination round).  The number of partitions follows from the number of
    rows alone, so a seeded forest repeats exactly on a cluster of any size.
    ``df`` is read twice, so it should come from a stored table.
    """
    parts = min(MAX_MODEL_PARTITIONS, 1 + df.count() // ROWS_PER_PARTITION)
    return cut_lineage(df.repartition(parts, KEY).sortWithinPartitions(KEY))


def _prepared(spark, data_dir) -> DataFrame:
    return model_input(prepared_feature_matrix(spark, data_dir))


def f_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariate F statistic and p-value of each imputed feature against store purchases."""
    filled = stored(knn_impute(spark, data_dir))
    return univariate_f_test(filled, FEATURES, TARGET)


def _assembled(df: DataFrame, features) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)


def _coefficients(spark, model, features) -> DataFrame:
    rows = [(f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_lasso(prepared: DataFrame, features, target: str, alpha: float = LASSO_ALPHA):
    """Minimise ``RSS / (2n) + alpha * |w|_1`` (intercept unpenalised).

    MLlib's elastic net with ``elasticNetParam=1`` has exactly this
    objective; ``standardization=False`` keeps the penalty on the given
    scale.  The optimiser runs as distributed gradient aggregations.
    """
    lr = LinearRegression(featuresCol="_features", labelCol=target, regParam=alpha,
                          elasticNetParam=1.0, standardization=False, fitIntercept=True,
                          maxIter=10_000, tol=1e-12)
    return lr.fit(_assembled(prepared, features))


def fit_ridge(prepared: DataFrame, features, target: str, alpha: float = RIDGE_ALPHA):
    """Minimise ``RSS + alpha * |w|^2`` (intercept unpenalised), exactly.

    MLlib's normal-equation solver minimises ``RSS / (2n) + reg / 2 * |w|^2``
    after scaling the label by its population std, so ``reg = alpha *
    std(y) / n`` gives the same minimiser; the Gram matrix is one
    distributed aggregation.
    """
    stats = prepared.agg(F.count("*").alias("n"),
                         F.stddev_pop(F.col(target).cast("double")).alias("s")).collect()[0]
    reg = alpha * (stats["s"] or 1.0) / max(stats["n"], 1)
    lr = LinearRegression(featuresCol="_features", labelCol=target, regParam=reg,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True,
                          solver="normal")
    return lr.fit(_assembled(prepared, features))


def lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1-regularised fit (alpha 0.01) of store purchases on the prepared features."""
    prepared = _prepared(spark, data_dir)
    return _coefficients(spark, fit_lasso(prepared, FEATURES, TARGET), FEATURES)


def ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-regularised fit (alpha 1) of store purchases on the prepared features."""
    prepared = _prepared(spark, data_dir)
    return _coefficients(spark, fit_ridge(prepared, FEATURES, TARGET), FEATURES)


def driver_report(table: DataFrame, filled: DataFrame, prepared: DataFrame) -> DataFrame:
    """Dispersion, lasso and ridge coefficients, F and p per feature, ranked by F."""
    spark = table.sparkSession
    disp = dispersion(table, FEATURES)
    las = _coefficients(spark, fit_lasso(prepared, FEATURES, TARGET), FEATURES).withColumnRenamed(
        "coefficient", "lasso_coef")
    rid = _coefficients(spark, fit_ridge(prepared, FEATURES, TARGET), FEATURES).withColumnRenamed(
        "coefficient", "ridge_coef")
    ft = univariate_f_test(filled, FEATURES, TARGET)
    joined = disp.join(las, "feature").join(rid, "feature").join(ft, "feature")
    order = Window.orderBy(F.col("f_stat").desc_nulls_last(), F.col("feature"))
    return joined.select(
        "feature", F.row_number().over(order).cast("int").alias("rank"), "dispersion_index",
        "lasso_coef", "ridge_coef", "f_stat", "p_value")


def store_driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers of store purchases and write the report table."""
    table = stored(store_feature_table(spark, data_dir))
    filled = stored(neighbour_fill(table, FEATURES, KEY, k=5, keep=[TARGET]))
    prepared = model_input(scale_columns(filled, FEATURES))
    report = driver_report(table, filled, prepared)
    path = run_path(spark, "store_driver_report", data_dir)
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def forest_input(prepared: DataFrame, features, target: str) -> DataFrame:
    """A model table laid out for forests: few partitions, in which customers alike lie side by side.

    At each level of a forest every partition sends statistics of all open tree nodes,
    however few rows it has.  Each row counts in one node per tree.  Rows in the same leaf
    of a single tree mostly share these nodes, so they stay in the processor's cache.
    Small tables are left as they are.
    """
    rows = prepared.count()
    parts = max(FOREST_PARTITIONS, 1 + rows // FOREST_PARTITION_ROWS)
    if rows < parts * ROWS_PER_PARTITION:
        return prepared
    tree = DecisionTreeRegressor(featuresCol="_features", labelCol=target, maxDepth=FOREST_DEPTH,
                                 seed=FOREST_SEED, leafCol="_leaf").fit(_assembled(prepared, features))
    placed = tree.transform(_assembled(prepared, features)).select(*prepared.columns, "_leaf")
    return cut_lineage(placed.repartition(parts, KEY).sortWithinPartitions("_leaf", KEY).drop("_leaf"))


def fit_forest(prepared: DataFrame, features, target: str, trees: int = FOREST_TREES,
               depth: int = FOREST_DEPTH, seed: int = FOREST_SEED):
    """A seeded regression forest considering every feature at each split."""
    rf = RandomForestRegressor(featuresCol="_features", labelCol=target, numTrees=trees,
                               maxDepth=depth, featureSubsetStrategy="all", subsamplingRate=1.0,
                               bootstrap=True, seed=seed, maxMemoryInMB=1024, cacheNodeIds=True,
                               checkpointInterval=-1)
    return rf.fit(_assembled(prepared, features))


def forest_importances(prepared: DataFrame, features, target: str, **forest) -> list[float]:
    """Impurity importances of the features in a seeded forest."""
    return [float(v) for v in fit_forest(prepared, features, target, **forest).featureImportances.toArray()]


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each prepared feature in a seeded 100-tree regression forest."""
    prepared = forest_input(_prepared(spark, data_dir), FEATURES, TARGET)
    imp = forest_importances(prepared, FEATURES, TARGET)
    return spark.createDataFrame(list(zip(FEATURES, imp)), "feature string, importance double")


def eliminate_features(prepared: DataFrame, features, target: str, keep: int = 1,
                       **forest) -> list[tuple[str, int]]:
    """Recursive elimination: refit and drop the least important feature.

    Ties drop the feature later in ``features`` order.  Returns
    ``(feature, rank)`` with the survivors ranked 1 and the first dropped
    ranked last.  Every round fits on the same persisted table.  Spark deletes
    a round's shuffle files once the driver has collected its garbage, so that
    is asked for after each round.
    """
    remaining = list(features)
    ranks = {}
    next_rank = len(features)
    while len(remaining) > keep:
        imp = forest_importances(prepared, remaining, target, **forest)
        worst = min(range(len(remaining)), key=lambda i: (imp[i], -i))
        ranks[remaining.pop(worst)] = next_rank
        next_rank -= 1
        prepared.sparkSession.sparkContext._jvm.System.gc()
    for f in remaining:
        ranks[f] = 1
    return [(f, ranks[f]) for f in features]


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features for store purchases by recursive forest-based elimination."""
    prepared = forest_input(_prepared(spark, data_dir), FEATURES, TARGET)
    ranks = eliminate_features(prepared, FEATURES, TARGET)
    return spark.createDataFrame(ranks, "feature string, rank int")



def holdout_errors(table: DataFrame, held_out: Column, model_dir: str) -> DataFrame:
    """Error of the lasso, ridge and forest fits on rows that none of them has seen.

    ``table`` is a store feature table.  Neighbours, means and deviations come from
    the training rows alone, for the held-out rows too.  One row: train_rows,
    test_rows, and per model rmse and r2 (null where the held-out target is constant).
    """
    table = stored(table.withColumn("_apart", held_out))
    _, preparation = fit_prepared_matrix(table.where("not _apart").drop("_apart"), model_dir)
    prepared = stored(preparation.transform(table).select(
        KEY, TARGET, "_apart", *[F.col(f).cast("double").alias(f) for f in FEATURES]))
    train = model_input(prepared.where("not _apart"))
    rows = _assembled(prepared.where("_apart"), FEATURES)
    models = {"lasso": fit_lasso(train, FEATURES, TARGET), "ridge": fit_ridge(train, FEATURES, TARGET),
              "forest": fit_forest(forest_input(train, FEATURES, TARGET), FEATURES, TARGET)}
    for name, model in models.items():
        rows = model.setPredictionCol(name).transform(rows)
    target = F.col(TARGET).cast("double")
    spread = F.var_pop(target)
    figures = []
    for name in models:
        error = F.avg((target - F.col(name)) ** 2)
        figures += [F.sqrt(error).alias(f"{name}_rmse"), (1 - F.try_divide(error, spread)).alias(f"{name}_r2")]
    return rows.agg(F.lit(train.count()).alias("train_rows"), F.count("*").alias("test_rows"), *figures)


def store_driver_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the store purchase models; every fifth id is held out."""
    return holdout_errors(store_feature_table(spark, data_dir), F.pmod(F.col(KEY), F.lit(5)) == 0,
                          run_path(spark, "holdout_preparation", data_dir))


def score_customers(table: DataFrame, model_dir: str) -> DataFrame:
    """Predict store purchases with a saved pipeline, without fitting anything."""
    return PipelineModel.load(f"{model_dir}/pipeline").transform(table).select(KEY, TARGET, "predicted")


def score_new_customers(spark: SparkSession, data_dir: str, new_since: str = NEW_SINCE,
                        alpha: float = SCORING_ALPHA) -> DataFrame:
    """Predicted store purchases of customers first seen from ``new_since`` on.

    The model is fitted on all other customers and saved first, then loaded to score.
    """
    table = stored(store_feature_table(spark, data_dir))
    first_seen = read_records(spark, data_dir).groupBy(KEY).agg(F.min("extracted_at").alias("_first"))
    new = stored(first_seen.where(F.col("_first") >= F.lit(new_since).cast("timestamp_ntz")).select(KEY))
    model_dir = run_path(spark, "store_purchase_model", data_dir)
    fit_prepared_matrix(table.join(new, KEY, "left_anti"), model_dir, alpha)
    return score_customers(table.join(new, KEY, "left_semi"), model_dir)

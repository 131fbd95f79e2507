"""Yield models with one constant per crop: tested year by year on what was known, and compared by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.numeric import is_finite_double, utc_year
from harvestlake.operators import least_squares as ls
from harvestlake.operators.features import attach_group_values
from harvestlake.operators.models import FLAG_FEATURES, LABEL, NUMERIC_FEATURES
from harvestlake.session import checkpoint_dir

INPUTS = [*FLAG_FEATURES, *NUMERIC_FEATURES]
VARIABLES = [*INPUTS, LABEL]


def usable_rows(df: DataFrame, *kept: str) -> DataFrame:
    """Crop, the inputs and the yield as doubles, and the columns ``kept``; rows that lack any of the former go."""
    rows = df.where(F.col("Crop").isNotNull())
    for name in FLAG_FEATURES:
        rows = rows.withColumn(name, F.col(name).cast("int"))
    for name in VARIABLES:
        rows = rows.where(is_finite_double(name))
    return rows.select("Crop", *(F.col(v).cast("double").alias(v) for v in VARIABLES), *kept)


def known_years(obs: DataFrame) -> DataFrame:
    """Each version of an observation with the years that it can teach and test.

    It teaches the years from ``first_year`` to ``last_year`` (9999 if never replaced): it was recorded and
    loaded before they began, and no newer version was. ``test_year`` is the year recorded, for final versions.
    """
    after = F.lead("loaded_at").over(Window.partitionBy("obs_id").orderBy("loaded_at"))
    years = obs.withColumn("next_loaded", after).withColumn("recorded", utc_year("recorded_at"))
    return (years.where(F.col("recorded").isNotNull())
            .withColumn("first_year", F.greatest(utc_year("loaded_at"), "recorded") + 1)
            .withColumn("last_year", F.coalesce(utc_year("next_loaded"), F.lit(9999)))
            .withColumn("test_year", F.when(F.col("next_loaded").isNull(), F.col("recorded"))))


def yearly_backtest(obs: DataFrame) -> DataFrame:
    """Per year: how well a model of the yield, fitted to what was known before the year, predicts that year.

    Columns: year, ``n_train``, ``n_test``, ``rmse_model`` and ``rmse_baseline``, the error of the crop's mean yield.
    A version teaches a stretch of years, so its products are summed once for that stretch and not
    once a year. Test rows of a crop that nothing was known of are left out.
    """
    checkpoint_dir(obs.sparkSession)
    rows = usable_rows(known_years(obs), "first_year", "last_year", "test_year").checkpoint(eager=True)
    latest = rows.agg(F.max("test_year")).first()[0]
    if latest is None:
        latest = 0
    teaching = rows.withColumn("last_year", F.least("last_year", F.lit(latest))).where("first_year <= last_year")
    centres = ls.medians(teaching, VARIABLES)
    stretches = ls.product_sums(teaching, ["first_year", "last_year", "Crop"], VARIABLES, centres)
    yearly = stretches.withColumn("year", F.explode(F.sequence("first_year", "last_year")))
    models = ls.fit(yearly, "year", "Crop", VARIABLES, centres).checkpoint(eager=True)
    tests = rows.where(F.col("test_year").isNotNull()).withColumnRenamed("test_year", "year").drop("first_year", "last_year")
    tests = attach_group_values(tests, models, ["year", "Crop"], models.count()).where(F.col("n_rows").isNotNull())
    root_mean_square = lambda error: F.sqrt(F.avg(error * error))
    errors = tests.groupBy("year").agg(
        F.count("*").alias("n_test"), root_mean_square(F.col(LABEL) - ls.predicted(INPUTS)).alias("rmse_model"),
        root_mean_square(F.col(LABEL) - F.col("mean")).alias("rmse_baseline"))
    return (errors.join(models.groupBy("year").agg(F.sum("n_rows").alias("n_train")), "year")
            .select("year", "n_train", "n_test", "rmse_model", "rmse_baseline"))


def models_by_region(latest: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Per Region: the held-out error of its own model of the yield, beside that of one model for all regions.

    Rows whose obs_id is divisible by ``holdout_modulus`` are tested, if their crop occurs among the region's
    training rows. Columns: Region, ``n_train``, ``n_test``, ``rmse_own``, ``r2_own`` and ``rmse_pooled``; NULL without
    tests or where the training rows don't determine the model, ``r2_own`` also where all tested yields are equal.
    """
    checkpoint_dir(latest.sparkSession)
    test = (F.col("obs_id") % holdout_modulus == 0).alias("test")
    rows = usable_rows(latest.withColumn("test", test), "Region", "test").checkpoint(eager=True)
    training = rows.where("NOT test")
    centres = ls.medians(training, VARIABLES)
    groups = ls.product_sums(training, ["Region", "Crop"], VARIABLES, centres).withColumn("all", F.lit(0)).checkpoint(eager=True)
    own = ls.fit(groups, "Region", "Crop", VARIABLES, centres, only_unique=True)
    pooled = ls.fit(groups, "all", "Crop", VARIABLES, centres, only_unique=True)
    pooled = pooled.select("Crop", F.col("slopes").alias("pooled_slopes"), F.col("constant").alias("pooled_constant"))
    tests = attach_group_values(rows.where("test"), own, ["Region", "Crop"]).where(F.col("n_rows").isNotNull())
    tests = (tests.withColumn("own", F.col(LABEL) - ls.predicted(INPUTS)).select("Region", "Crop", *VARIABLES, "own"))
    tests = attach_group_values(tests, pooled, ["Crop"]).withColumnsRenamed({"pooled_slopes": "slopes", "pooled_constant": "constant"})
    errors = tests.withColumn("pooled", F.col(LABEL) - ls.predicted(INPUTS)).groupBy("Region").agg(
        F.count("*").alias("n_test"), F.avg(F.col("own") ** 2).alias("own"), F.avg(F.col("pooled") ** 2).alias("pooled"),
        F.when(F.min(LABEL) < F.max(LABEL), F.var_pop(LABEL)).alias("spread"))
    counts = rows.groupBy("Region").agg(F.count_if(~F.col("test")).alias("n_train"))
    return attach_group_values(counts, errors, ["Region"]).select(
        "Region", "n_train", F.coalesce("n_test", F.lit(0).cast("long")).alias("n_test"), F.sqrt("own").alias("rmse_own"),
        (1 - F.col("own") / F.col("spread")).alias("r2_own"), F.sqrt("pooled").alias("rmse_pooled"))

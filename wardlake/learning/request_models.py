"""Request models trained on data before a cutoff year and applied from that year onward."""

from __future__ import annotations

from itertools import count, takewhile

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, lit

from wardlake.functions.measures import sum_or_zero
from wardlake.functions.periods import MICROS_PER_HOUR, micros_between
from wardlake.models.readers import current_requests, read_keyed_requests
from wardlake.reports.agencies import HAS_VALID_TIMESTAMPS
from wardlake.sources.scratch import materialize, materialize_measured, scratch_path

FIRST_PREDICTED_YEAR = 2024

SLOW_HOURS = 168

INTAKE_FEATURES = {
    "office": "agency",
    "subject": "lower(trim(complaint_type))",
    "detail": "concat(lower(trim(complaint_type)), '/', complaint_descriptor)",
    "place": "borough",
}
"""Classifier features, limited to values known at intake to avoid target leakage."""

NUM_HASHED_FEATURES = 2**15
PRIOR_PRECISION = 3.0
"""L2 penalty for the whole training set. Shrinks estimates for rare categories toward their peers."""

GROWTH_PRIOR = 3_000
"""Approximate complaint count at which a type's own growth rate has the same weight as the citywide rate."""

HARMONICS = range(1, 7)


def predict_slow_probabilities(
    requests: DataFrame, cutoff_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Predict the probability of staying open for more than a week, for requests created in or after `cutoff_year`.

    Fits a logistic regression on earlier requests. All features are categorical, so training iterates over
    distinct combinations weighted by count instead of individual requests.
    """
    closed_late = (
        micros_between("created_at", "closed_at") > SLOW_HOURS * MICROS_PER_HOUR
    )
    examples = materialize(
        requests.filter(HAS_VALID_TIMESTAMPS).select(
            "request_id",
            (isnull("closed_at") | closed_late).alias("is_slow"),
            F.expr(f"year(created_at) < {cutoff_year:d} AS is_training"),
            *(F.expr(expr).alias(name) for name, expr in INTAKE_FEATURES.items()),
        )
    )
    train = materialize_measured(
        examples.filter("is_training")
        .groupBy(*INTAKE_FEATURES, F.expr("int(is_slow) AS label"))
        .count(),
        requests=sum_or_zero("count"),
        slow=sum_or_zero(F.expr("label * count")),
    )
    test_df = examples.filter("NOT is_training")
    total = train.measures["requests"]
    num_slow = train.measures["slow"]
    if num_slow in (0, total):
        return test_df.select(
            "request_id",
            "is_slow",
            lit((num_slow + 1) / (total + 2)).alias("slow_probability"),
        )

    hasher = FeatureHasher(
        inputCols=list(INTAKE_FEATURES),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / total,
        standardization=False,
        maxIter=30,
    )
    # Save and reload to drop the training summary, which would be serialized into every task along with its session.
    model_path = scratch_path(requests.sparkSession, "model")
    regression.fit(hasher.transform(train.frame)).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(test_df)
    )
    return scored.select(
        "request_id",
        "is_slow",
        vector_to_array(col("probability"))[1].alias("slow_probability"),
    )


def slow_request_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at intake whether a request will stay open for more than a week, alongside the actual outcome.

    The model is trained on requests created before 2024 and scores all later ones, using only agency, type,
    descriptor and borough. Requests that are still open are labelled slow.
    """
    columns = (
        "created_at",
        "closed_at",
        "agency",
        "complaint_type",
        "complaint_descriptor",
        "borough",
    )
    return predict_slow_probabilities(read_keyed_requests(spark, data_dir, *columns))


def _estimate_city_trend(history: DataFrame) -> tuple[int, float]:
    """Return the number of consecutive full years before the forecast (at least 1) and their citywide annual growth."""
    by_age = history.groupBy("age").agg(
        count_distinct("month").alias("months"), F.sum("count").alias("complaints")
    )
    full_years = {
        row.age: row.complaints for row in by_age.filter("months = 12").collect()
    }
    totals = [full_years[age] for age in takewhile(full_years.__contains__, count(1))]
    return max(len(totals), 1), (
        sum(totals[:-1]) / sum(totals[1:]) if len(totals) > 1 else 1.0
    )


def forecast_monthly_volume(
    requests: DataFrame, year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Forecast monthly complaint counts per type for `year`, using only earlier years.

    The forecast is level * growth * seasonality. Each type's growth is shrunk toward the citywide rate. Seasonality
    is a Fourier series over the months, with each harmonic damped by the fraction attributable to noise.
    """
    monthly_counts = materialize(
        requests.selectExpr(
            "complaint_type",
            f"{year:d} - year(created_at) AS age",
            "month(created_at) AS month",
        )
        .dropna()
        .groupBy("complaint_type", "age", "month")
        .count()
    )
    history = monthly_counts.filter("age >= 1")
    num_years, city_growth = _estimate_city_trend(history)

    def weighted_sum_sql(weight: str) -> str:
        return f"sum(IF(age <= {num_years}, count * {weight}, 0))"

    def angle_sql(k: int) -> str:
        return f"pi() * {k} * month / 6"

    def fourier_coefficient(trig_fn: str, k: int) -> Column:
        return F.expr(weighted_sum_sql(f"{trig_fn}({angle_sql(k)})")).alias(
            f"{trig_fn}_{k}"
        )

    growth_sql = (
        f"({weighted_sum_sql(f'int(age < {num_years})')} + {GROWTH_PRIOR * city_growth!r}D)"
        f" / ({weighted_sum_sql('int(age > 1)')} + {GROWTH_PRIOR})"
    )
    type_stats = history.groupBy("complaint_type").agg(
        F.expr(f"{weighted_sum_sql('1')} AS complaints"),
        F.expr(f"{growth_sql} AS growth"),
        *(
            fourier_coefficient(trig_fn, k)
            for k in HARMONICS
            for trig_fn in ("cos", "sin")
        ),
    )
    # Under pure noise, a harmonic's expected squared amplitude equals the number of complaints.
    seasonality_sql = " + ".join(
        f"{1 if k == 6 else 2} * greatest(0, 1 - try_divide(complaints, pow(cos_{k}, 2) + pow(sin_{k}, 2)))"
        f" * (cos_{k} * cos({angle_sql(k)}) + sin_{k} * sin({angle_sql(k)}))"
        for k in HARMONICS
    )
    exposure_sql = " + ".join(f"pow(growth, -{age})" for age in range(1, num_years + 1))
    return (
        type_stats.withColumn("month", F.expr("explode(sequence(1, 12))"))
        .join(monthly_counts.filter("age = 0"), ["complaint_type", "month"], "left")
        .selectExpr(
            "complaint_type",
            f"make_date({year:d}, month, 1) AS month_start",
            "coalesce(count, 0) AS actual_count",
            f"greatest(0D, complaints + {seasonality_sql}) / 12 / ({exposure_sql}) AS forecast_count",
        )
    )


def complaint_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year of forecast and actual monthly complaint volumes per type.

    One row per month of 2024 and complaint type seen before 2024. Forecasts use no data from 2024 onward.
    """
    return forecast_monthly_volume(
        current_requests(spark, data_dir, "complaint_type", "created_at")
    )

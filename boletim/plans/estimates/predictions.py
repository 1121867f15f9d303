"""Models trained on earlier censuses to predict the latest one.

Each returns the actual outcome alongside its prediction, so accuracy can be evaluated. The
outcome is masked before features are built to prevent target leakage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.census import (
    CURRENT_YEAR,
    DEPENDENCY,
    FACT_MEASURES,
    FLAGS,
    LOCATION,
    SCHOOL,
    SCHOOL_YEAR,
    YEAR,
)
from boletim.functions.numbers import number
from boletim.plans import job
from boletim.schools import (
    answer,
    school_quantity,
    school_year_window,
    select_school_year_rows,
    aggregate_school_years,
    total,
    year_number,
    value_at_year_offset,
)
from boletim.session import materialize
from boletim.sources.tables import read_table, read_tables

REGULARIZATION = 1e-3
# A yearly change in log size beyond this is more often a reporting error than real growth.
PLAUSIBLE_STEP = 0.2


@job
def internet_flag_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each school has internet access, to impute missing values."""
    return impute_internet(**read_tables(spark, data_dir, "escola", "matricula"))


def impute_internet(
    escola: DataFrame, matricula: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Predict internet access in `year` with logistic regression.

    Features are the school's prior internet flags, other facilities, category and size.
    """
    schools = aggregate_school_years(
        escola,
        dependency="tp_dependencia",
        location="tp_localizacao",
        computers=F.max(school_quantity("qt_computadores")),
        **{flag: answer(flag) for flag in FLAGS},
    ).join(_aggregate_school_sizes(matricula), SCHOOL_YEAR, "left")
    historical_flag = F.when(year_number() < year, F.col("in_internet"))
    prior_years_window = school_year_window().rowsBetween(Window.unboundedPreceding, -1)
    last_known_flag = F.last(historical_flag, ignorenulls=True).over(prior_years_window)
    features = [
        last_known_flag,
        ~last_known_flag,
        F.avg(historical_flag.cast("double")).over(prior_years_window) - 0.5,
        _clip(year_number() - year, 10),
        *_value_and_null_indicator(F.log1p("computers")),
        *_value_and_null_indicator(F.ln("enrolment")),
        *(F.col("dependency") == code for code in DEPENDENCY.labels),
        *(F.col("location") == code for code in LOCATION.labels),
        *(F.col(flag).cast("double") - 0.5 for flag in FLAGS if flag != "in_internet"),
    ]
    examples = _build_examples(
        schools.filter(year_number() <= year),
        features,
        label=historical_flag,
        is_target=year_number() == year,
        reported=F.col("in_internet"),
    )
    return _classify(examples).select(
        SCHOOL, "reported", F.col("chance").alias("probability")
    )


@job
def school_closure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score last year's schools by their risk of being absent from the current census."""
    return closure_risk(**read_tables(spark, data_dir, "escola", "matricula"))


def closure_risk(
    escola: DataFrame, matricula: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Predict closure risk for the previous year's schools with logistic regression.

    Closures are rare, so the model uses few features: median size, size trend, and whether the
    school is rural, is new or has just changed code, since code changes tend to recur.
    """
    schools = aggregate_school_years(
        escola, location="tp_localizacao", former_code="co_entidade_anterior"
    ).join(_aggregate_school_sizes(matricula), SCHOOL_YEAR, "left")
    window = school_year_window()
    first_census_year = select_school_year_rows(escola).agg(F.min(YEAR)).scalar()
    history_years = year_number() - F.min(year_number()).over(window) + 1
    features = [
        *_value_and_null_indicator(
            F.percentile_approx(F.ln("enrolment"), 0.5).over(window)
        ),
        _clip(
            (F.col("typical") - F.first("typical").over(window)) / history_years,
            PLAUSIBLE_STEP,
        ),
        LOCATION.label("location") == "rural",
        value_at_year_offset(SCHOOL, -1).isNull() & (F.col(YEAR) > first_census_year),
        F.isnotnull("former_code"),
    ]
    examples = _build_examples(
        schools.withColumn("is_gone", value_at_year_offset(SCHOOL, 1).isNull()).filter(
            year_number() < year
        ),
        features,
        label=F.when(year_number() < year - 1, F.col("is_gone")),
        is_target=year_number() == year - 1,
        disappeared=F.col("is_gone"),
    )
    return _classify(examples).select(
        SCHOOL, "disappeared", F.col("chance").alias("risk")
    )


@job
def enrolment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each school's current enrolment from its history, alongside the actual value."""
    return forecast_enrolment(read_table(spark, data_dir, "matricula"))


def forecast_enrolment(matricula: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Forecast enrolment for the schools that had students in the previous year.

    Fits a linear regression of log growth. Past growth is measured on the geometric mean of grade
    sizes, which is robust to a mistyped or missing row. An unusual ratio of total enrolment to that
    mean is expected to revert.
    """
    history = (
        _aggregate_school_sizes(matricula)
        .withColumn("next_enrolment", value_at_year_offset("enrolment", 1))
        .filter((year_number() < year) & (F.col("enrolment") > 0))
        .withColumn("step", F.col("typical") - value_at_year_offset("typical", -1))
        .withColumn("breadth", F.ln("enrolment") - F.col("typical"))
    )
    clipped_growth = _clip(F.col("step"), PLAUSIBLE_STEP)
    window = school_year_window()
    features = [
        F.sum(clipped_growth).over(window) / (F.count(clipped_growth).over(window) + 1),
        clipped_growth,
        F.col("step") - clipped_growth,
        F.percentile_approx("breadth", 0.5).over(window) - F.col("breadth"),
    ]
    examples = _build_examples(
        history,
        features,
        label=F.when(
            year_number() < year - 1, F.ln("next_enrolment") - F.ln("enrolment")
        ),
        is_target=year_number() == year - 1,
        last_enrolment=F.col("enrolment"),
        actual_enrolment=F.col("next_enrolment"),
    )
    training_df = examples.dropna(subset="label")
    scoring_df = examples.filter("is_target")
    if training_df.agg(F.var_pop("label")).first()[0]:
        model = LinearRegression(regParam=REGULARIZATION, solver="normal").fit(
            training_df
        )
        scoring_df = model.transform(scoring_df)
    else:
        scoring_df = scoring_df.withColumn("prediction", F.lit(0.0))
    forecast = F.col("last_enrolment") * F.exp(_clip(F.col("prediction"), 10))
    return scoring_df.select(
        SCHOOL,
        "last_enrolment",
        "actual_enrolment",
        forecast.alias("predicted_enrolment"),
    )


def _aggregate_school_sizes(matricula: DataFrame) -> DataFrame:
    """Return each school-year's total `enrolment` and mean log enrolment per row (`typical`)."""
    measure = FACT_MEASURES["matricula"]
    return aggregate_school_years(
        matricula,
        enrolment=total(measure).cast("double"),
        typical=F.avg(F.ln(number(measure))),
    )


def _value_and_null_indicator(value: Column) -> list[Column]:
    return [value, value.isNull()]


def _clip(value: Column, limit: float) -> Column:
    return F.when(F.abs(value) > limit, F.signum(value) * limit).otherwise(value)


def _build_examples(
    df: DataFrame, features: Sequence[Column], **columns: Column
) -> DataFrame:
    """Assemble a feature vector for each row, filling null features with 0.

    The examples are materialized because model fitting reads them many times.
    """
    values = F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))
    extra_cols = (value.alias(name) for name, value in columns.items())
    return materialize(
        df.select(SCHOOL, values.alias("features"), *extra_cols)
    ).withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("label").cast("double"),
        }
    )


def _classify(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression and return the target rows with their probability as `chance`.

    If either class is missing from the training data, all rows get the same smoothed base rate.
    """
    training_df = examples.dropna(subset="label")
    scoring_df = examples.filter("is_target")
    num_rows, num_positives = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            "chance", F.lit((num_positives + 1) / (num_rows + 2))
        )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(training_df)
    # Score manually: `transform` would send the model summary to the tasks along with its
    # SparkSession, which cannot be serialized once it has observed a metric.
    features = vector_to_array("features")
    weights = model.coefficients.toArray().tolist()
    margin = (
        sum(features[i] * weight for i, weight in enumerate(weights)) + model.intercept
    )
    return scoring_df.withColumn("chance", 1 / (1 + F.exp(-margin)))

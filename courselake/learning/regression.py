"""Predict course fees and ratings with linear regression plus a per-provider effect.

The number of providers grows with the catalogue, so their effects are stored in a table and joined
rather than sent to every task as coefficients. Each effect is the provider's mean residual, shrunk
towards zero for providers with few courses. Unseen providers have an effect of zero.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.text import is_non_empty, null_to_empty
from courselake.learning.evaluation import (
    is_held_out,
    load_pipeline,
    report_quality,
    root_mean_square,
    save_pipeline,
)
from courselake.operators.joins import skew_join
from courselake.schemas import AREA, FEE, FUNDING, HOURS, RATING, REF, RESPONDENTS, UEN
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint
from courselake.sources.warehouse import Warehouse

FEATURE_BUCKETS = 512
# Shrinkage pseudo-count: each effect is estimated as if it had this many extra courses with zero effect.
PRIOR_COURSES = 2.0


@dataclass(frozen=True)
class RegressionTarget:
    """A target variable with its log-transformed numeric (``amounts``) and categorical (``categories``) features."""

    name: str
    known: str
    predicted: str
    amounts: tuple[str, ...]
    categories: tuple[str, ...]
    # Transform to the scale used for training and evaluation, and inverse transform to a valid value.
    to_scale: Callable[[Column], Column]
    from_scale: Callable[[Column], Column]


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


COURSE_FEE = RegressionTarget(
    name="course_fee",
    known="course_fees_sgd",
    predicted="predicted_fee",
    amounts=(HOURS,),
    categories=("course_duration", AREA, FUNDING),
    to_scale=F.log,
    from_scale=lambda value: F.exp(_clip(value, -700.0, 700.0)),
)
COURSE_RATING = RegressionTarget(
    name="course_rating",
    known=RATING,
    predicted="predicted_rating",
    amounts=(HOURS, FEE),
    categories=(AREA, FUNDING),
    to_scale=lambda value: value,
    from_scale=lambda value: _clip(value, 1.0, 5.0),
)


@dataclass(frozen=True)
class CourseRegression:
    target: RegressionTarget
    pipeline: PipelineModel
    provider_effects: DataFrame

    @classmethod
    def train(
        cls, target: RegressionTarget, labelled_df: DataFrame, warehouse: Warehouse
    ) -> CourseRegression:
        """Fit the model on labelled courses and save it to the warehouse."""
        features = _build_feature_columns(target)
        train_df = labelled_df.withColumns(
            {**features, "label": target.to_scale(F.col(target.known))}
        )
        stages = [
            FeatureHasher(
                inputCols=list(features),
                outputCol="features",
                numFeatures=FEATURE_BUCKETS,
            ),
            LinearRegression(
                regParam=PRIOR_COURSES / labelled_df.count(), standardization=False
            ),
        ]
        pipeline = Pipeline(stages=stages).fit(train_df)
        effect = F.sum(F.col("label") - F.col("prediction")) / (
            F.count("*") + PRIOR_COURSES
        )
        effects_df = (
            pipeline.transform(train_df.filter(is_non_empty(UEN)))
            .groupBy(UEN)
            .agg(effect.alias("provider_effect"))
        )
        save_pipeline(
            warehouse,
            target.name,
            pipeline,
            warehouse.stage(_effects_table_name(target), effects_df, replace=True),
        )
        return cls(target, pipeline, warehouse.read(_effects_table_name(target)))

    @classmethod
    def load(cls, target: RegressionTarget, warehouse: Warehouse) -> CourseRegression:
        return cls(
            target,
            load_pipeline(warehouse, target.name),
            warehouse.read(_effects_table_name(target)),
        )

    def predict(self, courses: DataFrame) -> DataFrame:
        """Add the target's prediction column to a DataFrame with the ``build_course_inputs`` schema."""
        scored_df = self.pipeline.transform(
            courses.withColumns(_build_feature_columns(self.target))
        )
        prediction = self.target.from_scale(
            F.col("prediction") + F.zeroifnull("provider_effect")
        )
        return skew_join(scored_df, self.provider_effects, UEN, "left").select(
            *courses.columns, prediction.alias(self.target.predicted)
        )


def _effects_table_name(target: RegressionTarget) -> str:
    return f"learned.{target.name}_provider_effects"


def _build_feature_columns(target: RegressionTarget) -> dict[str, Column]:
    features = {f"is_{name}": null_to_empty(name) for name in target.categories}
    for name in target.amounts:
        features[f"log_{name}"] = F.log(name)
        # When a numeric feature is missing, use the first categorical feature as a proxy.
        features[f"no_{name}"] = F.when(F.log(name).isNull(), "")
        features[f"instead_of_{name}"] = F.when(
            F.log(name).isNull(), null_to_empty(target.categories[0])
        )
    return features


def build_course_inputs(catalogue: Catalogue) -> DataFrame:
    """Return every course with all input columns available to the models."""
    courses = catalogue.courses(
        UEN, FUNDING, "course_duration", FEE, RATING, RESPONDENTS
    )
    return courses.join(catalogue.details(HOURS), REF, "left").join(
        catalogue.areas(), REF, "left"
    )


def train_and_predict(
    target: RegressionTarget, courses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train on labelled courses outside the holdout set and return predictions for all courses."""
    examples_df = checkpoint(courses.withColumn("held_out", is_held_out(REF)))
    label = target.to_scale(F.col(target.known))
    train_df = examples_df.filter(label.isNotNull() & ~F.col("held_out"))
    label_mean = train_df.agg(F.avg(label)).first()[0]
    if label_mean is None:
        return examples_df.select(
            REF,
            target.known,
            "held_out",
            F.lit(None).cast("double").alias(target.predicted),
        )

    model = CourseRegression.train(target, train_df, warehouse)
    predictions_df = checkpoint(
        model.predict(examples_df).select(
            REF, target.known, "held_out", target.predicted
        )
    )
    report_quality(
        warehouse,
        target.name,
        "root_mean_squared_error",
        predictions_df.filter(label.isNotNull() & F.col("held_out")),
        model=root_mean_square(label - target.to_scale(F.col(target.predicted))),
        baseline=root_mean_square(label - label_mean),
    )
    return predictions_df


def course_fee_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict each course's fee from its duration, area, funding and provider, including unpriced courses.

    Return one row per course. The model is saved for ``CourseRegression.load``, and its log-scale RMSE
    is written to the quality table.
    """
    courses = build_course_inputs(Catalogue(spark, data_dir)).withColumn(
        COURSE_FEE.known, F.when(F.col(FEE) > 0, F.col(FEE))
    )
    return train_and_predict(COURSE_FEE, courses, Warehouse(spark, warehouse_dir))


def course_rating_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict each course's rating from its features and its provider's ratings, including unrated courses.

    Return one row per course. A rating is only used as a label if it has at least one respondent. The model
    is saved for ``CourseRegression.load``.
    """
    is_rated = F.col(RATING).between(1, 5) & (F.col(RESPONDENTS) > 0)
    courses = build_course_inputs(Catalogue(spark, data_dir)).withColumn(
        RATING, F.when(is_rated, F.col(RATING))
    )
    return train_and_predict(COURSE_RATING, courses, Warehouse(spark, warehouse_dir))

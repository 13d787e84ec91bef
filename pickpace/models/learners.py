"""Logistic regression and median polish estimators shared by the prediction jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log2, struct, to_json

from pickpace.functions.columns import ColumnOrName, to_column
from pickpace.operators.joins import collapse_to_weighted
from pickpace.sources.workspace import materialize, scratch_copy


def log_bucket(amount: ColumnOrName, steps: int = 2) -> Column:
    """Return ``log2(1 + amount)`` rounded to the nearest ``1 / steps``. Null and negative amounts map to 0."""
    return (
        F.round(log2(greatest(to_column(amount).cast("double"), lit(0.0)) + 1) * steps)
        / steps
    )


@dataclass(frozen=True)
class RiskModel:
    """A probabilistic binary classifier. Without a ``pipeline``, it predicts the base rate for every row."""

    base_rate: float
    categories: Sequence[str]
    pipeline: PipelineModel | None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``. Null and unseen categories are allowed."""
        if self.pipeline is None:
            return df.withColumn(output_col, lit(self.base_rate))
        scored = self.pipeline.transform(_with_category_labels(df, self.categories))
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )


def fit_risk_model(
    train_df: DataFrame,
    label_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
    prior_variance: float = 0.5,
) -> RiskModel:
    """Fit a logistic regression of the 0/1 ``label_col`` on ``categorical_cols`` and ``numeric_cols``.

    Each category value, including null, gets its own coefficient; unseen values contribute nothing. The coefficients
    have a normal prior (L2 regularisation), which shrinks rare warehouses and products towards the average. Duplicate
    training rows are collapsed into one weighted row, so fitting cost is bounded by the number of distinct combinations.
    """
    weighted_df = _with_category_labels(
        collapse_to_weighted(train_df, label_col, *categorical_cols, *numeric_cols),
        categorical_cols,
    )
    with scratch_copy(train_df.sparkSession, weighted_df, "training") as staged_df:
        num_rows, num_positives = staged_df.selectExpr(
            "coalesce(sum(weight), 0)", f"coalesce(sum(weight * {label_col}), 0)"
        ).first()
        base_rate = (num_positives + 1) / (num_rows + 2)
        if num_positives in (0, num_rows):
            return RiskModel(base_rate, categorical_cols, None)
        string_cols, index_cols, vector_cols = (
            [f"_{name}_{suffix}" for name in categorical_cols]
            for suffix in ("name", "number", "vector")
        )
        stages = [
            StringIndexer(
                inputCols=string_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
            VectorAssembler(
                inputCols=[*vector_cols, *numeric_cols], outputCol="features"
            ),
            LogisticRegression(
                labelCol=label_col,
                weightCol="weight",
                regParam=1 / prior_variance / num_rows,
                standardization=False,
                tol=1e-5,
            ),
        ]
        pipeline = Pipeline(stages=stages).fit(staged_df)
    # Drop the training summary: it references the session, which Spark 4.1 can't serialize after using an Observation.
    pipeline.stages[-1]._java_obj.setSummary(
        staged_df.sparkSession._jvm.scala.Option.empty()
    )
    return RiskModel(base_rate, categorical_cols, pipeline)


def _with_category_labels(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {f"_{name}_name": to_json(struct(name)) for name in categorical_cols}
    )


@dataclass(frozen=True)
class MedianModel:
    """An additive model: an overall median plus a lookup table of effects for each grouping."""

    typical: float
    effects: Sequence[tuple[list[str], DataFrame]]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Null and unseen groups contribute no effect."""
        df = df.withColumn(output_col, lit(self.typical))
        for group_cols, effect_df in self.effects:
            df = df.join(effect_df, group_cols, "left").withColumn(
                output_col, F.expr(f"{output_col} + coalesce(effect, 0)")
            )
            df = df.drop("effect")
        return df


def fit_median_model(
    train_df: DataFrame,
    target_col: str,
    groupings: Sequence[list[str]],
    prior_rows: float = 2.0,
) -> MedianModel:
    """Fit a median polish: each grouping in turn takes the median of the residuals from the previous ones.

    Medians minimise absolute error and are robust to outliers. The effect of a group of n rows is shrunk by a factor of
    n / (n + ``prior_rows``). Medians come from quantile sketches, whose size is independent of the group size and of
    the range of ``target_col``.
    """

    def median_sql(expr: str) -> str:
        """Return SQL for the midpoint of the lower and upper medians."""
        return (
            f"(percentile_approx({expr}, 0.5) - percentile_approx(-({expr}), 0.5)) / 2"
        )

    shrinkage = f"count(*) / (count(*) + {prior_rows}D)"
    model = MedianModel(
        train_df.selectExpr(f"round({median_sql(target_col)})").first()[0] or 0.0, ()
    )
    for group_cols in groupings:
        grouped = model.predict(train_df, "explained").groupBy(*group_cols)
        effect_df = grouped.agg(
            F.expr(
                f"round({median_sql(f'{target_col} - explained')} * {shrinkage}) AS effect"
            )
        )
        model = MedianModel(
            model.typical,
            (*model.effects, (group_cols, materialize(effect_df, "effects"))),
        )
    return model

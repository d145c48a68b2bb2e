"""Linear baselines for tabular data with mixed column types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame

from loadloom.encoders.numbers import FEATURES, Assembler, MeanImputer, Standardizer
from loadloom.encoders.one_hot import OneHotEncoder
from loadloom.encoders.vectorizer import TableVectorizer
from loadloom.models.ridge import Ridge
from loadloom.models.sparse_ridge import SparseRidge
from loadloom.operators.columns import NUMBERS, TEXTS, by_name
from loadloom.operators.rows import spread
from loadloom.storage import materialize


def fit_one_hot_ridge(
    train: DataFrame, label_col: str, id_cols: Sequence[str], alpha: float = 1.0
) -> PipelineModel:
    """Fit ridge regression on standardized numeric columns and one-hot encoded string columns."""
    feature_selector = ~by_name(label_col, *id_cols)
    assembler = Assembler(tuple((feature_selector & NUMBERS).names(train)))
    one_hot = OneHotEncoder(tuple((feature_selector & TEXTS).names(train))).fit(train)
    encoder = Pipeline(stages=[assembler, Standardizer(), one_hot]).fit(train)
    ridge = SparseRidge(label_col, len(assembler.columns), one_hot.widths, alpha)
    return PipelineModel(
        [*encoder.stages, ridge.fit(encoder.transform(spread(train, *id_cols)))]
    )


def fit_automatic(
    train: DataFrame,
    label_col: str,
    id_cols: Sequence[str],
    estimator: Estimator | None = None,
) -> PipelineModel:
    """Vectorize by column type, impute, standardize and fit ``estimator`` (ridge by default).

    The vectors are materialized once because each downstream stage makes a pass over them.
    """
    vectorizer = TableVectorizer(spare=(label_col, *id_cols)).fit(train)
    vectors = materialize(
        vectorizer.transform(spread(train, *id_cols)).select(FEATURES, label_col),
        "vectors",
    )
    model = Pipeline(
        stages=[MeanImputer(), Standardizer(), estimator or Ridge(label_col)]
    ).fit(vectors)
    return PipelineModel([vectorizer, *model.stages])

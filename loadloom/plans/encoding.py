"""Jobs that fit an encoder on employee records or forecast profiles and transform all rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.encoders.numbers import (
    FEATURES,
    Assembler,
    MeanImputer,
    SplineExpander,
    Standardizer,
)
from loadloom.encoders.one_hot import OneHotEncoder
from loadloom.encoders.projections import KernelFeatures, PrincipalComponents
from loadloom.encoders.strings import StringEncoder
from loadloom.encoders.vectorizer import TableVectorizer
from loadloom.functions.arrays import array_literal, assemble_vector
from loadloom.functions.missing import is_finite
from loadloom.functions.splines import N_SPLINES
from loadloom.operators.columns import NUMBERS, cells, by_name, stack
from loadloom.operators.rows import create_empty_like, spread
from loadloom.plans.profiling import EMPLOYEE_ID
from loadloom.sources.tables import HORIZON_COLUMNS, read_table
from loadloom.stages import InsufficientTrainingDataError, save_fitted
from loadloom.storage import generate_folder_path

SALARY = "salary"
CATEGORY_COLUMNS = ("department", "division", "job_title", "contract_type")
N_COMPONENTS = 10
SPLINE_DECIMALS = 9


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all rows, fitting on those with a known salary; unseen categories are null."""
    employees_df = read_table(spark, data_dir, "employees")
    encoder = OneHotEncoder(CATEGORY_COLUMNS).fit(_filter_known_salary(employees_df))
    vectors = {
        name: {"n_categories": F.lit(width), "hot_idx": F.col(name)}
        for name, width in encoder.widths.items()
    }
    return stack(encoder.transform(employees_df), [EMPLOYEE_ID], "column_name", vectors)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize numeric features for all employees, fitting on those with a known salary."""
    features_df, feature_names = _assemble_numeric_features(spark, data_dir)
    scaled_df = (
        Standardizer().fit(_filter_known_salary(features_df)).transform(features_df)
    )
    return _explode_features(
        scaled_df, feature_names, _get_feature_at(F.col("pos")).alias("scaled_value")
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and flag missing numeric values, using means from employees with a known salary."""
    features_df, feature_names = _assemble_numeric_features(spark, data_dir)
    imputer = MeanImputer().fit(_filter_known_salary(features_df))
    retained_cols = list(compress(feature_names, imputer.is_kept))
    flagged_cols = list(compress(feature_names, imputer.is_flagged))
    flag_indices = [
        len(retained_cols) + flagged_cols.index(name) if name in flagged_cols else None
        for name in retained_cols
    ]
    return _explode_features(
        imputer.transform(features_df),
        retained_cols,
        _get_feature_at(F.col("pos")).alias("imputed_value"),
        (_get_feature_at(array_literal(flag_indices, "int")[F.col("pos")]) == 1).alias(
            "was_missing"
        ),
    )


def spline_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each numeric feature into seven cubic B-splines over its training range."""
    features_df, feature_names = _assemble_numeric_features(spark, data_dir)
    expander = SplineExpander().fit(_filter_known_salary(features_df))
    basis_cols = [
        F.round(_get_feature_at(F.col("pos") * N_SPLINES + j), SPLINE_DECIMALS).alias(
            f"basis_{j}"
        )
        for j in range(N_SPLINES)
    ]
    expanded_df = expander.transform(spread(features_df, EMPLOYEE_ID))
    return _explode_features(
        expanded_df, list(compress(feature_names, expander.is_kept)), *basis_cols
    )


def encode_job_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode job titles as 30-dimensional vectors and save the encoder to ``output`` for reuse."""
    titles_df = read_table(spark, data_dir, "employees").select(
        EMPLOYEE_ID, "job_title"
    )
    try:
        encoder = StringEncoder("job_title").fit(titles_df)
    except InsufficientTrainingDataError:
        return create_empty_like(titles_df, encoding="array<double>")
    save_fitted(spark, output or generate_folder_path(spark, "title-encoder"), encoder)
    return encoder.transform(titles_df)


def vectorize_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Vectorize each employee feature column by type and save the vectorizer to ``output``."""
    employees_df = read_table(spark, data_dir, "employees")
    vectorizer = TableVectorizer(spare=(EMPLOYEE_ID, SALARY)).fit(employees_df)
    save_fitted(spark, output or generate_folder_path(spark, "vectorizer"), vectorizer)
    encoded_df, vector_cols = vectorizer.with_parts(spread(employees_df, EMPLOYEE_ID))
    struct_cols = {
        name: F.struct(F.lit(route.name), vector_cols[name])
        for name, route in vectorizer.routes.items()
    }
    struct_type = "struct<route: string, features: array<double>>"
    unpivoted_df = cells(encoded_df, [EMPLOYEE_ID], struct_cols, struct_type)
    width = F.size("value.features").alias("width")
    return unpivoted_df.select(
        EMPLOYEE_ID, "column_name", "value.route", width, "value.features"
    )


def kernel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each complete forecast profile to 150 features that approximate an RBF kernel."""
    profiles_df = _read_complete_profiles(spark, data_dir)
    scaled_df = Standardizer().fit(profiles_df).transform(profiles_df)
    try:
        kernel = KernelFeatures("issue_id").fit(scaled_df)
    except InsufficientTrainingDataError:
        return create_empty_like(
            profiles_df.select("issue_id"),
            is_landmark="boolean",
            features="array<double>",
        )
    is_landmark = F.array_contains(
        array_literal(kernel.landmark_ids, "long"), F.col("issue_id")
    )
    return kernel.transform(scaled_df).select(
        "issue_id", is_landmark.alias("is_landmark"), FEATURES
    )


def forecast_profile_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each complete forecast profile to its ten leading principal components."""
    profiles_df = _read_complete_profiles(spark, data_dir)
    try:
        reduced_df = (
            PrincipalComponents(N_COMPONENTS).fit(profiles_df).transform(profiles_df)
        )
    except InsufficientTrainingDataError:
        reduced_df = create_empty_like(profiles_df)
    return reduced_df.select(
        "issue_id",
        *[_get_feature_at(k).alias(f"pc_{k + 1}") for k in range(N_COMPONENTS)],
    )


def _filter_known_salary(employees: DataFrame) -> DataFrame:
    return employees.where(is_finite(F.col(SALARY)))


def _assemble_numeric_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    employees_df = read_table(spark, data_dir, "employees")
    feature_names = (NUMBERS - by_name(EMPLOYEE_ID, SALARY)).names(employees_df)
    return Assembler(tuple(feature_names)).transform(employees_df), feature_names


def _get_feature_at(position: Column | int) -> Column:
    return F.get(FEATURES, position)


def _explode_features(
    encoded_df: DataFrame, feature_names: Sequence[str], *exprs: Column
) -> DataFrame:
    """Return one row per employee and feature; ``exprs`` may use the feature index ``pos``."""
    explode_expr = F.posexplode(array_literal(feature_names, "string")).alias(
        "pos", "column_name"
    )
    exploded_df = encoded_df.select(EMPLOYEE_ID, FEATURES, explode_expr)
    return exploded_df.select(EMPLOYEE_ID, "column_name", *exprs)


def _read_complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df = read_table(spark, data_dir, "horizon_forecasts")
    profiles_df = forecasts_df.select(
        "issue_id", assemble_vector(HORIZON_COLUMNS.values()).alias(FEATURES)
    )
    return profiles_df.where(F.forall(FEATURES, is_finite))

"""Schema-driven profiling and cleaning jobs for the employees table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from loadloom.encoders.cleaning import Cleaner
from loadloom.encoders.dates import DateParserModel, report_date_formats
from loadloom.functions.names import column
from loadloom.operators.columns import cells
from loadloom.profiling import associations, distributions
from loadloom.profiling.summary import profile_columns
from loadloom.sources.store import StoredTable
from loadloom.sources.tables import read_table
from loadloom.stages import save_fitted
from loadloom.storage import generate_folder_path

EMPLOYEE_ID = "employee_id"
_TYPED_CELL = (
    "struct<kind: string, number_value: double, date_value: date, text_value: string>"
)


def table_profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return counts and summary statistics for every column."""
    report_table = StoredTable(spark, output or generate_folder_path(spark, "profile"))
    return report_table.write(
        profile_columns(_read_employees_without_ids(spark, data_dir))
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric column."""
    return distributions.compute_histograms(
        _read_employees_without_ids(spark, data_dir)
    )


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each string column."""
    return distributions.get_top_values(_read_employees_without_ids(spark, data_dir))


def column_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each numeric column using the interquartile range (IQR) rule."""
    return distributions.find_outliers(
        read_table(spark, data_dir, "employees"), [EMPLOYEE_ID]
    )


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns."""
    return associations.compute_correlations(
        _read_employees_without_ids(spark, data_dir)
    )


def column_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V for each pair of string columns."""
    return associations.compute_associations(
        _read_employees_without_ids(spark, data_dir)
    )


def infer_date_formats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer date formats of string columns and save a parser for new rows to ``output``."""
    output = output or generate_folder_path(spark, "date-formats")
    inferred_formats = report_date_formats(_read_employees_without_ids(spark, data_dir))
    report = StoredTable(spark, f"{output}/formats").write(inferred_formats)
    save_fitted(spark, f"{output}/parser", DateParserModel.from_report(report))
    return report


def clean_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the cleaned table and the fitted cleaner, and return the table in long format."""
    output = output or generate_folder_path(spark, "cleaned")
    employees = read_table(spark, data_dir, "employees")
    cleaner = Cleaner(spare=(EMPLOYEE_ID,), date_formats=("dd/MM/yyyy",)).fit(employees)
    save_fitted(spark, f"{output}/cleaner", cleaner)
    return _unpivot_typed_cells(
        StoredTable(spark, f"{output}/table").write(cleaner.transform(employees))
    )


def _unpivot_typed_cells(cleaned_df: DataFrame) -> DataFrame:
    value_exprs = {}
    for field in cleaned_df.drop(EMPLOYEE_ID).schema:
        match field.dataType:
            case NumericType():
                kind = "number"
            case DateType():
                kind = "date"
            case _:
                kind = "text"
        value_fields = [
            column(field.name) if value_kind == kind else F.lit(None)
            for value_kind in ("number", "date", "text")
        ]
        value_exprs[field.name] = F.struct(F.lit(kind), *value_fields)
    unpivoted_df = cells(cleaned_df, [EMPLOYEE_ID], value_exprs, _TYPED_CELL)
    return unpivoted_df.select(EMPLOYEE_ID, "column_name", "value.*")


def _read_employees_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees").drop(EMPLOYEE_ID)

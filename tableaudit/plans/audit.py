"""The whole audit of one table: every analyzer, optional drift against a
baseline, the clean job and the score, as a set of report frames.

The input is persisted once so the analyzers share one read of it; reports
stay lazy DataFrames until written or shown.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.lineage import cut_lineage
from tableaudit.operators import (cleaning, correlations, drift, duplicates, inconsistencies, missing, outliers,
                                  preview, profiling, score, types)
from tableaudit.operators.forest import isolation_forest


@dataclass
class AuditReport:
    """Report sections by name, the cleaned table, and the persisted input."""

    sections: dict[str, DataFrame] = field(default_factory=dict)
    cleaned: DataFrame | None = None
    source: DataFrame | None = None

    def release(self) -> None:
        if self.source is not None:
            self.source.unpersist()


def audit_table(df: DataFrame, order_by: str, exclude: Sequence[str] = (), baseline: DataFrame | None = None,
                options: cleaning.CleaningOptions = cleaning.CleaningOptions()) -> AuditReport:
    """Run every analyzer on ``df``; drift only when a baseline is given."""
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    ex = [*exclude, order_by]
    flagged = cut_lineage(isolation_forest(src, order_by, exclude).agg(
        F.count_if("is_anomaly").cast("long").alias("total_outliers")))  # one row, read by two sections
    s = {
        "profile": profiling.profile_summary(src, ex),
        "columns": profiling.column_profile(src, ex),
        "numeric": profiling.numeric_profile(src, ex),
        "datetimes": profiling.datetime_profile(src, ex),
        "cardinality": profiling.cardinality_classes(src, ex),
        "constants": profiling.constant_columns(src, ex),
        "sizes": profiling.data_size(src, ex),
        "top_values": profiling.top_values(src, ex),
        "missing": missing.missing_by_column(src, ex),
        "missing_summary": missing.missing_summary(src, ex),
        "missing_patterns": missing.missing_patterns(src, ex),
        "missing_advice": missing.missing_recommendations(src, ex),
        "duplicates": duplicates.duplicate_summary(src, ex),
        "duplicate_groups": duplicates.duplicate_groups(src, order_by, exclude),
        "subset_duplicates": duplicates.subset_duplicates(src, ex),
        "duplicate_advice": duplicates.duplicate_recommendations(src, ex),
        "types": types.type_recommendations(src, order_by, exclude),
        "mixed_types": types.mixed_types(src, ex),
        "white_space": inconsistencies.whitespace_issues(src, order_by, exclude),
        "case": inconsistencies.case_issues(src, ex),
        "special_characters": inconsistencies.special_char_issues(src, order_by, exclude),
        "mixed_alphanumeric": inconsistencies.mixed_alphanumeric(src, ex),
        "rare_categories": inconsistencies.rare_categories(src, ex),
        "lengths": inconsistencies.length_inconsistencies(src, ex),
        "inconsistencies": inconsistencies.inconsistency_summary(src, order_by, exclude),
        "outliers": outliers.outlier_summary(src, ex),
        "fences": outliers.iqr_outliers(src, ex),
        "zscores": outliers.zscore_outliers(src, ex),
        "outlier_samples": outliers.outlier_samples(src, order_by, exclude),
        "anomalies": severity_of(flagged, src),
        "correlation_matrix": correlations.correlation_matrix(src, ex),
        "correlations": correlations.high_correlations(src, ex),
        "correlation_warnings": correlations.correlation_warnings(src, ex),
        "associations": correlations.categorical_associations(src, ex),
        "cleaning_preview": preview.cleaning_preview(src, order_by, exclude),
        "score": score.quality_score(src, order_by, exclude, anomalies=flagged.select(
            F.col("total_outliers").alias("anomalies"))),
    }
    if baseline is not None:
        s |= {
            "drift": drift.drift_summary(baseline, src, ex),
            "statistic_drift": drift.statistic_drift(baseline, src, ex),
            "distribution_drift": drift.wasserstein_drift(baseline, src, ex).join(
                drift.ks_drift(baseline, src, ex), "column_name", "full"),
            "category_drift": drift.psi_drift(baseline, src, ex).join(
                drift.category_changes(baseline, src, ex), "column_name", "full"),
        }
    cleaned = cleaning.clean_dataset(src, order_by, exclude, options)
    return AuditReport(s, cleaned, src)


def severity_of(flagged: DataFrame, df: DataFrame) -> DataFrame:
    """Share of all rows flagged by the forest and the outlier severity."""
    n = df.agg(F.count(F.lit(1)).alias("n"))
    p = F.round(F.try_divide(F.col("total_outliers") * 100.0, F.col("n").cast("double")), 2)
    return flagged.crossJoin(n).select(
        "total_outliers", F.coalesce(p, F.lit(0.0)).alias("outlier_percentage"),
        F.when(p > 10, "High").when(p > 5, "Medium").otherwise("Low").alias("severity"))

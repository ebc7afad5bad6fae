"""Exact column statistics for any number of training sets, from one table of value counts.

Spark's ``median`` and ``mode`` hold all of a column's distinct values in one task. Counting the
values first and ranking the counts in buckets gives the same results and scales to any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.errors import InputError
from twofold.functions.columns import element_of, finite_or_null, quote_identifier
from twofold.operators.ordering import with_running_totals, bucket_by_value
from twofold.operators.splits import FeatureRoles

# Maximum number of tree split thresholds per numeric feature, so a bin index fits in one byte.
MAX_EDGES = 255


def value_counts(
    df: DataFrame, roles: FeatureRoles, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per group, ``column_no`` and ``number`` or ``text`` (both null if missing)."""
    if not roles.names:
        raise InputError("There are no feature columns.")
    value_exprs = [
        (finite_or_null(quote_identifier(name)), "string(NULL)")
        for name in roles.numeric
    ]
    value_exprs += [
        ("double(NULL)", f"string({quote_identifier(name)})")
        for name in roles.categorical
    ]
    struct_exprs = (
        f"struct({i} AS column_no, {number} AS number, {text} AS text)"
        for i, (number, text) in enumerate(value_exprs)
    )
    unpivoted_df = df.selectExpr(*keys, f"inline(array({', '.join(struct_exprs)}))")
    return unpivoted_df.groupBy(*keys, "column_no", "number", "text").agg(
        F.expr("count(*) AS n")
    )


def regroup_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate value counts by a different set of ``keys``."""
    return counts_df.groupBy(*keys, "column_no", "number", "text").agg(
        F.expr("sum(n) AS n")
    )


def _with_imputed_moments(summary_df: DataFrame) -> DataFrame:
    """Add each column's ``center`` and ``spread`` after imputation with ``fill_number``."""
    non_null_ratio = "(n_values / n_rows)"
    fill_offset = "(fill_number - mean)"
    stddev = f"sqrt({non_null_ratio} * (variance + (1 - {non_null_ratio}) * {fill_offset} * {fill_offset}))"
    return summary_df.filter("n_values > 0").selectExpr(
        "* EXCEPT (mean, variance, constant)",
        f"if(constant, fill_number, mean + (1 - {non_null_ratio}) * {fill_offset}) AS center",
        f"if(constant OR {stddev} = 0, 1D, {stddev}) AS spread",
    )


def numeric_statistics(
    counts_df: DataFrame,
    roles: FeatureRoles,
    keys: Sequence[str] = (),
    max_edges: int = MAX_EDGES,
) -> DataFrame:
    """Compute numeric statistics per group from materialized counts, skipping all-null columns.

    ``fill_number`` is the median. ``center`` and ``spread`` are the mean and population standard
    deviation after imputation. ``edges`` are the candidate tree split thresholds: all distinct
    values except the maximum, or evenly spaced quantiles if there are more than ``max_edges``.
    """
    numeric_df = counts_df.filter(f"column_no < {len(roles.numeric)}").selectExpr(
        "* EXCEPT (text)",
        "if(number IS NULL, 0, n) AS seen",
        "n * number AS mass",
        "int(number IS NOT NULL) AS kinds",
    )
    group_keys = [*keys, "column_no"]
    bucketed_df = bucket_by_value(numeric_df, "number")
    cumulative_df = with_running_totals(
        bucketed_df, group_keys, ["number"], ["seen", "mass", "kinds"]
    )
    lower_median = "min(if(2 * seen_running >= seen_total, number, NULL))"
    upper_median = "min(if(2 * seen_running > seen_total, number, NULL))"
    deviation = "(number - try_divide(mass_total, seen_total))"
    to_quantile = f"* {max_edges} div seen_total"
    is_edge = f"""CASE WHEN seen_running < seen_total THEN kinds_total <= {max_edges + 1}
        OR kinds_running = 1 OR seen_running {to_quantile} > (seen_running - seen) {to_quantile} END"""
    summary_df = cumulative_df.groupBy(group_keys).agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(seen) AS n_values"),
        F.expr(f"{lower_median} / 2 + {upper_median} / 2 AS fill_number"),
        F.expr("try_divide(sum(mass), sum(seen)) AS mean"),
        F.expr(
            f"try_divide(sum(seen * {deviation} * {deviation}), sum(seen)) AS variance"
        ),
        F.expr("sum(kinds) = 1 AS constant"),
        F.expr(f"sort_array(collect_list(if({is_edge}, number, NULL))) AS edges"),
    )
    return _with_imputed_moments(summary_df)


def categorical_statistics(
    counts_df: DataFrame, roles: FeatureRoles, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute categorical modes per group (smallest value on ties), skipping all-null columns."""
    summary_df = (
        counts_df.filter(f"column_no >= {len(roles.numeric)}")
        .groupBy(*keys, "column_no")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr(
                "min_by(text, struct(-n, text)) FILTER (WHERE text IS NOT NULL) AS fill_text"
            ),
            F.expr("count(text) AS n_categories"),
        )
    )
    return summary_df.filter("n_categories > 0")


def approx_numeric_statistics(
    df: DataFrame, roles: FeatureRoles, accuracy: int = 10_000
) -> DataFrame:
    """Approximate :func:`numeric_statistics` in one scan, without shuffling the distinct values.

    The median's relative rank error is at most ``1 / accuracy``. The other statistics are exact
    given that median.
    """
    if not roles.numeric:
        raise InputError("There are no numeric feature columns.")
    value_exprs = [
        f"{finite_or_null(quote_identifier(name))} AS x{i}"
        for i, name in enumerate(roles.numeric)
    ]
    struct_exprs = (
        f"""struct({i} AS column_no, count(*) AS n_rows, count(x{i}) AS n_values,
                   percentile_approx(x{i}, 0.5D, {accuracy}) AS fill_number, avg(x{i}) AS mean,
                   var_pop(x{i}) AS variance, min(x{i}) = max(x{i}) AS constant)"""
        for i in range(len(value_exprs))
    )
    summary_df = df.selectExpr(*value_exprs).selectExpr(
        f"inline(array({', '.join(struct_exprs)}))"
    )
    return _with_imputed_moments(summary_df)


def with_source_column(df: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Add ``source_column``, the feature name at index ``column_no``."""
    return df.withColumn(
        "source_column", element_of(roles.names, "string", "column_no")
    )

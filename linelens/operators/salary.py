"""Jobs over payroll rows.

Input is the typed output of ``ingest_salaries`` (line_id, dept_id, salary).
Department codes are text kept as is ('ENG-65' and 'eng-65' differ) and
every valid line counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import attach_totals
from ..functions.quantiles import exact_median


def _mean():
    # Sum and count combine exactly across partitions, so the mean is the
    # true mean of all lines whatever the partitioning. Rounding may not
    # carry it past the smallest or largest salary.
    mean = F.sum("salary") / F.count("salary")
    return F.greatest(F.min("salary"), F.least(F.max("salary"), mean)).alias("avg_salary")


def average_salary(salaries: DataFrame) -> DataFrame:
    """Mean salary per department: (dept_id, avg_salary)."""
    return salaries.groupBy("dept_id").agg(_mean())


def salary_stats_by_dept(salaries: DataFrame) -> DataFrame:
    """Per department: lines, min, max, mean and sample standard deviation."""
    return salaries.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        _mean(),
        F.stddev_samp("salary").alias("stddev_salary"),
    )


def median_salary_by_dept(salaries: DataFrame) -> DataFrame:
    """Exact median salary per department (mean of the two middle values
    for an even count). A department holding a large share of all lines is
    still ranked only within a narrow band around its median."""
    return exact_median(salaries, "dept_id", "salary", alias="median_salary")


def approx_salary_percentiles(salaries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p25, p50, p90 and p99 salary per department in one bounded-memory
    pass (Greenwald-Khanna summaries; rank error about 1/accuracy)."""
    q = F.percentile_approx("salary", [0.25, 0.5, 0.9, 0.99], accuracy)
    return salaries.groupBy("dept_id").agg(q.alias("q")).select(
        "dept_id",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
        F.col("q")[3].alias("p99"),
    )


def salary_band_histogram(salaries: DataFrame, width: int = 10_000) -> DataFrame:
    """Lines per (dept_id, band_start), band_start = floor(salary / width) * width."""
    band = (F.floor(F.col("salary") / width) * width).cast("long")
    return salaries.groupBy("dept_id", band.alias("band_start")).agg(F.count(F.lit(1)).alias("lines"))


def department_salary_ranking(salaries: DataFrame) -> DataFrame:
    """Departments ranked by average salary (ties by dept_id), with their
    share of the total payroll: (rank, dept_id, avg_salary, payroll_share).

    The ranking window has no partition, which is fine here: it runs over
    one row per department, after the aggregation.
    """
    per_dept = salaries.groupBy("dept_id").agg(_mean(), F.sum("salary").alias("dept_total"))
    total = salaries.agg(F.sum("salary").alias("payroll_total"))
    order = Window.orderBy(F.desc("avg_salary"), F.asc("dept_id"))
    return attach_totals(per_dept, total).select(
        F.row_number().over(order).cast("int").alias("rank"),
        "dept_id",
        "avg_salary",
        (F.col("dept_total") / F.col("payroll_total")).alias("payroll_share"),
    )


def salary_outliers(salaries: DataFrame, factor: float = 10.0) -> DataFrame:
    """Lines whose salary exceeds ``factor`` times their department's
    positive median: (line_id, dept_id, salary, ratio)."""
    medians = median_salary_by_dept(salaries).where(F.col("median_salary") > 0)
    return (
        salaries.join(medians, "dept_id")
        .where(F.col("salary") > F.col("median_salary") * factor)
        .select("line_id", "dept_id", "salary", (F.col("salary") / F.col("median_salary")).alias("ratio"))
    )


def department_case_collisions(salaries: DataFrame) -> DataFrame:
    """Department codes that differ only by letter case ('ENG-65', 'eng-65'):
    (dept_key, variants, lines, dept_ids) with dept_key the upper-cased code
    and dept_ids the sorted distinct spellings. Only keys with at least two
    spellings are kept; the spellings per key are few, so the sorted set is
    small."""
    return (
        salaries.groupBy(F.upper("dept_id").alias("dept_key"))
        .agg(
            F.count_distinct("dept_id").alias("variants"),
            F.count(F.lit(1)).alias("lines"),
            F.array_sort(F.collect_set("dept_id")).alias("dept_ids"),
        )
        .where(F.col("variants") >= 2)
    )

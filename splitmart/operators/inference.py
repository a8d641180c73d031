"""Statistical tests that compare treatment with control.

Each test needs only a few summary statistics per arm, computed in a single aggregation. A statistic
is null when its formula would divide by zero, for example when an arm is empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import explode_rows
from splitmart.functions.normal import normal_interval, two_sided_p_value, z_critical
from splitmart.settings import Experiment, Metric

COUNT_COLUMNS = (
    "control_users",
    "control_buyers",
    "treatment_users",
    "treatment_buyers",
)


def filter_to_arms(users: DataFrame, experiment: Experiment) -> DataFrame:
    """Keep the users whose variant exactly matches the control or treatment label."""
    return users.filter(F.col("variant").isin(experiment.control, experiment.treatment))


def arm_counts(
    experiment: Experiment, flag_column: str = "purchased"
) -> dict[str, Column]:
    """Return aggregate expressions for ``COUNT_COLUMNS``.

    Expects one row per user, with ``flag_column`` equal to 1 for users who converted.
    """
    converted = F.col(flag_column) == 1
    counts = {}
    for arm, label in experiment.arms.items():
        in_arm = F.col("variant") == label
        counts[f"{arm}_users"] = F.count_if(in_arm)
        counts[f"{arm}_buyers"] = F.count_if(in_arm & converted)
    return counts


def conversion_test(counts: DataFrame, alpha: float) -> DataFrame:
    """Compute rates, lift, z-test and confidence interval for each row of ``COUNT_COLUMNS``.

    The z-test uses the pooled standard error, since the null hypothesis assumes equal rates. The
    confidence interval uses the unpooled standard error.
    """
    passthrough_columns = [name for name in counts.columns if name not in COUNT_COLUMNS]
    rates = counts.selectExpr(
        "*",
        "try_divide(control_buyers, control_users) AS control_rate",
        "try_divide(treatment_buyers, treatment_users) AS treatment_rate",
        "try_divide(control_buyers + treatment_buyers, control_users + treatment_users) AS pooled",
    ).selectExpr(
        "*",
        "treatment_rate - control_rate AS lift",
        """try_divide(treatment_rate - control_rate, sqrt(pooled * (1 - pooled)
            * (try_divide(1, control_users) + try_divide(1, treatment_users)))) AS z_score""",
        """sqrt(try_divide(control_rate * (1 - control_rate), control_users - 1)
            + try_divide(treatment_rate * (1 - treatment_rate), treatment_users - 1)) AS error""",
    )
    return rates.withColumns(
        {
            "p_value": two_sided_p_value("z_score"),
            **normal_interval(F.col("lift"), F.col("error"), alpha),
        }
    ).select(
        *passthrough_columns,
        *("control_users", "treatment_users", "control_rate", "treatment_rate"),
        *("lift", "z_score", "p_value", "ci_low", "ci_high"),
    )


def ab_test(outcomes: DataFrame, experiment: Experiment, *group_by: str) -> DataFrame:
    """Run ``conversion_test`` on purchases, returning one row overall or one per group."""
    counts = [count.alias(name) for name, count in arm_counts(experiment).items()]
    return conversion_test(outcomes.groupBy(*group_by).agg(*counts), experiment.alpha)


def two_proportion_z_test(outcomes: DataFrame, experiment: Experiment) -> DataFrame:
    """Return only the rates, lift, z-score and p-value from ``ab_test``."""
    result = ab_test(outcomes, experiment)
    return result.select("control_rate", "treatment_rate", "lift", "z_score", "p_value")


def confidence_interval(outcomes: DataFrame, experiment: Experiment) -> DataFrame:
    """Return only the lift and its confidence interval from ``ab_test``."""
    return ab_test(outcomes, experiment).select("lift", "ci_low", "ci_high")


def power_analysis(
    outcomes: DataFrame, experiment: Experiment, power: float
) -> DataFrame:
    """Compute the minimum detectable effect and required sample size for an inconclusive test.

    ``detectable_lift`` is the smallest lift detectable at ``power`` with the current arm sizes.
    ``required_users`` is the total across both arms needed to detect the observed lift at ``power``.
    """
    z_total = z_critical(experiment.alpha) + z_critical(2 * (1 - power))
    std_error = (F.col("ci_high") - F.col("lift")) / z_critical(experiment.alpha)
    total_users = F.expr("control_users + treatment_users")
    detectable_lift = std_error * z_total
    required_users = total_users * F.try_divide(detectable_lift, "lift") ** 2
    return ab_test(outcomes, experiment).select(
        total_users.alias("users"),
        "lift",
        detectable_lift.alias("detectable_lift"),
        F.ceil(required_users).alias("required_users"),
    )


def is_significant(alpha: float) -> Column:
    """Return whether ``p_value`` is below ``alpha``. A null p-value is not significant."""
    return (F.col("p_value") < alpha).eqNullSafe(True)


def with_decision(results: DataFrame, alpha: float) -> DataFrame:
    """Add ``decision``, which is ``ship`` only when the lift is positive and significant."""
    should_ship = (F.col("lift") > 0) & is_significant(alpha)
    return results.withColumn(
        "decision", F.when(should_ship, "ship").otherwise("do_not_ship")
    )


def sample_variance(value: Column) -> Column:
    """Return a sample variance aggregate that is exactly 0 for constants, despite rounding error."""
    return F.var_samp(value) * (F.min(value) < F.max(value)).cast("int")


def mean_difference(value: Column, experiment: Experiment) -> dict[str, Column]:
    """Return aggregates for each arm's mean ``value``, their difference and its standard error."""
    control, treatment = (
        F.when(F.col("variant") == label, value) for label in experiment.arms.values()
    )
    squared_std_errors = [
        F.try_divide(sample_variance(arm), F.count(arm)) for arm in (control, treatment)
    ]
    return {
        "control_mean": F.avg(control),
        "treatment_mean": F.avg(treatment),
        "lift": F.avg(treatment) - F.avg(control),
        "std_error": F.sqrt(squared_std_errors[0] + squared_std_errors[1]),
    }


def mean_test(differences: DataFrame, alpha: float) -> DataFrame:
    """Add the confidence interval and p-value to ``mean_difference`` results."""
    return (
        differences.withColumns(
            normal_interval(F.col("lift"), F.col("std_error"), alpha)
        )
        .withColumn("z_score", F.try_divide("lift", "std_error"))
        .withColumn("p_value", two_sided_p_value("z_score"))
        .drop("z_score")
    )


def metric_lift_tests(
    outcomes: DataFrame, metrics: Sequence[Metric], experiment: Experiment
) -> DataFrame:
    """Run ``mean_test`` for each metric, without correcting for multiple comparisons."""
    metric_rows = explode_rows(
        {"metric": metric.name, **mean_difference(F.col(metric.column), experiment)}
        for metric in metrics
    )
    return mean_test(outcomes.agg(metric_rows), experiment.alpha)

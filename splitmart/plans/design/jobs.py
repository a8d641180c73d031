"""Jobs that assign users to experiment arms and validate the assignments."""

from pyspark.sql import DataFrame, SparkSession

from splitmart.operators import assignments, linkage, robustness, sketches
from splitmart.plans.shop import ShopContext
from splitmart.settings import DEFAULTS, Settings
from splitmart.sources.files import write_parquet


def assign_variants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a deterministic variant assignment for every user, based on the traffic split."""
    shop = ShopContext(spark, data_dir, settings)
    assigned_users = assignments.assign_variants(shop.users, settings.experiment)
    return write_parquet(
        assigned_users, shop.lake.planned_assignments(settings.experiment.name)
    )


def flag_new_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag users who signed up within the first ``new_user_days`` days of the dataset."""
    users = ShopContext(spark, data_dir, settings).users.select("user_id", "signup_ts")
    calendar = settings.calendar
    return assignments.flag_new_users(
        users, calendar.data_start, calendar.new_user_days
    )


def variant_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users by their first assigned variant, including unexpected variant labels."""
    return assignments.variant_split(ShopContext(spark, data_dir, settings).arms)


def assignment_integrity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users with duplicate, conflicting or log-order-dependent assignments per experiment."""
    return assignments.assignment_integrity(
        ShopContext(spark, data_dir, settings).assignment_log
    )


def sample_ratio_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag experiments with a sample ratio mismatch (SRM) against the planned traffic split."""
    shop = ShopContext(spark, data_dir, settings)
    return assignments.sample_ratio_check(
        shop.assignment_log, shop.experiment_plans, settings.experiment
    )


def aa_test_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run A/A tests on the control arm (100 by default) to estimate the false-positive rate."""
    conversions = ShopContext(spark, data_dir, settings).conversions
    return robustness.aa_test_calibration(
        conversions, settings.experiment, settings.analysis.aa_trials
    )


def linked_user_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster accounts connected by shared sessions and flag clusters that span both arms."""
    shop = ShopContext(spark, data_dir, settings)
    return linkage.linked_user_clusters(shop.events, shop.arms, settings.experiment)


def approx_experiment_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the user overlap between each pair of experiments to detect possible interference."""
    return sketches.estimate_experiment_overlap(
        ShopContext(spark, data_dir, settings).assignment_log
    )

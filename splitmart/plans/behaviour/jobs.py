"""Jobs that analyse all traffic, regardless of experiment exposure."""

from pyspark.sql import DataFrame, SparkSession

from splitmart.operators import attribution, journeys, markov, shopping, sketches
from splitmart.plans.shop import ShopContext
from splitmart.settings import DEFAULTS, Settings


def daily_variant_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report traffic, buyers and revenue per day and variant for dashboards."""
    shop = ShopContext(spark, data_dir, settings)
    return shopping.daily_variant_metrics(shop.events, shop.arms, settings.events)


def category_revenue_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report purchases and revenue by product category and buyer country, with subtotals."""
    shop = ShopContext(spark, data_dir, settings)
    return shopping.category_revenue_rollup(
        shop.events, shop.products, shop.users, settings.events
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the top products by revenue in each category (ten by default)."""
    shop = ShopContext(spark, data_dir, settings)
    return shopping.top_products_by_category(
        shop.events, shop.products, settings.events, settings.analysis.top_products
    )


def related_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the products most often viewed in the same visit as each product (ten by default)."""
    events = ShopContext(spark, data_dir, settings).events
    return shopping.related_products(
        events, settings.events, settings.analysis.top_products
    )


def weekly_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each weekly signup cohort that is active in each subsequent week."""
    shop = ShopContext(spark, data_dir, settings)
    return shopping.weekly_cohort_retention(shop.events, shop.users)


def search_length_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how often searches lead to a product view, by query length."""
    return shopping.search_length_profile(
        ShopContext(spark, data_dir, settings).events, settings.events
    )


def referrer_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report visits and purchase conversions by referrer."""
    return shopping.referrer_conversion(
        ShopContext(spark, data_dir, settings).events, settings.events
    )


def purchase_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute purchases and revenue to the buyer's referrers within the attribution window."""
    events = ShopContext(spark, data_dir, settings).events
    window_days = settings.analysis.attribution_days
    return attribution.purchase_attribution(events, settings.events, window_days)


def ordered_session_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each viewed product through cart, checkout and purchase, in order, within a session."""
    shop = ShopContext(spark, data_dir, settings)
    return journeys.ordered_session_funnel(shop.events, shop.arms, settings.events)


def abandoned_carts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List products added to a cart but not purchased within the timeout (one day by default)."""
    shop = ShopContext(spark, data_dir, settings)
    return journeys.abandoned_carts(
        shop.events, shop.arms, settings.events, settings.timeouts.cart
    )


def sessionize_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize events by inactivity gap to cross-check the logged session IDs."""
    return journeys.sessionize(
        ShopContext(spark, data_dir, settings).events, settings.timeouts.visit
    )


def funnel_markov_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the probability that a visit reaches a purchase from each event type, per arm."""
    shop = ShopContext(spark, data_dir, settings)
    transition_counts = markov.count_transitions(
        shop.events, shop.arms, settings.events, settings.experiment
    )
    return markov.purchase_probabilities(transition_counts, settings.events.purchase)


def approx_active_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return sketches.active_users(ShopContext(spark, data_dir, settings).events)


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find accounts and products whose event volume is high enough to distort metrics."""
    return sketches.find_heavy_hitters(
        ShopContext(spark, data_dir, settings).raw_events
    )

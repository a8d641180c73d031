"""Dashboard reports on traffic, products, searches and cohorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitmart.frames import drop_null_keys, min_per_key
from splitmart.functions.json_text import event_property, int_property
from splitmart.functions.money import exact_sum, total
from splitmart.functions.times import event_date, week_start
from splitmart.operators.cleaning import has_event_name
from splitmart.scaling.sizing import stored
from splitmart.scaling.skew import lookup
from splitmart.settings import Events


def daily_variant_metrics(
    events: DataFrame, assignments: DataFrame, event_settings: Events
) -> DataFrame:
    """Aggregate traffic, buyers and revenue per day and variant, with exact distinct counts."""
    sessions = events.groupBy("dt", "user_id", "session_id").agg(
        F.count("*").alias("events"),
        F.count_if(has_event_name(event_settings.purchase)).alias("purchases"),
        F.sum("net_revenue").alias("revenue"),
    )
    return (
        lookup(
            sessions,
            assignments.select("user_id", "variant"),
            ["user_id"],
            skewed_like=events,
        )
        .groupBy("dt", "variant")
        .agg(
            F.sum("events").alias("event_count"),
            F.count_distinct("user_id").alias("active_users"),
            F.count_distinct("session_id").alias("sessions"),
            F.sum("purchases").alias("purchases"),
            F.expr("count(DISTINCT user_id) FILTER (WHERE purchases > 0) AS buyers"),
            total("revenue").alias("revenue"),
        )
    )


def category_revenue_rollup(
    events: DataFrame, products: DataFrame, users: DataFrame, event_settings: Events
) -> DataFrame:
    """Roll up purchases by category and buyer country, with category subtotals and a grand total."""
    purchases = events.filter(has_event_name(event_settings.purchase)).select(
        "user_id", "product_id", "quantity", "net_revenue"
    )
    return (
        lookup(
            purchases, min_per_key(products, "product_id", ["category"]), ["product_id"]
        )
        .groupBy("user_id", "category")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("quantity").alias("units"),
            F.sum("net_revenue").alias("revenue"),
        )
        .join(min_per_key(users, "user_id", ["country"]), "user_id", "left")
        .rollup("category", "country")
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'detail', 1, 'category', 'total') AS grain"
            ),
            F.sum("purchases").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
        )
        .select(
            "grain", "category", "country", "purchases", "buyers", "units", "revenue"
        )
    )


def top_products_by_category(
    events: DataFrame, products: DataFrame, event_settings: Events, top_n: int
) -> DataFrame:
    """Return the ``top_n`` purchased products by revenue in each category."""
    count_columns = {
        "view_count": event_settings.view,
        "cart_count": event_settings.add_to_cart,
        "purchase_count": event_settings.purchase,
    }
    revenue_window = Window.partitionBy("category").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        drop_null_keys(events, ["product_id"])
        .groupBy("product_id")
        .agg(
            *(
                F.count_if(has_event_name(name)).alias(column)
                for column, name in count_columns.items()
            ),
            exact_sum("net_revenue").alias("revenue"),
        )
        .filter("purchase_count > 0")
        .join(min_per_key(products, "product_id", ["category"]), "product_id", "left")
        .withColumn("revenue_rank", F.row_number().over(revenue_window))
        .filter(F.col("revenue_rank") <= top_n)
        .selectExpr(
            "product_id",
            "category",
            "revenue_rank",
            *count_columns,
            "double(revenue) AS revenue",
        )
    )


def related_products(
    events: DataFrame, event_settings: Events, top_n: int
) -> DataFrame:
    """For each viewed product, return the ``top_n`` products most often co-viewed in a session.

    Products viewed in only one session tie with each other, so only those with the lowest IDs can
    rank. Pruning the rest avoids a quadratic self-join when a crawler views many such products.
    """
    session_keys = ["user_id", "session_id"]
    view_events = drop_null_keys(
        events.filter(has_event_name(event_settings.view)), ["product_id"]
    )
    views = stored(view_events.select(*session_keys, "product_id").distinct())
    session_counts = stored(
        views.groupBy("product_id").agg(F.count("*").alias("product_visits"))
    )
    related_views = lookup(views, session_counts, ["product_id"]).withColumnsRenamed(
        {"product_id": "related_id", "product_visits": "related_visits"}
    )
    rank_in_session = F.row_number().over(
        Window.partitionBy(*session_keys).orderBy("related_id")
    )
    single_session_views = related_views.filter("related_visits = 1").withColumn(
        "place", rank_in_session
    )
    candidates = related_views.filter("related_visits > 1").unionByName(
        single_session_views.filter(F.col("place") <= top_n + 1).drop("place")
    )
    co_view_window = Window.partitionBy("product_id").orderBy(
        F.desc("shared_visits"), "related_id"
    )
    n_sessions = views.select(*session_keys).distinct().agg(F.count("*")).scalar()
    ranked = (
        lookup(views, candidates, session_keys, "inner")
        .filter("product_id != related_id")
        .groupBy("product_id", "related_id", "related_visits")
        .agg(F.count("*").alias("shared_visits"))
        .withColumn("related_rank", F.row_number().over(co_view_window))
        .filter(F.col("related_rank") <= top_n)
    )
    return ranked.join(session_counts, "product_id").select(
        *("product_id", "related_id", "related_rank"),
        *("shared_visits", "product_visits", "related_visits"),
        (F.expr("shared_visits / product_visits / related_visits") * n_sessions).alias(
            "affinity"
        ),
    )


def weekly_cohort_retention(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute weekly retention for each signup cohort, starting with the signup week."""
    user_cohorts = min_per_key(users, "user_id", ["signup_ts"]).select(
        "user_id", week_start(event_date(F.col("signup_ts"))).alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_users")
    )
    return (
        events.select("user_id", week_start(F.col("dt")).alias("week"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week", F.expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .selectExpr(
            *("cohort_week", "week_no", "cohort_users", "active_users"),
            "active_users / cohort_users AS retention_rate",
        )
    )


def search_length_profile(events: DataFrame, event_settings: Events) -> DataFrame:
    """Compute, per query length, the rate of searches followed by a same-session product view."""
    session_keys = ["user_id", "session_id"]
    last_views = (
        events.filter(has_event_name(event_settings.view))
        .groupBy(*session_keys)
        .agg(F.max("event_ts").alias("view_ts"))
    )
    searches = events.filter(has_event_name(event_settings.search)).select(
        *session_keys,
        "event_ts",
        int_property(F.col("properties"), "query_len").alias("query_len"),
    )
    return (
        lookup(searches, last_views, session_keys)
        .groupBy("query_len")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("user_id").alias("users"),
            F.expr("count_if(view_ts > event_ts) AS searches_with_view"),
        )
        .selectExpr("*", "searches_with_view / searches AS view_rate")
    )


def referrer_conversion(events: DataFrame, event_settings: Events) -> DataFrame:
    """Aggregate sessions, conversions and revenue by the first non-null session-start referrer."""
    referrer = F.when(
        has_event_name(event_settings.session_start),
        event_property(F.col("properties"), "referrer"),
    )
    timestamped_referrer = F.when(
        F.isnotnull("referrer"), F.struct("event_ts", "referrer")
    )
    return (
        events.withColumn("referrer", referrer)
        .groupBy("user_id", "session_id")
        .agg(
            F.min(timestamped_referrer)["referrer"].alias("referrer"),
            F.bool_or(has_event_name(event_settings.purchase)).alias("bought"),
            F.sum("net_revenue").alias("revenue"),
        )
        .groupBy("referrer")
        .agg(
            F.count("*").alias("visits"),
            F.count_if("bought").alias("buying_visits"),
            total("revenue").alias("revenue"),
        )
        .selectExpr("*", "buying_visits / visits AS conversion_rate")
    )

"""Tests that each deterministic job matches its reference SQL on sample, dirty and empty data.

The dirty ("rough") dataset runs with large-data query plans. Every plan must pass the plan guard.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyloom.plans import (
    app,
    credit,
    feed,
    gym,
    overview,
    realty,
    shop,
    telecom,
    trade,
)
from tallyloom.plans.app import sql as app_sql
from tallyloom.plans.credit import sql as credit_sql
from tallyloom.plans.feed import sql as feed_sql
from tallyloom.plans.gym import sql as gym_sql
from tallyloom.plans.overview import sql as overview_sql
from tallyloom.plans.realty import sql as realty_sql
from tallyloom.plans.shop import sql as shop_sql
from tallyloom.plans.telecom import sql as telecom_sql
from tallyloom.plans.trade import sql as trade_sql
from tests.support.compare import assert_matches_sql
from tests.support.plan_guard import install_plan_guard

SQL_BY_PLAN = {
    feed.feed_visits_rollup: feed_sql.VISITS_ROLLUP,
    feed.feed_engagement_rollup: feed_sql.ENGAGEMENT_ROLLUP,
    feed.feed_rollup_range_job: feed_sql.COMBINED_ROLLUPS,
    feed.feed_rollup_late_repair: feed_sql.REPAIRED_VISITS_ROLLUP,
    feed.feed_dashboard_job: feed_sql.DASHBOARD_CHARTS,
    feed.audience_taste_job: feed_sql.TOP_TOPICS,
    feed.spelling_audit: feed_sql.TOPIC_SPELLINGS,
    feed.describe_categorical: feed_sql.TEXT_COLUMN_SUMMARY,
    shop.active_users: shop_sql.ACTIVE_USERS,
    shop.session_length_stats: shop_sql.SESSION_LENGTHS,
    shop.duplicate_audit: shop_sql.DUPLICATE_VISITS,
    shop.metrics_by_device: shop_sql.METRICS_BY_DEVICE,
    shop.metrics_by_source: shop_sql.METRICS_BY_SOURCE,
    shop.first_visit_upsert: shop_sql.VISITORS,
    shop.cohort_retention: shop_sql.VISITOR_RETENTION,
    shop.cohort_retention_matrix: shop_sql.VISITOR_RETENTION_MATRIX,
    shop.retention_by_source: shop_sql.RETENTION_BY_SOURCE,
    shop.buyer_retention: shop_sql.BUYER_RETENTION,
    shop.buyer_cohorts: shop_sql.BUYER_COHORTS,
    shop.time_to_first_purchase: shop_sql.DAYS_TO_FIRST_ORDER,
    shop.purchase_metrics: shop_sql.PURCHASE_METRICS,
    shop.cohort_ltv: shop_sql.LIFETIME_VALUE,
    shop.cohort_revenue_matrix: shop_sql.REVENUE_PER_ACTIVE_BUYER,
    shop.spend_breakdown: shop_sql.SPEND_BREAKDOWN,
    shop.cohort_cac: shop_sql.ACQUISITION_COST,
    shop.source_cac: shop_sql.ACQUISITION_COST_BY_SOURCE,
    shop.blended_romi: shop_sql.BLENDED_ROMI,
    shop.revenue_by_source: shop_sql.REVENUE_BY_SOURCE,
    shop.payback_curve: shop_sql.PAYBACK_CURVE,
    shop.marketing_romi_job: shop_sql.ROMI_BY_SOURCE,
    shop.cohort_matrices_job: shop_sql.MATRIX_CELLS,
    shop.ab_cumulative_metrics: shop_sql.CUMULATIVE_TEST_METRICS,
    shop.ab_daily_ledger: shop_sql.DAILY_TEST_COMPARISON,
    shop.abnormal_buyers: shop_sql.OUTLIER_BUYERS,
    shop.ab_significance_job: shop_sql.RANK_SUM_RESULTS,
    shop.festival_demand_job: shop_sql.FESTIVAL_DEMAND,
    app.weekly_retention: app_sql.WEEKLY_RETENTION,
    app.app_active_users: app_sql.ACTIVE_USERS,
    app.most_active_users: app_sql.MOST_ACTIVE_USERS,
    app.log_completeness: app_sql.LOG_COMPLETENESS,
    app.complete_period_impact: app_sql.COMPLETE_PERIOD_IMPACT,
    app.daily_event_spread: app_sql.DAILY_EVENT_SPREAD,
    app.app_dashboard_job: app_sql.DASHBOARD_ACTIVITY,
    app.app_overview_job: app_sql.OVERVIEW_PANELS,
    app.event_reach: app_sql.EVENT_REACH,
    app.exclusion_funnel: app_sql.EXCLUSION_FUNNEL,
    app.app_conversion_job: app_sql.CONTACT_FUNNELS,
    app.segment_conversion_tests: app_sql.SEGMENT_CONVERSION_TESTS,
    app.funnel_by_arm: app_sql.FUNNEL_BY_ARM,
    app.aab_funnel_test_job: app_sql.FONT_TEST_RESULTS,
    app.experiment_audit_job: app_sql.RECOMMENDER_TEST_RESULTS,
    app.events_per_user_test: app_sql.EVENTS_PER_USER_TEST,
    app.daily_event_crosstab: app_sql.DAILY_EVENT_CROSSTAB,
    app.arm_balance_overlap: app_sql.ARM_OVERLAP,
    app.audience_coverage: app_sql.AUDIENCE_COVERAGE,
    app.campaign_overlap: app_sql.CAMPAIGN_OVERLAP,
    telecom.monthly_billing_job: telecom_sql.MONTHLY_BILLS,
    telecom.plan_overage_report: telecom_sql.PLAN_OVERAGE,
    telecom.upgrade_candidates: telecom_sql.UPGRADE_CANDIDATES,
    telecom.plan_bill_spread: telecom_sql.BILL_SPREAD,
    telecom.billing_histograms: telecom_sql.BILLING_HISTOGRAMS,
    telecom.plan_revenue_t_tests: telecom_sql.BILL_T_TESTS,
    telecom.plan_usage_stats: telecom_sql.USAGE_DISPERSION,
    telecom.plan_usage_histograms: telecom_sql.USAGE_HISTOGRAMS,
    telecom.idle_subscribers: telecom_sql.UNUSED_SERVICES,
    telecom.percent_ranks: telecom_sql.PERCENT_RANKS,
    gym.churn_feature_means: gym_sql.FEATURE_MEANS,
    gym.feature_histograms: gym_sql.FEATURE_HISTOGRAMS,
    gym.feature_density: gym_sql.FEATURE_DENSITY,
    gym.feature_correlations: gym_sql.FEATURE_CORRELATIONS,
    realty.listing_preparation_job: realty_sql.PREPARED_LISTINGS,
    realty.describe_numeric: realty_sql.NUMERIC_SUMMARY,
    realty.equal_width_bins: realty_sql.EQUAL_WIDTH_BINS,
    realty.listing_outliers: realty_sql.BOX_STATISTICS,
    realty.listing_price_drivers_job: realty_sql.MEAN_PRICE_BY_FACTOR,
    realty.listing_price_bins_job: realty_sql.PRICE_CURVES,
    realty.price_correlations: realty_sql.PRICE_CORRELATIONS,
    realty.distance_price_profile: realty_sql.PRICE_BY_DISTANCE,
    realty.correlation_of_means: realty_sql.CORRELATION_OF_MEANS,
    realty.locality_names: realty_sql.LOCALITY_NAMES,
    realty.locality_prices: realty_sql.LOCALITY_PRICES,
    realty.street_density: realty_sql.STREET_DENSITY,
    credit.borrower_cleaning_job: credit_sql.CLEAN_BORROWERS,
    credit.borrower_default_job: credit_sql.DEFAULT_RATES,
    credit.purpose_categories: credit_sql.PURPOSE_CATEGORIES,
    credit.purpose_vocabulary: credit_sql.PURPOSE_VOCABULARY,
    trade.regional_sales_job: trade_sql.REGIONAL_PROFILES,
    trade.regional_leaders: trade_sql.REGIONAL_LEADERS,
    trade.category_lifecycle: trade_sql.CATEGORY_LIFECYCLE,
    trade.category_trends: trade_sql.CATEGORY_TRENDS,
    trade.category_sales_spread: trade_sql.CATEGORY_SALES_SPREAD,
    trade.category_sales_t_tests: trade_sql.CATEGORY_SALES_T_TESTS,
    trade.sales_correlations: trade_sql.SALES_CORRELATIONS,
    trade.book_review_stats: trade_sql.BOOK_REVIEW_STATS,
    trade.top_publishers: trade_sql.TOP_PUBLISHERS,
    trade.top_rated_author: trade_sql.TOP_RATED_AUTHOR,
    trade.power_user_reviews: trade_sql.POWER_USER_REVIEWS,
    trade.flights_by_model: trade_sql.DEPARTURES_BY_MODEL,
    trade.mean_daily_arrivals: trade_sql.MEAN_DAILY_ARRIVALS,
    trade.venue_market_job: trade_sql.VENUE_MIX,
    trade.chain_profile: trade_sql.CHAIN_PROFILE,
    overview.table_profile: overview_sql.TABLE_PROFILE,
    overview.join_coverage_audit: overview_sql.JOIN_COVERAGE,
    overview.user_activity_distribution: overview_sql.ACTIVITY_DISTRIBUTION,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, large_data_spark, sample_dir, rough_dir, empty_dir):
    """Run the selected cases concurrently, since each uses only one core on tables this small."""
    setups = {
        "sample": (spark, sample_dir),
        "rough": (large_data_spark, rough_dir),
        "empty": (spark, empty_dir),
    }

    def run_comparison(job, tables):
        session, folder = setups[tables]
        assert_matches_sql(job(session, folder), SQL_BY_PLAN[job], folder)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        install_plan_guard(patch)
        yield {
            (case["job"], case["tables"]): pool.submit(run_comparison, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "rough", "empty"])
@pytest.mark.parametrize("job", SQL_BY_PLAN)
def test_result_matches_sql(comparisons, job, tables):
    comparisons[job, tables].result()

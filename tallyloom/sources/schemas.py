"""Explicit schemas for the input tables, which avoid the extra scan of schema inference."""

SCHEMAS = {
    # Content feed
    "feed_log": """
        event_id bigint, ts bigint, user_id bigint, event_name string, item_topic string,
        source_topic string, age_segment string, loaded_at timestamp""",
    # Ticket shop
    "visits": """
        uid bigint, start_ts timestamp, end_ts timestamp, device string, source_id bigint,
        ab_group string""",
    "purchases": "order_id bigint, uid bigint, buy_ts timestamp, revenue double, ab_group string",
    "ad_costs": "source_id bigint, dt date, costs double",
    "hypotheses": "hypothesis_id bigint, reach int, impact int, confidence int, effort int",
    # Marketplace app
    "app_events": "user_id bigint, event_time timestamp, event_name string, details string",
    "app_users": """
        user_id bigint, first_date date, region string, device string, install_source string""",
    "ab_participants": "user_id bigint, ab_test string, ab_group string",
    # Mobile operator
    "usage_records": """
        record_id bigint, user_id bigint, kind string, usage_date date, duration double,
        mb_used double""",
    "subscribers": """
        user_id bigint, first_name string, last_name string, age int, city string, tariff string,
        reg_date date, churn_date date""",
    # Fitness chain
    "gym_members": """
        member_id bigint, gender int, near_location int, partner int, promo_friends int,
        phone int, contract_period int, group_visits int, age int,
        avg_additional_charges_total double, month_to_end_contract double, lifetime int,
        avg_class_frequency_total double, avg_class_frequency_current_month double, churn int""",
    # Property market
    "listings": """
        listing_id bigint, first_day_exposition string, days_exposition int,
        locality_name string, address string, last_price double, total_area double,
        living_area double, kitchen_area double, ceiling_height double, rooms int, floor_no int,
        floors_total int, balcony int, total_images int, is_apartment string, studio boolean,
        open_plan boolean, city_centers_nearest double, airports_nearest double,
        parks_around3000 int, parks_nearest double, ponds_around3000 int, ponds_nearest double""",
    "street_register": "locality string, street string, district string",
    # Bank
    "borrowers": """
        children int, days_employed double, dob_years int, education string, education_id bigint,
        family_status string, family_status_id bigint, gender string, income_type string,
        debt int, total_income double, purpose string""",
    # Wholesale trade
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp""",
    # Stored web pages
    "pages": "page_id bigint, url string, html string",
}

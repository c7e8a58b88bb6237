"""Fixed schemas of the shop's analytics inputs.

Every table is read with an explicit schema so that a drifting file layout
fails loudly instead of changing types under a query.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_VISIT_ACTION = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

CITY_INFO = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

# The ad-click topic as the broker hands it over: partition, offset, arrival
# time and the raw text line.
ADS_LOG = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

AD_BLACKLIST = T.StructType([T.StructField("user_id", T.StringType())])

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("params", T.StringType()),
    ]
)

TABLES = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ads_log": ADS_LOG,
    "ad_blacklist": AD_BLACKLIST,
    "report_requests": REPORT_REQUESTS,
}

ACTION_COLUMNS = [f.name for f in USER_VISIT_ACTION.fields]

# Typed ad clicks after parsing a log line.
AD_CLICK = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ads_id", T.StringType()),
    ]
)

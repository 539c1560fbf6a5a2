"""Declared schemas of the raw input tables, as delivered (dates are ``yyyyMMdd`` integers)."""

from pyspark.sql import types as T

MEMBERS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("city", T.IntegerType()),
    T.StructField("bd", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_via", T.IntegerType()),
    T.StructField("registration_init_time", T.IntegerType()),
    T.StructField("expiration_date", T.IntegerType()),
])

PAYMENTS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("payment_method_id", T.IntegerType()),
    T.StructField("payment_plan_days", T.IntegerType()),
    T.StructField("plan_list_price", T.IntegerType()),
    T.StructField("actual_amount_paid", T.IntegerType()),
    T.StructField("is_auto_renew", T.IntegerType()),
    T.StructField("transaction_date", T.IntegerType()),
    T.StructField("membership_expire_date", T.IntegerType()),
    T.StructField("is_cancel", T.IntegerType()),
    T.StructField("seq", T.LongType()),
])

USER_LOGS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("num_25", T.IntegerType()),
    T.StructField("num_50", T.IntegerType()),
    T.StructField("num_75", T.IntegerType()),
    T.StructField("num_985", T.IntegerType()),
    T.StructField("num_100", T.IntegerType()),
    T.StructField("num_unq", T.IntegerType()),
    T.StructField("total_secs", T.DoubleType()),
])

LABELS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("is_churn", T.IntegerType()),
])

# Table name -> declared schema. churn_train holds labels, churn_score the users to score
# (its is_churn is a placeholder).
TABLES = {
    "members": MEMBERS,
    "payments": PAYMENTS,
    "user_logs": USER_LOGS,
    "churn_train": LABELS,
    "churn_score": LABELS,
}

USAGE_METRICS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs")

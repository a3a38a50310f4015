"""Declared schemas of the claim tables.

Jobs read with these schemas instead of inferring types, so a file whose
columns drift fails loudly or yields NULLs rather than silently changing types.
"""

from pyspark.sql import types as T

# Categorical and numeric request fields of a labelled claim, in model input order.
CATEGORICAL_COLUMNS = [
    "Region", "State", "Area", "City", "Consumer_profile",
    "Product_category", "Product_type", "Purchased_from", "Purpose",
]
ISSUE_COLUMNS = [
    "AC_1001_Issue", "AC_1002_Issue", "AC_1003_Issue",
    "TV_2001_Issue", "TV_2002_Issue", "TV_2003_Issue",
]
NUMERIC_FEATURES = ["Claim_Value", "Service_Centre", "Product_Age", "Call_details"]
LABEL = "Fraud"

WARRANTY_CLAIMS = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("Region", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("Area", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Consumer_profile", T.StringType()),
    T.StructField("Product_category", T.StringType()),
    T.StructField("Product_type", T.StringType()),
    T.StructField("AC_1001_Issue", T.IntegerType()),
    T.StructField("AC_1002_Issue", T.IntegerType()),
    T.StructField("AC_1003_Issue", T.IntegerType()),
    T.StructField("TV_2001_Issue", T.IntegerType()),
    T.StructField("TV_2002_Issue", T.IntegerType()),
    T.StructField("TV_2003_Issue", T.IntegerType()),
    T.StructField("Claim_Value", T.DoubleType()),
    T.StructField("Service_Centre", T.IntegerType()),
    T.StructField("Product_Age", T.IntegerType()),
    T.StructField("Purchased_from", T.StringType()),
    T.StructField("Call_details", T.DoubleType()),
    T.StructField("Purpose", T.StringType()),
    T.StructField("Fraud", T.IntegerType()),
])

VALUE_COLUMNS = [f.name for f in WARRANTY_CLAIMS.fields if f.name != "claim_id"]

CLAIM_LEDGER = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("service_center", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("claim_date", T.DateType()),
    T.StructField("claim_amount", T.DecimalType(12, 2)),
    T.StructField("fraud_label", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

CLAIM_SCORES = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

MODEL_PREDICTIONS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("claim_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
])

CLAIM_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "warranty_claims": WARRANTY_CLAIMS,
    "claim_ledger": CLAIM_LEDGER,
    "claim_scores": CLAIM_SCORES,
    "model_predictions": MODEL_PREDICTIONS,
    "claim_requests": CLAIM_REQUESTS,
}

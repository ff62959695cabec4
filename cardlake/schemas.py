"""Raw and warehouse schemas, and the warehouse's declared column limits."""

from pyspark.sql import types as T

RAW_BRANCH = T.StructType([
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("BRANCH_NAME", T.StringType()),
    T.StructField("BRANCH_STREET", T.StringType()),
    T.StructField("BRANCH_CITY", T.StringType()),
    T.StructField("BRANCH_STATE", T.StringType()),
    T.StructField("BRANCH_ZIP", T.LongType()),
    T.StructField("BRANCH_PHONE", T.StringType()),
    T.StructField("LAST_UPDATED", T.StringType()),
])

RAW_CUSTOMER = T.StructType([
    T.StructField("SSN", T.LongType()),
    T.StructField("FIRST_NAME", T.StringType()),
    T.StructField("MIDDLE_NAME", T.StringType()),
    T.StructField("LAST_NAME", T.StringType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("STREET_NAME", T.StringType()),
    T.StructField("APT_NO", T.StringType()),
    T.StructField("CUST_CITY", T.StringType()),
    T.StructField("CUST_STATE", T.StringType()),
    T.StructField("CUST_COUNTRY", T.StringType()),
    T.StructField("CUST_ZIP", T.StringType()),
    T.StructField("CUST_PHONE", T.LongType()),
    T.StructField("CUST_EMAIL", T.StringType()),
    T.StructField("LAST_UPDATED", T.StringType()),
])

RAW_CREDIT = T.StructType([
    T.StructField("TRANSACTION_ID", T.LongType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("CUST_SSN", T.LongType()),
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("YEAR", T.LongType()),
    T.StructField("MONTH", T.LongType()),
    T.StructField("DAY", T.LongType()),
    T.StructField("TRANSACTION_TYPE", T.StringType()),
    T.StructField("TRANSACTION_VALUE", T.DoubleType()),
    T.StructField("RECEIVED_AT", T.TimestampType()),
])

LOAN_FEED = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CUSTOMER_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("ssn", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("edited_at", T.TimestampType()),
])

INQUIRIES = T.StructType([
    T.StructField("inquiry_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("zip_text", T.StringType()),
    T.StructField("ssn_text", T.StringType()),
    T.StructField("card_text", T.StringType()),
    T.StructField("start_text", T.StringType()),
    T.StructField("end_text", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])

CARD_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("ssn", T.LongType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("valid_from", T.DateType()),
])

LOAN_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("entry", T.BooleanType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RAW_SCHEMAS = {
    "raw_branch": RAW_BRANCH,
    "raw_customer": RAW_CUSTOMER,
    "raw_credit": RAW_CREDIT,
    "loan_feed": LOAN_FEED,
    "customer_edits": CUSTOMER_EDITS,
    "inquiries": INQUIRIES,
    "card_changes": CARD_CHANGES,
    "loan_pages": LOAN_PAGES,
}

# Warehouse tables: column names and Spark SQL types, in table order.
BRANCH_COLUMNS = [
    ("branch_code", "int"), ("branch_name", "string"), ("branch_street", "string"),
    ("branch_city", "string"), ("branch_state", "string"), ("branch_zip", "string"),
    ("branch_phone", "string"), ("last_updated", "timestamp"),
]

CUSTOMER_COLUMNS = [
    ("ssn", "int"), ("first_name", "string"), ("middle_name", "string"),
    ("last_name", "string"), ("credit_card_no", "string"),
    ("full_street_address", "string"), ("cust_city", "string"), ("cust_state", "string"),
    ("cust_country", "string"), ("cust_zip", "string"), ("cust_phone", "string"),
    ("cust_email", "string"), ("last_updated", "timestamp"),
]

TRANSACTION_COLUMNS = [
    ("transaction_id", "bigint"), ("cust_cc_no", "string"), ("timeid", "string"),
    ("cust_ssn", "int"), ("branch_code", "int"), ("transaction_type", "string"),
    ("transaction_value", "decimal(10,2)"), ("received_at", "timestamp"),
    ("year_month", "int"),
]

LOAN_COLUMNS = [
    ("application_id", "string"), ("application_status", "string"),
    ("credit_history", "int"), ("dependents", "string"), ("education", "string"),
    ("gender", "string"), ("income", "string"), ("married", "string"),
    ("property_area", "string"), ("self_employed", "string"),
]

TABLE_COLUMNS = {
    "branches": BRANCH_COLUMNS,
    "customers": CUSTOMER_COLUMNS,
    "transactions": TRANSACTION_COLUMNS,
    "loans": LOAN_COLUMNS,
}

# The eleven customer columns a service desk may change (all but the key and
# the update time), as the edit feed names them.
EDITABLE_CUSTOMER_COLUMNS = [
    "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "FULL_STREET_ADDRESS",
    "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL",
]

# Declared text widths of the warehouse tables, in characters.
TEXT_WIDTHS = {
    "branches": {
        "branch_name": 100, "branch_street": 100, "branch_city": 50,
        "branch_state": 50, "branch_zip": 10, "branch_phone": 13,
    },
    "customers": {
        "first_name": 30, "middle_name": 30, "last_name": 30, "credit_card_no": 19,
        "full_street_address": 150, "cust_city": 30, "cust_state": 30,
        "cust_country": 50, "cust_zip": 10, "cust_phone": 13, "cust_email": 60,
    },
    "transactions": {"cust_cc_no": 19, "timeid": 8, "transaction_type": 50},
    "loans": {
        "application_id": 30, "application_status": 2, "dependents": 3,
        "education": 12, "gender": 20, "income": 20, "married": 3,
        "property_area": 20, "self_employed": 20,
    },
}

# Money is declared DOUBLE(10,2): at most eight integer digits.
MONEY_LIMIT = "99999999.99"

WAREHOUSE_KEYS = {
    "branches": "branch_code",
    "customers": "ssn",
    "transactions": "transaction_id",
    "loans": "application_id",
}

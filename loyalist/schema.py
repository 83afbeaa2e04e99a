"""Column names, declared schemas and the fixed label lists of the snapshot domain.

One row of the snapshot describes one customer: their latest purchase, their
purchase history and their stated preferences.  Labels arrive as free text and
are standardised by :mod:`loyalist.plans.features` before any lookup below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen customer attributes carried by the snapshot and by every upsert
# of the change feed, in their canonical order.
ATTRIBUTES = [
    "age",
    "gender",
    "category",
    "purchase_amount",
    "location",
    "season",
    "review_rating",
    "subscription_status",
    "shipping_type",
    "discount_applied",
    "promo_code_used",
    "previous_purchases",
    "payment_method",
    "purchase_frequency",
]

SNAPSHOT_COLUMNS = ["customer_id", *ATTRIBUTES]

# Free-text label columns that are standardised during cleaning.
LABEL_COLUMNS = [
    "gender",
    "category",
    "location",
    "season",
    "subscription_status",
    "shipping_type",
    "discount_applied",
    "promo_code_used",
    "payment_method",
    "purchase_frequency",
]

ATTRIBUTE_TYPES: dict[str, T.DataType] = {
    "customer_id": T.LongType(),
    "age": T.IntegerType(),
    "gender": T.StringType(),
    "category": T.StringType(),
    "purchase_amount": T.DoubleType(),
    "location": T.StringType(),
    "season": T.StringType(),
    "review_rating": T.DoubleType(),
    "subscription_status": T.StringType(),
    "shipping_type": T.StringType(),
    "discount_applied": T.StringType(),
    "promo_code_used": T.StringType(),
    "previous_purchases": T.IntegerType(),
    "payment_method": T.StringType(),
    "purchase_frequency": T.StringType(),
}

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(c, ATTRIBUTE_TYPES[c]) for c in SNAPSHOT_COLUMNS]
)

# Source header names of the delivered CSV files, mapped to column names.
SOURCE_HEADERS = {
    "Customer ID": "customer_id",
    "Age": "age",
    "Gender": "gender",
    "Category": "category",
    "Purchase Amount (USD)": "purchase_amount",
    "Location": "location",
    "Season": "season",
    "Review Rating": "review_rating",
    "Subscription Status": "subscription_status",
    "Shipping Type": "shipping_type",
    "Discount Applied": "discount_applied",
    "Promo Code Used": "promo_code_used",
    "Previous Purchases": "previous_purchases",
    "Payment Method": "payment_method",
    "Frequency of Purchases": "purchase_frequency",
}
# Optional extra fields some delivered files carry.
EXTRA_HEADERS = {"Store Note": "store_note", "Channel": "channel"}

# Cadence synonyms merged after standardisation.
FREQUENCY_SYNONYMS = {"Bi-Weekly": "Fortnightly", "Every 3 Months": "Quarterly"}

# Purchases a year for each stated cadence (synonyms included).
FREQUENCY_SCORES = {
    "Annually": 1,
    "Every 3 Months": 4,
    "Quarterly": 4,
    "Monthly": 12,
    "Bi-Weekly": 26,
    "Fortnightly": 26,
    "Weekly": 52,
}

# Merged cadences from annual to weekly, the display order of cadence reports.
FREQUENCY_ORDER = ["Annually", "Quarterly", "Monthly", "Fortnightly", "Weekly"]

# Delivery urgency per shipping type, most urgent first.
URGENCY_SCORES = {
    "Next Day Air": 4,
    "Express": 3,
    "2-Day Shipping": 2,
    "Standard": 1,
    "Free Shipping": 0,
    "Store Pickup": -1,
}

# Age bands: right-closed intervals (lower, upper].
AGE_EDGES = [17, 29, 39, 49, 59, 70]
AGE_LABELS = ["18-29", "30-39", "40-49", "50-59", "60-70"]

# Value tiers by ascending quartile of the lifetime value score.
TIER_LABELS = ["Risk", "Low", "Normal", "High"]
TIER_DISPLAY_ORDER = ["High", "Normal", "Low", "Risk"]

# Tenure quartiles by ascending purchase history.
TENURE_LABELS = ["Q1 (Newest)", "Q2", "Q3", "Q4 (Oldest)"]

# Behaviour profiles keyed by (subscription_flag, promo_flag); the last label is
# spelled exactly as downstream dashboards and reports expect it.
PROFILE_LABELS = {
    (1, 0): "Loyal Subscribers",
    (1, 1): "Discount Subscriber",
    (0, 0): "Loyal NonSubscribers",
    (0, 1): "Discount NonSubsribers",
}
PROFILE_ORDER = [
    "Loyal Subscribers",
    "Discount Subscriber",
    "Loyal NonSubscribers",
    "Discount NonSubsribers",
]

# Marketing segments, from the most to the least engaged.
SEGMENT_LABELS = [
    "Premium Loyalists",
    "Growth Customers",
    "Organic High-Value",
    "Promo-Driven Buyers",
    "At-Risk / Low Engagement",
]

# Satisfaction labels by flag value.
SATISFACTION_LABELS = {1: "Satisfied", 0: "Neutral", -1: "Dissatisfied"}

# Stated domains of the snapshot, used by validation.
CATEGORIES = ["Clothing", "Accessories", "Footwear", "Outerwear"]
SEASONS = ["Winter", "Spring", "Summer", "Fall"]
GENDERS = ["Male", "Female"]
YES_NO = ["Yes", "No"]

# Columns the exported feature table leaves out.
EXPORT_EXCLUDED = ["is_loyal_commercial", "tenure_quartile"]

FEATURE_COLUMNS = [
    *SNAPSHOT_COLUMNS,
    "discount_flag",
    "promo_flag",
    "subscription_flag",
    "freq_score",
    "age_band",
    "prev_norm",
    "spend_norm",
    "rating_norm",
    "freq_norm",
    "ltv_score",
    "ltv_tier",
    "satisfaction_flag",
    "satisfaction_label",
    "behavior_profile",
    "urgency_score",
    "is_loyal_behavioral",
    "is_loyal_commercial",
    "segment",
    "commitment_score",
    "tenure_quartile",
]

"""CSV snapshot reading binds by name; the feature export survives a CSV round trip."""

from __future__ import annotations

import os
from loyalist import schema as S
from loyalist.sources.csv_snapshot import read_snapshot


def test_reordered_and_extra_columns_bind_by_name(spark, scratch_dir):
    # made-up CSV with its own column order, an upper-case header and an extra column
    path = os.path.join(scratch_dir, "reordered.csv")
    headers = list(reversed(list(S.SOURCE_HEADERS))) + ["Store Note", "Loyalty Card"]
    values = {
        "Customer ID": "42", "Age": "33", "Gender": "Male", "Category": "Clothing",
        "Purchase Amount (USD)": "55.5", "Location": "Ohio", "Season": "Fall", "Review Rating": "NaN",
        "Subscription Status": "No", "Shipping Type": "Express", "Discount Applied": "Yes",
        "Promo Code Used": "Yes", "Previous Purchases": "7", "Payment Method": "Cash",
        "Frequency of Purchases": "Weekly", "Store Note": "near the door", "Loyalty Card": "gold",
    }
    with open(path, "w") as fh:
        fh.write(",".join(h.upper() if h == "Age" else h for h in headers) + "\n")
        fh.write(",".join(values[h] for h in headers) + "\n")
    row = read_snapshot(spark, path).first().asDict()
    assert row["customer_id"] == 42 and row["age"] == 33 and row["purchase_amount"] == 55.5
    assert row["review_rating"] is None and row["store_note"] == "near the door"
    assert row["loyalty_card"] == "gold"

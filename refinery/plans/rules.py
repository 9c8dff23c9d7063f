"""Retail cleaning rules: column orders, synonym and token tables, formats.

These values define what the cleaned layers contain; change them here to
change the rules everywhere."""

# The 13 order fields of a raw order extract, in file order.
ORDER_FIELDS = (
    "order_id", "order_date", "customer_id", "product_id", "product_name", "category",
    "quantity", "unit_price", "discount", "total_amount", "payment_method",
    "store_location", "order_status",
)

# The 11 customer fields of a raw customer extract, in file order.
CUSTOMER_FIELDS = (
    "customer_id", "customer_name", "email", "phone", "gender", "date_of_birth",
    "city", "state", "registration_date", "loyalty_points", "status",
)

# Accepted date formats, tried in this order; never month-first.
DATE_FORMATS = ("yyyy/MM/dd", "yyyy-MM-dd", "dd-MM-yyyy", "dd/MM/yyyy")

# Category synonyms, applied after trimming and upper-casing.
CATEGORY_SYNONYMS = {
    "ELECTRONIC": "ELECTRONICS",
    "HOME AND LIVING": "HOME & LIVING",
    "FASHION": "CLOTHING",
}

# The eight standard product categories.
KNOWN_CATEGORIES = ("ELECTRONICS", "HOME & LIVING", "CLOTHING", "GROCERY", "TOYS", "SPORTS", "BEAUTY", "BOOKS")

# Account statuses kept as they are; anything else becomes UNKNOWN.
STATUS_VALUES = ("ACTIVE", "INACTIVE")
STATUS_DEFAULT = "UNKNOWN"

# Gender codes after trimming and upper-casing; anything else (M and F included) becomes U.
GENDER_CODES = {"MALE": "M", "FEMALE": "F"}
GENDER_DEFAULT = "U"

# Discount repairs, exact and case-sensitive; None stands for a missing discount.
# 5% maps to 0, as the established rule has it.
DISCOUNT_TOKENS = {None: "0", "ten": "0.1", "10%": "0.1", "5%": "0"}

# Opt-in discount repair: only these words are tokens; any N% reads as N/100.
DISCOUNT_WORDS = {None: "0", "ten": "0.1"}

# The 12 grouping keys of the gold sales summary, in output order.
SUMMARY_KEYS = (
    "product_id", "product_name", "customer_id", "customer_name", "category", "Year", "Month",
    "order_date", "gender", "city", "state", "loyalty_points",
)

# Customer attributes joined onto sales.
CUSTOMER_ATTRS = ("customer_name", "city", "state", "gender", "loyalty_points")

# Columns of the customer dimension.
DIM_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "email", "city", "state", "loyalty_points", "status")

# Delivery columns every raw record carries: the file it came in and when that file arrived.
DELIVERY_FIELDS = ("extract_file", "received_at")

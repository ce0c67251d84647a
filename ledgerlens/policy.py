"""Default business rules, which job parameters can override."""

from datetime import date
from decimal import Decimal

# A single transaction strictly above this amount is high-risk.
HIGH_RISK_AMOUNT = Decimal(10000)

# An account has churned once it has been inactive for strictly more than this many days.
CHURN_DAYS = 400

# Shorter inactivity thresholds, used as early warnings of churn.
EARLY_WARNING_DAYS = (30, 60, 90)

# A session ends after an inactivity gap of more than this many days.
SESSION_GAP_DAYS = 90

# Fraction of rows held out for testing, and the seed for the train/test split.
TEST_FRACTION = 0.2
SEED = 42

# The current reporting period. Jobs measure recency and tenure as of the day after its end, and
# rescore accounts one month later.
PERIOD_START = date(2018, 1, 1)
PERIOD_END = date(2023, 12, 31)
REPORTING_DATE = date(2024, 1, 1)
RESCORING_DATE = date(2024, 2, 1)

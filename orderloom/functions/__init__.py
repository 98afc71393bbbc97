"""Column expressions shared by the reports, repairs and checks."""

from orderloom.functions.exprs import (
    SEVERITY_ORDER, TIER_ORDER, churn_label, ci, ci_equals, ci_in, discount_band, div_half_up,
    frequency_bucket, is_delivered, label_rank, money_text, month_of, movement_status,
    price_action, ts_ntz,
)

__all__ = [
    "SEVERITY_ORDER", "TIER_ORDER", "churn_label", "ci", "ci_equals", "ci_in", "discount_band",
    "div_half_up", "frequency_bucket", "is_delivered", "label_rank", "money_text", "month_of",
    "movement_status", "price_action", "ts_ntz",
]

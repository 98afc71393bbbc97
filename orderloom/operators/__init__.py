"""Reusable DataFrame operators that Spark lacks as a single call."""

from orderloom.operators.ranking import global_rank, global_rank_with_totals
from orderloom.operators.lines import distinct_lines, lines_by_order, product_order_pairs
from orderloom.operators.scalars import with_row

__all__ = ["global_rank", "global_rank_with_totals", "distinct_lines", "lines_by_order", "product_order_pairs", "with_row"]

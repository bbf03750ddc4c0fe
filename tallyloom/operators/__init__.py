"""Analytics operators implemented as DataFrame transformations.

Operators take a ``by`` list where a breakdown makes sense, so that all groups share one query plan.
They assume keys may be heavily skewed: rows are aggregated before joins and window functions, and
no window partition or collected list spans an unbounded group.
"""

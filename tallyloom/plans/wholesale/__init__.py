"""Wholesale order reports."""

from tallyloom.plans.wholesale.orders import order_value_by_nation

__all__ = ["order_value_by_nation"]

"""Clothing retail analytics: product hierarchy, sales reports and basket analysis."""

from tallyloom.plans.retail.baskets import (
    approx_basket_percentiles,
    basket_statistics,
    frequent_product_sets,
    product_penetration,
    top_product_triple,
)
from tallyloom.plans.retail.catalogue import product_details_job
from tallyloom.plans.retail.sales import (
    product_tree_rollup,
    retail_monthly_report_job,
    retail_sales_detail_view,
    top_sellers,
)

__all__ = [
    "approx_basket_percentiles",
    "basket_statistics",
    "frequent_product_sets",
    "product_details_job",
    "product_penetration",
    "product_tree_rollup",
    "retail_monthly_report_job",
    "retail_sales_detail_view",
    "top_product_triple",
    "top_sellers",
]

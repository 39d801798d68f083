"""Web shop analytics: traffic, product funnel, visits and campaigns."""

from tallyloom.plans.web.attribution import campaign_attribution_job
from tallyloom.plans.web.flow import page_flow_job
from tallyloom.plans.web.funnel import (
    category_funnel_rates,
    funnel_leaders,
    top_purchased_products,
    web_funnel_job,
)
from tallyloom.plans.web.journeys import (
    cart_retargeting_job,
    user_cookie_bridge_job,
    visit_funnel_dropoff,
)
from tallyloom.plans.web.propensity import visit_purchase_propensity
from tallyloom.plans.web.traffic import (
    approx_unique_visitors,
    page_activity,
    visit_conversion_by_month,
    web_event_detail_view,
    web_events_by_type,
    web_user_summary,
)
from tallyloom.plans.web.visits import (
    ad_exposure_conversion,
    campaign_cart_abandonment,
    campaign_performance,
    top_engaged_users,
    web_visit_summary_job,
)

__all__ = [
    "ad_exposure_conversion",
    "approx_unique_visitors",
    "campaign_attribution_job",
    "campaign_cart_abandonment",
    "campaign_performance",
    "cart_retargeting_job",
    "category_funnel_rates",
    "funnel_leaders",
    "page_activity",
    "page_flow_job",
    "top_engaged_users",
    "top_purchased_products",
    "user_cookie_bridge_job",
    "visit_conversion_by_month",
    "visit_funnel_dropoff",
    "visit_purchase_propensity",
    "web_event_detail_view",
    "web_events_by_type",
    "web_funnel_job",
    "web_user_summary",
    "web_visit_summary_job",
]

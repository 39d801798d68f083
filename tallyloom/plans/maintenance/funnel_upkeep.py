"""Incremental updates of the stored funnels from new loads of the published web log and lookups.

The funnel is additive over visits, so the delta from new loads is the affected visits' current counts minus their
previous counts: a late-arriving purchase moves a whole cart from `abandoned` to `purchases`. Each delta must be applied
exactly once, so it is committed in the same write as the progress label that records the processed loads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyloom.plans.maintenance.progress import build_progress_label, get_pending_loads
from tallyloom.plans.web.events import read_product_pages
from tallyloom.plans.web.funnel import (
    STAGES,
    category_funnel,
    get_category_funnel_table,
    product_funnel,
    get_product_funnel_table,
)
from tallyloom.plans.web.visit_finder import (
    IndexedVisitFinder,
    materialize_distinct_visit_ids,
)
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import CatalogTable, AppendableTable


def update_funnels(
    web_log: AppendableTable, lookups: AppendableTable, output_dir: str
) -> DataFrame:
    """Apply pending loads to both stored funnels and return the product funnel.

    A funnel is fully rebuilt if it is missing, was written by another job, or its sources have since been replaced.
    """
    product_table = get_product_funnel_table(web_log.spark, output_dir)
    category_table = get_category_funnel_table(web_log.spark, output_dir)
    progress_label = build_progress_label(web_log, lookups)
    if product_table.label() != progress_label:
        product_table.replace(
            _recompute_funnel(product_table, web_log, lookups), progress_label
        )
    funnel = product_table.read()
    if category_table.label() == progress_label:
        category_table.publish()
    else:
        category_table.replace(category_funnel(funnel), progress_label)
    return funnel


def _recompute_funnel(
    funnel_table: CatalogTable, web_log: AppendableTable, lookups: AppendableTable
) -> DataFrame:
    if pending_loads := get_pending_loads(funnel_table, web_log, lookups):
        event_loads, lookup_loads = pending_loads
        funnel_with_delta = funnel_table.read().unionByName(
            _compute_funnel_delta(web_log, event_loads, lookups.read(), lookup_loads)
        )
        group_columns = [
            name for name in funnel_with_delta.columns if name not in STAGES
        ]
        return funnel_with_delta.groupBy(group_columns).agg(
            *(F.sum(stage).alias(stage) for stage in STAGES)
        )
    return product_funnel(
        web_log.spark, {"web_events": web_log.read(), "lookups": lookups.read()}
    )


def _compute_funnel_delta(
    web_log: AppendableTable,
    event_loads: list[str],
    lookups_df: DataFrame,
    lookup_loads: list[str],
) -> DataFrame:
    """Return the affected visits' current funnel, unioned with their negated counts from before the given loads.

    A visit is affected if it has a new event or includes a product page newly added to the lookups.
    """
    spark = web_log.spark
    finder = IndexedVisitFinder(web_log)
    is_new_event = col("load").isin(event_loads)
    is_new_lookup = col("load").isin(lookup_loads)
    new_pages = read_product_pages(spark, {"lookups": lookups_df.filter(is_new_lookup)})
    affected_visit_ids = materialize_distinct_visit_ids(
        [finder.log.filter(is_new_event), finder.on_pages(new_pages)]
    )
    events = materialize(finder.events_of(affected_visit_ids))

    current_funnel = product_funnel(
        spark, {"web_events": events, "lookups": lookups_df}
    )
    previous_funnel = product_funnel(
        spark,
        {
            "web_events": events.filter(~is_new_event),
            "lookups": lookups_df.filter(~is_new_lookup),
        },
    )
    return current_funnel.unionByName(
        previous_funnel.withColumns({stage: -col(stage) for stage in STAGES})
    )

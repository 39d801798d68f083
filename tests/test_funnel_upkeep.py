"""Test that funnel tables are updated incrementally from the visits affected by each web event load."""

import pytest

from tallyloom.plans.maintenance import funnel_upkeep
from tallyloom.plans.maintenance.funnel_upkeep import update_funnels
from tallyloom.plans.maintenance.reporting import get_source_table
from tallyloom.plans.web.events import CART_ADD, PAGE_VIEW, PURCHASE
from tallyloom.plans.web.funnel import (
    STAGES,
    get_category_funnel_table,
    get_product_funnel_table,
)
from tallyloom.plans.web.visit_finder import IndexedVisitFinder
from tallyloom.sources.schemas import SCHEMAS
from tests.support import make_df, collect_sorted_tuples

TENT, STOVE, RECEIPT = 1, 2, 3


def make_events_df(spark, *rows):
    return make_df(
        spark,
        SCHEMAS["web_events"],
        [(v, f"cookie {v}", page, kind, 1, day) for v, page, kind, day in rows],
    )


def make_page_lookup_df(spark, page_id):
    return make_df(
        spark,
        SCHEMAS["lookups"],
        [{"id": page_id, "kind": "page", "item_no": page_id, "category": "Camping"}],
    )


def test_late_events_are_counted_once_and_only_affected_visits_are_recomputed(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    processed_visits = set()
    build = funnel_upkeep.product_funnel
    events_table, lookups_table = (
        get_source_table(spark, output_dir, name) for name in ("web_events", "lookups")
    )

    def spy_product_funnel(spark, tables):
        processed_visits.update(
            visit
            for (visit,) in collect_sorted_tuples(
                tables["web_events"].select("visit_id")
            )
        )
        return build(spark, tables)

    def run_update():
        processed_visits.clear()
        return (
            collect_sorted_tuples(
                update_funnels(events_table, lookups_table, output_dir).select(
                    "page_id", *STAGES
                )
            ),
            processed_visits,
        )

    monkeypatch.setattr(funnel_upkeep, "product_funnel", spy_product_funnel)
    lookups_table.replace(make_page_lookup_df(spark, TENT))
    carts = [
        (visit, product, CART_ADD, "2020-01-31")
        for visit, product in [("a", TENT), ("b", TENT), ("c", STOVE)]
    ]
    events_table.replace(make_events_df(spark, *carts))
    assert run_update() == ([(TENT, 0, 2, 2, 0)], {"a", "b", "c"})

    # With two loads pending, the first attempt fails between the product and category funnel updates.
    events_table.append(
        make_events_df(spark, ("a", RECEIPT, PURCHASE, "2020-02-01")), "purchase"
    )
    events_table.append(
        make_events_df(spark, carts[0], ("d", TENT, PAGE_VIEW, "2020-02-02")), "repeat"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(funnel_upkeep, "category_funnel", lambda products: 1 / 0)
        run_update()
    assert processed_visits == {"a", "d"}
    assert run_update() == ([(TENT, 1, 2, 1, 1)], set())
    assert collect_sorted_tuples(
        get_category_funnel_table(spark, output_dir).read()
    ) == [("Camping", 1, 2, 1, 1)]

    lookups_table.append(make_page_lookup_df(spark, STOVE), "stove")
    expected = [(TENT, 1, 2, 1, 1), (STOVE, 0, 1, 1, 0)]
    assert run_update() == (expected, {"c"})

    # A write by another job or a replaced events table forces a full rebuild instead of an incremental update.
    funnel_table = get_product_funnel_table(spark, output_dir)
    funnel_table.replace(funnel_table.read().limit(1))
    assert run_update() == (expected, {"a", "b", "c", "d"})
    events_table.replace(make_events_df(spark, carts[1]))
    assert run_update() == ([(TENT, 0, 1, 1, 0)], {"b"})


def test_visit_lookup_prunes_partitions_even_after_source_replacement(spark, tmp_path):
    events_table = get_source_table(spark, str(tmp_path), "web_events")
    visit_ids_df = make_df(spark, "visit_id string", [("a",)])

    def make_page_views_df(**days_by_visit):
        return make_events_df(
            spark,
            *((visit, TENT, PAGE_VIEW, day) for visit, day in days_by_visit.items()),
        )

    def get_count_and_partitions():
        events_df = IndexedVisitFinder(events_table).events_of(visit_ids_df)
        return events_df.count(), {
            "/".join(path.split("/")[-3:-1]) for path in events_df.inputFiles()
        }

    events_table.replace(make_page_views_df(a="2020-01-31", b="2020-02-01"))
    events_table.append(make_page_views_df(c="2020-01-31"), "first")
    assert get_count_and_partitions() == (1, {"load=initial/month=2020-01-01"})
    events_table.append(make_page_views_df(a="2020-02-01", d="2020-03-01"), "second")
    assert get_count_and_partitions() == (
        2,
        {"load=initial/month=2020-01-01", "load=second/month=2020-02-01"},
    )

    visits_df = IndexedVisitFinder(events_table).with_cookies(
        make_df(spark, "cookie_id string", [("cookie d",)])
    )
    assert collect_sorted_tuples(visits_df.select("visit_id")) == [("d",)]
    assert all("/web_events_by_visit/" in path for path in visits_df.inputFiles())

    events_table.replace(make_page_views_df(a="2020-04-01", b="2020-01-31"))
    assert get_count_and_partitions() == (1, {"load=initial/month=2020-04-01"})

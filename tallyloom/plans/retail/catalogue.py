"""Clothing product hierarchy: Categories contain Segments, which may be nested, and Styles are the sellable leaves."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.hierarchy import with_ancestry
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import Source, read_lookup, read_table
from tallyloom.sources.warehouse import CatalogTable

log = logging.getLogger(__name__)


def read_styles(spark: SparkSession, source: Source) -> DataFrame:
    """Read all Styles, including unpriced and orphaned ones."""
    return read_lookup(spark, source, "Style").selectExpr(
        "id AS prod_id", "name AS style_name"
    )


def build_product_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Return every lookup entry with its ancestor `path`. A parent may be an entry of any kind."""
    return with_ancestry(
        read_table(spark, source, "lookups").select(
            "id", "parent_id", "kind", "name", "price"
        )
    )


def select_products(hierarchy: DataFrame) -> DataFrame:
    """Filter to priced Styles whose path reaches a root."""
    return hierarchy.filter("kind = 'Style' AND price IS NOT NULL AND ending = 'top'")


def product_details(hierarchy: DataFrame) -> DataFrame:
    """One row per product, with its nearest Segment and Category and a name such as 'Rust Wool Coats - Outdoor'."""
    products = select_products(hierarchy).selectExpr(
        "*",
        "get(filter(path, entry -> entry.kind = 'Segment'), 0) AS segment",
        "get(filter(path, entry -> entry.kind = 'Category'), 0) AS category",
    )
    return products.selectExpr(
        "id AS style_id",
        "price",
        "concat_ws('', name, ' ' || segment.name, ' - ' || category.name) AS product_name",
        "category.id AS category_id",
        "segment.id AS segment_id",
        "category.name AS category_name",
        "segment.name AS segment_name",
        "name AS style_name",
    )


def load_product_dimension(
    spark: SparkSession, source: Source, layers_dir: str | None
) -> DataFrame:
    """Return product details with the `prod_id` join key, read from `layers_dir` if set or built from the hierarchy."""
    if layers_dir:
        details = get_product_details_table(spark, layers_dir).read()
    else:
        details = product_details(build_product_hierarchy(spark, source))
    return details.withColumnRenamed("style_id", "prod_id")


def get_product_details_table(spark: SparkSession, output_dir: str) -> CatalogTable:
    return CatalogTable(
        spark, f"{output_dir}/retail/product_details", order=["style_id"]
    )


def report_orphaned_entries(hierarchy: DataFrame, output_dir: str) -> None:
    """Store the entries below a missing parent or a cycle, for someone to repair, and log their number."""
    orphans = hierarchy.filter("ending != 'top'").selectExpr(
        "id", "parent_id", "kind", "name", "ending AS reason"
    )
    table = CatalogTable(
        hierarchy.sparkSession, f"{output_dir}/retail/detached_entries"
    )
    log.info(
        "%d tree entries reach no top; they are listed in %s",
        table.replace(orphans).count(),
        table.name,
    )


def product_details_job(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the product details table, report orphaned entries and return the products."""
    output_dir = output_dir or new_scratch_path(spark, "product-details")
    hierarchy = build_product_hierarchy(spark, source)
    report_orphaned_entries(hierarchy, output_dir)
    return get_product_details_table(spark, output_dir).replace(
        product_details(hierarchy)
    )

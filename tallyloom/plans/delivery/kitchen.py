"""Recipe and topping reports: order line labels, ingredient lists, topping usage and menu updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)

from tallyloom.functions.text import parse_id_list
from tallyloom.operators.lists import with_named_codes
from tallyloom.operators.skew import join_dimension
from tallyloom.plans.delivery import clean
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.stored import VersionedTable
from tallyloom.sources.tables import Source, read_lookup, read_table

MENU_SCHEMA = "pizza_id bigint NOT NULL, pizza_name string, item_list string"

# Exclusions apply only to the base recipe; extras are always added. Duplicates count as additional portions.
TOPPINGS_ON_PIZZA = (
    "concat(filter(recipe, number -> NOT array_contains(exclusions, number)), extras)"
)


def read_menu(spark: SparkSession, source: Source) -> DataFrame:
    """Read the pizza menu, with each `recipe` parsed into an array of topping numbers."""
    pizzas = read_lookup(spark, source, "pizza").selectExpr(
        "id AS pizza_id", "name AS pizza_name", "item_list"
    )
    return pizzas.withColumn("recipe", parse_id_list("item_list"))


def read_toppings(spark: SparkSession, source: Source) -> DataFrame:
    """Read topping names, deduplicated by topping number. The non-null name with the lowest ID is kept."""
    return (
        read_lookup(spark, source, "topping")
        .filter("name IS NOT NULL AND item_no IS NOT NULL")
        .groupBy(expr("item_no AS topping_no"))
        .agg(expr("min_by(name, id) AS topping_name"))
    )


def pizza_line_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Build a label for each ordered pizza, such as 'Smokehouse - Exclude Fig - Extra Leek, Olive'."""
    with_topping_names = with_named_codes(
        _read_pizzas_with_names(spark, source),
        clean.TOPPING_LIST_COLUMNS,
        read_toppings(spark, source),
    )
    label_sql = """concat_ws(' - ', pizza_name,
        IF(size(exclusions) > 0, 'Exclude ' || array_join(exclusions.name, ', '), NULL),
        IF(size(extras) > 0, 'Extra ' || array_join(extras.name, ', '), NULL))"""
    return with_topping_names.selectExpr("order_id", f"{label_sql} AS order_item_label")


def pizza_ingredient_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List each ordered pizza's ingredients, such as 'Smokehouse: 2xFig, Leek'. Pizzas without toppings are omitted."""
    pizzas = _read_pizzas_with_names(spark, source).withColumn(
        "used", expr(TOPPINGS_ON_PIZZA)
    )
    with_topping_names = with_named_codes(
        pizzas, ["used"], read_toppings(spark, source)
    )
    # Duplicate toppings are adjacent. The first produces the entry; the rest become nulls, which array_join skips.
    entries_sql = """transform(used, (topping, place) -> CASE
        WHEN topping.code = get(used, place - 1).code THEN NULL
        WHEN topping.code = get(used, place + 1).code
            THEN (size(used) - size(array_remove(used.code, topping.code))) || 'x' || topping.name
        ELSE topping.name END)"""
    # Exploding a null array drops pizzas without toppings. A filter would evaluate every list a second time.
    ingredient_list_sql = f"IF(size(used) > 0, array(pizza_name || ': ' || array_join({entries_sql}, ', ')), NULL)"
    return with_topping_names.selectExpr(
        "order_id", f"explode({ingredient_list_sql}) AS ingredient_list"
    )


def topping_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each topping is added and excluded, and the portions used on delivered pizzas."""
    variant_counts = (
        clean.read_pizzas_with_delivery_status(spark, source)
        .groupBy("pizza_id", *clean.TOPPING_LIST_COLUMNS, "delivered")
        .count()
    )
    toppings_by_metric_sql = f"""map('times_added', extras, 'times_excluded', exclusions,
                    'total_quantity', IF(delivered, coalesce({TOPPINGS_ON_PIZZA}, extras), NULL))"""
    usage = (
        join_dimension(variant_counts, read_menu(spark, source), "pizza_id", "left")
        .selectExpr("count", f"explode({toppings_by_metric_sql}) AS (role, numbers)")
        .selectExpr("count", "role", "explode(numbers) AS topping_no")
    )
    totals = usage.groupBy("topping_no").agg(
        *(
            expr(f"sum(count) FILTER (WHERE role = '{metric}') AS {metric}")
            for metric in ("times_added", "times_excluded", "total_quantity")
        )
    )
    return read_toppings(spark, source).join(totals, "topping_no", "left").fillna(0)


def pizza_menu_append(
    spark: SparkSession,
    source: Source,
    *,
    new_pizza: str = "Supreme",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the menu table, upsert a pizza with every topping, and return the stored recipes with topping names.

    The new pizza gets the next ID unused by both the lookups and the stored menu. Pizzas added by earlier
    calls are retained, and adding one of them again only updates its recipe.
    """
    output_dir = output_dir or new_scratch_path(spark, "menu")
    menu_table = VersionedTable(
        spark, f"{output_dir}/delivery/menu", MENU_SCHEMA, key=["pizza_id"]
    )
    all_toppings_sql = "array_join(sort_array(collect_list(item_no) FILTER (WHERE kind = 'topping')), ',')"
    max_lookup_id, recipe = (
        read_table(spark, source, "lookups")
        .selectExpr("coalesce(max(id), 0)", all_toppings_sql)
        .first()
    )

    added_pizzas = menu_table.read().filter(col("pizza_id") > max_lookup_id)
    menu_table.replace(
        read_menu(spark, source).drop("recipe").unionByName(added_pizzas)
    )
    existing_id = F.min(when(col("pizza_name") == new_pizza, col("pizza_id")))
    pizza_id = coalesce(existing_id, F.max("pizza_id") + 1, lit(max_lookup_id + 1))
    menu_table.upsert(
        added_pizzas.agg(pizza_id, lit(new_pizza), lit(recipe)).toDF(
            *added_pizzas.columns
        )
    )
    topping_no = explode(array_distinct(parse_id_list("item_list"))).alias("topping_no")
    recipes = menu_table.read().select("pizza_id", "pizza_name", topping_no)
    return recipes.join(read_toppings(spark, source), "topping_no").select(
        *recipes.columns, "topping_name"
    )


def _read_pizzas_with_names(spark: SparkSession, source: Source) -> DataFrame:
    named_menu = read_menu(spark, source).filter("pizza_name IS NOT NULL")
    return join_dimension(clean.read_pizzas(spark, source), named_menu, "pizza_id")

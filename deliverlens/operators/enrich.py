"""Dimension lookups: English category names and item lines enriched with category and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.columns import UNKNOWN

ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]


def category_translation(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every product with an English category name, never null.

    The name falls back from the translation to the product's own category name, then to
    'unknown'.  Names match exactly (case, spaces, Unicode form); a null category matches nothing.
    The translation table holds one row per category, so Spark broadcasts it on its file size.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    return (
        products.select("product_id", "product_category_name")
        .join(names, "product_category_name", "left")
        .select(
            "product_id", "product_category_name",
            F.coalesce("product_category_name_english", "product_category_name", F.lit(UNKNOWN))
            .alias("product_category_name_english"),
        )
    )


def enriched_items(items: DataFrame, products: DataFrame, translation: DataFrame,
                   sellers: DataFrame) -> DataFrame:
    """One row per item line (repeats kept) with its category name and its seller's region.

    The category is null when the product has no row; the region is null when the seller has no
    row.  Both lookups are left joins on a key that is unique in the dimension, so no line is
    added or dropped.  Skewed product and seller keys are split by AQE's skew-join handling, and
    the seller table, small next to the item lines, is broadcast when its size allows.
    """
    categories = category_translation(products, translation).select(
        "product_id", "product_category_name_english")
    regions = sellers.select("seller_id", "seller_state")
    return (
        items.select(*ITEM_COLUMNS)
        .join(categories, "product_id", "left")
        .join(regions, "seller_id", "left")
        .select(*ITEM_COLUMNS, "product_category_name_english", "seller_state")
    )

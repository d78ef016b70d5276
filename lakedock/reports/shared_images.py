"""Group product ids that are connected by shared images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lakedock.functions.rules import required
from lakedock.operators.components import connected_components
from lakedock.operators.ranking import top_n_per_key
from lakedock.operators.skew import SkewedKeys
from lakedock.session import materialize
from lakedock.sources.tables import read_table, table_query


def build_image_edges(
    rows: DataFrame, max_ids_per_image: int = 20, max_images_per_id: int = 100
) -> DataFrame:
    """Build edges (``a``, ``b``) between product ids that share an image, excluding placeholder images and ids.

    An image or id is treated as a placeholder if it exceeds its limit. Each id is linked only to the smallest
    id of its image, which yields the same connected components as linking every pair.
    """
    product_images = materialize(
        rows.filter(required("product_id", "image"))
        .select("product_id", "image")
        .distinct(),
        "uses",
    )
    placeholder_ids = (
        product_images.groupBy("product_id")
        .count()
        .filter(col("count") > max_images_per_id)
        .drop("count")
    )

    # Keeping limit + 1 ids is enough to detect a placeholder image, and avoids sending all its ids to one task.
    image_window = Window.partitionBy("image")
    shared_images = (
        top_n_per_key(
            product_images, ["image"], [col("product_id")], max_ids_per_image + 1
        )
        .withColumn("n_ids", count("*").over(image_window))
        .filter(col("n_ids").between(2, max_ids_per_image))
        .select("product_id", "image")
    )
    eligible_pairs = SkewedKeys(product_images, ["product_id"]).join(
        shared_images, placeholder_ids, "left_anti"
    )
    return eligible_pairs.select(
        col("product_id").alias("a"), F.min("product_id").over(image_window).alias("b")
    )


@table_query
def linked_products(spark: SparkSession, tables: str) -> DataFrame:
    """Group product ids that share images, directly or transitively, using the smallest id as the group id."""
    components = connected_components(
        build_image_edges(read_table(spark, tables, "catalog_rows"))
    )
    return components.toDF("product_id", "group_id", "group_size")

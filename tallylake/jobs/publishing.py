"""Overwrite Silver and Gold tables, logging the start and end of each write."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallylake.jobs.quality.products import (
    DataProduct,
    ProductCatalog,
    SourceFreshnessChecker,
    check_product,
    build_results_df,
)
from tallylake.run import Run
from tallylake.session import run_concurrently
from tallylake.sources.folders import TableSource
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.logs import log_quality, logged


def publish(
    lake: Lakehouse,
    run: Run,
    layer: str,
    entity: str,
    df: DataFrame,
    *,
    source: DataFrame | None = None,
) -> DataFrame:
    """Overwrite an entity's table and return it. Also log the row count of ``source``, if given."""
    table = lake.table(layer, entity)
    with logged(lake, run, f"publish_{entity}", layer, entity) as task:
        task.rows_written = table.replace(df)
        task.rows_read = None if source is None else source.count()
    return table.read()


def publish_products(
    lake: Lakehouse,
    run: Run,
    descriptors: Iterable[DataProduct],
    builders: Mapping[str, Callable[[], DataFrame]],
    sources: TableSource,
) -> DataFrame:
    """Publish the products named in ``builders``, test each stored table, and log the results.

    The ``descriptors`` are registered first. A product's active descriptor, which may be a newer
    version registered elsewhere, determines its target table and tests. Failed tests do not drop
    rows, and an error in one product does not stop the others.
    """
    active_products = ProductCatalog(lake).register(descriptors)
    if unregistered := sorted(builders.keys() - active_products.keys()):
        raise ValueError(f"No descriptor is stored for {', '.join(unregistered)}")
    freshness_checker = SourceFreshnessChecker(sources, run.clock)
    results = []

    def publish_product(product: DataProduct) -> None:
        table = lake.table(product.layer, product.entity)
        with logged(
            lake, run, f"publish_{product.entity}", product.layer, product.entity
        ) as task:
            task.rows_written = table.replace(builders[product.name]())
            results.extend(check_product(product, table.read(), freshness_checker))

    try:
        run_concurrently(
            lake.spark,
            [partial(publish_product, active_products[name]) for name in builders],
        )
    finally:
        results_df = build_results_df(lake.spark, sorted(results))
        log_quality(lake, run, results_df)
    return results_df

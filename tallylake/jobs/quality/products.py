"""Data products: validate published tables against the contracts in their stored descriptors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.types import StructType

from tallylake.functions.names import quoted
from tallylake.session import collect_at_most, create_local_dataframe
from tallylake.sources.folders import TableSource
from tallylake.storage.lakehouse import Lakehouse, table_name

CATALOG_ENTITY = "produtos_de_dados"
FRESHNESS_TARGET = timedelta(hours=24)
MAX_DESCRIPTORS = 100_000

# Row-level tests mapped to their violation predicates. TEST_KINDS adds the table-level tests.
ROW_TESTS = {
    "not_null": lambda value: value.isNull(),
    "non_negative": lambda value: value < 0,
}
TEST_KINDS = (*ROW_TESTS, "schema", "unique", "freshness")
# Load timestamps written by API loads and database snapshots, respectively.
LOAD_TIMESTAMP_COLUMNS = ("_extracted_at", "_ingested_at")

_DESCRIPTOR_SCHEMA = (
    "name string, layer string, entity string, owner string, schema string, sources array<string>, "
    "tests array<struct<kind: string, columns: array<string>>>, version int, freshness_hours double"
)
_RESULT_SCHEMA = (
    "product string, table_name string, test string, subject string, checked bigint, "
    "violations bigint, passed boolean"
)


@dataclass(frozen=True)
class Expectation:
    """A data quality test on ``columns`` (all by default). Each kind counts these violations:

    * ``schema``: columns that are missing, extra or do not match the declared type;
    * ``not_null`` and ``non_negative``: rows with an invalid value in any of the columns;
    * ``unique``: keys that occur more than once;
    * ``freshness``: sources with no load within the product's freshness target.
    """

    kind: str
    columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in TEST_KINDS:
            raise ValueError(
                f"Unknown test {self.kind!r}; use one of {', '.join(TEST_KINDS)}"
            )
        if self.kind == "non_negative" and not self.columns:
            raise ValueError("The test non_negative needs columns")


@dataclass(frozen=True)
class DataProduct:
    """The descriptor of a published table. Increment ``version`` on every descriptor change."""

    name: str
    layer: str
    entity: str
    owner: str
    schema: str
    sources: tuple[str, ...]
    tests: tuple[Expectation, ...]
    version: int = 1
    freshness_hours: float = FRESHNESS_TARGET / timedelta(hours=1)


@dataclass(frozen=True)
class ProductCatalog:
    """Stores all descriptor versions in the forge layer. A product's highest version is active."""

    lake: Lakehouse

    def read(self) -> dict[str, DataProduct]:
        table = self.lake.table("forge", CATALOG_ENTITY)
        if not table.exists():
            return {}
        rows = collect_at_most(table.read(), MAX_DESCRIPTORS, "descriptors")
        products = {}
        for row in sorted(rows, key=lambda row: row.version):
            tests = tuple(
                Expectation(test.kind, tuple(test.columns)) for test in row.tests
            )
            fields = {**row.asDict(), "sources": tuple(row.sources), "tests": tests}
            products[row.name] = DataProduct(**fields)
        return products

    def register(self, products: Iterable[DataProduct]) -> dict[str, DataProduct]:
        """Store descriptors newer than the active versions, and return all active descriptors."""
        active_products = self.read()
        newer_products = {
            product.name: product
            for product in sorted(products, key=lambda product: product.version)
            if product.name not in active_products
            or product.version > active_products[product.name].version
        }
        if newer_products:
            df = create_local_dataframe(
                self.lake.spark,
                map(astuple, newer_products.values()),
                _DESCRIPTOR_SCHEMA,
            )
            self.lake.table("forge", CATALOG_ENTITY).append(df.coalesce(1))
        return active_products | newer_products


@dataclass(frozen=True)
class SourceFreshnessChecker:
    """Checks source freshness as of ``clock``, caching results per source and freshness target."""

    tables: TableSource
    clock: datetime
    _known: dict[tuple[str, float], bool] = field(default_factory=dict, init=False)

    def is_stale(self, source: str, max_age_hours: float) -> bool:
        """Return whether ``source`` has no load in the last ``max_age_hours``.

        A source without a load timestamp column is never considered stale.
        """
        if (source, max_age_hours) not in self._known:
            df = self.tables[source]
            cutoff = self.clock - timedelta(hours=max_age_hours)
            timestamp_col = next(
                (name for name in LOAD_TIMESTAMP_COLUMNS if name in df.columns), None
            )
            is_stale = (
                timestamp_col
                and df.filter(col(timestamp_col).between(cutoff, self.clock)).isEmpty()
            )
            self._known[source, max_age_hours] = bool(is_stale)
        return self._known[source, max_age_hours]


def check_product(
    product: DataProduct, df: DataFrame, freshness_checker: SourceFreshnessChecker
) -> list[tuple]:
    """Run the product's tests on ``df`` and return the results for :func:`build_results_df`.

    Tests run even if ``df`` is empty, and all row-level tests share a single pass. A missing column
    counts as a violation only in the schema test.
    """

    def get_existing_columns(test: Expectation) -> list[str]:
        return [
            quoted(name) for name in test.columns or df.columns if name in df.columns
        ]

    row_tests = [test for test in product.tests if test.kind in ROW_TESTS]
    violation_conditions = [
        reduce(
            or_,
            [ROW_TESTS[test.kind](col(name)) for name in get_existing_columns(test)],
            lit(False),
        )
        for test in row_tests
    ]
    row_count, *violation_counts = df.agg(
        count("*"), *map(count_if, violation_conditions)
    ).first()

    def count_violations(test: Expectation) -> int:
        if test.kind == "schema":
            declared_schema = StructType.fromDDL(product.schema)
            declared_types = {
                (column.name, column.dataType.simpleString())
                for column in declared_schema
            }
            return len({name for name, _ in declared_types ^ set(df.dtypes)})
        if test.kind == "unique":
            key_counts_df = df.groupBy(
                struct(*get_existing_columns(test)).alias("key")
            ).count()
            has_all_key_cols = set(test.columns) <= set(df.columns)
            return (
                key_counts_df.filter(col("count") > 1).count()
                if has_all_key_cols
                else 0
            )
        if test.kind == "freshness":
            return sum(
                freshness_checker.is_stale(source, product.freshness_hours)
                for source in product.sources
            )
        return violation_counts[row_tests.index(test)]

    identifiers = product.name, table_name(product.layer, product.entity)
    results = [(test, count_violations(test)) for test in product.tests]
    return [
        (*identifiers, test.kind, ",".join(test.columns), row_count, n, n == 0)
        for test, n in results
    ]


def build_results_df(spark: SparkSession, results: Sequence[tuple]) -> DataFrame:
    """Convert :func:`check_product` results to quality log rows with a ``product`` column."""
    return create_local_dataframe(spark, results, _RESULT_SCHEMA).coalesce(1)

"""A narrow index table that supports point lookups without a full scan."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tallylake.functions.predicates import is_one_of
from tallylake.operators.dedupe import latest_per_key
from tallylake.session import materialize
from tallylake.storage.tables import Table

KEY, VERSION = "_key", "_version"
# Larger lookups would read most pages anyway, so they join against the full index instead.
MAX_PUSHDOWN_KEYS = 500
ROWS_PER_PAGE = 200

_HASH_COLUMN = "key_hash"
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": str(ROWS_PER_PAGE),
    f"parquet.enable.dictionary#{_HASH_COLUMN}": "false",
    f"parquet.bloom.filter.enabled#{_HASH_COLUMN}": "true",
    f"parquet.bloom.filter.fpp#{_HASH_COLUMN}": "0.0001",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
# For longer IN lists, Parquet checks only the list's min and max against page statistics.
_VALUES_PER_LIST = 10


@dataclass(frozen=True)
class KeyIndex:
    """Index of entries with a string ``KEY`` and a ``VERSION``; the highest version is current.

    Entries are append-only, sorted by key hash and written in small pages. Lookups push their
    hashes down to Parquet: Bloom filters skip files with no match, and page statistics prune the
    rest to one page per key. Read cost scales with the number of lookup keys, not the index size.
    """

    table: Table

    @classmethod
    def at(cls, table: Table) -> KeyIndex:
        return cls(replace(table, format="parquet", options=_PARQUET_OPTIONS))

    def add(self, entries: DataFrame) -> None:
        self.table.append(_sort_by_key_hash(entries))

    def reset(self, entries: DataFrame) -> int:
        """Overwrite the index with the latest of ``entries`` per key and return the row count."""
        return self.table.replace(
            _sort_by_key_hash(latest_per_key(entries, [KEY], [VERSION]))
        )

    def compact(self) -> int:
        return self.reset(self.table.read())

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the latest entry per matched ``KEY``, materialized to isolate it from writes."""
        matched_entries = (
            self.candidates(keys)
            .join(keys.select(KEY), KEY, "left_semi")
            .drop(_HASH_COLUMN)
        )
        return materialize(
            latest_per_key(matched_entries, [KEY], [VERSION]), "index-entries"
        )

    def candidates(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the entries for ``keys``, using predicate pushdown if possible."""
        hashes = [
            row[0]
            for row in keys.select(xxhash64(KEY)).limit(MAX_PUSHDOWN_KEYS + 1).collect()
        ]
        if len(hashes) > MAX_PUSHDOWN_KEYS:
            return self.table.read()
        predicates = (
            is_one_of(_HASH_COLUMN, values)
            for values in batched(hashes, _VALUES_PER_LIST)
        )
        return self.table.read().filter(reduce(or_, predicates, lit(False)))


def _sort_by_key_hash(entries: DataFrame) -> DataFrame:
    return entries.withColumn(_HASH_COLUMN, xxhash64(KEY)).orderBy(_HASH_COLUMN)

"""The four lakehouse layers and the naming and path conventions for their tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tallylake.session import new_shared_temp_path
from tallylake.storage.key_index import KeyIndex
from tallylake.storage.keyed import KeyedTables
from tallylake.storage.ledger import Ledger
from tallylake.storage.mirror import MergeOnReadTable
from tallylake.storage.tables import Table, create_database

# Each layer's table name prefix. Forge holds logs, Bronze raw data, Silver clean entities and
# Gold business metrics.
TABLE_PREFIXES = {
    "forge": "frg_fin_",
    "bronze": "brz_t_fin_",
    "silver": "slv_fin_",
    "gold": "gld_fin_",
}
LEDGER_ENTITY = "checkpoints"


def table_name(layer: str, entity: str) -> str:
    """Return an entity's table name in a layer, such as ``slv_fin_clientes``."""
    return TABLE_PREFIXES[_validate_layer(layer)] + entity


@dataclass(frozen=True)
class Lakehouse:
    """A lakehouse in which each layer has one database and one directory under ``root``.

    ``namespace`` prefixes the database names so that several lakehouses can share a catalog.
    ``targets`` maps an endpoint to its Bronze entity name, which defaults to the endpoint name.
    """

    spark: SparkSession
    root: str
    namespace: str = ""
    format: str = "parquet"
    targets: Mapping[str, str] = field(default_factory=dict, hash=False)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Return a new, empty lakehouse in the cluster's shared temporary storage."""
        return cls(
            spark,
            new_shared_temp_path(spark, "lakehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def setup(self) -> None:
        """Create the layer databases and the ledger if they do not exist. Idempotent."""
        for layer in TABLE_PREFIXES:
            create_database(self.spark, self.database(layer), self.location(layer))
        self.ledger().create()

    def database(self, layer: str) -> str:
        return self.namespace + _validate_layer(layer)

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{_validate_layer(layer)}"

    def files(self, subdir: str) -> str:
        """Return a path for non-table files, such as payloads, inboxes or stream checkpoints."""
        return f"{self.root.rstrip('/')}/files/{subdir}"

    def target(self, endpoint: str) -> str:
        return self.targets.get(endpoint, endpoint)

    def table(self, layer: str, entity: str) -> Table:
        if _validate_layer(layer) == "bronze":
            entity = self.target(entity)
        if not re.fullmatch(r"[a-z0-9_]+", entity):
            raise ValueError(
                f"Entity {entity!r} must consist of a-z, 0-9 and underscores"
            )
        name = table_name(layer, entity)
        return Table(
            self.spark, self.database(layer), name, self.location(layer), self.format
        )

    def mirror(
        self, layer: str, entity: str, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> MergeOnReadTable:
        return MergeOnReadTable(self.table(layer, entity), keys, order_by)

    def key_index(self, layer: str, entity: str) -> KeyIndex:
        """Return an entity's key index, which is stored in the forge layer."""
        return KeyIndex.at(
            self.table("forge", f"chaves_{_validate_layer(layer)}_{entity}")
        )

    def keyed_tables(
        self, layer: str, entities_by_target: Mapping[str, str], keys: Sequence[str]
    ) -> KeyedTables:
        """Return the entities' tables by target name, sharing the first entity's key index."""
        tables = {
            target: self.table(layer, entity)
            for target, entity in entities_by_target.items()
        }
        return KeyedTables(
            tables, self.key_index(layer, next(iter(entities_by_target.values()))), keys
        )

    def ledger(self) -> Ledger:
        return Ledger(self.table("bronze", LEDGER_ENTITY))


def _validate_layer(layer: str) -> str:
    if layer.lower() not in TABLE_PREFIXES:
        raise ValueError(
            f"Unknown layer {layer!r}; use one of {', '.join(TABLE_PREFIXES)}"
        )
    return layer.lower()

"""Declarative Bronze-to-Silver entity definitions and the job that applies them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, struct, when

from tallylake.functions.names import quoted
from tallylake.functions.text import AMOUNT_TYPE, amount, clean, day, digits, label
from tallylake.operators.dedupe import current
from tallylake.operators.tabulate import add_missing_text_columns
from tallylake.plans.endpoints import RECEIVABLES
from tallylake.run import Run
from tallylake.sources.folders import TableSource
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.logs import logged

# The column that holds a row's original values during validation.
RAW_COLUMN = "_raw"

# Bronze column parsers, keyed by the names used in entity definitions.
COLUMN_PARSERS: dict[str, Callable[[str], Column]] = {
    "unchanged": col,
    "text": clean,
    "label": label,
    "digits": digits,
    "day": day,
    "amount": amount,
    "amount_or_zero": lambda name: coalesce(amount(name), lit(0)).cast(AMOUNT_TYPE),
    "title_side": lambda name: when(col(name) == RECEIVABLES, "receber").otherwise(
        "pagar"
    ),
}


@dataclass(frozen=True)
class Entity:
    """A Silver table: the latest Bronze row per key, with ``columns`` parsed by ``COLUMN_PARSERS``.

    ``renamed`` maps Silver column names to Bronze names where they differ. A row with a missing or
    unparseable ``required`` column is quarantined, with no fallback to an older version.
    ``control_total`` is the amount column whose sum a refresh reports for source reconciliation.
    """

    source: str
    target: str
    keys: Sequence[str]
    columns: Mapping[str, str]
    renamed: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = ()
    control_total: str | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.columns.values()) - set(COLUMN_PARSERS):
            raise ValueError(
                f"Unknown readers {sorted(unknown)}; use {', '.join(COLUMN_PARSERS)}"
            )
        if undeclared := set(self.required) - set(self.columns):
            raise ValueError(f"Required columns {sorted(undeclared)} are not declared")

    @property
    def source_columns(self) -> list[str]:
        """The Bronze columns that this entity reads."""
        return list(dict.fromkeys([*self.keys, *map(self._source_of, self.columns)]))

    def read(self, name: str) -> Column:
        """Return the expression that parses the Silver column ``name`` from Bronze."""
        return COLUMN_PARSERS[self.columns[name]](quoted(self._source_of(name))).alias(
            name
        )

    def newest(self, bronze: DataFrame) -> DataFrame:
        """Return the latest Bronze row per key, unparsed. Rows with a null key are dropped."""
        keyed_rows = add_missing_text_columns(bronze, self.source_columns).dropna(
            subset=list(self.keys)
        )
        return current(keyed_rows, *self.keys)

    def judged(self, bronze: DataFrame) -> DataFrame:
        """Parse and validate current and null-key rows for :func:`overwrite_silver_and_quarantine`."""
        has_null_key = reduce(or_, [col(name).isNull() for name in self.keys])
        null_key_rows = add_missing_text_columns(bronze, self.source_columns).filter(
            has_null_key
        )
        return self.with_verdict(self.newest(bronze).unionByName(null_key_rows))

    def with_verdict(self, bronze: DataFrame, *extra_cols: str) -> DataFrame:
        """Parse Bronze rows, keeping ``extra_cols`` and setting ``RAW_COLUMN`` on rejected rows."""
        raw = struct(
            *map(quoted, dict.fromkeys([*self.source_columns, "_extracted_at"]))
        )
        parsed = bronze.select(
            *self.keys,
            *map(self.read, self.columns),
            raw.alias(RAW_COLUMN),
            *extra_cols,
        )
        return flag_rejected_rows(parsed, unreadable([*self.keys, *self.required]))

    def conform(self, bronze: DataFrame, *names: str) -> DataFrame:
        """Return each current row's keys, parsed columns (all by default) and ``_extracted_at``."""
        columns = map(self.read, names or self.columns)
        return self.newest(bronze).select(*self.keys, *columns, "_extracted_at")

    def _source_of(self, name: str) -> str:
        return self.renamed.get(name, name)


CUSTOMERS = Entity(
    source="bronze_customers",
    target="clientes",
    keys=["id"],
    columns={
        "nome": "text",
        "cpf_cnpj": "digits",
        "regiao": "label",
        "situacao": "label",
        "limite_credito": "amount",
        "data_atualizacao": "unchanged",
    },
    renamed={"data_atualizacao": "_extracted_at"},
    control_total="limite_credito",
)
TITLES = Entity(
    source="bronze_titles",
    target="titulos",
    keys=["titulo"],
    columns={
        "tipo": "title_side",
        "empresa": "text",
        "pessoa": "text",
        "fatura": "text",
        "data_emissao": "day",
        "data_vencimento": "day",
        "data_pagamento": "day",
        "valor": "amount",
        "valor_pago": "amount_or_zero",
    },
    renamed={"tipo": "_endpoint"},
    required=["valor", "data_vencimento"],
    control_total="valor",
)
INVOICES = Entity(
    source="bronze_invoices",
    target="faturas",
    keys=["numero"],
    columns={
        "empresa": "text",
        "cliente": "text",
        "data_fatura": "day",
        "situacao": "label",
        "valor_total": "amount",
    },
    required=["data_fatura", "valor_total"],
    control_total="valor_total",
)
_BALANCE_AMOUNTS = ("saldo_anterior", "debito", "credito", "saldo_final")
BALANCES = Entity(
    source="bronze_balances",
    target="saldos",
    keys=["empresa", "anomes", "conta"],
    columns=dict.fromkeys(_BALANCE_AMOUNTS, "amount"),
    required=_BALANCE_AMOUNTS,
    control_total="saldo_final",
)
ACCOUNTS = Entity(
    source="bronze_accounts",
    target="plano_contas",
    keys=["codigo"],
    columns={"conta_pai": "text", "descricao": "text"},
)
STANDARD_ENTITIES = (CUSTOMERS, TITLES, INVOICES, BALANCES, ACCOUNTS)


def get_quarantine_entity(entity: str) -> str:
    """Return the name of the quarantine entity that stores the rejected rows of ``entity``."""
    return f"{entity}_quarentena"


def unreadable(required_cols: Sequence[str]) -> Column:
    """The reason to reject a row, such as ``unreadable valor``; null if it has these columns."""
    missing = concat_ws(
        ", ", *[when(col(name).isNull(), name) for name in required_cols]
    )
    return when(missing != "", concat(lit("unreadable "), missing))


def flag_rejected_rows(df: DataFrame, reason: Column) -> DataFrame:
    """Add ``reason`` to the ``RAW_COLUMN`` struct, or set the struct to null if there is none."""
    raw_with_reason = col(RAW_COLUMN).withField("reason", reason)
    return df.withColumn(RAW_COLUMN, when(reason.isNotNull(), raw_with_reason))


def refine(lake: Lakehouse, run: Run, entity: Entity, tables: TableSource) -> DataFrame:
    """Overwrite the entity's Silver and quarantine tables from its source in ``tables``."""
    table = lake.table("silver", entity.target)
    with logged(lake, run, f"refine_{entity.target}", "silver", entity.target) as task:
        bronze = tables[entity.source]
        if entity.required:
            task.rows_written = overwrite_silver_and_quarantine(
                lake, entity.target, entity.judged(bronze)
            )
        else:
            task.rows_written = table.replace(
                entity.conform(bronze).drop("_extracted_at")
            )
    return table.read()


def overwrite_silver_and_quarantine(
    lake: Lakehouse,
    entity: str,
    flagged: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Quarantine rows rejected by :func:`flag_rejected_rows` and write the rest to Silver.

    ``transform`` is applied to the valid rows before writing. The input is cached so that it is
    computed once for both tables. Returns the row count of the Silver table.
    """
    flagged.persist()
    try:
        rejected = flagged.filter(col(RAW_COLUMN).isNotNull()).select(f"{RAW_COLUMN}.*")
        lake.table("silver", get_quarantine_entity(entity)).replace(rejected)
        valid = flagged.filter(col(RAW_COLUMN).isNull()).drop(RAW_COLUMN)
        return lake.table("silver", entity).replace(transform(valid))
    finally:
        flagged.unpersist()

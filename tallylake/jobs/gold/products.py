"""Data contracts for the Gold tables. Every table is validated when it is published."""

from __future__ import annotations

from tallylake.jobs.quality.products import DataProduct, Expectation

MONEY_TYPE = "decimal(28,2)"
REVENUE_COLUMN = "receita_total"
# The teams that own the data products.
SALES = "sales"
TREASURY = "treasury"
ACCOUNTING = "accounting"


def _build_product(
    name: str,
    entity: str,
    owner: str,
    sources: str,
    key_ddl: str,
    measures_ddl: str,
    nullable: str = "",
) -> DataProduct:
    """Build the descriptor for a Gold table whose unique key is defined by ``key_ddl``.

    Rows with a null in any column are always counted. Such rows are expected when some columns are
    ``nullable``, so the remaining columns then get a separate not-null test.
    """
    keys, measures = (
        tuple(part.split()[0] for part in ddl.split(", "))
        for ddl in (key_ddl, measures_ddl)
    )
    tests = [
        *map(Expectation, ("schema", "not_null", "freshness")),
        Expectation("unique", keys),
    ]
    if nullable:
        required = tuple(
            column for column in keys + measures if column not in nullable.split()
        )
        tests.append(Expectation("not_null", required))
    if REVENUE_COLUMN in measures:
        tests.append(Expectation("non_negative", (REVENUE_COLUMN,)))
    schema = f"{key_ddl}, {measures_ddl}"
    return DataProduct(
        name, "gold", entity, owner, schema, tuple(sources.split()), tuple(tests)
    )


GOLD_PRODUCTS = {
    product.entity: product
    for product in (
        _build_product(
            "gold_sales_kpi",
            "kpi_vendas",
            SALES,
            "bronze_invoices",
            "data_ref date",
            "receita_total double, quantidade_vendas bigint",
        ),
        _build_product(
            "gold_customer_statement",
            "extrato_clientes",
            TREASURY,
            "bronze_titles",
            "titulo string, kind string",
            "pessoa string, line_no bigint, movement_date date, amount decimal(18,2), "
            f"balance {MONEY_TYPE}",
        ),
        _build_product(
            "gold_region_totals",
            "vendas_regiao",
            SALES,
            "bronze_invoices bronze_customers",
            "regiao string",
            f"receita_total {MONEY_TYPE}, quantidade_vendas bigint, clientes bigint",
        ),
        _build_product(
            "gold_active_customers",
            "clientes_ativos",
            SALES,
            "bronze_invoices",
            "data_ref date",
            "invoices bigint, customers_1d bigint, customers_30d bigint, customers_90d bigint",
        ),
        _build_product(
            "gold_financial_position",
            "posicao_financeira",
            TREASURY,
            "bronze_customers bronze_titles",
            "id string",
            f"nome string, titles bigint, billed {MONEY_TYPE}, settled {MONEY_TYPE}, open_amount {MONEY_TYPE}, "
            f"overdue_amount {MONEY_TYPE}",
            nullable="nome",
        ),
        _build_product(
            "gold_collections_summary",
            "resumo_cobranca",
            TREASURY,
            "bronze_titles",
            "empresa string, bucket string",
            f"titles bigint, debtors bigint, open_amount {MONEY_TYPE}",
        ),
        _build_product(
            "gold_collection_speed",
            "prazo_recebimento",
            TREASURY,
            "bronze_titles",
            "empresa string, month_start date",
            f"paid_titles bigint, on_time_titles bigint, collected {MONEY_TYPE}, days_to_pay double",
        ),
        _build_product(
            "gold_cash_schedule",
            "fluxo_caixa",
            TREASURY,
            "bronze_titles",
            "empresa string, due_date date",
            f"inflow {MONEY_TYPE}, outflow {MONEY_TYPE}, running_net decimal(38,2)",
        ),
        _build_product(
            "gold_month_end_receivables",
            "recebiveis_mes",
            TREASURY,
            "bronze_titles",
            "empresa string, month_end date",
            f"open_titles bigint, open_amount {MONEY_TYPE}, overdue_amount {MONEY_TYPE}",
        ),
        _build_product(
            "gold_invoice_reconciliation",
            "conciliacao_faturas",
            ACCOUNTING,
            "bronze_invoices bronze_titles",
            "numero string",
            f"problem string, invoice_amount decimal(18,2), titles bigint, title_amount {MONEY_TYPE}",
            nullable="invoice_amount title_amount",
        ),
        _build_product(
            "gold_account_paths",
            "plano_contas",
            ACCOUNTING,
            "bronze_accounts",
            "codigo string",
            "status string, root string, depth int, path string, is_leaf boolean",
            nullable="root depth path",
        ),
        _build_product(
            "gold_trial_balance",
            "balancete",
            ACCOUNTING,
            "bronze_balances bronze_accounts",
            "empresa string, anomes string, conta string",
            f"source_rows bigint, debito {MONEY_TYPE}, credito {MONEY_TYPE}, saldo_final {MONEY_TYPE}",
        ),
        _build_product(
            "gold_product_ranking",
            "ranking_produtos",
            SALES,
            "bronze_invoices",
            "produto string",
            f"rank bigint, lines bigint, quantidade {MONEY_TYPE}, receita decimal(36,4), "
            "abc_class string",
        ),
        _build_product(
            "gold_opportunity_funnel",
            "funil",
            SALES,
            "opportunity_phases",
            "cohort date, tipo_produto string, fase string",
            "leads bigint, share double, median_hours double",
            nullable="median_hours",
        ),
        _build_product(
            "gold_seller_results",
            "vendedores",
            SALES,
            "opportunity_phases",
            "id_usuario bigint",
            "leads bigint, won_leads bigint, lost_leads bigint, win_rate double",
            nullable="win_rate",
        ),
        _build_product(
            "gold_late_payment_risk",
            "risco_atraso",
            TREASURY,
            "bronze_titles",
            "titulo string",
            "p_late double",
        ),
        _build_product(
            "gold_lead_chances",
            "chance_conversao",
            SALES,
            "opportunity_phases",
            "id_lead bigint",
            "p_won double",
        ),
        _build_product(
            "gold_revenue_forecast",
            "previsao_receita",
            SALES,
            "bronze_invoices",
            "empresa string, data_ref date",
            "forecast double",
        ),
    )
}

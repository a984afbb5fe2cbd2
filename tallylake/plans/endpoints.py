"""ERP API endpoint definitions. By default, each loads into the Bronze table of the same name."""

from __future__ import annotations

from tallylake.plans.slicing import ParamSource, Grain, PeriodSlicer

_BY_DUE_DATE = PeriodSlicer(
    Grain.DAY,
    {"DataVencimentoInicio": ParamSource.DAY, "DataVencimentoFim": ParamSource.DAY},
)

# Endpoints that are fully loaded on every run.
FULL_ENDPOINTS = dict.fromkeys(
    (
        "clientes",
        "filiais",
        "empresas",
        "centros_custo",
        "plano_contas",
        "produtos",
        "tipos_operacao",
        "ordens_faturamento",
    ),
    PeriodSlicer(),
)

# Endpoints that are loaded incrementally by slice, with the request parameters the API expects.
INCREMENTAL_ENDPOINTS = {
    "fornecedores": PeriodSlicer(key="todos"),
    "faturas": PeriodSlicer(
        Grain.DAY, {"CodigoEmpresa": ParamSource.COMPANY, "DataFatura": ParamSource.DAY}
    ),
    "pedidos": PeriodSlicer(
        Grain.DAY,
        {"DataEmissaoInicio": ParamSource.DAY, "DataEmissaoFim": ParamSource.DAY},
    ),
    "saldos": PeriodSlicer(
        Grain.MONTH,
        {
            "CodigoEmpresa": ParamSource.COMPANY,
            "AnoMes": ParamSource.MONTH,
            "CodigoContaContabil": "",
        },
    ),
    "titulos_receber": _BY_DUE_DATE,
    "titulos_pagar": _BY_DUE_DATE,
}

# The record fields that hold the document identifier and amount, per incremental endpoint.
DOCUMENT_FIELDS = {
    "fornecedores": "Código",
    "faturas": "Número",
    "pedidos": "Número",
    "saldos": "Conta",
    "titulos_receber": "Título",
    "titulos_pagar": "Título",
}
VALUE_FIELDS = {
    "faturas": "Valor.Total",
    "pedidos": "Valor.Total",
    "titulos_receber": "Valor",
    "titulos_pagar": "Valor",
}

RECEIVABLES = "titulos_receber"
PAYABLES = "titulos_pagar"

# Default company codes for an environment whose companies have not been loaded yet.
FALLBACK_COMPANIES = ("0001", "0002", "0003")

"""A small export of edge cases. All data is synthetic, including the malformed text."""

from __future__ import annotations

from decimal import Decimal

from tests.support.rows import at, envelope

JAN = at("2025-01-02 03:00")
MAY = at("2025-05-31 23:59:59.999999")
JUNE = at("2025-06-01")
DAY_AGO = at("2025-06-29 23:00")
LATER = at("2025-07-01")
HTML = "<html>\n<h1>Erro</h1>\r\n</html>"


def _invoice(
    number: object, amount: object = 10, day: str = "28/06/2025", **extra_fields: object
) -> dict:
    return {
        "Número": number,
        "Cliente": " c1 ",
        "Data Fatura": day,
        "Valor.Total": amount,
        **extra_fields,
    }


def _order(number: object, amount: object, **extra_fields: object) -> dict:
    return {
        "Número": number,
        "Data Emissão": "5/5/2025",
        "Valor.Total": amount,
        **extra_fields,
    }


def _title(number: str, amount: object) -> dict:
    return {
        "Título": number,
        "Pessoa": None,
        "Data Vencimento": "28/06/2025",
        "Valor": amount,
    }


# (environment, endpoint) -> (parameter key, timestamp in 2025, HTTP status, body), in call order.
_CALLS = {
    ("a", "faturas"): [
        ("0001_20250628", "05-31 23:59:59", None, None),
        ("0001_20250628", "06-01 00:09:59", 503, HTML),
        ("0001_20250628", "06-01 00:10", 200, envelope(_invoice("N1"), None, 7)),
        ("0001_20250628", "06-09", 200, envelope(_invoice(" N1", "11"), {})),
        ("0001_20250629", "06-01 00:19:59", 500, envelope(_invoice("lost"))),
        ("0001_20250629", "06-01 00:29:59.000001", 502, ""),
        ("0001_20250629", "06-02", 200, '{"Success":false,"Data":[{"a":1}]}'),
        ("0001_20250629", "06-02", 200, envelope(_invoice("fourth call"))),
        ("0_1_20250630", "04-29", 299, envelope(_invoice("N2", -1.5), _invoice("N2"))),
        ("_20250630", "04-30", 200, envelope(_invoice(3, "1.234,56", Série=None))),
        ("0001_20250631", "05-05", 200, envelope(_invoice("None", day="31/6/2025"))),
        (
            "0001_20250415",
            "05-05",
            200,
            '{"Data":{"N\\u00famero":"N4","Valor.Total":1e3}}',
        ),
        ("0001_20250414", "05-19", 200, '{"Data":{"Número":"N5","Valor.Total":24.0}}'),
    ],
    ("b", "faturas"): [
        ("0002_20250627", "06-27", 200, '{"Success":"false","Data":"7"}'),
        ("0003_20250627", "06-27", 200, '{"Success":true,"Data":[]} trailing'),
        ("0003_20250627", "06-27", 200, '{"Success":true,"Data":[1,]}'),
        ("0003_20250627", "06-27", 200, '{"Success":0,"data":[],"Messages":[7]}'),
    ],
    ("a", "saldos"): [
        ("0001_202506", "06-02", 200, envelope({"Conta": "1", "Débito": 0.10})),
        ("0001_202506", "06-03", 200, envelope({"Conta": " 2", "Saldo Final": "x"})),
        ("0001_202506", "06-04", 200, '{"Success":true,"Data":[{"Conta":'),
        ("0001_202505", "06-02", 200, envelope({"Conta": "1"})),
        ("0001_202505", "06-03", 200, '{"Data":null}'),
        ("0001_202513", "06-03", 204, None),
    ],
    ("a", "pedidos"): [
        *[
            (f"202505{n:02}", "05-12", 200, envelope(_order(n, n / 4)))
            for n in range(5, 18)
        ],
        ("20250628", "06-28", 200, envelope(_order("P", "9.999", Aprovado="true"))),
        ("20250628", "06-29", 200, envelope(_order("P", 1, Aprovado=False, z=1, B=2))),
    ],
    ("b", "pedidos"): [
        ("20250505", "05-06", 201, envelope(_order("Q", 5))),
        ("20250506", "05-06", 200, ' {\n "Data" : [ {"Número" : "😀"} ] }\n'),
    ],
    ("a", "titulos_receber"): [
        ("20250628", "06-28", 200, envelope(_title("T", 1), _title("U", 2))),
        ("20250628", "06-29", 200, envelope(_title("U", 3), _title("U", "2.0"))),
    ],
    ("a", "titulos_pagar"): [
        ("20250628", "06-28", 200, envelope(*[_title("V", None)] * 5)),
        ("20250628 ", "06-28", 302, envelope(_title("W", 1))),
    ],
    ("a", "fornecedores"): [
        ("todos", "06-28", 200, envelope({"Código": "F", "a.b": 1, "A b": 2}))
    ],
    ("a", "clientes"): [
        ("", "06-01", 200, envelope({"Id": "c1", "Nome": None}, {"Id": "new"}, {})),
        ("", "01-01", 200, envelope({"Id": "c2", "Nome": "old"}, {"Id": 9})),
    ],
    ("a", "filiais"): [
        ("", "06-01", 200, envelope({"k": 1, "K": [{"z": 1, "y": []}], "e": {}})),
        ("", "06-16", 200, envelope({"k": 1.5, "K": [{"z": "s"}], "e": None})),
    ],
    ("a", "plano_contas"): [("", "06-01", 401, HTML)],
}
# Response bodies for parameterless requests, each with a single HTTP 200 response.
_BODIES = {
    ("a", "centros_custo"): "503 Service Unavailable",
    ("a", "empresas"): envelope({"A.b": None, "a-B": "x", "a b": "y", "`q`": ""}),
    ("a", "lancamentos"): '{"Data":[],"Result":{"Lista":[],"Items":[1,{"a":1}]}}',
    ("a", "ordens_faturamento"): '{"Data":{"Lista":[]},"Result":[{"a":1}]}',
    ("a", "produtos"): envelope({"Valor (R$)": 10**19, "CPF/CNPJ": [[1], []]}),
    ("b", "clientes"): None,
    ("b", "empresas"): '[{"a":1},[],{}]',
    ("b", "filiais"): '{"Data":0.0,"Result":false,"Registros":[{"r":null}]}',
    ("b", "lancamentos"): '{"Data":"","other":1}',
    ("b", "odd/name*"): '{"plain":{"x":1},"Messages":["' + "é" * 4100 + '"]}',
    ("b", "produtos"): "{}",
    ("b", "tipos_operacao"): envelope({}, {}),
    ("c", ""): "null",
    ("d", "case"): envelope({"a": [{"b": 1}, {"B": 2}]}, {"A": [{"b": 3}]}),
}
_REPLIES = [
    *[(*feed, *call) for feed, calls in _CALLS.items() for call in calls],
    *[(*feed, "", "06-01", 200, body) for feed, body in _BODIES.items()],
]

# endpoint -> (number, company, person, invoice, issue date, due date, payment date, amount,
# amount paid, extraction timestamp).
_TITLES = {
    "titulos_receber": [
        ("R1", "0001", "c1", "N1", "1/1/2024", "31/01/2024", None, "5", "0", JAN),
        (
            "R1",
            "0001",
            "c1",
            "N1",
            "1/1/2024",
            "31/01/2024",
            "31/3/2024",
            "10",
            "4.5",
            MAY,
        ),
        (
            "R1",
            "0001",
            "c1",
            "N1",
            "1/1/2024",
            "31/01/2024",
            "31/3/2024",
            "10",
            "4.5",
            MAY,
        ),
        (
            "R2",
            " 0001 ",
            "c1 ",
            " N2",
            "31/12/2023",
            "31/05/2025",
            "nan",
            "7.25",
            "n/d",
            DAY_AGO,
        ),
        (
            "R3",
            "None",
            None,
            "N3",
            "30/06/2025",
            "30/06/2025",
            "01/07/2025",
            "-3",
            "-4",
            JUNE,
        ),
        ("R4", "9", "ghost", "N9", "1/7/2025", "2025-03-04", None, "1", None, LATER),
        ("R5", "0001", "c2", "N5", "1/2/2025", "1/4/2025", "1/1/2025", "8", "0", JAN),
        ("R5", "0001", "c2", "N5", "1/2/2025", "1/4/2025", None, "1e+16", "0", MAY),
        (
            "R6",
            "0001",
            "c2",
            "N6",
            "29/02/2024",
            "31/03/2025",
            None,
            "9" * 13 + ".99",
            "\t1",
            JAN,
        ),
        ("R7", "0001", "c2", "N6", "29/02/2025", "01/04/2025", None, "1.5\n", "1", JAN),
    ],
    "titulos_pagar": [
        ("P1", "0001", "F1", "N1", "1/1/0001", "31/05/2025", None, "20", "0.0", JAN)
    ],
    "TITULOS_RECEBER": [
        ("P2", "", "F1", None, "١/1/2025", "1/1/2100", None, ".5", "NaN", JAN)
    ],
}
_NOTES = {"R1": "", "R3": "x" * 9000}

_STATEMENT = (1, "ABERTA", "E-1", Decimal("1.00"), JAN)
_NULL_STATEMENT = (None,) * 5
_ONE_LINE = '[{"Produto":"Q","Quantidade":1.5,"Valor":1.5}]'
_LINES = '[{"Produto":" P ","Quantidade":2,"Valor":"1.5"},null,[],{"Quantidade":-1,"Valor":1e2},{}]'

TABLES = {
    "api_replies": [
        (n, *call[:3], at(f"2025-{call[3]}"), None if n % 7 == 0 else n * 3, *call[4:])
        for n, call in enumerate(_REPLIES, 1)
    ],
    "checkpoint_ledger": [
        ("a", "faturas", "0001_20250620", "x", at("2025-06-20 23:59:59"), JAN),
        ("a", "faturas", "0001_20250620", "x", at("2025-06-20 23:59:59"), JAN),
        ("a", "faturas", "0001_20250623", "x", at("2025-06-24"), JAN),
        ("a", "faturas", "0001_20250628", "x", JAN, JAN),
        ("a", "faturas", "0001_20250628", None, JUNE, JUNE),
        ("a", "faturas", "0001_20250701", "", JUNE, JUNE),
        ("a", "faturas", "0_1_20250630", None, JUNE, JUNE),
        ("a", "faturas", "_20250629", "x", LATER, JUNE),
        ("a", "faturas", "0001_18991231", "x", JUNE, JUNE),
        ("a", "faturas", "0001_20250621\n", "x", JUNE, JUNE),
        ("a", "pedidos", "20250628", None, JUNE, JUNE),
        ("a", "pedidos", "20250628", "é", JUNE, JAN),
        ("a", "pedidos", "20250628", "z", JUNE, JUNE),
        ("a", "pedidos", "20250630", "x", JUNE, JUNE),
        ("a", "titulos_receber", "20250628", "x", LATER, LATER),
        ("a", "saldos", "0001_202505", "x", MAY, MAY),
        ("a", "saldos", "0001_202504", "x", MAY, MAY),
        ("b", "fornecedores", "todos", "x", JAN, JAN),
        ("b", "fornecedores", "teste", "x", JAN, JAN),
        ("z", "clientes", "", "x", JAN, JAN),
    ],
    "job_log": [
        ("1", "r1", "job", "bronze", "t", "STARTED", None, JAN, None, None),
        (
            "2",
            "r1",
            "job",
            "bronze",
            "t",
            "ERROR",
            0,
            JAN,
            at("2025-01-02 03:01"),
            "é" * 5000,
        ),
        (
            "3",
            "r1",
            "job",
            "bronze",
            "t",
            "SUCCESS",
            5,
            JAN,
            at("2025-01-02 03:01"),
            None,
        ),
        (
            "3",
            "r1",
            "job",
            "bronze",
            "t",
            "SUCCESS",
            5,
            JAN,
            at("2025-01-02 03:01"),
            None,
        ),
        ("4", "r2", "job", "bronze", "t", "STARTED", None, DAY_AGO, None, "ignored"),
        ("5", "r2", "job", "bronze", "u", "SUCCESS", None, MAY, JUNE, ""),
        ("6", "r3", "job", "silver", "u", "SUCCESS", 9, MAY, None, None),
        ("7", "r4", "job", "gold", "v", "success", 9, MAY, JUNE, None),
        ("", "r5", "job", "gold", "v", "ERROR", 9, MAY, JUNE, "😀" * 4001),
        *[
            (
                f"d{day}",
                f"d{day}",
                "daily",
                "bronze",
                "w",
                "SUCCESS",
                row_count,
                run_at,
                run_at,
                None,
            )
            for day, row_count in enumerate([3, 9, 1, 7, 5, 6, 2, 15, 19, 2, 0], 1)
            for run_at in [at(f"2025-05-{day * 2:02}")]
        ],
    ],
    "bronze_titles": [
        (*values, _NOTES.get(values[0]), extracted_at, endpoint)
        for endpoint, titles in _TITLES.items()
        for *values, extracted_at in titles
    ],
    "bronze_invoices": [
        ("N1", "0001", "c1", "1/1/2025", "x", "99", _LINES, JAN, "faturas"),
        ("N1", " 0002", " c1", "2/1/2025", "x", " 10.00 ", _LINES, JUNE, "faturas"),
        ("N1", " 0002", " c1", "2/1/2025", "x", " 10.00 ", _LINES, JUNE, "faturas"),
        (
            "N2",
            "nan",
            "c2",
            "31/05/2025",
            None,
            "-7.2",
            "[{'Produto': 'P'}]",
            MAY,
            "faturas",
        ),
        ("N3", "0001", "ghost", "15/03/2025", None, "5", "[]", JAN, "faturas"),
        (
            "N3",
            "0001",
            "ghost",
            "15/03/2025",
            None,
            "12.3456",
            '[{"Produto":"P"',
            LATER,
            "faturas",
        ),
        ("N4", "1", None, "31/02/2025", None, "1", '{"Produto":"P"}', JAN, "faturas"),
        ("N5", "0001", "c1", "01/06/2025", None, "8", " None ", JAN, "faturas"),
        (
            "N6",
            "0001",
            "C1",
            "01/06/2025",
            None,
            "0",
            '[{"Produto":7}] x',
            DAY_AGO,
            "faturas",
        ),
        (
            "N7",
            "0001",
            "c1",
            "1/1/2025",
            None,
            "3",
            '[{"Produto":{"a":1}}]',
            JAN,
            "faturas",
        ),
        (
            "N7",
            "0001",
            "c1",
            "01/01/2025",
            "y",
            "3.0",
            '[{"Produto":1.50}]',
            JUNE,
            "faturas",
        ),
        ("N8", "0001", None, None, None, "2.25", _ONE_LINE, JAN, "faturas"),
        ("N10", "0001", None, None, None, "2.26", _ONE_LINE, JAN, "faturas"),
    ],
    "bronze_customers": [
        ("c1", "a", "Ana", "123.456.789-01", " sul", "ativo", "1", JAN, "clientes"),
        ("c1", "a", "Ana", "123.456.789-01", " sul", "ativo", "1", JAN, "clientes"),
        ("c1", "a", " Ana ", "123.456.789-01", "SUL", "ATIVO", "1.0", MAY, "clientes"),
        ("c1", "a", "None", "12345678901", "Sul", None, "n/d", JUNE, "clientes"),
        ("c2", "a", "Bé", "12345678901", "são", "x", None, JAN, "clientes"),
        ("c2", "a", "Bé", "12345678901", "são", "x", None, JUNE, "clientes"),
        ("c3", "b", "Cá", "12345678901", None, "x", "2", JUNE, "clientes"),
        ("c4", "b", None, "000.000.000-00", "", "nan", "2", JUNE, "clientes"),
        ("c5", "b", None, "000.000.000-00", "", "nan", "2", JUNE, "clientes"),
        ("c6", "a", "D", "sem", "x", "x", "1", JAN, "clientes"),
        ("c6", "a", "E", "sem", "x", "x", "1", MAY, "clientes"),
        ("c6", "a", "D", "sem", "x", "x", "1", JUNE, "clientes"),
    ],
    "bronze_companies": [
        ("0001", "a", "Old", None, JAN, "empresas"),
        ("0001", "a", "Alfa", None, JUNE, "empresas"),
        ("0001", "a", " Ômega", None, JUNE, "empresas"),
        ("0_1", "a", None, None, JUNE, "empresas"),
        ("0_1", "a", None, None, JUNE, "empresas"),
        ("", "a", "Blank", None, JUNE, "empresas"),
        ('0"2\\', "d", "Quoted", None, JUNE, "empresas"),
        ("0002", "d", "nan", None, JUNE, "empresas"),
        (None, "b", "None", None, JUNE, "empresas"),
        (None, "b", "None", None, JUNE, "empresas"),
    ],
    "bronze_balances": [
        ("0001", "202412", "leaf", "0", "5", "1", "4", JAN, "saldos"),
        ("0001", "202501", "leaf", "1", "1", "1", "9", JAN, "saldos"),
        ("0001", "202501", "leaf", "4.5", "1", "1", "4", MAY, "saldos"),
        ("0001", "202503", "leaf", None, "1.005", " -1.25 ", "nan", JAN, "saldos"),
        ("0001", "202504", "leaf", "1", "1e2", "99999999999.95", "1", JAN, "saldos"),
        (" 0001", "202513", "below", "1.234,56", "+.5", "١", " x ", JAN, "saldos"),
        (" 0001", "202513", "below", "1.234,56", "+.5", "١", " x ", JAN, "saldos"),
        (" 0001", "202513", "below", "1", "2", "3", "4", JUNE, "saldos"),
        ("0002", "000101", "lost", "1", "1", "1", "1", JAN, "saldos"),
        ("0002", " 202501", " root", "1", "1", "1", "1", JAN, "saldos"),
        ("0002", "1.0", "nowhere", "1", "1", "1", "1", JAN, "saldos"),
        ("0002", "99999999999", "None", "1", "1", "1", "1", JAN, "saldos"),
    ],
    "bronze_accounts": [
        (code, parent, None, extracted_at, "plano_contas")
        for code, parent, extracted_at in [
            ("root", "nan", JAN),
            ("mid", "leaf", JAN),
            ("mid", " root ", JUNE),
            ("leaf", "mid", JAN),
            ("lost", "nowhere", JAN),
            ("self", "self", JAN),
            ("x", "y", JAN),
            ("y", "z", JAN),
            ("z", "x", JAN),
            ("below", "x", JAN),
            ("None", "lost", JAN),
        ]
    ],
    "invoice_statements": [
        (5, *_STATEMENT, "é" * 300),
        (2, None, None, *_STATEMENT[2:], None),
        (3, 1, " x ", "e-1", Decimal("-0.01"), None, ""),
        (4, *_NULL_STATEMENT, None),
        (2**62, *_NULL_STATEMENT, None),
        (-1, 2, "ABERTA", "e-1", Decimal("-0.01"), None, ""),
    ],
    "statement_changes": [
        (1, "D", JUNE, 77, *_NULL_STATEMENT),
        (2, "U", JUNE, 5, *_STATEMENT),
        (3, "U", MAY, 5, 9, *_STATEMENT[1:]),
        (4, "D", JAN, 5, *_NULL_STATEMENT),
        (4, "D", JAN, 5, *_NULL_STATEMENT),
        (5, "D", JAN, 5, *_NULL_STATEMENT),
        (6, "d", JAN, 5, *_NULL_STATEMENT),
        (7, "U", JAN, 5, *_NULL_STATEMENT),
        (2**62, "I", MAY, 5, *_STATEMENT),
        (-8, "U", JUNE, 2, *_NULL_STATEMENT),
        (9, "I", JUNE, 3, *_STATEMENT),
        (10, "D", JUNE, 3, *_NULL_STATEMENT),
    ],
    "opportunity_phases": [
        (1, 1, " novo", JAN, MAY, "Telefone", " básico", 10, 1),
        (2, 1, "NOVO", JAN, at("2024-01-01"), None, "Outro", 11, None),
        (3, 1, "Negociação", JAN, JAN, None, None, None, None),
        (4, 1, "GANHO", MAY, None, None, None, None, None),
        (5, 2, "novo", at("2025-01-31 23:59:59"), None, None, "BÁSICO", 11, 1),
        (6, 2, "ganho", JUNE, None, None, None, 1, 1),
        (7, 3, "None", JAN, None, None, None, 1, 1),
        (8, None, "NOVO", JAN, None, None, None, 12, 1),
        (9, None, "NOVO", JAN, None, None, None, 10, 1),
        (10, 10, "PERDIDO", None, None, None, None, 12, 1),
        (11, -(2**63), "NOVO", at("1969-12-31 23:00"), None, None, "nan", 2**63 - 1, 1),
        (12, 2**63 - 1, "PERDIDO", at("2024-12-31"), None, None, None, 2**63 - 1, 1),
    ],
}

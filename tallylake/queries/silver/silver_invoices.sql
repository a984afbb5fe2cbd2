SELECT numero, empresa, cliente, data_fatura, situacao, valor_total FROM sales

"""Business metrics on sales, receivables, accounts and leads."""

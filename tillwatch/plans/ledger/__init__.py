"""Loading, maintaining and summarising the transaction ledger."""

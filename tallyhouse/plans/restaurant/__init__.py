"""Order and payment ledger for a restaurant chain with at-table ordering."""

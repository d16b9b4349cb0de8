"""Models trained on the ledger, as challengers and complements to the three screening rules."""

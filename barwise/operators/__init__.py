"""DataFrame-in, DataFrame-out operators over bars, orders, positions and ledgers."""

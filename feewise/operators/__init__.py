"""DataFrame operators: reports, record views, cleaning, ledger and subscription jobs."""

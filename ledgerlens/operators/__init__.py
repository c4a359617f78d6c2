"""Reports, checks and analytics over a :class:`~ledgerlens.sources.bank.Bank`."""

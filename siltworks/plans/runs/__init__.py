"""Jobs that plan simulation runs and track their progress from logs."""

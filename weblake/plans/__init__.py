"""End-to-end plans: bronze to silver, silver to gold, the full run and the batch replay."""

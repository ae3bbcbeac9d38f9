"""Column expressions shared by the jobs: typing, money, tokens and records."""

"""Column expressions shared by the reports: dates, exact money arithmetic, ranking."""

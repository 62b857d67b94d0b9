"""Column expressions shared by the operators: text rules, dates and periods, ratios."""

"""Analyses of sales, customers and the catalogue that go beyond the standard KPI tables."""

"""Column expressions shared by the queries: calendar, money, text and JSON typing."""

"""Column expressions for text, dates, money and retail labels. All of them run in the JVM."""

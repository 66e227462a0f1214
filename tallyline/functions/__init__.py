"""Column expressions for text, dates and monetary amounts in receipt feeds."""

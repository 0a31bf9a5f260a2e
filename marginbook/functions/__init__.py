"""Column expressions for number and date parsing, aggregation and safe division."""

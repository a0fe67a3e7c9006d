"""Column expressions for UTC timestamps, text and sentiment classes."""

"""Schema-independent column expressions and DataFrame building blocks."""

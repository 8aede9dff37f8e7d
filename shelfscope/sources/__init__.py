"""Readers and writers for the retail tables and the raw CSV feed."""

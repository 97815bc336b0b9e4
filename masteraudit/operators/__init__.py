"""Audit operators: DataFrame-to-DataFrame steps from survivorship to diagnostics."""

"""The jobs and reports built from the operators, each a function of (spark, data folder)."""

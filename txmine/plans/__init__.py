"""End-to-end queries: each function takes (spark, tables_root) and returns a
DataFrame built from the operators."""

"""Writers: the stored Parquet tables and their load rules, conformance checks, JDBC publishing."""

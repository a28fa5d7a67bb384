"""Writers: headerless text lines, one folder per category, and partitioned
tables that can be rewritten idempotently."""

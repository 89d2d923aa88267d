"""Table writers: append, overwrite, keyed upsert, create-table-as and batched JDBC upsert."""

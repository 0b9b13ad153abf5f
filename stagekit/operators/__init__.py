"""Row-level staging operators: change filter, audit columns, upsert, counts and checks."""

"""Reading stored feeds, raw log records and database rows."""

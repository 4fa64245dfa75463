"""Jobs: the stored-table writer, publishing, refreshes and ready-made jobs over a table folder."""

"""Reading raw tables and storing loaded copies."""

"""Reading landed tables and writing job outputs."""

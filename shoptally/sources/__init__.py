"""Reading and writing the retail tables and the request log."""

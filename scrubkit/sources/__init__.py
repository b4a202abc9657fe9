"""Reading tables and upload files, and writing cleaned tables and JSON reports."""

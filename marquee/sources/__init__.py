"""Readers and writers: the table folder, the JSON landing, recorded responses, CSV and JDBC."""

"""Readers and writers: declared-schema raw inputs, named SQL, report files and JDBC."""

"""Readers and writers: table folders, log archives, CSV files, workbooks."""

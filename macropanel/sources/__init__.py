"""Readers and writers: raw tables, workbooks, CSV, JDBC tables, link catalogs and text corpora."""

"""Runnable jobs and reports over a folder of tables, one function per job."""

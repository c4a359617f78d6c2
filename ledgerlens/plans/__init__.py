"""Runnable jobs: each opens a bank folder and produces one result."""

"""Batch jobs that execute plans and write their outputs, with well-defined rerun semantics."""

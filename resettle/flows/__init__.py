"""The thirteen data flows of the HR migration.

A flow is a function ``(source, target, settings)`` that returns the records to create or update. Flows
perform no writes, so the same flow works whether the target is a directory of tables or a live application.
"""

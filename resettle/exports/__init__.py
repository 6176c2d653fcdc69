"""Exports of legacy data for downstream systems: nested lists, encoded files, employee dossiers and batches."""

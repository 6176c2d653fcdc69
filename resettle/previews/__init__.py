"""Dry runs of individual flow steps over the full legacy tables.

Use them to inspect a step's effect on the data when debugging a stage. Previews never modify a target.
"""

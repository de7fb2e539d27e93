"""Jobs: the raw-to-curated-to-gold refreshes, reports, checks and entry points.

Pure functions take and return DataFrames; functions named ``run_*`` take a session and a folder
of source tables, write what the job writes and return the resulting table.
"""

"""End-to-end jobs: each reads the landed tables of a data folder, runs the
operators and, where the job owns tables, writes them to a table store."""

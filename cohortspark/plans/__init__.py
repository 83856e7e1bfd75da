"""Study jobs over a folder of typed tables (one parquet dataset per table).

``studies`` holds one function per study question, each taking a session
and the tables folder and returning a lazy DataFrame. ``jobs`` holds whole
jobs that also write their result tables to the shared folder.
"""

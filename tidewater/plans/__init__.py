"""Jobs over a folder of raw tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``api_responses``, ``producer_runs``, ``topic_messages`` and
``created_users`` as ``<name>.parquet``. Jobs that write (user tables, topics,
landings, stream checkpoints) do so under a fresh folder of the shared
checkpoint folder (see :mod:`tidewater.workspace`).
"""

"""syncledger: set-based tracking and reconciliation of map-data synchronisation runs on Spark.

A run (``sync_runs``) uploads files (``sync_files``) of map features (``sync_entities``) in
upload groups (``changesets``). Failed runs are rerun and the states they left are archived in
``entity_history``. Every operator here takes DataFrames of requests and answers all of them in
one distributed plan instead of one id per call.
"""

__all__ = ["schema"]

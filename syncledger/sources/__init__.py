"""Reading and writing state snapshots and request logs, and the JSON export."""

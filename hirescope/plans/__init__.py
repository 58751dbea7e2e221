"""Jobs and queries: compositions of the operators from scan to write.

Each query function takes a session and the folder holding the input tables
and returns a lazy DataFrame; jobs that write use a fresh folder under the
cluster's shared folder (``spark.checkpoint.dir``).
"""

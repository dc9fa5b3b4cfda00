"""Jobs over the service's tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding one ``<table>.parquet`` per table. The jobs
bind the general operators to those tables and to the parameters the
service uses.
"""

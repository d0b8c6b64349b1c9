"""Built-in jobs. Each takes a Spark session and the input data directory, and returns a DataFrame.

Jobs that write tables, topics or models also take `work_dir`. When rerun with the same directory, they resume
from the state saved there. If it is omitted, they use a new directory under `spark.checkpoint.dir`.

Streaming jobs that wait for late messages take `input_ended`. By default, topics are treated as complete and
all results are emitted. With `input_ended=False`, the most recent hours remain in saved state for the next run.
"""

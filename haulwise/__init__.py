"""haulwise: freight order, dispatch and billing analytics as Spark DataFrame jobs.

Sub-packages:
    sources    declared schemas, typed table loading and snapshot writing
    functions  column helpers for codes, money and calendar arithmetic
    operators  the business computations as DataFrame -> DataFrame functions
    plans      runnable jobs that bind operators to a data folder
    streaming  Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

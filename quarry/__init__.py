"""quarry: analytics on Spark DataFrames.

Shop, HR and payroll, survey, sales, fitness and telecom-churn analyses built as
Spark jobs.  Generic building blocks live in ``operators`` (DataFrame to
DataFrame) and ``functions`` (Column expressions); ``sources`` reads and writes
tables; ``plans`` binds the blocks to named tables as ready-made jobs;
``streaming`` holds the incremental versions; ``ml`` the churn model pipeline.
"""

__version__ = "0.1.0"

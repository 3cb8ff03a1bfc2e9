"""Column expressions. All use built-in Spark functions and run inside the JVM."""

from pyspark.sql import Column

ColumnOrName = Column | str

"""Column expressions for text, dates, JSON and HTML. Inputs are columns or column names."""

from pyspark.sql import Column

ColumnOrName = Column | str

"""Job definitions. Each job takes a SparkSession and a landing directory, and returns its result as a DataFrame.

Jobs that write tables also take a ``destination``. Without one, they do a dry run that writes to scratch space.
"""

"""Operations for preparing language-model training corpora on Spark.

Every operator takes and returns DataFrames; the functions that take
``(spark, root)`` apply one operator to a whole stored table.  Nothing outside
this package imports it.
"""

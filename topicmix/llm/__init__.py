"""Jobs that turn raw web text into training data for language models.

Each module holds one operator with a general interface, and a thin job ``(spark, tables_dir)`` that
applies it to a whole table.  Nothing outside this subpackage imports it.
"""

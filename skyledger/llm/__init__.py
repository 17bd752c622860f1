"""Turn a corpus of documents into training data for language models.

Operators take and return DataFrames. Documents have the columns `doc_id` and `text`, plus `source`
or `lang` where an operator requires them. Each module ends with a job that takes `(spark, data_dir)`
and applies its operator to a whole table. The rest of the library does not depend on this package.
"""

"""Training-data preparation: operators that filter, clean, mix and encode a document corpus.

Each module holds one operator as a function of DataFrames with its parameters,
and one job, a function of ``(spark, base_dir)``, that applies it to the landed
tables. ``tables.stored`` is the one way intermediate results are cut: a table
written to the shared checkpoint folder and read back, so that a lost executor
never costs more than the stage at hand.
"""

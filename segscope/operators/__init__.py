"""The analyses as lazy DataFrame operators, one module per stage.

Operators take input DataFrames (raw or cleansed) and return a DataFrame; none
of them triggers a job, except where a single scalar is needed to build a
plan, which is stated in the operator's docstring.
"""

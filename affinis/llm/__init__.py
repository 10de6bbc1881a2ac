"""Preparation of training text for language models.

One module per operation; each takes DataFrames and returns DataFrames.
:mod:`affinis.llm.queries` applies them to whole tables.
"""

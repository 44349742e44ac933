"""DuckDB equivalents of the queries in :mod:`cdcflow.llm.queries` that can be expressed in SQL."""

from cdcflow.llm.collocations_sql import PHRASE_COLLOCATIONS

__all__ = ["PHRASE_COLLOCATIONS"]

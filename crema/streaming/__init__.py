"""Streaming helpers; the streaming jobs themselves live in :mod:`crema.plans.streaming`."""

from crema.plans.streaming import raw_product_stream, run_clean_product_stream, run_fact_load_stream

__all__ = ["raw_product_stream", "run_clean_product_stream", "run_fact_load_stream"]

"""Reusable table operators: ranking and top-k, dimension joins, approximate summaries, copying."""

"""Table operators over review and business DataFrames."""

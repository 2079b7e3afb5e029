"""Jobs built from the operators, and runners that apply them to a folder of
input tables (``<name>.parquet`` per table)."""

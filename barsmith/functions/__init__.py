"""Column expressions and window specifications shared by the operators."""

from barsmith.functions.columns import (
    by_symbol,
    canonical_decimal_text,
    cumulative,
    daily_return,
    gain_loss_split,
    is_iso_date,
    is_plain_decimal,
    last_n_rows,
    md5_version_id,
    parse_decimal_text,
    parse_integer_text,
    whole_partition,
)

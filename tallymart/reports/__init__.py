"""Reports over parsed sales. Amounts remain exact decimals; use ``schemas.cast_decimals_to_double`` for display."""

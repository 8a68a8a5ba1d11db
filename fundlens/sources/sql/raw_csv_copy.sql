SELECT nullif(COLUMNS(*), '') FROM raw_deals

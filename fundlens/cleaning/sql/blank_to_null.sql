SELECT nullif(COLUMNS(*), '') FROM {{trim_strings}}
